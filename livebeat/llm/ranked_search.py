"""Rank documents for word queries with block-max MaxScore.

The corpus is indexed in shards of a fixed number of documents. A shard keeps,
for each query term, its postings in small compressed blocks with the block's
largest count and shortest document, which bound any score inside it.

A query reads a shard's lists from the highest bound down. As long as a document
found only in the lists still unread could reach the query's best results, those
lists are essential and read whole. After that, blocks of the remaining lists
are unpacked only where a document may still get in. Each task keeps the best
of its shards, and a last step merges these lists. Scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from livebeat.llm.common import documents
from livebeat.session import run_folder, stored

TOP = 50
SHARD_DOCUMENTS = 8192
BLOCK_POSTINGS = 128
# Queries whose texts have up to so many bytes together are answered in one pass over the corpus.
QUERY_BYTES = 4 << 20
# Longer texts are split into words part by part.
PART_BYTES = 1 << 20
# Stands for a missing document id inside a shard.
NO_ID = np.iinfo(np.int64).min

# Per byte: digits, letters and all bytes of other characters are parts of a word,
# with A to Z in lower case; what stands between words becomes a blank.
FOLD = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

INDEX_SCHEMA = ("doc_ids array<long>, lengths array<long>, block_term array<int>, block_first array<int>, "
                "block_last array<int>, block_count array<int>, block_tf array<long>, block_length array<long>, "
                "places array<binary>, tfs array<binary>")


def words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a UTF-8 text, part by part."""
    plain, start = text.translate(FOLD), 0
    while start < len(plain):
        end = plain.find(b" ", start + PART_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def smallest(values: np.ndarray) -> bytes:
    """Values as unsigned numbers of the fewest bytes that hold them all."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def unpack(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def index_shard(documents_of_shard: list[tuple[int, int, Counter]]) -> dict:
    """Blocks of postings of some documents, each given as id, number of words and term counts."""
    doc_ids, lengths, counts = zip(*documents_of_shard)
    lengths = np.array(lengths, np.int64)
    sizes = [len(count) for count in counts]
    terms = np.fromiter((term for count in counts for term in count), np.int64, sum(sizes))
    tfs = np.fromiter((tf for count in counts for tf in count.values()), np.int64, sum(sizes))
    places = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(terms, kind="stable")
    terms, tfs, places = terms[order], tfs[order], places[order]

    heads = np.flatnonzero(np.diff(terms, prepend=-1))
    in_list = np.arange(len(terms)) - np.repeat(heads, np.diff(heads, append=len(terms)))
    starts = np.flatnonzero(in_list % BLOCK_POSTINGS == 0)
    ends = np.append(starts[1:], len(terms))[:len(starts)]
    spans = list(zip(starts, ends))
    return {
        "doc_ids": doc_ids, "lengths": lengths, "block_term": terms[starts], "block_first": places[starts],
        "block_last": places[ends - 1], "block_count": ends - starts,
        "block_tf": np.maximum.reduceat(tfs, starts) if spans else [],
        "block_length": np.minimum.reduceat(lengths[places], starts) if spans else [],
        "places": [smallest(np.diff(places[start:end], prepend=places[start])) for start, end in spans],
        "tfs": [smallest(tfs[start:end]) for start, end in spans],
    }


def build_index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Shards of all ``docs`` (doc_id, text) that have words, with the postings of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple[int, int, Counter]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary())):
                    total, found = 0, Counter()
                    for part in words(text.as_py() or b""):
                        total += len(part)
                        found.update(map(terms.get, part))
                    del found[None]
                    if total:
                        yield doc_id.as_py(), total, found

        for shard in batched(counted(), SHARD_DOCUMENTS):
            yield pa.RecordBatch.from_pylist([index_shard(shard)], schema)

    schema = pa.schema([(name, {"long": pa.list_(pa.int64()), "int": pa.list_(pa.int32()),
                                "binary": pa.list_(pa.binary())}[kind[6:-1]])
                        for name, kind in (column.split() for column in INDEX_SCHEMA.split(", "))])
    return stored(docs.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA), "search-index")


class Scoring:
    """Integer scores from the number of documents, their words and each term's documents."""

    def __init__(self, n_docs: int, n_words: int, weights: np.ndarray):
        self.n_docs, self.n_words, self.weights = n_docs, n_words, weights

    def gain(self, term: int | np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to documents; grows with its count and falls with the document's length."""
        norm = 50 + 50 * length * self.n_docs // self.n_words
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))


def scoring_of(index: DataFrame, n_terms: int) -> Scoring:
    """Counts over the whole corpus; per term one number reaches the driver."""
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda sum_, length: sum_ + length)
    n_docs, n_words = index.agg(F.sum(F.size("doc_ids")), F.sum(total)).first()
    frequency = np.zeros(n_terms, np.int64)
    blocks = index.select(F.explode(F.arrays_zip("block_term", "block_count")).alias("block")).select("block.*")
    for term, count in blocks.groupBy("block_term").agg(F.sum("block_count")).collect():
        frequency[term] = count
    weights = [math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * int(df) + 1))) for df in frequency]
    return Scoring(n_docs or 0, n_words or 1, np.array(weights, np.int64))


class Shard:
    """One shard while it is searched; a block is unpacked once, for all queries that need it."""

    def __init__(self, row: dict, scoring: Scoring):
        self.scoring = scoring
        self.lengths = np.array(row["lengths"], np.int64)
        self.doc_ids = np.array([NO_ID if doc_id is None else doc_id for doc_id in row["doc_ids"]], np.int64)
        self.first, self.last, self.count = (np.array(row[name], np.int64)
                                             for name in ("block_first", "block_last", "block_count"))
        self.places, self.tfs = row["places"], row["tfs"]
        terms = np.array(row["block_term"], np.int64)
        self.bound = scoring.gain(terms, np.array(row["block_tf"], np.int64), np.array(row["block_length"], np.int64))
        heads = np.flatnonzero(np.diff(terms, prepend=-1))
        self.lists = {int(terms[head]): (head, end) for head, end in zip(heads, [*heads[1:], len(terms)])}
        self.term, self.unpacked = terms, {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of a block's documents, and what its term adds to each."""
        found = self.unpacked.get(number)
        if found is None:
            count = self.count[number]
            places = self.first[number] + np.cumsum(unpack(self.places[number], count))
            gains = self.scoring.gain(self.term[number], unpack(self.tfs[number], count), self.lengths[places])
            found = self.unpacked[number] = places, gains
        return found

    def search(self, query: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that reach ``least`` and may be among the ``top`` best."""
        lists = sorted(((int(self.bound[slice(*self.lists[term])].max()), self.lists[term])
                        for term in query if term in self.lists), reverse=True)
        scores = np.zeros(len(self.lengths), np.int64)
        unread = sum(bound for bound, _ in lists)
        for bound, (head, end) in lists:
            if unread >= least:
                blocks = range(head, end)
            else:
                # Only documents that the unread lists can still lift to the limit matter.
                places = np.flatnonzero(scores + unread >= least)
                at = head + np.searchsorted(self.last[head:end], places)
                places, at = places[at < end], at[at < end]
                may = (self.first[at] <= places) & (scores[places] + self.bound[at] + unread - bound >= least)
                blocks = np.unique(at[may])
            for number in blocks:
                places, gains = self.block(number)
                scores[places] += gains
            unread -= bound
            if len(scores) > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
        best = np.flatnonzero(scores >= max(least, 1))
        return scores[best], self.doc_ids[best]


def search_index(index: DataFrame, queries: list[np.ndarray], scoring: Scoring, top: int) -> DataFrame:
    """The best documents of each task's shards, as (query, doc_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([], np.int64)
        best = [(none, none)] * len(queries)
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row, scoring)
            for number, query in enumerate(queries):
                scores, ids = best[number]
                found = shard.search(query, top, int(scores[-1]) if len(scores) == top else 1)
                scores, ids = np.append(scores, found[0]), np.append(ids, found[1])
                order = np.lexsort((ids, -scores))[:top]
                best[number] = scores[order], ids[order]
        for number, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number), pa.int32()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id long, score long")


def query_blocks(items: DataFrame, size: int = QUERY_BYTES) -> Iterator[list[Row]]:
    """Different items (item_id, text) in lists of at most about ``size`` bytes of text."""
    block, total = [], 0
    for item in items.select("item_id", "text").distinct().toLocalIterator():
        block.append(item)
        total += len(item.text or "") * 4
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, best first and equal scores by
    ascending doc_id (missing ids first). Only scores above 0 count. Repeated
    documents rank each on their own; a repeated item is answered once. Null and
    empty texts have no words: such documents are not found and such items find nothing.
    Other columns are ignored, and empty tables give no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked-documents")
    schema = "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in query_blocks(items, query_bytes):
        terms: dict[bytes, int] = {}
        queries = [np.array(sorted({terms.setdefault(word, len(terms)) for part in words((item.text or "").encode())
                                    for word in part}), np.int64) for item in block]
        index = build_index(docs, terms)
        found = search_index(index, queries, scoring_of(index, len(terms)), top)
        ids = spark.createDataFrame([(number, item.item_id) for number, item in enumerate(block)],
                                    "query int, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
         .join(ids, "query").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents of the table ``documents`` for each item of the table ``benchmark``."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
