"""Find and remove long passages that occur more than once in a corpus.

A passage repeats if the same 35 words start at two places. Suffixes are texts
read from such a place on, here only as far as a passage reaches: three 64-bit
fingerprints of 12 words each. No suffix tree is built, as only this one depth
matters. Range partitioning sorts the suffixes, so that equal ones lie side by
side in one task; these are the repeats. Neighbouring places join into maximal ones.

Most suffixes are never sorted. Each window of 35 words is known by the
smallest fingerprint of 12 words in it. Equal windows have equal ones, so only
windows whose smallest fingerprint occurs twice in the corpus are candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from livebeat.llm.common import documents
from livebeat.session import stored

PASSAGE_WORDS = 35
EDGE_WORDS = 12

SUFFIX_SCHEMA = "p1 long, p2 long, p3 long, text_key long, first int, last int, copies int"
SPAN_TYPE = "array<struct<first:int,last:int>>"

_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BYTE_CODES = np.random.default_rng(7).integers(0, 2 ** 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of ``values[start:end]`` for every pair of places."""
    powers = np.full(len(values) + 1, _BASE, np.uint64)
    inverse = np.full(len(values) + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte places where the words of a text start and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _IS_BLANK[raw], [True]])))
    return edges[::2], edges[1::2]


def edge_codes(text: str | None) -> np.ndarray:
    """Fingerprints of every 12 consecutive words; none for texts under 35 words."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_bounds(raw)
    if len(starts) < PASSAGE_WORDS:
        return np.zeros(0, np.uint64)
    places = np.arange(len(starts) - EDGE_WORDS + 1)
    return range_codes(range_codes(_BYTE_CODES[raw], starts, ends), places, places + EDGE_WORDS)


def window_seeds(codes: np.ndarray) -> np.ndarray:
    """The smallest fingerprint inside each window of 35 words."""
    if not len(codes):
        return codes
    # Minima over 24 neighbours, from minima over 2, 4, 8 and 16.
    for reach in (1, 2, 4):
        codes = np.minimum(codes[:-reach], codes[reach:])
    return np.minimum(np.minimum(codes[:-16], codes[8:-8]), codes[16:])


def text_seeds(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of each text with the number of places where the text has them."""
    for batch in texts:
        keys, seeds, counts = [], [], []
        for key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
            codes = edge_codes(text.as_py())
            own = np.unique(window_seeds(codes))
            every, times = np.unique(codes, return_counts=True)
            seeds.append(own)
            counts.append(np.minimum(times[np.searchsorted(every, own)], 2))
            keys.append(np.full(len(own), key, np.int64))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.zeros(0, kind), *parts]).astype(kind)) for kind, parts in (
                (np.int64, keys), (np.int64, [part.view(np.int64) for part in seeds]), (np.int32, counts))],
            names=["text_key", "seed", "places"])


def _spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive sorted places."""
    new = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return places[new], places[np.append(new[1:], len(places)) - 1] if len(places) else places


def candidate_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes at candidate places (column ``seeds``), as rows of ``SUFFIX_SCHEMA``.

    Suffixes that a batch itself has twice are settled here: their places go on
    as spans that count as repeated, and one row without a place stands for all
    of them. So a passage that every text has costs a row per batch, not per text.
    """
    for batch in batches:
        paths, owners, places = [], [], []
        for row, (text, seeds) in enumerate(zip(batch["text"], batch["seeds"])):
            codes = edge_codes(text.as_py())
            repeated = np.array(seeds.as_py(), np.int64).view(np.uint64)
            at = np.flatnonzero(np.isin(window_seeds(codes), repeated))
            paths.append(np.stack([codes[at], codes[at + EDGE_WORDS],
                                   codes[at + PASSAGE_WORDS - EDGE_WORDS]], axis=1))
            owners.append(np.full(len(at), row))
            places.append(at)
        if not paths:
            continue
        path, owner, place = map(np.concatenate, (paths, owners, places))
        key = batch["text_key"].to_numpy()
        whole = range_codes(path.ravel(), np.arange(len(path)) * 3, np.arange(len(path)) * 3 + 3)
        _, sample, group, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        settled = times[group] > 1
        # A text's places shifted far apart, so that runs end with the text.
        first, last = _spans((owner[settled].astype(np.int64) << 32) + place[settled])
        span_key = key[first >> 32]
        own_path = _mixed(np.stack([span_key.view(np.uint64), first.astype(np.uint64), last.astype(np.uint64)], axis=1))
        stand_in = sample[times > 1]
        none = np.full(len(stand_in), -1)
        columns = [
            np.concatenate([path[~settled], path[stand_in], own_path]).view(np.int64),
            np.concatenate([key[owner[~settled]], np.zeros(len(stand_in), np.int64), span_key]),
            np.concatenate([place[~settled], none, first & 0xFFFFFFFF]).astype(np.int32),
            np.concatenate([place[~settled], none, last & 0xFFFFFFFF]).astype(np.int32),
            np.concatenate([np.ones(np.count_nonzero(~settled)), np.full(len(stand_in) + len(first), 2)]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(columns[0][:, edge]) for edge in range(3)), *map(pa.array, columns[1:])],
            names=["p1", "p2", "p3", "text_key", "first", "last", "copies"])


def repeated_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the sorted suffixes that occur twice or more.

    A run of neighbours that share all three fingerprints is one passage, and it
    is a repeat if the run stands for two places or more.
    """
    names = ["p1", "p2", "p3", "text_key", "first", "last", "copies"]
    held = None

    def leaves(columns: list[np.ndarray]) -> pa.RecordBatch:
        shared = np.logical_and.accumulate([path[1:] == path[:-1] for path in columns[:3]])
        depth = np.concatenate([[0], shared.sum(axis=0)])
        starts = np.flatnonzero(depth < 3)
        under = np.repeat(np.add.reduceat(columns[6], starts), np.diff(np.append(starts, len(depth))))
        found = (under > 1) & (columns[4] >= 0)
        return pa.RecordBatch.from_arrays([pa.array(column[found]) for column in columns[3:6]], names=names[3:6])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[name].to_numpy() for name in names]
        if held:
            columns = [np.concatenate(parts) for parts in zip(held, columns)]
        # The last run may go on in the next batch.
        open_node = np.logical_and.reduce([path == path[-1] for path in columns[:3]])
        held = [column[open_node] for column in columns]
        if not open_node.all():
            yield leaves([column[~open_node] for column in columns])
    if held:
        yield leaves(held)


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``repeats`` to rows with ``text`` and ``text_key``: spans of word places
    where a repeated passage of 35 words starts; null if there are none.

    Texts under 35 words, null and empty ones have none. ``text_key`` must be a
    hash of the text; repeated rows repeat each other's passages.
    """
    seeds = stored(docs.select("text_key", "text").mapInArrow(text_seeds, "text_key long, seed long, places int"),
                   "passage-seeds")
    twice = seeds.groupBy("seed").agg(F.sum("places").alias("places")).filter("places > 1").select("seed")
    wanted = stored(seeds.join(twice, "seed").groupBy("text_key").agg(F.collect_set("seed").alias("seeds")),
                    "passage-texts")
    # All columns go along: the shuffled texts then serve the last join as well.
    suffixes = docs.join(wanted, "text_key").mapInArrow(candidate_suffixes, SUFFIX_SCHEMA)
    leaves = suffixes.repartitionByRange("p1", "p2", "p3").sortWithinPartitions("p1", "p2", "p3") \
        .mapInArrow(repeated_leaves, "text_key long, first int, last int")
    spans = leaves.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("repeats"))
    return docs.join(spans, "text_key", "left")


def removed_words(count: int, repeats: list[dict] | None) -> np.ndarray:
    """Mask of the words that lie in a repeated passage."""
    change = np.zeros(count + 1, np.int64)
    for span in repeats or ():
        change[span["first"]] += 1
        change[span["last"] + PASSAGE_WORDS] -= 1
    return change.cumsum()[:-1] > 0


def without_repeats(text: str | None, repeats: list[dict] | None) -> str | None:
    """The text without its repeated passages; what stays keeps its blanks and lines."""
    if not repeats:
        return text
    raw = text.encode()
    starts, _ = word_bounds(np.frombuffer(raw, np.uint8))
    removed = removed_words(len(starts), repeats)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]])))
    starts = np.append(starts, len(raw))
    return b"".join(raw[starts[first]:starts[end]] for first, end in zip(edges[::2], edges[1::2])).decode()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, repeated passages cut from ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_repeats(text.as_py(), spans.as_py()) for text, spans in zip(batch["text"], batch["repeats"])]
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(texts, pa.string())], names=["others", "text"])

    # The other columns travel as one. Whole rows are cut, so that no column the
    # caller drops later is pruned from one of the two joins alone: the texts
    # would then be shuffled for each.
    others = F.struct(F.lit(0).alias("no text"), *[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    keyed = docs.select(others.alias("others"), "text", F.xxhash64("text").alias("text_key"))
    schema = StructType([keyed.schema["others"], StructField("text", StringType())])
    found = with_repeats(keyed).mapInArrow(cut, schema)
    return found.select(*["text" if name == "text" else F.col(f"others.`{name}`") for name in docs.columns])


def kept_words_digest(text: Column, repeats: Column) -> Column:
    """Word counts of a text and the SHA-256 of its kept words, joined by one blank."""
    @F.arrow_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        counts, gone, digests = [], [], []
        for text, own in zip(texts, spans):
            words = (text.as_py() or "").encode().split()
            removed = removed_words(len(words), own.as_py())
            kept = [word for word, out in zip(words, removed.tolist()) if not out] if removed.any() else words
            counts.append(len(words))
            gone.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string())],
            names=["n_words", "n_removed", "kept_sha256"])

    return digest(text, repeats)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    found = with_repeats(documents(spark, folder).select("doc_id", "text", F.xxhash64("text").alias("text_key")))
    return found.select("doc_id", kept_words_digest(F.col("text"), F.col("repeats")).alias("d")).select("doc_id", "d.*")
