"""Near-duplicate texts by SimHash, joined through binary tries.

A fingerprint sums up a text's shingles in 64 bits. Texts link if few bits
differ, and groups are the connected texts. Two fingerprints with at most two
different bits agree on at least one of three blocks of bits. So the self-join
runs over three tries, each with another block on top: a trie's top block is
walked without errors, which splits the work into many subtrees, and below it
pairs of nodes descend together until their differing bits exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.llm.common import documents
from livebeat.session import stored

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
WALKED_TOGETHER = 50_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(size))) if len(words) > size else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def simhash(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), size) for text in texts], pa.int64())

    return fingerprints(text)


def rotated(values: np.ndarray, by: int) -> np.ndarray:
    """Rotate unsigned 64-bit numbers to the left."""
    return values if by % 64 == 0 else (values << np.uint64(by)) | (values >> np.uint64(64 - by))


def close_pairs(values: np.ndarray, starts: np.ndarray, top: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within ``budget`` bits, inside subtrees of a trie.

    ``values`` are sorted and distinct; a subtree is a run of values that share
    their ``top`` first bits, and ``starts`` holds where the runs start. A node
    is a range of places. All node pairs of a level descend at once.
    """
    left = right = starts
    left_end = right_end = np.append(starts[1:], len(values))
    errors = np.zeros(len(starts), np.int8)
    for bit in range(63 - top, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        left_cut = left_end - (ones[left_end] - ones[left])
        right_cut = right_end - (ones[right_end] - ones[right])
        same = left == right
        # Children of a pair: both on 0, both on 1, and the two mixed pairs, of
        # which a node paired with itself needs only one.
        left, left_end, right, right_end, errors, mixed = (np.concatenate(parts) for parts in (
            (left, left_cut, left, left_cut), (left_cut, left_end, left_cut, left_end),
            (right, right_cut, right_cut, right), (right_cut, right_end, right_end, right_cut),
            (errors, errors, errors + 1, errors + 1),
            (np.zeros(2 * len(same), bool), np.zeros(len(same), bool), same)))
        alone = (left == right) & (left_end - left == 1)
        keep = (left < left_end) & (right < right_end) & (errors <= budget) & ~mixed & ~alone
        left, left_end, right, right_end, errors = (x[keep] for x in (left, left_end, right, right_end, errors))
    return left, right


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest place it is linked to, over any links."""
    label = np.arange(count)
    while len(left):
        least = np.minimum(label[left], label[right])
        before = label.copy()
        for side in (left, right):
            np.minimum.at(label, label[side], least)
            np.minimum.at(label, side, least)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def links(fingerprints: DataFrame, budget: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``budget`` bits.

    Inside a subtree each fingerprint links to the smallest one it reaches, so a
    dense group gives one row per member and not one per pair.
    """
    blocks = budget + 1
    tops = [64 * (block + 1) // blocks - 64 * block // blocks for block in range(blocks)]
    turns = [64 * block // blocks for block in range(blocks)]
    value = F.col("fingerprint")

    def turned_row(block: int) -> Column:
        turn = turns[block]
        turned = F.shiftleft(value, turn).bitwiseOR(F.shiftrightunsigned(value, 64 - turn)) if turn else value
        return F.struct(F.lit(block).alias("block"), turned.alias("value"),
                        F.shiftrightunsigned(turned, 64 - tops[block]).alias("subtree"))

    turned = F.array(*map(turned_row, range(blocks)))
    rows = fingerprints.select(F.explode(turned).alias("t")).select("t.*")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def linked(block: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            for number in np.unique(block):
                own = np.sort(values[block == number].view(np.uint64))
                subtree = own >> np.uint64(64 - tops[number])
                starts = np.flatnonzero(np.concatenate([[True], subtree[1:] != subtree[:-1]]))
                sizes = np.diff(np.append(starts, len(own)))
                # Subtrees of one fingerprint have no pairs.
                own, sizes = own[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
                if not len(own):
                    continue
                starts = np.cumsum(sizes) - sizes
                label = smallest_reachable(len(own), *close_pairs(own, starts, tops[number], budget))
                found = np.flatnonzero(label != np.arange(len(own)))
                back = rotated(own, 64 - turns[number]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(back[found]), pa.array(back[label[found]])], ["a", "b"])

        for batch in batches:
            waiting.append(tuple(batch[name].to_numpy() for name in ("block", "value", "subtree")))
            if sum(len(part[0]) for part in waiting) >= WALKED_TOGETHER:
                block, values, subtree = map(np.concatenate, zip(*waiting))
                # The last subtree may go on in the next batch.
                whole = (block != block[-1]) | (subtree != subtree[-1])
                yield from linked(block[whole], values[whole])
                waiting = [(block[~whole], values[~whole], subtree[~whole])]
        if waiting:
            block, values, _ = map(np.concatenate, zip(*waiting))
            yield from linked(block, values)

    return rows.repartition("block", "subtree").sortWithinPartitions("block", "subtree") \
        .mapInArrow(walk, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """Smallest member ``root`` of every linked ``node``, over links ``a``, ``b``.

    Each round joins every node's neighbours to the smallest of them: first the
    larger neighbours, then the smaller ones. Rounds grow with the logarithm of
    the longest chain, and each is stored. Nodes without links are left out.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = stored(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), "components")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, budget: int = MOST_BITS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by linked fingerprints.

    Returns one row per input row: doc_id, text_key (a hash of the text),
    fingerprint (signed), group_fingerprint (the same for all linked rows) and
    component_id, the group's smallest doc_id. Null, empty and blank texts have
    fingerprint zero and link like others. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                              simhash(F.col("text"), size).alias("fingerprint")), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = components(links(distinct.select("fingerprint"), budget))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left") \
        .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("group_fingerprint"))
    smallest = grouped.groupBy("group_fingerprint").agg(F.min("least_id").alias("component_id"))
    labels = stored(grouped.join(smallest, "group_fingerprint")
                    .select("fingerprint", "group_fingerprint", "component_id"), "simhash-groups")
    return rows.join(labels, "fingerprint")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, one of each group of near duplicates.

    The row with the group's smallest doc_id stays, and one alone if it is repeated.
    """
    key = F.xxhash64("text")
    chosen = near_duplicates(docs).groupBy("group_fingerprint") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")) \
        .select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_key").alias("chosen_key"))
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    found = docs.select(row, F.col("doc_id").alias("row_id"), key.alias("row_key")) \
        .join(chosen, F.col("row_id").eqNullSafe(F.col("chosen_id"))
              & F.col("row_key").eqNullSafe(F.col("chosen_key")), "left_semi")
    return found.dropDuplicates(["row_id", "row_key"]).select("row.*")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
