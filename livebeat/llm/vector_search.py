"""Exact nearest vectors by integer inner product, in matrix tiles.

Rows are packed into matrices where they are read. A task holds one group of query
blocks with their best lists, while a share of the candidate tiles streams past;
one matrix product gives all scores of a block and a tile. Only the final lists
leave the task, and are merged in a tree. Candidates are shuffled once for each
group of queries, not once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.session import stored

BEST = 20
QUERY_STEP = 20
SCALE = 64
TILE_ROWS = 4096
BLOCK_ROWS = 1024
# Memory that the query blocks of one group and their lists take, on average.
GROUP_BYTES = 64 << 20
# Shares of the candidates; each meets every group of queries in a cell of its own.
LANES = 16
FAN_IN = 4

TILE = "tile long, kind string, ids binary, numbers binary"
LISTS = "block long, part long, query_ids binary, ids binary, scores binary"
# Marks a free place in a list; no id or score of a result is read where it stands.
FREE = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the scaled components as long numbers.

    Rows with a null id, a null vector or a null or non-finite component drop out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite) \
        .select("vec_id", whole.alias("numbers"))


def packed(vectors: DataFrame, rows: int = TILE_ROWS) -> DataFrame:
    """Pack the vectors of each task into matrices of up to ``rows`` rows by ascending id.

    Numbers are kept in the smallest type that holds them all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = np.array(part["vec_id"].to_pylist(), np.int64)
                order = np.argsort(ids, kind="stable")
                lists = part["numbers"].to_pylist()
                matrix = np.zeros((len(lists), max(map(len, lists))), np.int64)
                for row, place in enumerate(order):
                    matrix[row, :len(lists[place])] = lists[place]
                low, high = matrix.min(initial=0), matrix.max(initial=0)
                kind = next(kind for kind in ("i1", "i2", "i4", "i8")
                            if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)
                yield pa.RecordBatch.from_pydict({
                    "tile": pa.array([number], pa.int64()), "kind": [kind], "ids": [ids[order].tobytes()],
                    "numbers": [matrix.astype(kind).tobytes()]})
                number += 1

    return vectors.mapInArrow(run, TILE)


def best_of(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each row in order, ties to the smaller id. Ids ascend in each row."""
    if scores.shape[1] > count:
        # Ties at the last place: take those with the smallest ids.
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        above, level = scores > least, scores == least
        free = count - above.sum(1, keepdims=True)
        chosen = above | (level & (np.cumsum(level, axis=1) <= free))
        shape = len(scores), count
        ids, scores = ids[chosen].reshape(shape), scores[chosen].reshape(shape)
    order = np.lexsort((ids, -scores), axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def merged(ids: list[np.ndarray], scores: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """One list of the best from several lists of the same queries."""
    ids, scores = np.hstack(ids), np.hstack(scores)
    order = np.argsort(ids, axis=1, kind="stable")
    return best_of(np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1), count)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point serves while it is exact."""
    width = min(queries.shape[1], candidates.shape[1])
    left, right = queries[:, :width].astype(float), candidates[:, :width].astype(float)
    if width * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2.0 ** 53:
        return (left @ right.T).astype(np.int64)
    return queries[:, :width].astype(np.int64) @ candidates[:, :width].astype(np.int64).T


@dataclass
class QueryBlock:
    """Some queries and the best candidates they have met so far."""

    number: int
    query_ids: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def meet(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> None:
        scores = products(self.vectors, vectors)
        scores[self.query_ids[:, None] == ids] = FREE
        found, scores = best_of(np.broadcast_to(ids, scores.shape), scores, count)
        self.ids, self.scores = merged([self.ids, found], [self.scores, scores], count)


def nearest(queries: DataFrame, candidates: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` best candidates of every query (columns of ``usable_vectors``).

    Returns query_id, rank, vec_id and score. Rows with the query's id are its
    own and do not count; a repeated query gives repeated results. Fewer
    candidates than ``count`` are all returned. Scores must fit a long.
    """
    blocks = stored(packed(queries, BLOCK_ROWS), "query-blocks")
    size = blocks.agg(F.sum(F.octet_length("numbers") + F.octet_length("ids") * (1 + 2 * count))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES

    def every(number: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    def one_of(number: int, name: str) -> Column:
        return F.pmod(F.xxhash64("tile"), F.lit(number)).cast("int").alias(name)

    # In each cell of a group and a lane, the queries come before the candidates. Cells are
    # small but slow to work through, so their number is fixed and not reduced by size.
    cells = blocks.select("*", one_of(groups, "group"), F.lit(False).alias("candidates")) \
        .select("*", every(LANES, "lane")) \
        .unionByName(packed(candidates).select("*", one_of(LANES, "lane"), F.lit(True).alias("candidates"))
                     .select("*", every(groups, "group"))) \
        .repartition(groups * LANES, "group", "lane").sortWithinPartitions("group", "lane", "candidates")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists() -> Iterator[pa.RecordBatch]:
            for block in held:
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block.number], pa.int64()), "part": pa.array([cell[1]], pa.int64()),
                    "query_ids": [block.query_ids.tobytes()], "ids": [block.ids.tobytes()],
                    "scores": [block.scores.tobytes()]})

        cell, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if cell != (row["group"], row["lane"]):
                    yield from lists()
                    cell, held = (row["group"], row["lane"]), []
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["numbers"], row["kind"]).reshape(len(ids), -1)
                if row["candidates"]:
                    for block in held:
                        block.meet(ids, vectors, count)
                else:
                    none = np.empty((len(ids), 0), np.int64)
                    held.append(QueryBlock(row["tile"], ids, vectors, none, none))
        yield from lists()

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        query_ids = lists["query_ids"].iloc[0]
        ids, scores = merged(*([np.frombuffer(raw, np.int64).reshape(len(query_ids) // 8, -1) for raw in lists[name]]
                               for name in ("ids", "scores")), count)
        return pd.DataFrame([(lists["block"].iloc[0], lists["part"].iloc[0], query_ids,
                              ids.tobytes(), scores.tobytes())], columns=lists.columns)

    lists, parts = stored(cells.mapInArrow(multiply, LISTS), "vector-lists"), LANES
    while parts > 1:
        parts = -(-parts // FAN_IN)
        lists = lists.withColumn("part", F.col("part") % parts).groupBy("block", "part").applyInPandas(merge, LISTS)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids = np.frombuffer(row.query_ids, np.int64)
                ids, scores = (np.frombuffer(raw, np.int64).reshape(len(query_ids), -1)
                               for raw in (row.ids, row.scores))
                query, place = np.nonzero(scores != FREE)
                yield pd.DataFrame({"query_id": query_ids[query], "rank": (place + 1).astype(np.int32),
                                    "vec_id": ids[query, place], "score": scores[query, place]})

    return lists.mapInPandas(unpack, "query_id long, rank int, vec_id long, score long")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id divides by 20."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
