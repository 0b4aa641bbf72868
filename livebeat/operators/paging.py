"""Report ordering, paging and match counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from livebeat.session import stored


def page(df: DataFrame, order: list[Column], size: int | None, index: int | None) -> DataFrame:
    """Rows ``(index-1)*size+1`` to ``index*size`` of the ordering; all rows
    without a pager. Spark plans a page as a top-k, not a full sort."""
    ordered = df.orderBy(*order)
    if size is None or index is None:
        return ordered
    if size <= 0 or index <= 0:
        raise ValueError("page size and index must be positive")
    return ordered.offset((index - 1) * size).limit(size)


def with_count(df: DataFrame, counted: DataFrame, name: str = "total_count") -> DataFrame:
    """Attach the row count of ``counted`` to every row of ``df``.

    The count is a scalar subquery, computed once and read as a constant.
    """
    return df.withColumn(name, counted.agg(F.count(F.lit(1))).scalar())


def piece_sizes(df: DataFrame, keys: Sequence[str], pieces: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Count each key's rows by piece, such as an hour; ``order`` is that of the pieces.

    ``size`` counts the rows of a piece, ``before`` those of the key's earlier pieces
    and ``rows`` all of the key. Rows are counted where they are, before any shuffle.
    """
    whole = Window.partitionBy(*keys)
    return (df.groupBy(*keys, *pieces).agg(F.count(F.lit(1)).alias("size"))
            .withColumns({"rows": F.sum("size").over(whole),
                          "before": F.sum("size").over(whole.orderBy(*order)) - F.col("size")}))


def number_in_pieces(df: DataFrame, sizes: DataFrame, keys: Sequence[str], pieces: Sequence[str],
                     order: Sequence[Column | str]) -> DataFrame:
    """Number each key's rows from 1 (``row_no``), every piece on its own after the rows before it.

    ``sizes`` are ``piece_sizes``; rows of pieces that it lacks are left out. Each
    row is shuffled once, and a key with very many rows is numbered by many tasks.
    """
    within = F.row_number().over(Window.partitionBy(*keys, *pieces).orderBy(*order))
    return (df.withColumn("row_no", within).join(sizes, [*keys, *pieces])
            .withColumn("row_no", F.col("row_no") + F.col("before")).drop("size", "before"))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Number each key's rows from 1 in ``order`` (``row_no``) and count them (``rows``).

    Rows are dealt by ranges of key and order, so a key with very many rows is
    numbered by many tasks: each range on its own, after the rows of those before it.
    """
    ranges = stored(df.repartitionByRange(*keys, *order).withColumn("range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(*keys)
    sizes = (ranges.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("size"))
             .withColumn("before", F.sum("size").over(whole.orderBy("range")) - F.col("size"))
             .withColumn("rows", F.sum("size").over(whole)).drop("size"))
    within = F.row_number().over(Window.partitionBy(*keys, "range").orderBy(*order))
    return (ranges.withColumn("row_no", within).join(sizes, [*keys, "range"])
            .withColumn("row_no", F.col("row_no") + F.col("before")).drop("range", "before"))
