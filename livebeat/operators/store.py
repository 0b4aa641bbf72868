"""Stored rollup tables on Parquet: replace-by-key upserts, additive merges,
retention and schema upgrades.

Tables are partitioned by the hour of ``event_time`` (column ``hour``), so a
batch rewrites only the hours it touches. New rows are saved once before they
are merged, so the jobs behind them run once. Merged rows are cut from their
lineage with ``checkpoint()`` (into ``spark.checkpoint.dir``), so a table
can be overwritten from rows that were read from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from livebeat.schemas import LONG_MEASURES, MEASURES
from livebeat.operators.rollups import buffer_sum
from livebeat.session import stored as saved

PARTITION = "hour"  # yyyyMMddHH text of the event_time hour


def hour_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMddHH")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _path_exists(spark, path)


def upgrade_rollup(df: DataFrame) -> DataFrame:
    """Bring rows written before time-shifted viewing to the current schema:
    a missing or null ``dvr_alive`` becomes 0."""
    if "dvr_alive" not in df.columns:
        df = df.withColumn("dvr_alive", F.lit(None).cast("long"))
    return df.withColumn("dvr_alive", F.coalesce(F.col("dvr_alive"), F.lit(0)).cast("long"))


def apply_retention(df: DataFrame, ttl_hours: int, now: datetime | Column) -> DataFrame:
    """Rows whose time to live since their last write has not passed (0 keeps all)."""
    if ttl_hours == 0:
        return df
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return df.where(F.col("written_at") + F.make_interval(hours=F.lit(ttl_hours)) > now_col)


def merge_add(old: DataFrame, delta: DataFrame, keys: Sequence[str],
              written_at: datetime | None = None) -> DataFrame:
    """Prior totals plus a delta, summed again by key.

    ``written_at`` (when given) is stamped on keys the delta has; others keep theirs.
    """
    has_written = "written_at" in old.columns
    delta_cols = [*keys, *MEASURES]
    d = delta.select(*delta_cols).withColumn("_new", F.lit(True))
    o = old.select(*delta_cols, *(["written_at"] if has_written else [])).withColumn("_new", F.lit(False))
    if has_written:
        d = d.withColumn("written_at", F.lit(written_at).cast("timestamp"))
    both = o.unionByName(d)
    aggs = [F.sum(m).cast("long").alias(m) for m in LONG_MEASURES]
    aggs.append(buffer_sum())
    if has_written:
        aggs.append(F.max(F.when(F.col("_new"), F.col("written_at"))).alias("_w_new"))
        aggs.append(F.max(F.when(~F.col("_new"), F.col("written_at"))).alias("_w_old"))
    merged = both.groupBy(*keys).agg(*aggs)
    if has_written:
        merged = merged.withColumn("written_at", F.coalesce("_w_new", "_w_old")).drop("_w_new", "_w_old")
    return merged


def replace_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows, with every key of ``new`` replaced by its new row."""
    return old.join(new.select(*keys), list(keys), "left_anti").unionByName(new)


def merge_max(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Union of stored and new rows, keeping the largest value of each column."""
    return (old.select(*keys, *values).unionByName(new.select(*keys, *values))
            .groupBy(*keys).agg(*[F.max(v).alias(v) for v in values]))


class RollupStore:
    """A folder of stored rollup tables, each partitioned by hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return _path_exists(self.spark, self.path(name))

    def read(self, name: str, hours: Sequence[str] | None = None) -> DataFrame | None:
        """A stored table, or only the files of some ``hours``; None if it was never written."""
        if not self.exists(name):
            return None
        table = self.spark.read.parquet(self.path(name))
        if hours is not None:
            table = table.where(F.col(PARTITION).cast("string").isin(list(hours)))
        return table.drop(PARTITION)

    def read_range(self, name: str, from_s: int, to_s: int) -> DataFrame | None:
        """Only the files of the hours from one epoch second to another (both included)."""
        if not self.exists(name):
            return None
        first, last = (hour_key(F.timestamp_seconds(F.lit(second))).cast("long") for second in (from_s, to_s))
        return self.spark.read.parquet(self.path(name)).where(F.col(PARTITION).between(first, last)).drop(PARTITION)

    def _touched_hours(self, rows: DataFrame) -> list[str]:
        """The distinct hours of a batch: bounded by the batch's time span."""
        return [r[0] for r in rows.select(hour_key(F.col("event_time")).alias("h")).distinct().collect()]

    def write_hours(self, name: str, rows: DataFrame) -> None:
        """Overwrite exactly the hour partitions present in ``rows``.

        Rows are dealt by hour first, so an hour's files follow its size and not
        the number of tasks; adaptive execution splits large hours.
        """
        (rows.withColumn(PARTITION, hour_key(F.col("event_time"))).hint("rebalance", F.col(PARTITION))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.path(name)))

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace stored rows by key with ``rows``."""
        if not self.exists(name):
            self.write_hours(name, rows)
            return
        rows = saved(rows, "new-rows")
        hours = self._touched_hours(rows)
        if hours:
            stored = self.read(name, hours)
            self.write_hours(name, replace_by_key(stored, rows.select(*stored.columns), keys).checkpoint())

    def add(self, name: str, delta: DataFrame, keys: Sequence[str], written_at: datetime | None = None) -> list[str]:
        """Add a delta's measures to stored totals; returns the hours rewritten."""
        delta = saved(delta.select(*keys, *MEASURES), "new-rows")
        hours = self._touched_hours(delta)
        if not hours:
            return hours
        stored = self.read(name, hours)
        if stored is None:
            stored = self.spark.createDataFrame([], delta.select(*keys, *MEASURES).schema)
            if written_at is not None:
                stored = stored.withColumn("written_at", F.lit(None).cast("timestamp"))
        self.write_hours(name, merge_add(stored, delta, keys, written_at).checkpoint())
        return hours

    def raise_max(self, name: str, rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> None:
        """Keep, per key, the larger of the stored and new values."""
        if not self.exists(name):
            self.write_hours(name, rows.select(*keys, *values))
            return
        rows = saved(rows.select(*keys, *values), "new-rows")
        hours = self._touched_hours(rows)
        if hours:
            self.write_hours(name, merge_max(self.read(name, hours), rows, keys, values).checkpoint())

    def retain(self, name: str, ttl_hours: int, now: datetime) -> int:
        """Drop rows whose time to live has passed, rewriting only the hours
        that lose rows; returns how many hours were rewritten."""
        if ttl_hours == 0 or not self.exists(name):
            return 0
        table = self.spark.read.parquet(self.path(name))
        expired = F.col("written_at") + F.make_interval(hours=F.lit(ttl_hours)) <= F.lit(now).cast("timestamp")
        losing = [str(r[0]) for r in table.where(expired).select(PARTITION).distinct().collect()]
        if not losing:
            return 0
        kept = table.where(F.col(PARTITION).cast("string").isin(losing) & ~expired).drop(PARTITION).checkpoint()
        self.write_hours(name, kept)
        emptied = set(losing) - {r[0] for r in kept.select(hour_key(F.col("event_time"))).distinct().collect()}
        for hour in emptied:
            # An hour with no rows left is overwritten with an empty file.
            kept.limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{PARTITION}={hour}")
        return len(losing)
