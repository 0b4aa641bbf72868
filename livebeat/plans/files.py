"""Log files: the catalog, the archive and the ledger of loaded files."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from livebeat.functions import floor_hour
from livebeat.operators.store import RollupStore, upgrade_rollup
from livebeat.session import run_folder
from livebeat.sources.archive import archive_files, read_gz_folder, replay_archive, write_archive
from livebeat.sources.catalog import catalog_files, file_time, hour_id, read_catalog, write_catalog
from livebeat.sources.tables import read_log_lines, read_table

ARCHIVE_TTL_HOURS = 3
LEDGER_HORIZON_HOURS = 9
HOURLY_KEYS = ["entry_id", "event_time"]


def data_clock(spark: SparkSession, source_dir: str) -> datetime:
    """The latest rotation stamp among log files: "now" for the stored data."""
    row = read_log_lines(spark, source_dir).select(F.max(file_time(F.col("file_id")))).first()
    return row[0]


# -- catalog and archive ----------------------------------------------------

def register_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog of every file id in the logs or the archive, written by hour."""
    catalog = catalog_files(read_log_lines(spark, source_dir), read_table(spark, source_dir, "log_archive"))
    path = f"{run_folder(spark, 'catalog')}/catalog"
    write_catalog(catalog, path)
    return read_catalog(spark, path)


def archive_log_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Archive the ``*.gz`` files of ``folder`` by hour and register them."""
    archive = archive_files(read_gz_folder(spark, folder))
    write_archive(archive, f"{out_dir}/archive")
    stored = spark.read.parquet(f"{out_dir}/archive")
    write_catalog(stored.select("file_id", "hour_id", F.lit(False).alias("in_lines"),
                                F.lit(True).alias("in_archive")), f"{out_dir}/catalog")
    return stored.select("file_id", "hour_id", "lines", "data")


def replay_archived_files(spark: SparkSession, source_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Lines of archived files (every file by default)."""
    return replay_archive(read_table(spark, source_dir, "log_archive"), ids)


def _hour_folders(table: DataFrame) -> dict[str, datetime | None]:
    """The hours of a table stored by ``hour_id``, by the names of their folders.

    Spark writes the names: the driver's own time zone may differ from the session's.
    """
    name = F.coalesce(F.date_format("hour_id", "yyyy-MM-dd HH'%3A'mm'%3A'ss"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return {row[0]: row[1] for row in table.select(name, "hour_id").distinct().collect()}


def _rewrite_hours(table: DataFrame, path: str, hours: dict[str, datetime | None]) -> None:
    """Replace the given hours of a table stored by ``hour_id``; hours without rows become empty."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_id").parquet(path)
    for name in hours.keys() - _hour_folders(table).keys():
        table.limit(0).drop("hour_id").write.mode("overwrite").parquet(f"{path}/hour_id={name}")


def expire_archive(spark: SparkSession, archive_path: str, catalog_path: str, now: datetime) -> DataFrame:
    """Drop archived files stored three hours or more before ``now``, from the
    archive and from the catalog; rewrites only the hours that lose files."""
    cutoff = F.lit(now - timedelta(hours=ARCHIVE_TTL_HOURS)).cast("timestamp")
    archive, catalog = spark.read.parquet(archive_path), spark.read.parquet(catalog_path)
    # Fixed before the archive changes, since the catalog is cleaned by it afterwards.
    # A file without a store time counts as expired.
    fresh = F.coalesce(F.col("stored_at") > cutoff, F.lit(False))
    expired = archive.where(~fresh).select("file_id", "hour_id").checkpoint()
    hours = _hour_folders(expired)
    if hours:
        known = [hour for hour in hours.values() if hour]
        losing = F.col("hour_id").isin(known) | F.lit(len(known) < len(hours)) & F.col("hour_id").isNull()
        _rewrite_hours(archive.where(losing & fresh).checkpoint(), archive_path, hours)
        _rewrite_hours(catalog.where(losing).join(expired.select("file_id"), "file_id", "left_anti")
                       .select(*catalog.columns).checkpoint(), catalog_path, hours)
    return spark.read.schema(archive.schema).parquet(archive_path).select("file_id", "stored_at")


def expire_archived_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the input's archived files, then expire the older half of the time they span."""
    folder = run_folder(spark, "archive")
    archive = read_table(spark, source_dir, "log_archive").withColumn("hour_id", hour_id(F.col("file_id")))
    archive.write.partitionBy("hour_id").parquet(f"{folder}/archive")
    write_catalog(catalog_files(archive.select("file_id").where(F.lit(False)), archive), f"{folder}/catalog")
    first, last = archive.agg(F.min("stored_at"), F.max("stored_at")).first()
    now = first + (last - first) / 2 + timedelta(hours=ARCHIVE_TTL_HOURS)
    return expire_archive(spark, f"{folder}/archive", f"{folder}/catalog", now)


# -- the ledger of loaded files ----------------------------------------------

def latest_loads(ledger: DataFrame) -> DataFrame:
    """One row per file id with its latest load time."""
    return ledger.groupBy("file_id").agg(F.max("loaded_at").alias("loaded_at"))


def extend_ledger(ledger: DataFrame, loaded_ids: DataFrame, now: datetime) -> DataFrame:
    """Add newly loaded ids at time ``now``; ids already there keep their latest time."""
    new = (loaded_ids.select("file_id").distinct().join(ledger.select("file_id"), "file_id", "left_anti")
           .withColumn("loaded_at", F.lit(now).cast("timestamp")))
    return latest_loads(ledger).unionByName(new)


def first_listed_hour(now: datetime, horizon_hours: int = LEDGER_HORIZON_HOURS) -> Column:
    """The earliest hour whose files are still listed: the ledger forgets older ones."""
    return floor_hour(F.lit(now).cast("timestamp")) - F.make_interval(hours=F.lit(horizon_hours))


def prune_ledger(ledger: DataFrame, now: datetime, horizon_hours: int) -> DataFrame:
    """Forget files filed before the first hour that ``pending`` lists."""
    return latest_loads(ledger.where(hour_id(F.col("file_id")) >= first_listed_hour(now, horizon_hours)))


def pending(catalog: DataFrame, ledger: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
    """Registered files of hours ``first..last`` not yet in the ledger."""
    chosen = catalog.where(F.col("hour_id").between(first_hour, last_hour))
    return chosen.join(ledger.select("file_id"), "file_id", "left_anti").select("file_id", "hour_id")


def pending_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of all hours that the ledger still covers and that it does not name."""
    now = data_clock(spark, source_dir)
    catalog = catalog_files(read_log_lines(spark, source_dir), read_table(spark, source_dir, "log_archive"))
    return pending(catalog, read_table(spark, source_dir, "file_ledger"), first_listed_hour(now),
                   F.lit(now).cast("timestamp"))


def extend_file_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record every file of the logs as loaded at the data's clock."""
    now = data_clock(spark, source_dir)
    return extend_ledger(read_table(spark, source_dir, "file_ledger"),
                         read_log_lines(spark, source_dir).select("file_id"), now)


def prune_file_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return prune_ledger(read_table(spark, source_dir, "file_ledger"), data_clock(spark, source_dir),
                        LEDGER_HORIZON_HOURS)


# -- stored totals of earlier runs --------------------------------------------

def seed_store(spark: SparkSession, source_dir: str, store: RollupStore, name: str = "entry_hourly") -> None:
    """Copy the stored hourly totals of earlier runs into the store, upgraded."""
    history = upgrade_rollup(read_table(spark, source_dir, "rollup_history"))
    store.write_hours(name, history)
