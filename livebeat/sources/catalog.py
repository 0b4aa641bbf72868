"""The log catalog: file ids and the hour each file is filed under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def file_stamp(file_id: Column) -> Column:
    """The text after the last '-' of a file id (``yyyyMMddHHmmss``)."""
    return F.substring_index(file_id, "-", -1)


def hour_id(file_id: Column) -> Column:
    """The first 10 characters of the stamp read as ``yyyyMMddHH`` (UTC); null
    when there are fewer or they are not a valid hour."""
    stamp = file_stamp(file_id)
    head = F.substring(stamp, 1, 10)
    return F.when((F.length(stamp) >= 10) & head.rlike(r"^[0-9]{10}$"),
                  F.try_to_timestamp(head, F.lit("yyyyMMddHH")))


def file_hour(file_id: Column) -> Column:
    """The hour a file is filed under as yyyyMMddHH text, or ``none``."""
    return F.coalesce(F.date_format(hour_id(file_id), "yyyyMMddHH"), F.lit("none"))


def file_time(file_id: Column) -> Column:
    """The full rotation stamp ``yyyyMMddHHmmss`` (UTC), or null."""
    stamp = file_stamp(file_id)
    return F.when(stamp.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")))


def host_of(file_id: Column) -> Column:
    """The web host: the file id up to its last '-'."""
    return F.regexp_extract(file_id, r"^(.*)-", 1)


def catalog_files(lines: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """One row per file id of the lines (and archive) with its ``hour_id``,
    ``in_lines`` and ``in_archive``. Only the id column is scanned."""
    ids = lines.select("file_id").distinct().withColumn("in_lines", F.lit(True))
    if archive is not None:
        archived = archive.select("file_id").distinct().withColumn("in_archive", F.lit(True))
        ids = ids.join(archived, "file_id", "full")
    else:
        ids = ids.withColumn("in_archive", F.lit(False))
    return ids.select(
        "file_id", hour_id(F.col("file_id")).alias("hour_id"),
        F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
        F.coalesce("in_archive", F.lit(False)).alias("in_archive"))


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Store the catalog partitioned by hour, so listing an hour reads one folder."""
    catalog.write.mode("overwrite").partitionBy("hour_id").parquet(path)


def read_catalog(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select("file_id", "hour_id", "in_lines", "in_archive")
