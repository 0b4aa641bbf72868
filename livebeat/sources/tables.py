"""Typed scans of the input tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livebeat import schemas

DECLARED = {
    "log_lines": schemas.LOG_LINES,
    "log_archive": schemas.LOG_ARCHIVE,
    "file_ledger": schemas.FILE_LEDGER,
    "rollup_history": schemas.ROLLUP_HISTORY,
    "report_requests": schemas.REPORT_REQUESTS,
    "ip_blocks": schemas.IP_BLOCKS,
    "country_coords": schemas.COUNTRY_COORDS,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema.

    A declared schema avoids footer inference on every scan and turns a column
    missing from older files (such as ``dvr_alive``) into nulls.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(source_dir, name))


def read_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_lines")
