"""The ingest job: raw log lines to typed, located beacon events and rejects.

One pass parses every line with column expressions; the repeated copies of a
line are then removed on the narrow parsed rows (one shuffle keyed by
(file_id, line_no)); the geo lookup is a broadcast hash join on the address's
/16 prefix. Batch and streaming both call ``events_and_rejects``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from livebeat.functions import floor_hour
from livebeat.operators.geo import build_ip_ranges, geolocate
from livebeat.operators.parse import distinct_lines, parse_lines
from livebeat.schemas import EVENT_COLUMNS, STORED_EVENTS, STORED_REJECTS
from livebeat.session import run_folder
from livebeat.sources.geo import read_ip_blocks
from livebeat.sources.tables import read_log_lines

# Parsed with all their parameters, so many lines take some hundred MB.
LINES_PER_TASK = 100_000
REJECT_COLUMNS = ["file_id", "line_no", "value", "reason"]

# Per-line columns kept after parsing; the raw text is kept for rejects only.
_LINE_COLUMNS = ["file_id", "line_no", "ip", "log_time", "entry_id", "partner_id", "referrer",
                 "plays", "alive", "dvr_alive", "bitrate", "bitrate_count", "buffer_time",
                 "parse_status", "event_time", "reason"]


def spread(lines: DataFrame) -> DataFrame:
    """Spread a scan of few, large splits over all cores before parsing.

    Parsing is CPU-bound; a handful of big files would otherwise parse in a
    handful of tasks. Scans that already have enough splits are left as is.
    For scans only: counting the parts of a joined table would run its joins.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def deal(lines: DataFrame) -> DataFrame:
    """Deal lines evenly over all cores before parsing.

    For files that hold few, large row groups: a scan may have as many splits as
    there are cores, but only those where a row group begins have rows.
    """
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)


def deal_by_line(lines: DataFrame) -> DataFrame:
    """Deal lines by their key into parts of about ``LINES_PER_TASK``, and over all cores.

    Log text packs so well that one split of a file may hold many millions of lines.
    Copies of a line meet in one part, where they are removed without another shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    rounds = max(1, -(-lines.count() // (cores * LINES_PER_TASK)))
    return lines.repartition(cores * rounds, "file_id", "line_no")


def parsed_distinct_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its parsed fields and reject reason."""
    return (parse_lines(lines)
            .select(*_LINE_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
            .transform(distinct_lines))


def events_from_parsed(parsed: DataFrame, ranges) -> DataFrame:
    """Beacon events of parsed lines, located by address."""
    return (geolocate(parsed.where(F.col("reason").isNull()), ranges)
            .select(*EVENT_COLUMNS))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def events_and_rejects(lines: DataFrame, ranges) -> tuple[DataFrame, DataFrame]:
    parsed = parsed_distinct_lines(lines)
    return events_from_parsed(parsed, ranges), rejects_from_parsed(parsed)


def logs_to_events(lines: DataFrame, ranges) -> DataFrame:
    """Typed events of all beacon lines with a readable log time.

    ``ranges`` is the closed range table or a prepared ``RangeLookup``.
    """
    return events_and_rejects(lines, ranges)[0]


def source_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy events of ``log_lines`` in ``source_dir`` (nothing is written)."""
    ranges = build_ip_ranges(read_ip_blocks(spark, source_dir))
    return logs_to_events(spread(read_log_lines(spark, source_dir)), ranges)


def write_events(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store events partitioned by the hour of their bucket."""
    (events.withColumn("hour", floor_hour(F.col("event_time")))
     .write.mode(mode).partitionBy("hour").parquet(path))


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, rejects: bool = True) -> dict[str, str]:
    """Parse ``log_lines`` once, writing the events table (by hour) and the
    quarantine table (by reason). Fails on a repeated block start."""
    ranges = build_ip_ranges(read_ip_blocks(spark, source_dir))
    paths = {"events": f"{out_dir}/events", "rejects": f"{out_dir}/rejects"}
    parsed = parsed_distinct_lines(spread(read_log_lines(spark, source_dir)))
    if not rejects:
        write_events(events_from_parsed(parsed, ranges), paths["events"])
        return paths
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_events(events_from_parsed(parsed, ranges), paths["events"])
        rejects_from_parsed(parsed).write.mode("overwrite").partitionBy("reason").parquet(paths["rejects"])
    finally:
        parsed.unpersist()
    return paths


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_EVENTS).parquet(path).select(*EVENT_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_REJECTS).parquet(path).select(*REJECT_COLUMNS)


def stored_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of ``log_lines`` parsed once and stored in a fresh run folder.

    Queries that read events more than once use this instead of re-parsing
    the raw lines for every branch of their plan.
    """
    paths = run_ingest(spark, source_dir, run_folder(spark, "events"), rejects=False)
    return read_events(spark, paths["events"])


def logs_to_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the stored events."""
    paths = run_ingest(spark, source_dir, run_folder(spark, "ingest"))
    return read_events(spark, paths["events"])


def quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingest job and return the quarantine table: lines with no event."""
    paths = run_ingest(spark, source_dir, run_folder(spark, "ingest"))
    return read_rejects(spark, paths["rejects"])
