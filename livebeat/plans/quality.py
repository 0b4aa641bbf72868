"""Parse-stage views and ingest-quality reports over raw log lines.

Each stage view (split, parameters, fields, alignment, location) exposes one
step of the ingest job over distinct lines, so it can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from livebeat.functions import epoch_seconds, floor_minute
from livebeat.operators.geo import build_ip_ranges, geolocate
from livebeat.operators.parse import distinct_lines, parse_lines, with_params_map
from livebeat.plans.ingest import deal_by_line, parsed_distinct_lines, rejects_from_parsed, spread
from livebeat.sources.catalog import file_time, host_of, hour_id
from livebeat.sources.geo import read_ip_blocks
from livebeat.sources.tables import read_log_lines


def _distinct_parsed(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Distinct lines with the chosen parsed columns (projected before the dedup)."""
    lines = deal_by_line(read_log_lines(spark, source_dir))
    return parse_lines(lines).select("file_id", "line_no", *columns).transform(distinct_lines)


def split_log_lines_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the access-log shape, split into address, time, request, status."""
    return (_distinct_parsed(spark, source_dir, "matched", "ip", "log_time", "request", "status")
            .where("matched").drop("matched"))


def extract_request_params_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded request, beacon flag and parameter map of each matched line."""
    return (_distinct_parsed(spark, source_dir, "matched", "decoded", "is_beacon", "pairs")
            .where("matched")
            .transform(with_params_map)
            .select("file_id", "line_no", "decoded", "is_beacon", "params"))


def beacon_fields_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed fields and flags of every beacon line."""
    cols = ["entry_id", "partner_id", "buffer_time", "bitrate", "bitrate_count", "referrer",
            "event_index", "event_type", "plays", "alive", "dvr_alive", "parse_status"]
    return (_distinct_parsed(spark, source_dir, "matched", "is_beacon", *cols)
            .where(F.col("matched") & F.col("is_beacon"))
            .select("file_id", "line_no", *cols))


def align_heartbeats_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10-second bucket and offset of each beacon with a readable time."""
    return (_distinct_parsed(spark, source_dir, "matched", "is_beacon", "log_time",
                             "offset_seconds", "event_time")
            .where(F.col("matched") & F.col("is_beacon") & F.col("log_time").isNotNull())
            .select("file_id", "line_no", "offset_seconds", "event_time"))


def geolocate_addresses_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country and city of every distinct address seen in beacon lines.

    Beacons are told apart after the grouping: a filter on parsed columns below it
    would parse each line many times over.
    """
    ips = (parse_lines(spread(read_log_lines(spark, source_dir)))
           .groupBy("ip").agg(F.bool_or(F.col("matched") & F.col("is_beacon")).alias("in_beacon"))
           .where("in_beacon").select("ip"))
    ranges = build_ip_ranges(read_ip_blocks(spark, source_dir))
    return geolocate(ips, ranges).select("ip", "ip_number", "country", "city")


def quarantine_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that yield no event, with the reason (not stored)."""
    return rejects_from_parsed(parsed_distinct_lines(spread(read_log_lines(spark, source_dir))))


def parse_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: lines, events, bad numbers and rejects by reason."""
    parsed = parsed_distinct_lines(spread(read_log_lines(spark, source_dir)))
    reason = F.col("reason")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(reason.isNull()).alias("events"),
        count_if(reason.isNull() & (F.col("parse_status") == "bad_number")).alias("bad_number"),
        count_if(reason == "unmatched").alias("unmatched"),
        count_if(reason == "not_beacon").alias("not_beacon"),
        count_if(reason == "bad_time").alias("bad_time"),
    )


def find_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts found on two or more line numbers of the same file.

    One aggregation keyed by (file_id, value): copies of a stored-twice file
    share a line number, so they do not count as repeats.
    """
    lines = read_log_lines(spark, source_dir)
    return (lines.groupBy("file_id", "value")
            .agg(F.count_distinct("line_no").alias("copies"), F.min("line_no").alias("first_line"))
            .where(F.col("copies") >= 2)
            .select("file_id", "value", F.col("copies").cast("long"), "first_line"))


def late_lines_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file filed under an hour: its timed lines, those older than that
    hour, and the largest lag behind the file's rotation time."""
    lines = read_log_lines(spark, source_dir)
    parsed = (parse_lines(spread(lines)).select("file_id", "line_no", "matched", "log_time")
              .transform(distinct_lines))
    timed = F.col("matched") & F.col("log_time").isNotNull()
    hour = hour_id(F.col("file_id"))
    lag = epoch_seconds(file_time(F.col("file_id"))) - epoch_seconds(F.col("log_time"))
    return (parsed.groupBy("file_id")
            .agg(F.sum(F.when(timed, 1).otherwise(0)).cast("long").alias("lines"),
                 F.sum(F.when(timed & (F.col("log_time") < hour), 1).otherwise(0)).cast("long").alias("late_lines"),
                 F.max(F.when(timed, lag)).cast("long").alias("max_lag_seconds"))
            .withColumn("hour_id", hour)
            .where(F.col("hour_id").isNotNull())
            .select("file_id", "hour_id", "lines", "late_lines", "max_lag_seconds"))


def host_traffic_by_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, beacons and distinct addresses per web host and minute."""
    parsed = _distinct_parsed(spark, source_dir, "matched", "log_time", "ip", "is_beacon")
    return (parsed.where(F.col("matched") & F.col("log_time").isNotNull())
            .groupBy(host_of(F.col("file_id")).alias("host"), floor_minute(F.col("log_time")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("is_beacon"), 1).otherwise(0)).cast("long").alias("beacons"),
                 F.count_distinct("ip").alias("addresses")))
