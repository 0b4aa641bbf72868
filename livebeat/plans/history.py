"""Answers and checks from stored hourly totals, and files taken back out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from livebeat.functions import floor_hour
from livebeat.operators import rollups as R
from livebeat.operators.geo import RangeLookup, build_ip_ranges
from livebeat.operators.store import RollupStore, upgrade_rollup
from livebeat.plans.files import HOURLY_KEYS, seed_store
from livebeat.plans.ingest import source_events, spread
from livebeat.plans.reports import Entries, for_entries, in_time_range
from livebeat.schemas import LONG_MEASURES, MEASURES
from livebeat.session import run_folder
from livebeat.sources.catalog import hour_id
from livebeat.sources.geo import read_ip_blocks
from livebeat.sources.tables import read_log_lines, read_table
from livebeat.streaming.service import AggregationService

REPORT_HOURS = 23
# Buffering sums that differ by less come from rounding, not from other rows.
SAME_BUFFER_TIME = 0.0005


def stored_entry_total(store: RollupStore, entries: Entries, from_s: int, to_s: int) -> DataFrame:
    """Indicators per broadcast from the stored hours that start in a range; other hours are not read."""
    rows = in_time_range(for_entries(store.read_range("entry_hourly", from_s, to_s), entries), from_s, to_s)
    return R.indicators(R.sum_rows(rows, ["entry_id"]), ["entry_id"])


def report_entry_total_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of every broadcast over the last day of the stored history."""
    store = RollupStore(spark, run_folder(spark, "history"))
    seed_store(spark, source_dir, store)
    to_s = read_table(spark, source_dir, "rollup_history").agg(F.max(F.unix_seconds("event_time"))).first()[0]
    return stored_entry_total(store, None, to_s - REPORT_HOURS * 3600, to_s)


def compare_totals(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Stored against logged hourly totals, one row per key on either side.

    Says whether a row is equal, different, missing in the store or unlogged, with
    the differences (stored minus logged; an absent side counts 0).
    """
    both = (stored.withColumn("here", F.lit(True)).alias("s")
            .join(logged.withColumn("here", F.lit(True)).alias("l"), HOURLY_KEYS, "full"))
    diffs = {name: F.coalesce(f"s.{name}", F.lit(0)) - F.coalesce(f"l.{name}", F.lit(0)) for name in LONG_MEASURES}
    same = F.abs(F.col("s.buffer_time") - F.col("l.buffer_time")) < SAME_BUFFER_TIME
    for diff in diffs.values():
        same &= diff == 0
    status = (F.when(F.col("s.here").isNull(), "missing").when(F.col("l.here").isNull(), "unlogged")
              .when(same, "equal").otherwise("different"))
    return both.select(*HOURLY_KEYS, status.alias("status"), *(diff.alias(f"{name}_diff") for name, diff in diffs.items()),
                       F.col("s.buffer_time").alias("stored_buffer_time"), F.col("l.buffer_time").alias("logged_buffer_time"))


def audit_stored_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stored history with the logs, over the hours that the log files cover whole."""
    hour = hour_id(F.col("file_id"))
    first, last = read_log_lines(spark, source_dir).select(F.min(hour), F.max(hour)).first()
    covered = F.col("event_time").between(F.lit(first), F.lit(last)) & (F.col("event_time") < F.lit(last))
    history = upgrade_rollup(read_table(spark, source_dir, "rollup_history")).select(*HOURLY_KEYS, *MEASURES)
    events = source_events(spark, source_dir).withColumn("event_time", floor_hour(F.col("event_time")))
    return compare_totals(history.where(covered), R.sum_rows(events, HOURLY_KEYS).where(covered))


def withdraw_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all log files, then take those of the last hour but one back out."""
    lines = read_log_lines(spark, source_dir)
    lookup = RangeLookup(build_ip_ranges(read_ip_blocks(spark, source_dir)))
    service = AggregationService(spark, run_folder(spark, "withdrawal"), lookup)
    service.process(spread(lines), 0)
    hour = hour_id(F.col("file_id"))
    last = lines.select(F.max(hour) - F.make_interval(hours=F.lit(1))).first()[0]
    service.withdraw(lines.where(hour == F.lit(last)))
    return service.table("entry_hourly").join(service.table("entry_hourly_peak"), HOURLY_KEYS)
