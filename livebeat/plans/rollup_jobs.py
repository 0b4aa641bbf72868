"""Rollup tables from raw logs, and the aggregation cycle that stores them.

The cycle parses a batch once into a stored events table, then derives all
seven rollups from it: five measure rollups from events, the hourly peaks
from the merged ten-second totals, and the partner registry.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from livebeat.operators import rollups as R
from livebeat.operators.store import RollupStore
from livebeat.plans.ingest import read_events, run_ingest, source_events
from livebeat.schemas import MEASURES
from livebeat.session import run_folder

# Stored tables of one cycle: name -> (key columns, builder from events).
ROLLUP_KEYS = {
    "entry_10s": ["entry_id", "event_time"],
    "entry_hourly": ["entry_id", "event_time"],
    "location_10s": ["entry_id", "event_time", "country", "city"],
    "referrer_hourly": ["entry_id", "event_time", "referrer"],
    "partner_hourly": ["partner_id", "event_time"],
    "entry_hourly_peak": ["entry_id", "event_time"],
    "partner_entries": ["partner_id", "entry_id"],
}
MEASURE_TABLES = ["entry_10s", "entry_hourly", "location_10s", "referrer_hourly", "partner_hourly"]


def rollup_entry_10s(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.entry_10s(source_events(spark, source_dir))


def rollup_entry_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.entry_hourly(source_events(spark, source_dir))


def rollup_location_10s(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.location_10s(source_events(spark, source_dir))


def rollup_referrer_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.referrer_hourly(source_events(spark, source_dir))


def rollup_partner_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.partner_hourly(source_events(spark, source_dir))


def rollup_partner_10s(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.partner_10s(source_events(spark, source_dir))


def rollup_entry_hourly_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.hourly_peaks(R.entry_10s(source_events(spark, source_dir)))


def rollup_partner_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.partner_entries(source_events(spark, source_dir))


def partner_country_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly totals per account and viewer country: a rollup with caller-chosen dims."""
    return R.rollup(source_events(spark, source_dir), ["partner_id", "country"], "hour").select(
        "partner_id", "event_time", "country", *MEASURES)


def entry_partner_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broadcasts seen under two or more accounts in well-formed events."""
    events = source_events(spark, source_dir).where(F.col("parse_status") == "ok")
    return (events.groupBy("entry_id")
            .agg(F.array_sort(F.collect_set("partner_id")).alias("partner_ids"),
                 F.count(F.lit(1)).alias("events"))
            .where(F.size("partner_ids") >= 2))


def cycle_tables(events: DataFrame) -> dict[str, DataFrame]:
    """The seven rollups of one batch of events."""
    entry_10s = R.entry_10s(events)
    return {
        "entry_10s": entry_10s,
        "entry_hourly": R.entry_hourly(events),
        "location_10s": R.location_10s(events),
        "referrer_hourly": R.referrer_hourly(events),
        "partner_hourly": R.partner_hourly(events),
        "entry_hourly_peak": R.hourly_peaks(entry_10s),
        "partner_entries": R.partner_entries(events),
    }


def store_cycle(store: RollupStore, events: DataFrame) -> bool:
    """Write one batch's seven rollups, replacing stored rows by key.

    Returns False (and writes nothing) for an empty batch.
    """
    if events.limit(1).count() == 0:
        return False

    def save(name: str, rows: DataFrame) -> None:
        if name == "partner_entries":
            store_registry(store, rows)
        else:
            store.upsert(name, rows, ROLLUP_KEYS[name])

    # The seven tables are independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(ROLLUP_KEYS)) as pool:
        for done in [pool.submit(save, name, rows) for name, rows in cycle_tables(events).items()]:
            done.result()
    return True


def store_registry(store: RollupStore, rows: DataFrame) -> None:
    """Upsert the (partner, entry) registry keeping each pair's latest hour.

    The registry holds one row per pair, so it is rewritten whole.
    """
    path = store.path("partner_entries")
    if not store.exists("partner_entries"):
        rows.write.mode("overwrite").parquet(path)
        return
    merged = (store.spark.read.parquet(path).unionByName(rows).groupBy("partner_id", "entry_id")
              .agg(F.max("event_time").alias("event_time")))
    merged.checkpoint().write.mode("overwrite").parquet(path)


def summarize(spark: SparkSession, read: Callable[[str], DataFrame | None]) -> DataFrame:
    """One row per stored table: row count and, for measure tables, the sums."""
    parts = []
    for name in ROLLUP_KEYS:
        table = read(name)
        if table is None:
            continue
        if name in MEASURE_TABLES:
            aggs = [F.sum(m).alias(m) for m in MEASURES]
        else:
            aggs = [F.lit(None).cast("double" if m == "buffer_time" else "long").alias(m) for m in MEASURES]
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), *aggs)
                     .select(F.lit(f"rollup_{name}").alias("table_name"), "rows",
                             *[F.col(m).cast("double" if m == "buffer_time" else "long").alias(m) for m in MEASURES]))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, plays bigint, alive bigint, "
                                         "dvr_alive bigint, bitrate bigint, bitrate_count bigint, buffer_time double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_aggregation_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse all of ``log_lines`` once as one batch, store the seven rollups,
    and return one summary row per stored table."""
    folder = run_folder(spark, "cycle")
    paths = run_ingest(spark, source_dir, f"{folder}/ingest")
    store = RollupStore(spark, f"{folder}/rollups")
    store_cycle(store, read_events(spark, paths["events"]))
    return summarize(spark, store.read)
