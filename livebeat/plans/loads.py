"""Incremental loads: files that the ledger lacks are added to stored hourly totals.

Totals and ledger change in one step, so a load that is stopped midway and run
again counts no file twice. Both are stored by hour, and a load reads and writes
the hours of its own files and events only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from livebeat.operators import rollups as R
from livebeat.operators.geo import RangeLookup, build_ip_ranges
from livebeat.operators.snapshots import SnapshotStore
from livebeat.operators.store import merge_add, upgrade_rollup
from livebeat.plans.files import HOURLY_KEYS, data_clock
from livebeat.plans.ingest import deal, logs_to_events, spread
from livebeat.schemas import FILE_LEDGER, MEASURES
from livebeat.session import run_folder, stored
from livebeat.sources.archive import replay_archive
from livebeat.sources.catalog import file_hour, hour_id
from livebeat.sources.geo import read_ip_blocks
from livebeat.sources.tables import read_log_lines, read_table

STORED_COLUMNS = [*HOURLY_KEYS, *MEASURES, "written_at"]


def open_totals(spark: SparkSession, root: str, history: DataFrame | None = None,
                ledger: DataFrame | None = None) -> SnapshotStore:
    """A new store of hourly totals and a ledger, begun with those of earlier runs."""
    store = SnapshotStore(spark, root)
    change = store.change()
    if history is not None:
        change.replace("entry_hourly", upgrade_rollup(history).select(*STORED_COLUMNS))
    change.add("ledger", spark.createDataFrame([], FILE_LEDGER) if ledger is None else ledger, file_hour(F.col("file_id")))
    change.publish()
    return store


def unloaded(store: SnapshotStore, ids: DataFrame) -> DataFrame:
    """Those of ``ids`` (file_id) that the ledger lacks; reads the ledger of their hours only."""
    ids = stored(ids.select("file_id").distinct(), "listed-files")
    hours = [row[0] for row in ids.select(file_hour(F.col("file_id"))).distinct().collect()]
    return stored(ids.join(store.read("ledger", hours), "file_id", "left_anti"), "new-files")


def load_files(store: SnapshotStore, ids: DataFrame, lines: DataFrame, lookup: RangeLookup, now: datetime) -> DataFrame:
    """Add the events of new files to the totals and the files to the ledger; returns the events.

    ``lines`` holds the log lines of ``ids``, which are files that the ledger lacks.
    """
    events = stored(logs_to_events(lines, lookup), "new-events")
    change, written_at = store.change(), F.lit(now).cast("timestamp")
    change.merge("entry_hourly", R.entry_hourly(events).withColumn("written_at", written_at).select(*STORED_COLUMNS),
                 lambda old, new: merge_add(old, new, HOURLY_KEYS, now).select(*STORED_COLUMNS))
    change.add("ledger", ids.withColumn("loaded_at", written_at), file_hour(F.col("file_id")))
    change.publish()
    return events


def load_new(store: SnapshotStore, lines: DataFrame, lookup: RangeLookup, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Load the files of ``lines`` that the ledger lacks; returns their ids and events."""
    ids = unloaded(store, lines)
    return ids, load_files(store, ids, lines.join(ids, "file_id", "left_semi"), lookup, now)


def load_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge files missing from the ledger into the stored hourly totals."""
    store = open_totals(spark, run_folder(spark, "load"), read_table(spark, source_dir, "rollup_history"),
                        read_table(spark, source_dir, "file_ledger"))
    lookup = RangeLookup(build_ip_ranges(read_ip_blocks(spark, source_dir)))
    load_new(store, spread(read_log_lines(spark, source_dir)), lookup, data_clock(spark, source_dir))
    return store.read("entry_hourly")


def catch_up(store: SnapshotStore, lines: DataFrame, archive: DataFrame, lookup: RangeLookup,
             first_hour: datetime, last_hour: datetime, now: datetime) -> DataFrame:
    """Load the files of some hours that the ledger lacks; returns their ids.

    A file's lines come from ``lines``, or from its archived data where ``lines`` has none.
    Only files of the chosen hours are listed and read.
    """
    missed = hour_id(F.col("file_id")).between(F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp"))
    lines, archive = lines.where(missed), archive.where(missed)
    ids = unloaded(store, lines.select("file_id").unionByName(archive.select("file_id")))
    archived = ids.join(lines.select("file_id").distinct(), "file_id", "left_anti")
    new_lines = lines.join(ids, "file_id", "left_semi").unionByName(replay_archive(archive, archived))
    load_files(store, ids, new_lines, lookup, now)
    return ids


def catch_up_missed_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch up on three hours around the archive's latest, an hour after the last of them."""
    archive = read_table(spark, source_dir, "log_archive")
    hour = F.max(hour_id(F.col("file_id")))
    first, last, now = archive.select(*(hour + F.make_interval(hours=F.lit(shift)) for shift in (-1, 1, 2))).first()
    store = open_totals(spark, run_folder(spark, "catch-up"), read_table(spark, source_dir, "rollup_history"),
                        read_table(spark, source_dir, "file_ledger"))
    lookup = RangeLookup(build_ip_ranges(read_ip_blocks(spark, source_dir)))
    catch_up(store, spread(read_log_lines(spark, source_dir)), archive, lookup, first, last, now)
    return store.read("entry_hourly")


def incremental_cycles_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the log files hour by hour, each cycle adding its files to the totals.

    Lines are first stored by the hour of their file, so a cycle reads only its own.
    """
    folder = run_folder(spark, "cycles")
    by_hour = SnapshotStore(spark, f"{folder}/lines")
    change = by_hour.change()
    hours = change.add("lines", read_log_lines(spark, source_dir), file_hour(F.col("file_id")))
    change.publish()
    store = open_totals(spark, f"{folder}/totals")
    lookup = RangeLookup(build_ip_ranges(read_ip_blocks(spark, source_dir)))
    cycles = []
    for hour in hours:
        if hour == "none":
            continue
        now = spark.range(1).select(F.to_timestamp(F.lit(hour), "yyyyMMddHH")).first()[0]
        ids, events = load_new(store, deal(by_hour.read("lines", [hour])), lookup, now)
        sums = events.agg(F.count("*"), F.coalesce(F.sum("plays"), F.lit(0)), F.coalesce(F.sum("alive"), F.lit(0))).first()
        before = cycles[-1][3:] if cycles else (0, 0)
        cycles.append((now, ids.count(), sums[0], before[0] + sums[1], before[1] + sums[2]))
    return spark.createDataFrame(cycles, "hour_id timestamp, files bigint, events bigint, "
                                         "total_plays bigint, total_alive bigint")
