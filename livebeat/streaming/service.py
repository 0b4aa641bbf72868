"""The streaming aggregation service.

Log files arrive in a folder; a file stream source with a declared schema
picks each file up once (the checkpoint remembers which), and ``foreachBatch``
runs one aggregation cycle per micro-batch:

1. Lines an earlier batch already loaded are dropped. Loaded lines are kept as
   ranges by the hour of their file, so a batch reads those of its own files' hours.
2. The batch is dealt over all cores, parsed and located once, and kept in memory.
   All tables are then written side by side: events, rejects and loaded lines, and
3. the stored totals of the hours it touches, to which the batch's sums are added. A
   late line thus adds to its own hour; nothing is dropped for lateness.
4. Hourly peaks are taken from the new ten-second totals of those hours, and the
   (partner, entry) registry gains the pairs seen in them.
5. All of this becomes visible in one step, together with the batch's number and
   the clock. A batch that runs again after a stop is skipped if it was complete.

What one batch reads and writes follows its own hours, not the service's age.
Live state is what the stored totals hold within a horizon of the clock.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from livebeat.functions import floor_hour
from livebeat.operators import rollups as R
from livebeat.operators.geo import RangeLookup, geolocate
from livebeat.operators.snapshots import Change, SnapshotStore
from livebeat.operators.store import hour_key
from livebeat.plans.ingest import deal, parsed_distinct_lines, rejects_from_parsed
from livebeat.plans.rollup_jobs import ROLLUP_KEYS
from livebeat.schemas import EVENT_COLUMNS, LOG_LINES, MEASURES
from livebeat.session import stored
from livebeat.sources.catalog import file_hour

SUMMED_TABLES = {
    "entry_10s": R.entry_10s,
    "entry_hourly": R.entry_hourly,
    "location_10s": R.location_10s,
    "referrer_hourly": R.referrer_hourly,
    "partner_hourly": R.partner_hourly,
}
# Off in a stream's session: plans that size their stages, and cached rows, by the data.
SIZED_BY_DATA = ("spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
# Loaded lines are noted as ranges within blocks of so many line numbers.
LINE_BLOCK = 4096


@dataclass
class Horizons:
    """How long buckets stay in the live state before the clock."""
    ten_second_minutes: int = 5
    hourly_hours: int = 2


@contextmanager
def sized_by_data(spark: SparkSession) -> Iterator[None]:
    """Let a small batch run in few tasks and a large one in many, whatever the session's settings."""
    before = {name: spark.conf.get(name) for name in SIZED_BY_DATA}
    for name in SIZED_BY_DATA:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Arriving log files (Parquet, one file per log file) as a stream."""
    return (spark.readStream.schema(LOG_LINES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def line_block() -> Column:
    return F.floor(F.col("line_no") / LINE_BLOCK)


def line_ranges(lines: DataFrame) -> DataFrame:
    """Line numbers as ranges (file_id, block, first_line, last_line) without gaps."""
    block = Window.partitionBy("file_id", "block").orderBy("line_no")
    return (lines.select("file_id", line_block().alias("block"), "line_no").distinct()
            .withColumn("run", F.col("line_no") - F.row_number().over(block))
            .groupBy("file_id", "block", "run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
            .drop("run"))


def side_by_side(writes: list[Callable[[], object]]) -> None:
    """Run the jobs of independent writes at the same time; fails if one of them does."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


class AggregationService:
    """Tables of the streaming service, kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str, lookup: RangeLookup,
                 horizons: Horizons | None = None, now: datetime | None = None):
        self.spark = spark
        self.store = SnapshotStore(spark, f"{root.rstrip('/')}/tables")
        self.lookup = lookup
        self.horizons = horizons or Horizons()
        self.fixed_now = now

    # -- one micro-batch
    def process(self, lines: DataFrame, batch_id: int) -> None:
        with sized_by_data(lines.sparkSession):
            self._load(lines, batch_id)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        change = self.store.change()
        if change.after["notes"].get("batch", -1) >= batch_id:
            return
        parsed = parsed_distinct_lines(deal(self._unseen(change, lines)))
        located = geolocate(parsed, self.lookup).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            beacons = located.where(F.col("reason").isNull())
            events = beacons.select(*EVENT_COLUMNS)
            latest = dict(beacons.groupBy(hour_key(F.col("event_time"))).agg(F.max(F.unix_seconds("log_time"))).collect())
            writes = [lambda: change.add("events", events),
                      lambda: change.add("loaded_lines", line_ranges(located), file_hour(F.col("file_id"))),
                      lambda: change.add("rejects", rejects_from_parsed(located), file_hour(F.col("file_id")))]
            if latest:
                writes = [*self._rollup_updates(change, events, sorted(latest)), *writes]
                change.note("clock", max(*latest.values(), change.after["notes"].get("clock", 0)))
            side_by_side(writes)
            change.note("batch", batch_id)
            change.publish()
        finally:
            located.unpersist()

    def _unseen(self, change: Change, lines: DataFrame) -> DataFrame:
        """Drop lines that an earlier batch loaded; later parts of a file stay."""
        if not change.hours("loaded_lines"):
            return lines
        hours = [row[0] for row in lines.select(file_hour(F.col("file_id"))).distinct().collect()]
        seen = change.read("loaded_lines", hours).alias("seen")
        same = ((F.col("lines.file_id") == F.col("seen.file_id")) & (line_block() == F.col("block"))
                & F.col("line_no").between(F.col("first_line"), F.col("last_line")))
        return lines.alias("lines").join(seen, same, "left_anti")

    def _rollup_updates(self, change: Change, events: DataFrame, hours: list[str]) -> list[Callable[[], object]]:
        """The steps that add events to the stored totals of their hours; none needs another's result."""
        def add_sums(name: str) -> None:
            # A stored total lies in its own bucket, so it is summed like one more event.
            columns, old = [*ROLLUP_KEYS[name], *MEASURES], change.read(name, hours)
            rows = events if old is None else old.select(*columns).unionByName(events.select(*columns))
            change.replace(name, SUMMED_TABLES[name](rows), hours)
            if name == "entry_10s":
                change.replace("entry_hourly_peak", R.hourly_peaks(change.read(name, hours)), hours)

        def add_pairs() -> None:
            pairs = events.select("partner_id", "entry_id", floor_hour(F.col("event_time")).alias("event_time"))
            old = change.read("partner_entries", hours)
            change.replace("partner_entries", (pairs if old is None else old.unionByName(pairs)).distinct(), hours)

        return [*[partial(add_sums, name) for name in SUMMED_TABLES], add_pairs]

    def withdraw(self, ids: DataFrame) -> None:
        """Take log files (file_id) back out of all tables, as if they had never been loaded.

        The hours that the files' events touched are summed again from the events
        that remain, so peaks may fall and keys without events go. Ids that were
        never loaded change nothing. The files can be loaded again afterwards.
        """
        ids = stored(ids.select("file_id").distinct(), "withdrawn-files")
        change = self.store.change()
        if not change.hours("loaded_lines"):
            return
        filed = [row[0] for row in ids.select(file_hour(F.col("file_id"))).distinct().collect()]
        for name in ("loaded_lines", "rejects"):
            rest = change.read(name, filed).join(ids, "file_id", "left_anti")
            change.replace(name, rest, filed, file_hour(F.col("file_id")))
        if change.hours("events"):
            gone = change.read("events").select("file_id", "event_time").join(ids, "file_id", "left_semi")
            hours = [row[0] for row in gone.select(hour_key(F.col("event_time"))).distinct().collect()]
            rest = change.read("events", hours).join(ids, "file_id", "left_anti").select(*EVENT_COLUMNS)
            change.replace("events", rest, hours)
            for name in [*SUMMED_TABLES, "partner_entries"]:
                change.drop(name, hours)
            side_by_side(self._rollup_updates(change, change.read("events", hours), hours))
        change.publish()

    # -- results
    def table(self, name: str) -> DataFrame | None:
        """A stored rollup; of the registry, each pair with its latest hour."""
        rows = self.store.read(name)
        if name == "partner_entries" and rows is not None:
            return rows.groupBy("partner_id", "entry_id").agg(F.max("event_time").alias("event_time"))
        return rows

    def clock(self) -> int:
        """The fixed clock, or the latest log time seen so far, in epoch seconds."""
        return int(self.fixed_now.timestamp()) if self.fixed_now else self.store.note("clock", 0)

    def state(self, name: str) -> DataFrame:
        """Live totals: buckets from the horizon before the clock on."""
        now = self.clock()
        cut = (now - now % 60 - 60 * self.horizons.ten_second_minutes if name.endswith("_10s")
               else now - now % 3600 - 3600 * self.horizons.hourly_hours)
        first = time.strftime("%Y%m%d%H", time.gmtime(cut))
        hours = [hour for hour in self.store.hours(name) if hour >= first]
        return self.store.read(name, hours).where(F.col("event_time") >= F.timestamp_seconds(F.lit(cut)))

    def events(self) -> DataFrame:
        return self.store.read("events").select(*EVENT_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.store.read("rejects")


def start(service: AggregationService, landing: str, checkpoint: str, files_per_batch: int = 4,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every file that
    has arrived is processed, and a later start resumes from the checkpoint."""
    writer = (read_log_stream(service.spark, landing, files_per_batch).writeStream
              .foreachBatch(service.process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
