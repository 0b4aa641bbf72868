"""Closing past hours of a stored rollup.

While an hour is open, each batch of log files leaves a delta of its own beside
the stored totals. Once no more late lines are expected, the hour's deltas are
folded into one total and deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from livebeat.operators import rollups as R
from livebeat.operators.snapshots import Change, SnapshotStore
from livebeat.operators.store import PARTITION, hour_key


def deltas_of(name: str) -> str:
    return f"{name}_deltas"


def read_rollup(source: SnapshotStore | Change, name: str, keys: Sequence[str],
                hours: Sequence[str] | None = None) -> DataFrame:
    """A rollup's totals with its open deltas added."""
    parts = [source.read(table, hours) for table in (name, deltas_of(name))]
    return R.sum_rows(reduce(DataFrame.unionByName, [part for part in parts if part is not None]), keys)


def close_hours(store: SnapshotStore, name: str, keys: Sequence[str], first_open: str) -> list[str]:
    """Fold the deltas of hours before ``first_open`` (yyyyMMddHH) into totals and delete them.

    Totals and deltas change in one step, so a stop midway neither loses nor
    doubles a delta. Returns the hours that had deltas; a second run finds none.
    """
    change = store.change()
    hours = [hour for hour in change.hours(deltas_of(name)) if hour < first_open]
    if hours:
        change.replace(name, read_rollup(change, name, keys, hours), hours)
        change.drop(deltas_of(name), hours)
        change.publish()
        store.clean()
    return hours


def close_and_report(store: SnapshotStore, name: str, keys: Sequence[str], first_open: str) -> DataFrame:
    """Close past hours; returns one row per stored hour with its deltas before and after, and its sums."""
    spark = store.spark
    before = {hour: len(parts) for hour, parts in store.hours(deltas_of(name)).items()}
    close_hours(store, name, keys, first_open)
    after = store.hours(deltas_of(name))
    hours = sorted(before.keys() | store.hours(name).keys())
    counts = spark.createDataFrame([(hour, hour < first_open, before.get(hour, 0), len(after.get(hour, []))) for hour in hours],
                                   f"{PARTITION} string, closed boolean, deltas_before long, deltas_after long")
    sums = (read_rollup(store, name, keys).groupBy(hour_key(F.col("event_time")).alias(PARTITION))
            .agg(F.count_distinct("entry_id").alias("entries"), *(F.sum(measure).alias(measure) for measure in R.LONG_MEASURES[:3])))
    return counts.join(sums, PARTITION).select(F.to_timestamp(PARTITION, "yyyyMMddHH").alias("event_time"), "closed",
                                               "deltas_before", "deltas_after", "entries", *R.LONG_MEASURES[:3])
