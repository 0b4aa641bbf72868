"""Rollups: additive sums of the six measures by a chosen key and time grain.

Every rollup is one ``groupBy().agg()``: Spark adds a partial aggregation
before the shuffle, so a broadcast carrying a large share of all beacons costs
one partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, functions as F

from livebeat.functions import floor_hour, ratio
from livebeat.schemas import LONG_MEASURES, MEASURES

# Buffering seconds are summed as decimals of this type, so the total does not
# depend on the order rows are added in.
BUFFER_DECIMAL = "decimal(38,17)"
# Larger values could overflow the decimal sum of a trillion rows.
BUFFER_DECIMAL_LIMIT = 1e9


def bucket(grain: str, ts: Column | None = None) -> Column:
    """The grain's bucket start of ``ts`` (default ``event_time``)."""
    ts = F.col("event_time") if ts is None else ts
    if grain == "10s":
        return ts
    if grain == "hour":
        return floor_hour(ts)
    if grain == "day":
        return F.date_trunc("day", ts)
    raise ValueError(f"unknown grain {grain!r}")


def buffer_sum() -> Column:
    """Sum of ``buffer_time``: decimals exactly, plus what no decimal holds as doubles.

    No finite value is lost: very large ones, and digits past the decimal's last
    place, go into the second sum.
    """
    value = F.col("buffer_time")
    exact = F.when(F.abs(value) < BUFFER_DECIMAL_LIMIT, value.try_cast(BUFFER_DECIMAL))
    rest = value - F.coalesce(exact.cast("double"), F.lit(0.0))
    return (F.sum(rest) + F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))).alias("buffer_time")


@cache
def measure_sums() -> tuple[Column, ...]:
    """Sums of the six measures, buffering summed exactly. Built once, as every rollup uses them."""
    return *(F.sum(m).cast("long").alias(m) for m in LONG_MEASURES), buffer_sum()


def rollup(events: DataFrame, dims: Sequence[str | Column], grain: str = "10s",
           aggs: Sequence[Column] | None = None) -> DataFrame:
    """Sum the measures (or caller-chosen ``aggs``) by ``dims`` and time bucket.

    The bucket keeps the name ``event_time``.
    """
    keys = [*dims, bucket(grain).alias("event_time")]
    return events.groupBy(*keys).agg(*(aggs if aggs is not None else measure_sums()))


def entry_10s(events: DataFrame) -> DataFrame:
    return rollup(events, ["entry_id"], "10s")


def entry_hourly(events: DataFrame) -> DataFrame:
    return rollup(events, ["entry_id"], "hour")


def location_10s(events: DataFrame) -> DataFrame:
    return rollup(events, ["entry_id", "country", "city"], "10s").select(
        "entry_id", "event_time", "country", "city", *MEASURES)


def referrer_hourly(events: DataFrame) -> DataFrame:
    return rollup(events, ["entry_id", "referrer"], "hour").select(
        "entry_id", "event_time", "referrer", *MEASURES)


def partner_hourly(events: DataFrame) -> DataFrame:
    return rollup(events, ["partner_id"], "hour")


def partner_10s(events: DataFrame) -> DataFrame:
    return rollup(events, ["partner_id"], "10s")


def resum(rows: DataFrame, keys: Sequence[str], grain: str = "10s") -> DataFrame:
    """Sum stored rollup rows again, e.g. ten-second rows into hours."""
    return rollup(rows, keys, grain)


def hourly_peaks(rows_10s: DataFrame, key: str = "entry_id") -> DataFrame:
    """Per key and hour, the largest ten-second ``alive`` and, independently,
    the largest ``dvr_alive``. Takes merged totals, never one batch's deltas."""
    return (rows_10s.groupBy(key, floor_hour(F.col("event_time")).alias("event_time"))
            .agg(F.max("alive").cast("long").alias("audience"),
                 F.max("dvr_alive").cast("long").alias("dvr_audience")))


def partner_entries(events: DataFrame) -> DataFrame:
    """Each (partner, entry) pair with the latest hour it had an event in."""
    return (events.groupBy("partner_id", "entry_id")
            .agg(F.max(floor_hour(F.col("event_time"))).alias("event_time")))


def indicators(grouped_sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The report indicators from summed measures.

    audience counts live heartbeats, not distinct viewers; each heartbeat stands
    for ten seconds of viewing. Buffering is per minute of beacons, bitrate the
    average over beacons that reported one.
    """
    plays, alive, dvr = F.col("plays"), F.col("alive"), F.col("dvr_alive")
    return grouped_sums.select(
        *keys,
        plays.cast("long").alias("plays"),
        alive.cast("long").alias("audience"),
        dvr.cast("long").alias("dvr_audience"),
        (F.lit(10) * (alive + dvr)).cast("long").alias("seconds_viewed"),
        ratio(F.col("buffer_time"), plays + alive + dvr, 6).alias("buffer_time"),
        ratio(F.col("bitrate"), F.col("bitrate_count"), 1).alias("avg_bitrate"),
    )


def sum_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum stored measure rows by ``keys`` (no time bucket)."""
    return rows.groupBy(*keys).agg(*measure_sums())
