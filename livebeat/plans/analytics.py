"""Audience analytics over beacon events and the rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from livebeat.functions import floor_hour, ipv4_number, ratio
from livebeat.operators import rollups as R
from livebeat.plans.ingest import source_events, stored_events

# Relative standard deviation of the distinct-address sketch.
UNIQUE_VIEWERS_RSD = 0.01
# Accuracy of the bitrate quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10000


def _day(ts):
    return F.to_date(ts).alias("day")


def entry_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broadcast and UTC day: indicators and peak ten-second audiences."""
    rows = R.entry_10s(stored_events(spark, source_dir))
    daily = rows.groupBy("entry_id", _day(F.col("event_time"))).agg(
        *R.measure_sums(),
        F.max("alive").cast("long").alias("peak_audience"),
        F.max("dvr_alive").cast("long").alias("peak_dvr_audience"))
    return (R.indicators(daily, ["entry_id", "day"])
            .join(daily.select("entry_id", "day", "peak_audience", "peak_dvr_audience"), ["entry_id", "day"]))


def top_entries_by_hour(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k broadcasts with the most live heartbeats in each hour.

    A rank filter over a window lets Spark keep only the top rows per hour in
    each task before the shuffle.
    """
    hourly = R.entry_hourly(source_events(spark, source_dir))
    order = Window.partitionBy("event_time").orderBy(F.desc("alive"), F.asc("entry_id"))
    return (hourly.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("event_time", "rank", "entry_id", "alive", "plays"))


def top_referrers_by_partner(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Each account's k referring pages with the most plays."""
    sums = (source_events(spark, source_dir)
            .groupBy("partner_id", "referrer").agg(F.sum("plays").cast("long").alias("plays")))
    order = Window.partitionBy("partner_id").orderBy(F.desc("plays"), F.asc("referrer"))
    return (sums.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("partner_id", "rank", "referrer", "plays"))


def country_audience_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each broadcast's live heartbeats split by viewer country."""
    by_country = (R.location_10s(source_events(spark, source_dir))
                  .groupBy("entry_id", "country").agg(F.sum("alive").cast("long").alias("alive")))
    total = F.sum("alive").over(Window.partitionBy("entry_id"))
    return by_country.withColumn(
        "share", F.when(total > 0, F.col("alive").cast("double") / total.cast("double")))


def buffering_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buffering seconds per minute of beacons by viewer country and city."""
    sums = source_events(spark, source_dir).groupBy("country", "city").agg(*R.measure_sums())
    beacons = F.col("plays") + F.col("alive") + F.col("dvr_alive")
    return sums.select("country", "city", beacons.cast("long").alias("beacons"),
                       F.col("buffer_time").alias("buffer_seconds"),
                       ratio(F.col("buffer_time"), beacons, 6).alias("buffer_per_minute"))


def dvr_share_by_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each broadcast's heartbeats that were time-shifted."""
    sums = (R.entry_10s(source_events(spark, source_dir)).groupBy("entry_id")
            .agg(F.sum("alive").cast("long").alias("live"), F.sum("dvr_alive").cast("long").alias("dvr")))
    both = F.col("live") + F.col("dvr")
    return sums.withColumn("dvr_share", F.when(both > 0, F.col("dvr").cast("double") / both.cast("double")))


def partner_viewing_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and UTC day: seconds viewed, plays and active broadcasts."""
    return (source_events(spark, source_dir)
            .groupBy("partner_id", _day(F.col("event_time")))
            .agg((F.lit(10) * (F.sum("alive") + F.sum("dvr_alive"))).cast("long").alias("seconds_viewed"),
                 F.sum("plays").cast("long").alias("plays"),
                 F.count_distinct("entry_id").alias("entries")))


def partner_hourly_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak ten-second heartbeats per account and hour, across its broadcasts."""
    return R.hourly_peaks(R.partner_10s(source_events(spark, source_dir)), key="partner_id")


def _viewer_address():
    beats = F.col("plays") + F.col("alive") + F.col("dvr_alive")
    return F.when(beats > 0, F.col("ip"))


def exact_unique_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct viewer addresses per broadcast and hour (exact)."""
    return (source_events(spark, source_dir)
            .groupBy("entry_id", floor_hour(F.col("event_time")).alias("event_time"))
            .agg(F.count_distinct(_viewer_address()).alias("viewers")))


def approx_unique_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct viewer addresses per broadcast and hour from a HyperLogLog++
    sketch: fixed memory per group and a map-side partial merge."""
    return (source_events(spark, source_dir)
            .groupBy("entry_id", floor_hour(F.col("event_time")).alias("event_time"))
            .agg(F.approx_count_distinct(_viewer_address(), UNIQUE_VIEWERS_RSD).cast("long").alias("viewers")))


def approx_bitrate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of reported bitrates per broadcast."""
    q = F.percentile_approx("bitrate", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (source_events(spark, source_dir).where(F.col("bitrate_count") == 1)
            .groupBy("entry_id")
            .agg(F.count(F.lit(1)).alias("beacons"), q.alias("q"))
            .select("entry_id", "beacons", *[F.col("q")[i].cast("long").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])]))


def moments(events: DataFrame) -> DataFrame:
    """Beats per address, broadcast and ten-second time: at most 360 rows an hour for
    each address and broadcast, however many players share the address."""
    return (events.groupBy("ip", "entry_id", F.unix_seconds("event_time").alias("t"))
            .agg(F.count(F.lit(1)).alias("beats"), F.sum("plays").alias("plays"),
                 (F.lit(10) * (F.sum("alive") + F.sum("dvr_alive"))).alias("seconds_viewed"),
                 F.max(F.col("buffer_time") > 0).alias("buffered")))


def sessions(events: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Viewing sessions per address and broadcast: maximal runs of beats whose
    consecutive times differ by at most ``gap_seconds``."""
    along = Window.partitionBy("ip", "entry_id").orderBy("t")
    return (moments(events)
            .withColumn("brk", F.when(F.col("t") - F.lag("t").over(along) > gap_seconds, 1).otherwise(0))
            .withColumn("session", F.sum("brk").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("ip", "entry_id", "session")
            .agg(F.timestamp_seconds(F.min("t")).alias("session_start"),
                 F.timestamp_seconds(F.max("t")).alias("session_end"),
                 F.sum("beats").cast("long").alias("beats"),
                 F.sum("plays").cast("long").alias("plays"),
                 F.sum("seconds_viewed").cast("long").alias("seconds_viewed"))
            .drop("session"))


def viewer_sessions(spark: SparkSession, source_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Sessions of events whose address is a valid dotted quad."""
    events = source_events(spark, source_dir).where(ipv4_number(F.col("ip")).isNotNull())
    return sessions(events, gap_seconds)


def session_length_by_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many sessions of each length a broadcast has, and the share that lasts at least as long."""
    length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    counts = (viewer_sessions(spark, source_dir).groupBy("entry_id", length.alias("length_seconds"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    longer = Window.partitionBy("entry_id").orderBy(F.desc("length_seconds"))
    return counts.withColumn("share_at_least", F.sum("sessions").over(longer)
                             / F.sum("sessions").over(Window.partitionBy("entry_id")))


def exits_after_buffering(spark: SparkSession, source_dir: str, gap_seconds: int = 60) -> DataFrame:
    """How often viewers leave a broadcast right after buffering, and after smooth playback.

    A viewer leaves at a moment that no other follows within the gap. Whoever was there
    less than a gap before the latest event may still be watching: that moment is left out.
    """
    events = stored_events(spark, source_dir)
    latest = events.agg(F.max(F.unix_seconds("event_time"))).first()[0]
    along = Window.partitionBy("ip", "entry_id").orderBy("t")
    following = F.lead("t").over(along)
    counted = (moments(events.where(ipv4_number(F.col("ip")).isNotNull()))
               .withColumn("exit", following.isNull() | (following - F.col("t") > gap_seconds))
               .where(~F.col("exit") | (F.lit(latest) - F.col("t") >= gap_seconds)))
    buffered, left = F.col("buffered"), F.col("exit")
    return (counted.groupBy("entry_id")
            .agg(F.count_if(buffered).alias("buffered_moments"), F.count_if(buffered & left).alias("buffered_exits"),
                 F.count_if(~buffered).alias("smooth_moments"), F.count_if(~buffered & left).alias("smooth_exits"))
            .select("entry_id", "buffered_moments", "buffered_exits",
                    F.try_divide("buffered_exits", "buffered_moments").alias("buffered_exit_rate"),
                    "smooth_moments", "smooth_exits", F.try_divide("smooth_exits", "smooth_moments").alias("smooth_exit_rate")))
