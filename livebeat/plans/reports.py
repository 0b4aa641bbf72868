"""Reports over the stored rollups: the query surface of the service.

Each report is a function of rollup DataFrames and request arguments that
returns one lazy DataFrame. Entry lists may be a Python list (a request's ids)
or a DataFrame of ``entry_id`` (joined with a left semi join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from livebeat.functions import epoch_seconds, floor10_seconds
from livebeat.operators import rollups as R
from livebeat.operators.geo import derive_city_coordinates
from livebeat.operators.paging import page, with_count
from livebeat.plans.ingest import source_events, stored_events
from livebeat.sources.geo import any_country_coordinates, read_ip_blocks

# Orders accepted by the geo timeline; anything else sorts by time.
ORDER_BY_METRIC = {"-plays": "plays", "-audience": "audience"}

REGISTRY_TTL_HOURS = 37

Entries = Sequence[str] | DataFrame


def for_entries(df: DataFrame, entries: Entries | None) -> DataFrame:
    """Rows of the listed entries; ``None`` means every entry."""
    if entries is None:
        return df
    if isinstance(entries, DataFrame):
        return df.join(entries.select("entry_id").distinct(), "entry_id", "left_semi")
    return df.where(F.col("entry_id").isin(list(entries)))


def _t(seconds: int) -> Column:
    return F.lit(seconds).cast("long")


def in_time_range(df: DataFrame, from_s: int, to_s: int) -> DataFrame:
    """``floor10(from) <= event_time <= floor10(to)``."""
    first, last = (F.timestamp_seconds(floor10_seconds(_t(second))) for second in (from_s, to_s))
    return df.where(F.col("event_time").between(first, last))


def on_10s_grid(df: DataFrame, from_s: int, to_s: int) -> DataFrame:
    """Times that are 10-second steps from ``floor10(from)`` to ``floor10(to)``."""
    t = epoch_seconds(F.col("event_time"))
    return in_time_range(df, from_s, to_s).where(F.pmod(t, F.lit(10)) == 0)


def in_hour_range(df: DataFrame, from_s: int, to_s: int) -> DataFrame:
    """Hour starts ``h`` with ``from < h <= to`` (the hour holding ``from`` is skipped)."""
    t = F.col("event_time")
    return df.where((t > F.timestamp_seconds(_t(from_s))) & (t <= F.timestamp_seconds(_t(to_s))))


def range_peaks(peaks: DataFrame, entries: Entries, from_s: int, to_s: int) -> DataFrame:
    """Per entry, the largest hourly peaks among hours starting in the range."""
    return (in_time_range(for_entries(peaks, entries), from_s, to_s)
            .groupBy("entry_id")
            .agg(F.max("audience").cast("long").alias("peak_audience"),
                 F.max("dvr_audience").cast("long").alias("peak_dvr_audience")))


def entry_total(rollup: DataFrame, peaks: DataFrame, entries: Entries, from_s: int, to_s: int) -> DataFrame:
    """Per-entry indicators and peaks over a range. ``rollup`` is the
    ten-second table for live figures or the hourly one for past figures."""
    rows = in_time_range(for_entries(rollup, entries), from_s, to_s)
    totals = R.indicators(R.sum_rows(rows, ["entry_id"]), ["entry_id"])
    return (totals.join(range_peaks(peaks, entries, from_s, to_s), "entry_id", "left")
            .withColumn("peak_audience", F.coalesce("peak_audience", F.lit(0)).cast("long"))
            .withColumn("peak_dvr_audience", F.coalesce("peak_dvr_audience", F.lit(0)).cast("long")))


def partner_total_live(entry_10s: DataFrame, entries: Entries, from_s: int, to_s: int) -> DataFrame:
    """One grand total over the listed entries; zeros when nothing matches."""
    rows = in_time_range(for_entries(entry_10s, entries), from_s, to_s)
    sums = rows.agg(*R.measure_sums()).select(
        *[F.coalesce(F.col(m), F.lit(0.0 if m == "buffer_time" else 0)).alias(m) for m in R.MEASURES])
    return R.indicators(sums)


def partner_total_past(partner_hourly: DataFrame, partners: Sequence[int] | DataFrame | None,
                       from_s: int, to_s: int) -> DataFrame:
    """An account's total over hours ``from < h <= to``; no row when nothing
    matches. ``partners`` None reports every account."""
    if partners is None:
        rows = partner_hourly
    elif isinstance(partners, DataFrame):
        rows = partner_hourly.join(partners.select("partner_id").distinct(), "partner_id", "left_semi")
    else:
        rows = partner_hourly.where(F.col("partner_id").isin(list(partners)))
    return R.indicators(R.sum_rows(in_hour_range(rows, from_s, to_s), ["partner_id"]), ["partner_id"])


def entry_timeline(entry_10s: DataFrame, entries: Entries, from_s: int, to_s: int) -> DataFrame:
    """Every stored ten-second point of the entries in range, oldest first."""
    if from_s < 0 or to_s < 0:
        raise ValueError("timeline times must be >= 0")
    rows = in_time_range(for_entries(entry_10s, entries), from_s, to_s)
    return (rows.select("entry_id", epoch_seconds(F.col("event_time")).alias("timestamp"),
                        F.col("alive").cast("long").alias("audience"),
                        F.col("dvr_alive").cast("long").alias("dvr_audience"))
            .orderBy("timestamp", "entry_id"))


def timeline_string(points: DataFrame) -> DataFrame:
    """The timeline as one 'epoch,audience,dvr;' text and its point count.

    Points are first joined per hour in parallel; the hour texts are then
    joined in hour order.
    """
    point = F.concat_ws(",", F.col("timestamp"), F.col("audience"), F.col("dvr_audience"))
    per_hour = (points.withColumn("hour", F.floor(F.col("timestamp") / 3600))
                .groupBy("hour")
                .agg(F.sort_array(F.collect_list(F.struct("timestamp", "entry_id", point.alias("p")))).alias("pts"),
                     F.count(F.lit(1)).alias("n"))
                .select("hour", F.concat_ws("", F.transform("pts", lambda x: F.concat(x["p"], F.lit(";")))).alias("text"), "n"))
    return per_hour.agg(
        F.coalesce(F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("hour", "text"))),
                                               lambda x: x["text"])), F.lit("")).alias("timeline"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("points"))


def entry_geo_timeline(location_10s: DataFrame, countries: DataFrame, cities: DataFrame,
                       entries: Entries, from_s: int, to_s: int, order_by: str | None = None,
                       page_size: int | None = None, page_index: int | None = None) -> DataFrame:
    """Ten-second rows by viewer place with coordinates, ordered and paged,
    with the number of matching rows. Coordinates default to (0, 0)."""
    if from_s == 0 or to_s == 0:
        raise ValueError("geo timeline times must be non-zero")
    rows = on_10s_grid(for_entries(location_10s, entries), from_s, to_s)
    located = (rows
               .withColumn("country", F.upper("country")).withColumn("city", F.upper("city"))
               .join(F.broadcast(countries.select("country", F.col("latitude").alias("country_lat"),
                                                  F.col("longitude").alias("country_lon"))), "country", "left")
               .join(cities.select("country", "city", F.col("latitude").alias("city_lat"),
                                   F.col("longitude").alias("city_lon")), ["country", "city"], "left"))
    k = R.indicators(located, ["entry_id", "event_time", "country", "city",
                               "country_lat", "country_lon", "city_lat", "city_lon"])
    out = k.select("entry_id", epoch_seconds(F.col("event_time")).alias("timestamp"), "country", "city",
                   *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["country_lat", "country_lon", "city_lat", "city_lon"]],
                   "plays", "audience", "dvr_audience", "seconds_viewed", "buffer_time", "avg_bitrate")
    metric = ORDER_BY_METRIC.get(order_by or "")
    order = ([F.desc(metric)] if metric else []) + [F.desc("timestamp"), F.asc("entry_id"),
                                                   F.asc("country"), F.asc("city")]
    return with_count(page(out, order, page_size, page_index), out).orderBy(*order)


def referrer_total(referrer_hourly: DataFrame, entries: Entries, from_s: int, to_s: int,
                   page_size: int | None = None, page_index: int | None = None) -> DataFrame:
    """Plays by referrer across the entries over hours ``from < h <= to``,
    ranked and paged; ``total_count`` is the number of rows on the page."""
    rows = in_hour_range(for_entries(referrer_hourly, entries), from_s, to_s)
    plays = rows.groupBy("referrer").agg(F.sum("plays").cast("long").alias("plays"))
    order = [F.desc("plays"), F.asc("referrer")]
    paged = page(plays, order, page_size, page_index)
    return with_count(paged, paged).orderBy(*order)


def live_entries(registry: DataFrame, partner_id: int | Column, now_s: int | Column) -> DataFrame:
    """A partner's entries active in the 37 hours before ``now``, ascending."""
    now = now_s if isinstance(now_s, Column) else _t(now_s)
    rows = registry.where((F.col("partner_id") == partner_id)
                          & (epoch_seconds(F.col("event_time")) > now - REGISTRY_TTL_HOURS * 3600))
    return rows.select("entry_id").orderBy("entry_id")


# Report arguments of the queries below: every entry, and a range wider than
# any stored time, so each report reads its whole table.
ALL_FROM = 1
ALL_TO = 4102444800  # 2100-01-01 00:00:00 UTC


ALL_ENTRIES = None

def report_entry_total_live(spark: SparkSession, source_dir: str) -> DataFrame:
    events = stored_events(spark, source_dir)
    e10 = R.entry_10s(events)
    return entry_total(e10, R.hourly_peaks(e10), ALL_ENTRIES, ALL_FROM, ALL_TO)


def report_entry_total_past(spark: SparkSession, source_dir: str) -> DataFrame:
    events = stored_events(spark, source_dir)
    return entry_total(R.entry_hourly(events), R.hourly_peaks(R.entry_10s(events)),
                       ALL_ENTRIES, ALL_FROM, ALL_TO)


def report_partner_total_live(spark: SparkSession, source_dir: str) -> DataFrame:
    events = source_events(spark, source_dir)
    return partner_total_live(R.entry_10s(events), ALL_ENTRIES, ALL_FROM, ALL_TO)


def report_partner_total_past(spark: SparkSession, source_dir: str) -> DataFrame:
    """The past total of every account (one report per partner)."""
    events = source_events(spark, source_dir)
    return partner_total_past(R.partner_hourly(events), None, ALL_FROM, ALL_TO)


def report_entry_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    events = source_events(spark, source_dir)
    return entry_timeline(R.entry_10s(events), ALL_ENTRIES, ALL_FROM, ALL_TO)


def report_entry_timeline_string(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeline_string(report_entry_timeline(spark, source_dir))


def report_entry_geo_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    events = stored_events(spark, source_dir)
    cities = derive_city_coordinates(read_ip_blocks(spark, source_dir))
    return entry_geo_timeline(R.location_10s(events), any_country_coordinates(spark, source_dir), cities,
                              ALL_ENTRIES, ALL_FROM, ALL_TO, order_by="-audience")


def report_referrer_total(spark: SparkSession, source_dir: str) -> DataFrame:
    events = stored_events(spark, source_dir)
    return referrer_total(R.referrer_hourly(events), ALL_ENTRIES, ALL_FROM, ALL_TO)


def report_live_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live entries of the account with the most events, as of one hour after
    the latest stored hour. Both arguments are derived by Spark."""
    events = stored_events(spark, source_dir)
    registry = R.partner_entries(events)
    busiest = (events.groupBy("partner_id").count()
               .orderBy(F.desc("count"), F.asc("partner_id")).limit(1).select("partner_id").scalar())
    now = registry.agg(F.max(epoch_seconds(F.col("event_time"))) + 3600).scalar()
    return live_entries(registry, busiest, now)


def range_peaks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    events = source_events(spark, source_dir)
    return range_peaks(R.hourly_peaks(R.entry_10s(events)), ALL_ENTRIES, ALL_FROM, ALL_TO)
