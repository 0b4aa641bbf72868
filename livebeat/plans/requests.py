"""Report requests received by the service: validation, and answering a
whole table of requests in one batch run.

Answering joins the requests to the stored rollups instead of looping over them:
each request's entry ids are exploded into rows and joined by entry (or account)
and time, so one run serves every request.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from livebeat.functions import epoch_seconds, floor10_seconds, ratio
from livebeat.operators import rollups as R
from livebeat.operators.geo import derive_city_coordinates
from livebeat.operators.paging import number_in_pieces, number_rows, piece_sizes
from livebeat.plans.ingest import stored_events
from livebeat.plans.reports import ORDER_BY_METRIC, REGISTRY_TTL_HOURS
from livebeat.plans.rollup_jobs import cycle_tables
from livebeat.schemas import MEASURES
from livebeat.session import run_folder, stored
from livebeat.sources.geo import any_country_coordinates, read_ip_blocks
from livebeat.sources.tables import read_table

HOUR = 3600
DAY = 24 * HOUR
# Stands for the metric of rows that have none; it is less than any count.
NO_METRIC = -1

# The report types the service knows, by their wire names.
REPORT_TYPES = ["ENTRY_TOTAL", "PARTNER_TOTAL", "ENTRY_TIME_LINE", "ENTRY_GEO_TIME_LINE",
                "ENTRY_SYNDICATION_TOTAL", "LIVE_ENTRIES"]
ENTRY_REPORTS = ["ENTRY_TOTAL", "ENTRY_TIME_LINE", "ENTRY_GEO_TIME_LINE", "ENTRY_SYNDICATION_TOTAL"]
# Entry id lists: groups of letters, digits or '_', each optionally followed by one comma.
ENTRY_IDS_TEXT = r"^([A-Za-z0-9_]+,?)*\z"


def rejection_reason() -> Column:
    """The first argument rule a request breaks, or null when it is valid."""
    t = F.col("report_type")
    ids = F.col("entry_ids")
    needs_ids = t.isin(ENTRY_REPORTS) | ((t == "PARTNER_TOTAL") & F.col("is_live"))
    f, to = F.col("from_time"), F.col("to_time")
    return (F.when(~t.isin(REPORT_TYPES), F.lit("unknown_type"))
            .when(needs_ids & ids.isNull(), F.lit("missing_entry_ids"))
            .when(needs_ids & ~ids.rlike(ENTRY_IDS_TEXT), F.lit("bad_entry_ids"))
            .when((t == "PARTNER_TOTAL") & ~F.col("is_live")
                  & (F.col("partner_id").isNull() | (F.col("partner_id") < 0)), F.lit("bad_partner"))
            .when(((t == "ENTRY_TOTAL") & ((f <= 0) | (to <= 0)))
                  | ((t == "ENTRY_TIME_LINE") & ((f < 0) | (to < 0)))
                  | ((t == "ENTRY_GEO_TIME_LINE") & ((f == 0) | (to == 0))), F.lit("bad_times")))


def validate(requests: DataFrame) -> DataFrame:
    reason = rejection_reason()
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def validate_report_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give every request a verdict; invalid ones are written to a rejects table."""
    verdicts = validate(read_table(spark, source_dir, "report_requests"))
    path = f"{run_folder(spark, 'requests')}/rejected"
    verdicts.where(~F.col("valid")).write.mode("overwrite").partitionBy("reason").parquet(path)
    return verdicts


# -- answering ---------------------------------------------------------------

COORDINATES = ["country_lat", "country_lon", "city_lat", "city_lon"]
ANSWER_COLUMNS = ["request_id", "report_type", "row_no", "entry_id", "partner_id", "timestamp",
                  "country", "city", *COORDINATES, "referrer", "plays", "audience", "dvr_audience", "seconds_viewed",
                  "buffer_time", "avg_bitrate", "peak_audience", "peak_dvr_audience", "total_count"]


def _ids(requests: DataFrame) -> DataFrame:
    """One row per (request, entry id) of the request's list; a repeated id counts once."""
    return (requests.select("*", F.explode(F.array_distinct(F.split(F.col("entry_ids"), ","))).alias("entry_id"))
            .where(F.col("entry_id") != ""))


def _span(first: Column, last: Column, step: int) -> Column:
    """Times from ``first`` to ``last`` in steps; none if ``first`` comes later."""
    return F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long"))).otherwise(F.array().cast("array<long>"))


def _pieces(first: Column, last: Column) -> Column:
    """The hours that start between two times, as whole days and the hours around them."""
    first, end = F.ceil(first / HOUR) * HOUR, F.floor(last / HOUR) * HOUR + HOUR
    day, last_day = F.ceil(first / DAY) * DAY, F.floor(end / DAY) * DAY
    has_days = day < last_day
    hours = F.when(has_days, F.concat(_span(first, day - HOUR, HOUR), _span(last_day, end - HOUR, HOUR))).otherwise(
        _span(first, end - HOUR, HOUR))
    days = F.when(has_days, _span(day, last_day - DAY, DAY)).otherwise(F.array().cast("array<long>"))
    return F.concat(F.transform(hours, lambda start: F.struct(F.lit("hour").alias("grain"), start.alias("start"))),
                    F.transform(days, lambda start: F.struct(F.lit("day").alias("grain"), start.alias("start"))))


def _by_piece(hourly: DataFrame, keys: list[str], aggs: Sequence[Column]) -> DataFrame:
    """Hourly rows, and the same summed up by day."""
    start = epoch_seconds(F.col("event_time"))
    grains = [hourly.groupBy(*keys, F.lit(grain).alias("grain"), (start - start % size).alias("start")).agg(*aggs)
              for grain, size in (("hour", HOUR), ("day", DAY))]
    return grains[0].unionByName(grains[1])


def _over_hours(requests: DataFrame, hourly: DataFrame, keys: list[str], aggs: Sequence[Column], first: Column,
                last: Column) -> DataFrame:
    """Each request's rows over the hours that start from ``first`` to ``last``: one per whole day
    and one per hour at the ends, not one per stored hour."""
    pieces = requests.select("*", F.explode(_pieces(first, last)).alias("piece")).select("*", "piece.*").drop("piece")
    return pieces.join(_by_piece(hourly, keys, aggs), [keys[0], "grain", "start"])


def _in_hours_of(requests: DataFrame, rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Ten-second rows of each request's entries from ``first`` to ``last``, found by entry and hour."""
    wanted = requests.select("*", F.explode(_span(F.floor(first / HOUR) * HOUR, last, HOUR)).alias("hour"))
    return _of_hours(wanted, rows, first, last)


def _of_hours(wanted: DataFrame, rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Ten-second rows of the wanted entries and hours from ``first`` to ``last``."""
    time = epoch_seconds(F.col("event_time"))
    return (wanted.join(rows.withColumn("hour", time - time % HOUR), ["entry_id", "hour"])
            .where(time.between(first, last)))


def _answer(df: DataFrame, **cols: Column) -> DataFrame:
    out = []
    for name in ANSWER_COLUMNS:
        if name in cols:
            out.append(cols[name].alias(name))
        elif name in df.columns:
            out.append(F.col(name))
        else:
            kind = "double" if name in ("buffer_time", "avg_bitrate", *COORDINATES) else (
                "string" if name in ("entry_id", "country", "city", "referrer", "report_type") else "long")
            out.append(F.lit(None).cast(kind).alias(name))
    return df.select(*out)


def _indicators(df: DataFrame) -> dict[str, Column]:
    beats = F.col("plays") + F.col("alive") + F.col("dvr_alive")
    return {"audience": F.col("alive").cast("long"), "dvr_audience": F.col("dvr_alive").cast("long"),
            "seconds_viewed": (F.lit(10) * (F.col("alive") + F.col("dvr_alive"))).cast("long"),
            "buffer_time": ratio(F.col("buffer_time"), beats, 6),
            "avg_bitrate": ratio(F.col("bitrate"), F.col("bitrate_count"), 1)}


class Answers:
    """Answers to many requests at once, from stored rollups.

    ``tables`` holds entry_10s, entry_hourly, location_10s, referrer_hourly,
    partner_hourly, entry_hourly_peak and partner_entries. Requests are joined with
    the rollups by entry and time, so no request reads rows outside its range, and
    totals over long ranges read one row a day.
    """

    def __init__(self, requests: DataFrame, tables: dict[str, DataFrame], countries: DataFrame, cities: DataFrame):
        self.tables, self.countries, self.cities = tables, countries, cities
        time = epoch_seconds(F.col("event_time"))
        earliest, latest = tables["entry_10s"].agg(F.min(time), F.max(time)).first()
        # Ranges end where the stored rows do, so that open ranges have few hours.
        first, last = F.lit((earliest or 0) // HOUR * HOUR), F.lit(latest or 0)
        self.valid = requests.where(rejection_reason().isNull()).select(
            "request_id", "report_type", "is_live", "order_by", "page_size", "page_index", "requested_at", "entry_ids",
            F.col("partner_id").alias("req_partner"),
            F.greatest(floor10_seconds(F.col("from_time")), first).alias("first"),
            F.least(floor10_seconds(F.col("to_time")), last).alias("last"),
            # The hourly reports leave out the hour that starts at the range's first second.
            F.greatest(F.col("from_time") + 1, first).alias("first_after"),
            F.least(F.col("to_time"), last).alias("last_until"))
        self.range = F.col("first"), F.col("last")
        self.hours = F.col("first_after"), F.col("last_until")

    def of(self, kind: str, live: bool | None = None) -> DataFrame:
        found = self.valid.where(F.col("report_type") == kind)
        return found if live is None else found.where(F.col("is_live") == live)

    def _live_sums(self, requests: DataFrame, keys: list[str]) -> DataFrame:
        """Sums of ten-second rows: whole hours from the hourly table, the rest row by row."""
        first, last = self.range
        whole_first, whole_last = F.ceil(first / HOUR) * HOUR, F.floor((last + 10) / HOUR) * HOUR - HOUR
        has_hours = whole_first <= whole_last
        columns = [*keys, *MEASURES]
        whole = _over_hours(requests.where(has_hours), self.tables["entry_hourly"], ["entry_id"], R.measure_sums(),
                            whole_first, whole_last)
        edges = [_in_hours_of(requests.where(has_hours), self.tables["entry_10s"], first, whole_first - 10),
                 _in_hours_of(requests.where(has_hours), self.tables["entry_10s"], whole_last + HOUR, last),
                 _in_hours_of(requests.where(~has_hours), self.tables["entry_10s"], first, last)]
        return R.sum_rows(reduce(DataFrame.unionByName, [part.select(*columns) for part in (whole, *edges)]), keys)

    def entry_totals(self) -> DataFrame:
        keys = ["request_id", "report_type", "entry_id"]
        past = _over_hours(_ids(self.of("ENTRY_TOTAL", False)), self.tables["entry_hourly"], ["entry_id"], R.measure_sums(),
                           *self.range)
        sums = self._live_sums(_ids(self.of("ENTRY_TOTAL", True)), keys).unionByName(R.sum_rows(past, keys))
        highest = [F.max(name).alias(name) for name in ("audience", "dvr_audience")]
        peaks = (_over_hours(_ids(self.of("ENTRY_TOTAL")), self.tables["entry_hourly_peak"], ["entry_id"], highest, *self.range)
                 .groupBy("request_id", "entry_id")
                 .agg(F.max("audience").alias("peak_audience"), F.max("dvr_audience").alias("peak_dvr_audience")))
        found = sums.join(peaks, ["request_id", "entry_id"], "left")
        return _answer(found, **_indicators(found), **{name: F.coalesce(name, F.lit(0)).cast("long")
                                                       for name in ("peak_audience", "peak_dvr_audience")})

    def live_partner_totals(self) -> DataFrame:
        """One total over the listed entries; always one row."""
        sums = self._live_sums(_ids(self.of("PARTNER_TOTAL", True)), ["request_id"])
        found = (self.of("PARTNER_TOTAL", True).join(sums, "request_id", "left")
                 .fillna(0, subset=R.LONG_MEASURES).fillna(0.0, subset=["buffer_time"]))
        return _answer(found, **_indicators(found))

    def past_partner_totals(self) -> DataFrame:
        requests = self.of("PARTNER_TOTAL", False).withColumnRenamed("req_partner", "partner_id")
        rows = _over_hours(requests, self.tables["partner_hourly"], ["partner_id"], R.measure_sums(), *self.hours)
        found = R.sum_rows(rows, ["request_id", "report_type", "partner_id"])
        return _answer(found, **_indicators(found))

    def timelines(self) -> DataFrame:
        """Every stored ten-second point, oldest first."""
        points = _in_hours_of(_ids(self.of("ENTRY_TIME_LINE")), self.tables["entry_10s"], *self.range)
        sizes = piece_sizes(points, ["request_id"], ["hour"], [F.col("hour")])
        rows = number_in_pieces(points, sizes, ["request_id"], ["hour"], ["event_time", "entry_id"])
        return _answer(rows.drop("plays"), timestamp=epoch_seconds(F.col("event_time")), audience=F.col("alive").cast("long"),
                       dvr_audience=F.col("dvr_alive").cast("long"), buffer_time=F.lit(None).cast("double"))

    def geo_timelines(self) -> DataFrame:
        """Ten-second rows by viewer place with coordinates, ordered and paged.

        Rows are counted by metric and ten minutes first. Only those of the counts that a
        page reaches into are then moved and numbered, not all that the page is cut from.
        """
        requests = _ids(self.of("ENTRY_GEO_TIME_LINE"))
        time = epoch_seconds(F.col("event_time"))
        places = self.tables["location_10s"].where(time % 10 == 0).withColumn("slot", time - time % 600)
        metric = F.coalesce(*[F.when(F.col("order_by") == order, F.col("alive" if name == "audience" else name))
                              for order, name in ORDER_BY_METRIC.items()], F.lit(NO_METRIC))
        pager, piece = ["request_id", "page_size", "page_index"], ["metric", "slot"]
        sizes = piece_sizes(_in_hours_of(requests, places, *self.range).withColumn("metric", metric), pager, piece,
                            [F.desc("metric"), F.desc("slot")])
        sizes = stored(sizes.where(_on_page(F.col("before") + 1, F.col("before") + F.col("size"))), "places")
        # The pieces of a page follow each other, so those of an hour lie between its first and last.
        reached = (sizes.groupBy("request_id", (F.col("slot") - F.col("slot") % HOUR).alias("hour"))
                   .agg(F.min(F.struct(*piece)).alias("lowest"), F.max(F.struct(*piece)).alias("highest")))
        rows = (_of_hours(requests.join(reached, "request_id"), places, *self.range).withColumn("metric", metric)
                .where(F.struct(*piece).between(F.col("lowest"), F.col("highest")))
                .withColumns({"country": F.upper("country"), "city": F.upper("city")})
                .drop("page_size", "page_index"))
        rows = _paged(number_in_pieces(rows, sizes, ["request_id"], piece,
                                       [F.desc("event_time"), "entry_id", "country", "city"]))
        found = (rows.join(self.countries.select("country", F.col("latitude").alias("country_lat"),
                                                 F.col("longitude").alias("country_lon")), "country", "left")
                 .join(self.cities.select("country", "city", F.col("latitude").alias("city_lat"),
                                          F.col("longitude").alias("city_lon")), ["country", "city"], "left"))
        return _answer(found, timestamp=epoch_seconds(F.col("event_time")), total_count=F.col("rows"), **_indicators(found),
                       **{name: F.coalesce(name, F.lit(0.0)) for name in COORDINATES})

    def referrer_totals(self) -> DataFrame:
        """Plays by referring page, ranked and paged; ``total_count`` counts the page's rows."""
        plays = [F.sum("plays").cast("long").alias("plays")]
        rows = _over_hours(_ids(self.of("ENTRY_SYNDICATION_TOTAL")), self.tables["referrer_hourly"], ["entry_id", "referrer"],
                           plays, *self.hours)
        ranked = number_rows(rows.groupBy("request_id", "report_type", "page_size", "page_index", "referrer").agg(*plays),
                             ["request_id"], [F.desc("plays"), "referrer"])
        on_page = F.when(F.col("page_size").isNull() | F.col("page_index").isNull(), F.col("rows")).otherwise(
            F.least("page_size", F.col("rows") - (F.col("page_index") - 1) * F.col("page_size")))
        return _answer(_paged(ranked), total_count=on_page.cast("long"))

    def live_entries(self) -> DataFrame:
        """The account's entries active in the hours before the request."""
        since = epoch_seconds(F.col("requested_at")) - REGISTRY_TTL_HOURS * HOUR
        rows = (self.of("LIVE_ENTRIES").join(self.tables["partner_entries"], F.col("req_partner") == F.col("partner_id"))
                .where(epoch_seconds(F.col("event_time")) > since))
        return _answer(number_rows(rows, ["request_id"], ["entry_id"]))

    def write(self, folder: str) -> None:
        """Write all answers; the reports are independent, so their jobs run side by side."""
        reports = [self.entry_totals, self.live_partner_totals, self.past_partner_totals, self.timelines,
                   self.geo_timelines, self.referrer_totals, self.live_entries]
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            for done in [pool.submit(lambda report=report: report().write.parquet(f"{folder}/report={report.__name__}"))
                         for report in reports]:
                done.result()


def _on_page(first: Column, last: Column) -> Column:
    """Whether rows numbered from ``first`` to ``last`` reach the request's page: all do without a
    pager, none for a page or size below 1."""
    size, index = F.col("page_size").cast("long"), F.col("page_index").cast("long")
    reached = (size >= 1) & (index >= 1) & (last > (index - 1) * size) & (first <= index * size)
    return size.isNull() | index.isNull() | reached


def _paged(rows: DataFrame) -> DataFrame:
    """Numbered rows on the request's page."""
    return rows.where(_on_page(F.col("row_no"), F.col("row_no")))


def stored_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rollups of the logs, answer all requests from these, and store the answers."""
    rollups = cycle_tables(stored_events(spark, source_dir))
    with ThreadPoolExecutor(max_workers=len(rollups)) as pool:
        tables = dict(zip(rollups, pool.map(stored, rollups.values(), rollups)))
    answers = Answers(read_table(spark, source_dir, "report_requests"), tables,
                      any_country_coordinates(spark, source_dir), derive_city_coordinates(read_ip_blocks(spark, source_dir)))
    folder = run_folder(spark, "answers")
    answers.write(folder)
    return spark.read.parquet(folder).select(*ANSWER_COLUMNS)


def answer_report_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The answer rows of every valid request, tagged with its id."""
    return stored_answers(spark, source_dir)


def report_requests_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid request: how many rows its answer has, and their plays."""
    sums = stored_answers(spark, source_dir).groupBy("request_id").agg(F.count(F.lit(1)).alias("row_count"),
                                                                       F.sum("plays").alias("plays"))
    without_plays = F.col("report_type").isin("ENTRY_TIME_LINE", "LIVE_ENTRIES")
    return (read_table(spark, source_dir, "report_requests").where(rejection_reason().isNull())
            .join(sums, "request_id", "left")
            .select("request_id", "report_type", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                    F.when(~without_plays, F.coalesce("plays", F.lit(0))).alias("plays")))
