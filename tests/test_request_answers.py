"""Answers to many requests at once against each report on its own. The requests are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from livebeat.operators.geo import derive_city_coordinates
from livebeat.operators.paging import number_rows
from livebeat.plans import reports, requests
from livebeat.plans.ingest import stored_events
from livebeat.plans.requests import Answers
from livebeat.plans.rollup_jobs import cycle_tables
from livebeat.schemas import REPORT_REQUESTS
from livebeat.session import run_folder, stored
from livebeat.sources.geo import any_country_coordinates, read_ip_blocks
from tests.frames import data_dir

START = 1741921200  # 2025-03-14 03:00 UTC
RANGES = [(1, 4102444800), (START + 3605, START + 3 * 3600 - 5), (START + 3600, START + 7200), (START + 100, START + 900),
          (START + 3599, START + 7199), (START + 9000, START + 100), (START - 10**6, START + 5400)]


def test_numbers_of_many_tasks_follow_the_order(spark):
    rows = spark.range(20_000).select((F.col("id") % 7 % 3).alias("key"), (F.col("id") * 7919 % 10_007).alias("value"), "id")
    got = {row.id: (row.row_no, row.rows) for row in number_rows(rows, ["key"], [F.desc("value"), "id"]).collect()}
    by_key = {}
    for row in rows.collect():
        by_key.setdefault(row.key, []).append((-row.value, row.id))
    want = {found: (number, len(keyed)) for keyed in by_key.values() for number, (_, found) in enumerate(sorted(keyed), 1)}
    assert got == want


def rounded(rows, columns):
    return sorted(tuple(round(row[name], 6) if isinstance(row[name], float) else row[name] for name in columns) for row in rows)


@pytest.fixture(scope="module")
def answered(spark):
    folder = data_dir("sf0.001")
    tables = {name: stored(rows, name) for name, rows in cycle_tables(stored_events(spark, folder)).items()}
    busy = [row.entry_id for row in tables["entry_hourly"].groupBy("entry_id").agg(F.sum("alive").alias("n"))
            .orderBy(F.desc("n"), "entry_id").limit(3).collect()]
    partner = tables["partner_hourly"].groupBy("partner_id").count().orderBy(F.desc("count"), "partner_id").first()[0]
    made, number = [], 0
    for first, last in RANGES:
        for kind, live, order, size, index in [
                ("ENTRY_TOTAL", True, None, None, None), ("ENTRY_TOTAL", False, None, None, None),
                ("PARTNER_TOTAL", True, None, None, None), ("PARTNER_TOTAL", False, None, None, None),
                ("ENTRY_TIME_LINE", True, None, None, None), ("ENTRY_GEO_TIME_LINE", True, "-audience", 7, 2),
                ("ENTRY_SYNDICATION_TOTAL", False, None, 3, 1), ("LIVE_ENTRIES", True, None, None, None)]:
            made.append((number, datetime(2025, 3, 14, 12), kind, ",".join([*busy, busy[0]]), partner, live, first, last, order,
                         size, index))
            number += 1
    countries = any_country_coordinates(spark, folder)
    cities = derive_city_coordinates(read_ip_blocks(spark, folder))
    path = run_folder(spark, "test-answers")
    Answers(spark.createDataFrame(made, REPORT_REQUESTS), tables, countries, cities).write(path)
    rows = {}
    for row in spark.read.parquet(path).collect():
        rows.setdefault(row.request_id, []).append(row)
    return made, rows, tables, countries, cities, busy, partner


def test_each_answer_equals_its_report(spark, answered):
    made, rows, tables, countries, cities, busy, partner = answered
    for number, at, kind, _, _, live, first, last, order, size, index in made:
        if kind == "ENTRY_TOTAL":
            want = reports.entry_total(tables["entry_10s" if live else "entry_hourly"], tables["entry_hourly_peak"], busy, first, last)
        elif kind == "PARTNER_TOTAL" and live:
            want = reports.partner_total_live(tables["entry_10s"], busy, first, last)
        elif kind == "PARTNER_TOTAL":
            want = reports.partner_total_past(tables["partner_hourly"], [partner], first, last)
        elif kind == "ENTRY_TIME_LINE":
            want = reports.entry_timeline(tables["entry_10s"], busy, first, last)
        elif kind == "ENTRY_GEO_TIME_LINE":
            want = reports.entry_geo_timeline(tables["location_10s"], countries, cities, busy, first, last, order, size, index)
        elif kind == "ENTRY_SYNDICATION_TOTAL":
            want = reports.referrer_total(tables["referrer_hourly"], busy, first, last, size, index)
        else:
            want = reports.live_entries(tables["partner_entries"], partner, int(at.timestamp()))
        assert rounded(rows.get(number, []), want.columns) == rounded(want.collect(), want.columns), (kind, live, first, last)


@pytest.mark.parametrize("order", ["-audience", None])
def test_a_page_of_places_moves_few_rows(spark, answered, monkeypatch, order):
    _, _, _, countries, cities, _, _ = answered
    places = spark.range(14_400).select(
        F.lit("e").alias("entry_id"), F.timestamp_seconds(START + F.col("id") % 1440 * 10).alias("event_time"),
        F.lit("X").alias("country"), F.concat(F.lit("C"), F.floor(F.col("id") / 1440)).alias("city"), F.lit(1).cast("long").alias("plays"),
        (F.col("id") * 7919 % 5).alias("alive"), *[F.lit(0).cast("long").alias(name) for name in ("dvr_alive", "bitrate", "bitrate_count")],
        F.lit(0.0).alias("buffer_time"))
    made = [(1, datetime(2025, 3, 14, 12), "ENTRY_GEO_TIME_LINE", "e", None, True, START, START + 14_400, order, 70, 3)]
    moved, number = [], requests.number_in_pieces
    monkeypatch.setattr(requests, "number_in_pieces", lambda rows, *given: moved.append(rows.count()) or number(rows, *given))
    got = Answers(spark.createDataFrame(made, REPORT_REQUESTS), {"entry_10s": places, "location_10s": places}, countries, cities)
    columns = ["timestamp", "city", "audience"]
    want = reports.entry_geo_timeline(places, countries, cities, ["e"], START, START + 14_400, order, 70, 3)
    rows = got.geo_timelines().collect()
    assert rounded(rows, columns) == rounded(want.collect(), columns) and {row.total_count for row in rows} == {14_400}
    assert 70 <= moved[0] < 2000
