"""The eight report scenarios: small stored tables built here, on 2013-12-15 (UTC)."""

from datetime import datetime

import pytest

from livebeat.plans import reports as RP

M = "plays long, alive long, dvr_alive long, bitrate long, bitrate_count long, buffer_time double"
NOW = 1387125000  # 16:30:00 UTC


def t(h, m, s=0):
    return datetime(2013, 12, 15, h, m, s)


def m(plays, alive, bitrate, count, buffer):
    return (plays, alive, 0, bitrate, count, float(buffer))


@pytest.fixture(scope="module")
def tables(spark):
    e10 = spark.createDataFrame([
        ("test_entry", t(15, 36, 20), *m(4, 15, 90, 2, 5)),
        ("test_entry", t(16, 30), *m(4, 15, 90, 2, 5)),
        ("test_entry", t(15, 37, 20), *m(3, 10, 100, 3, 15)),
        ("test_entry", t(15, 38, 20), *m(3, 5, 10, 5, 20)),
    ], f"entry_id string, event_time timestamp, {M}")
    hourly = spark.createDataFrame([
        ("test_entry", t(15, 0), *m(4, 10, 100, 3, 15)),
        ("test_entry", t(16, 0), *m(3, 5, 10, 5, 20)),
    ], f"entry_id string, event_time timestamp, {M}")
    peaks = spark.createDataFrame([("test_entry", t(15, 0), 700, 0), ("test_entry", t(16, 0), 100, 0)],
                                  "entry_id string, event_time timestamp, audience long, dvr_audience long")
    partner = hourly.selectExpr("777 AS partner_id", "*").drop("entry_id")
    location = spark.createDataFrame([
        ("test_entry", t(15, 38, 20), "-", "-", *m(3, 5, 10, 5, 20)),
        ("test_entry", t(15, 38, 30), "-", "-", *m(3, 5, 10, 5, 20)),
        ("test_entry", t(15, 38, 20), "AFGHANISTAN", "-", *m(3, 10, 100, 3, 15)),
        ("test_entry", t(15, 38, 20), "AFGHANISTAN", "CHARIKAR", *m(4, 15, 90, 2, 5)),
    ], f"entry_id string, event_time timestamp, country string, city string, {M}")
    referrer = spark.createDataFrame(
        [("test_entry", t(h, 0), r, *vals) for h in (15, 16) for r, vals in
         [("testA", m(3, 5, 10, 5, 20)), ("testB", m(50, 10, 100, 3, 15)), ("testC", m(100, 15, 90, 2, 5))]],
        f"entry_id string, event_time timestamp, referrer string, {M}")
    registry = spark.createDataFrame([(777, "test_entry1", t(15, 38, 20)), (777, "test_entry3", t(15, 38, 20)),
                                      (776, "test_entry2", t(15, 38, 20))],
                                     "partner_id int, entry_id string, event_time timestamp")
    countries = spark.createDataFrame([("AFGHANISTAN", 33.0, 65.0)], "country string, latitude double, longitude double")
    cities = spark.createDataFrame([("AFGHANISTAN", "CHARIKAR", 35.0, 69.1)],
                                   "country string, city string, latitude double, longitude double")
    return dict(e10=e10, hourly=hourly, peaks=peaks, partner=partner, location=location, referrer=referrer,
                registry=registry, countries=countries, cities=cities)


def k(row):
    return (row.plays, row.audience, row.seconds_viewed, row.buffer_time, row.avg_bitrate)


def test_entry_total_live(tables):
    rows = RP.entry_total(tables["e10"], tables["peaks"], ["test_entry"], NOW, NOW).collect()
    assert len(rows) == 1 and k(rows[0]) == (4, 15, 150, 1.58, 45.0) and rows[0].peak_audience == 0


def test_entry_total_past(tables):
    rows = RP.entry_total(tables["hourly"], tables["peaks"], ["test_entry"], 1387117800, NOW).collect()
    assert len(rows) == 1 and k(rows[0]) == (7, 15, 150, 9.55, 13.75) and rows[0].peak_audience == 700


def test_partner_total_live(tables):
    rows = RP.partner_total_live(tables["e10"], ["test_entry"], 0, 0).collect()
    assert len(rows) == 1 and k(rows[0]) == (0, 0, 0, 0.0, 0.0)
    rows = RP.partner_total_live(tables["e10"], ["test_entry"], 1, 2 ** 31).collect()
    assert k(rows[0]) == (14, 45, 450, 4.58, 24.17)


def test_partner_total_past(tables):
    rows = RP.partner_total_past(tables["partner"], [777], 1387117800, NOW).collect()
    assert len(rows) == 1 and k(rows[0]) == (7, 15, 150, 9.55, 13.75)
    assert RP.partner_total_past(tables["partner"], [5], 1387117800, NOW).count() == 0


def test_entry_timeline(tables):
    points = RP.entry_timeline(tables["e10"], ["test_entry"], 1387100000, 1387200000)
    assert points.count() == 4
    text = RP.timeline_string(points).collect()[0]
    assert text.timeline == "1387121780,15,0;1387121840,10,0;1387121900,5,0;1387125000,15,0;"
    assert text.points == 4
    empty = RP.timeline_string(RP.entry_timeline(tables["e10"], ["none"], 0, 1)).collect()[0]
    assert (empty.timeline, empty.points) == ("", 0)


def test_entry_geo_timeline(tables):
    rows = RP.entry_geo_timeline(tables["location"], tables["countries"], tables["cities"], ["test_entry"],
                                 1387100000, 1387121910).collect()
    assert len(rows) == 4 and all(r.total_count == 4 for r in rows)
    by_place = {(r.country, r.city, r.timestamp): r for r in rows}
    nowhere = by_place[("-", "-", 1387121900)]
    assert (nowhere.plays, nowhere.audience, nowhere.seconds_viewed, nowhere.buffer_time, nowhere.avg_bitrate) \
        == (3, 5, 50, 15.0, 2.0)
    assert (nowhere.country_lat, nowhere.city_lat) == (0.0, 0.0)
    country = by_place[("AFGHANISTAN", "-", 1387121900)]
    assert (country.buffer_time, country.avg_bitrate, country.country_lat) == (6.92, 33.33, 33.0)
    city = by_place[("AFGHANISTAN", "CHARIKAR", 1387121900)]
    assert (city.buffer_time, city.avg_bitrate, city.city_lat, city.city_lon) == (1.58, 45.0, 35.0, 69.1)
    paged = RP.entry_geo_timeline(tables["location"], tables["countries"], tables["cities"], ["test_entry"],
                                  1387100000, 1387121910, "-plays", 2, 1).collect()
    assert [r.plays for r in paged] == [4, 3] and paged[0].total_count == 4


def test_referrer_total(tables):
    first = RP.referrer_total(tables["referrer"], ["test_entry"], 1387117800, NOW, 2, 1).collect()
    assert [(r.referrer, r.plays, r.total_count) for r in first] == [("testC", 200, 2), ("testB", 100, 2)]
    second = RP.referrer_total(tables["referrer"], ["test_entry"], 1387117800, NOW, 2, 2).collect()
    assert [(r.referrer, r.plays, r.total_count) for r in second] == [("testA", 6, 1)]


def test_live_entries(tables):
    got = [r.entry_id for r in RP.live_entries(tables["registry"], 777, NOW).collect()]
    assert got == ["test_entry1", "test_entry3"]
    assert [r.entry_id for r in RP.live_entries(tables["registry"], 776, NOW).collect()] == ["test_entry2"]
    assert RP.live_entries(tables["registry"], 777, NOW + 40 * 3600).count() == 0
