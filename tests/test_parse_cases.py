"""Log-line cases: each line is made up for the test from the beacon format."""

from datetime import datetime
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from livebeat.operators.geo import build_ip_ranges, geolocate
from livebeat.operators.parse import parse_lines, with_params_map
from livebeat.plans.ingest import logs_to_events

BASE = {"service": "LiveStats", "action": "collect", "event:entryId": "e1", "event:partnerId": "7",
        "event:bufferTime": "0.5", "event:bitrate": "800", "event:referrer": "site",
        "event:eventIndex": "2", "event:eventType": "1"}


def line(params=None, extra="", ip="10.0.0.1", when="15/Dec/2013:11:30:08 -0500", status="200", raw=None):
    p = dict(BASE)
    p.update(params or {})
    query = raw if raw is not None else "&".join(f"{k}={v}" for k, v in p.items() if v is not None)
    return f'{ip} [{when}] "GET /collect?{query}{extra} HTTP/1.1" {status} "-"'


def parse(spark, *values):
    rows = [("f-20131215160000", i + 1, v) for i, v in enumerate(values)]
    return parse_lines(spark.createDataFrame(rows, "file_id string, line_no int, value string"))


def one(spark, value):
    return parse(spark, value).orderBy("line_no").collect()[0]


def test_base_line(spark):
    r = one(spark, line())
    assert r.reason is None
    assert r.log_time == datetime(2013, 12, 15, 16, 30, 8)
    assert r.event_time == datetime(2013, 12, 15, 16, 30, 0)
    assert (r.entry_id, r.partner_id, r.alive, r.plays, r.bitrate, r.bitrate_count, r.buffer_time, r.referrer) == \
        ("e1", 7, 1, 0, 800, 1, 0.5, "site")
    assert r.parse_status == "ok"


@pytest.mark.parametrize("params,expect", [
    ({"event:eventIndex": "1"}, (1, 0, 0)),
    ({"event:eventType": "2"}, (0, 0, 1)),
    ({"event:eventType": "2", "event:eventIndex": "1"}, (0, 0, 0)),
    ({"event:eventIndex": None}, (0, 0, 0)),
])
def test_flags(spark, params, expect):
    r = one(spark, line(params))
    assert (r.plays, r.alive, r.dvr_alive) == expect
    assert r.bitrate == 800 and r.buffer_time == 0.5


@pytest.mark.parametrize("bitrate,expect", [("-1", (0, 0)), (None, (0, 0)), ("0", (0, 1))])
def test_bitrate(spark, bitrate, expect):
    r = one(spark, line({"event:bitrate": bitrate}))
    assert (r.bitrate, r.bitrate_count) == expect


def test_start_time_alignment(spark):
    rfc = quote("Sun, 15 Dec 2013 16:20:01 GMT")
    r = one(spark, line({"event:startTime": rfc}))
    assert r.offset_seconds == 4 and r.event_time == datetime(2013, 12, 15, 16, 30, 10)
    r = one(spark, line({"event:startTime": quote("Sun, 15 Dec 2013 16:20:09 GMT")},
                        when="15/Dec/2013:11:00:02 -0500"))
    assert r.offset_seconds == -4 and r.event_time == datetime(2013, 12, 15, 15, 59, 50)
    assert one(spark, line({"event:startTime": "1387124401000"})).offset_seconds == 0
    assert one(spark, line({"event:startTime": quote("2013-12-15T16:20:01Z")})).offset_seconds == 0


def test_decoding_rules(spark):
    assert one(spark, line(raw="service=LiveStats&action=collect&event%3AentryId=e1")).entry_id == "e1"
    assert one(spark, line({"event:referrer": "a%3Fx%3D1%26y%3D2"})).referrer == "a?x=1"
    assert one(spark, line({"event:referrer": "a%2Bb"})).referrer == "a b"
    r = one(spark, line(extra="&event:entryId=e2&novalue"))
    assert r.entry_id == "e2"


def test_bad_escape_keeps_raw_request(spark):
    # The whole request keeps its raw text; the bad piece alone is dropped.
    r = one(spark, line({"event:playerState": "%zzbuffering", "event:referrer": "a%2Fb"}))
    assert r.reason is None and r.referrer == "a/b" and r.entry_id == "e1"


def test_bad_number_stops_reading(spark):
    r = one(spark, line({"event:bitrate": "1.5"}))
    assert r.parse_status == "bad_number"
    assert (r.entry_id, r.partner_id, r.buffer_time) == ("e1", 7, 0.5)
    assert (r.bitrate, r.bitrate_count, r.referrer, r.alive, r.plays) == (0, 0, "N/A", 0, 0)
    for bad in ["NaN", "Infinity", "", " 1"]:
        assert one(spark, line({"event:bufferTime": bad})).parse_status == "bad_number"


def test_rejects(spark):
    rows = parse(spark, line(status="500"), line(raw="service=other&action=x"), "junk text",
                 line(ip="2001:db8::1"), line(when="15/Mrz/2013:11:30:08 -0500"), "").orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, "not_beacon", "unmatched", "unmatched", "bad_time", "unmatched"]


def test_params_map_last_wins(spark):
    df = parse(spark, line(extra="&event:entryId=e2")).transform(with_params_map)
    assert df.collect()[0].params["event:entryId"] == "e2"


def test_geolocate_edges(spark):
    # A made-up two-block database: [0, 10.0.0.0) unknown, [10.0.0.0, 10.0.1.0) known.
    blocks = spark.createDataFrame(
        [(0, "-", "-", "-", "-", 0.0, 0.0, None, "-", None, None, None),
         (167772160, "XX", "LAND", "R", "TOWN", 1.0, 2.0, None, "+00:00", None, None, None),
         (167772416, "YY", "OTHER", "R", None, 3.0, 4.0, None, "+00:00", None, None, None)],
        "ip_from long, country_code string, country_name string, region string, city string, latitude double, "
        "longitude double, zip_code string, time_zone string, isp string, domain string, usage_type string")
    ranges = build_ip_ranges(blocks)
    assert [r.ip_to for r in ranges.orderBy("ip_from").collect()] == [167772160, 167772416, 4294967296]
    ips = spark.createDataFrame([("10.0.0.0",), ("10.0.0.255",), ("10.0.1.0",), ("1.2.3",), ("9.9.9.9",),
                                 ("300.1.1.1",)], "ip string")
    got = {r.ip: (r.country, r.city) for r in geolocate(ips, ranges).collect()}
    assert got == {"10.0.0.0": ("LAND", "TOWN"), "10.0.0.255": ("LAND", "TOWN"), "10.0.1.0": ("OTHER", "N/A"),
                   "1.2.3": ("N/A", "N/A"), "9.9.9.9": ("-", "-"), "300.1.1.1": ("N/A", "N/A")}


def test_repeated_block_start_fails(spark):
    blocks = spark.createDataFrame([(0, "A"), (0, "B")], "ip_from long, country_name string") \
        .withColumn("city", F.lit(None).cast("string"))
    with pytest.raises(ValueError):
        build_ip_ranges(blocks)


def test_events_plan_is_hash_join_without_python(spark, sf0001):
    from livebeat.plans.ingest import source_events
    plan = source_events(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_copies_of_a_line_count_once(spark):
    rows = [("f-20131215160000", 1, line()), ("f-20131215160000", 1, line()), ("f-20131215160000", 2, line())]
    lines = spark.createDataFrame(rows, "file_id string, line_no int, value string")
    blocks = spark.createDataFrame([(0, "-", "-")], "ip_from long, country_name string, city string")
    assert logs_to_events(lines, build_ip_ranges(blocks)).count() == 2


def test_request_ends_at_the_first_quote_that_fits(spark):
    # Made-up requests with quotes inside, in front, and before a status without a field.
    head = '1.2.3.4 [15/Dec/2013:11:30:08 -0500] '
    rows = parse(spark, head + '"GET "a" 12 "b" 200 "-" 200 "-"', head + '"" x" 200 "-"', head + '"GET /a" 200 ""',
                 "\x01" + head + '"GET /a" 200 "-"').orderBy("line_no").collect()
    assert [row.request for row in rows] == ['GET "a" 12 "b', '" x', None, None]
    assert [row.matched for row in rows] == [True, True, False, False]


def test_escapes_left_after_decoding_count_for_keys_and_values(spark):
    assert one(spark, line(extra="&event%253AentryId=e2")).entry_id == "e2"
    assert one(spark, line(extra="&event:entryId=%25zz")).entry_id == "e1"
    assert one(spark, line(extra="&event:entryId=a%2Bb=c&event:entryId")).entry_id == "a b=c"


def test_plain_requests_are_parsed_with_one_match_and_no_pairs(spark):
    plan = parse(spark, line()).select("entry_id", "matched")._jdf.queryExecution().optimizedPlan().toString()
    # The line pattern stands in the plan once, and pairs are made only where escapes are left.
    assert plan.count("[A-Za-z0-9_:/]+") <= 1
    assert "substring_index(concat(&, decoded" in plan
