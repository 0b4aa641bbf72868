"""Nothing is lost at the edges: large and tiny numbers, later gzip members, empty sides."""

import gzip
from datetime import datetime, timedelta

import pyspark.sql.functions as F

from livebeat.functions.numbers import strict_double, strict_int
from livebeat.operators.rollups import buffer_sum
from livebeat.plans import files, ingest, requests, rollup_jobs
from livebeat.sources.archive import gunzip_lines
from livebeat.sources.tables import read_log_lines


def total(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "buffer_time double").agg(buffer_sum()).first()[0]


def test_buffering_sums_lose_no_value(spark):
    assert total(spark, 1e30, 1.0) == 1e30 + 1.0
    assert total(spark, 1e30) == 1e30
    assert total(spark, 1e-10) == 1e-10
    assert total(spark, 0.1, 0.2, 0.3) == 0.6
    assert total(spark, 0.12345678901234567, 1.0) == 1.12345678901234567
    assert total(spark, None, 2.5) == 2.5
    assert total(spark, None) is None


def test_all_gzip_members_are_read():
    assert list(gunzip_lines(gzip.compress(b"a\nb\n") + gzip.compress(b"c\n"))) == ["a", "b", "c"]
    assert list(gunzip_lines(gzip.compress(b"a\nb\n") + gzip.compress(b"c\n" * 50)[:-9])) [:2] == ["a", "b"]
    assert list(gunzip_lines(b"")) == []


def test_numbers_do_not_end_in_a_newline(spark):
    row = spark.createDataFrame([("12\n", "12")], "bad string, good string").select(
        strict_int(F.col("bad")), strict_double(F.col("bad")), strict_int(F.col("good"))).first()
    assert tuple(row) == (None, None, 12)


def test_a_repeated_id_of_a_request_counts_once(spark):
    found = requests._ids(spark.createDataFrame([(1, "a,b,a,")], "request_id long, entry_ids string"))
    assert sorted(row["entry_id"] for row in found.collect()) == ["a", "b"]


def test_tables_without_events_or_rejects(spark, sf0001, tmp_path):
    blocks = spark.read.parquet(f"{sf0001}/ip_blocks.parquet")
    lines = read_log_lines(spark, sf0001)
    parsed = ingest.parsed_distinct_lines(lines)
    bad = lines.join(ingest.rejects_from_parsed(parsed).select("file_id", "line_no"), ["file_id", "line_no"], "left_semi")
    good = lines.join(bad, ["file_id", "line_no"], "left_anti")
    for name, chosen, events, rejects in (("bad", bad, False, True), ("good", good, True, False), ("none", lines.limit(0), False, False)):
        folder = str(tmp_path / name)
        blocks.write.parquet(f"{folder}/ip_blocks.parquet")
        chosen.select("file_id", "line_no", "value").write.parquet(f"{folder}/log_lines.parquet")
        assert (ingest.logs_to_events_job(spark, folder).count() > 0) == events
        assert (ingest.quarantine_job(spark, folder).count() > 0) == rejects
        if not events:
            assert rollup_jobs.run_aggregation_cycle(spark, folder).count() == 0


def test_cycle_names_its_seven_tables(spark, sf0001):
    assert {row["table_name"] for row in rollup_jobs.run_aggregation_cycle(spark, sf0001).collect()} == {
        "rollup_entry_10s", "rollup_entry_hourly", "rollup_location_10s", "rollup_referrer_hourly",
        "rollup_partner_hourly", "rollup_entry_hourly_peak", "rollup_partner_entries"}


def test_archive_and_catalog_agree_after_expiry(spark, tmp_path):
    hour = datetime(2025, 3, 14, 3)
    rows = [("w1-20250314030500", hour, hour), ("w1-20250314031000", hour, hour + timedelta(minutes=30)),
            ("w1-20250314040500", hour + timedelta(hours=1), hour + timedelta(hours=1)), ("odd", None, hour)]
    archive, catalog = str(tmp_path / "archive"), str(tmp_path / "catalog")
    table = spark.createDataFrame(rows, "file_id string, hour_id timestamp, stored_at timestamp")
    table.write.partitionBy("hour_id").parquet(archive)
    table.drop("stored_at").write.partitionBy("hour_id").parquet(catalog)
    for hours, left in ((3, [rows[1][0], rows[2][0]]), (3.5, [rows[2][0]]), (5, [])):
        kept = files.expire_archive(spark, archive, catalog, hour + timedelta(hours=hours))
        assert sorted(row["file_id"] for row in kept.collect()) == left
        stored = spark.read.schema("file_id string, hour_id timestamp").parquet(catalog)
        assert sorted(row["file_id"] for row in stored.collect()) == left
