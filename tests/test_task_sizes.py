"""Plans whose tasks follow the data and not the session's settings."""
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from livebeat.operators import parse
from livebeat.operators.geo import RangeLookup, build_ip_ranges
from livebeat.operators.snapshots import Change
from livebeat.plans import ingest, quality
from livebeat.sources.geo import read_ip_blocks
from livebeat.sources.tables import read_log_lines
from livebeat.streaming import service
from livebeat.streaming.service import SIZED_BY_DATA, sized_by_data


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_range_lookup_is_cached_in_few_parts(spark, many_partitions):
    ranges = spark.range(200).selectExpr("id << 16 AS ip_from", "(id + 1) << 16 AS ip_to", "'X' AS country_name", "'Y' AS city")
    lookup = RangeLookup(ranges.repartition("ip_from"))
    assert lookup.rows == 200
    assert lookup.table.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_cached_rows_of_a_small_batch_lie_in_few_parts(spark, many_partitions):
    before = {name: spark.conf.get(name) for name in SIZED_BY_DATA}
    with sized_by_data(spark):
        rows = spark.range(50).dropDuplicates(["id"]).persist()
        assert rows.count() == 50
        assert rows.rdd.getNumPartitions() < 10
    rows.unpersist()
    assert {name: spark.conf.get(name) for name in SIZED_BY_DATA} == before


def test_addresses_are_not_filtered_by_parsing_lines_again(spark, sf0001):
    plan = quality.geolocate_addresses_view(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_lines_are_dealt_over_all_cores(spark):
    dealt = ingest.deal(spark.range(0, 8000, 1, 1))
    sizes = [row[1] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and min(sizes) > 0


def test_a_micro_batch_is_parsed_on_all_cores(spark, monkeypatch, tmp_path):
    parts = []

    def stop(lines):
        parts.append(lines.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(service, "parsed_distinct_lines", stop)
    lines = spark.range(0, 100, 1, 1).selectExpr("'f-20131215160000' AS file_id", "int(id) AS line_no", "'' AS value")
    with pytest.raises(InterruptedError):
        service.AggregationService(spark, str(tmp_path), None).process(lines, 0)
    assert parts == [spark.sparkContext.defaultParallelism]


def test_tables_of_a_batch_are_written_side_by_side(spark, sf0001, monkeypatch, tmp_path):
    met, write = Barrier(3), Change._write

    def meeting(change, name, *given):
        if name in ("events", "rejects", "entry_10s"):
            met.wait(60)
        return write(change, name, *given)

    monkeypatch.setattr(Change, "_write", meeting)
    run = service.AggregationService(spark, str(tmp_path), RangeLookup(build_ip_ranges(read_ip_blocks(spark, sf0001))))
    run.process(read_log_lines(spark, sf0001), 0)
    assert run.events().count() > 0 and run.rejects().count() > 0


def test_lines_with_parameters_are_parsed_in_small_parts(spark, sf0001, monkeypatch):
    whole = quality.extract_request_params_view(spark, sf0001).count()
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 10)
    found = quality.extract_request_params_view(spark, sf0001)
    sizes = [row[1] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == whole and max(sizes) < 40


def test_a_later_batch_reuses_the_parsing_columns(spark, sf0001, monkeypatch):
    lines = read_log_lines(spark, sf0001)
    first = parse.parse_lines(lines)
    monkeypatch.setattr(parse, "strict_int", None)  # building the columns again would call it
    assert parse.parse_lines(lines).schema == first.schema


def test_stored_and_new_rows_are_summed_in_one_step(spark, sf0001, monkeypatch, tmp_path):
    plans, write = {}, Change._write

    def noting(change, name, rows, hour):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(change, name, rows, hour)

    run = service.AggregationService(spark, str(tmp_path), RangeLookup(build_ip_ranges(read_ip_blocks(spark, sf0001))))
    lines = read_log_lines(spark, sf0001)
    run.process(lines.where("line_no % 2 = 0"), 0)
    monkeypatch.setattr(Change, "_write", noting)
    run.process(lines.where("line_no % 2 = 1"), 1)
    for name in service.SUMMED_TABLES:
        assert plans[name].split("InMemoryRelation")[0].count("Aggregate ") == 1
