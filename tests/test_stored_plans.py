"""Stored tables: reports read only their hours, files follow the data's size,
and new rows are computed once."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from livebeat.operators.store import RollupStore
from livebeat.plans.reports import in_hour_range, in_time_range
from livebeat.session import run_folder
from tests.test_store_laws import KEYS, h, rows

DAY = int((datetime(2025, 3, 14) - datetime(1970, 1, 1)).total_seconds())


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def filled(spark) -> RollupStore:
    store = RollupStore(spark, run_folder(spark, "test-store"))
    store.write_hours("t", rows(spark, [(entry, h(hour), 1, 1, 0, 0, 0, 0.0) for entry in "abcdefgh" for hour in (1, 2, 3)])
                      .repartition(8))
    return store


def test_a_range_reads_only_its_hours(spark):
    from_s, to_s = DAY + 2 * 3600, DAY + 3 * 3600 - 1
    found = in_time_range(filled(spark).read_range("t", from_s, to_s), from_s, to_s)
    assert {row["event_time"] for row in found.collect()} == {h(2)}
    assert "PartitionFilters: [isnotnull(hour" in plan(found)
    assert "GreaterThanOrEqual(event_time" in plan(found)
    assert {row["event_time"] for row in in_hour_range(filled(spark).read("t"), DAY + 3600, DAY + 7200).collect()} == {h(2)}


def test_an_hour_has_as_many_files_as_its_size_asks_for(spark):
    folder = Path(filled(spark).path("t").removeprefix("file:"))
    assert [len(list(hour.glob("*.parquet"))) for hour in sorted(folder.glob("hour=*"))] == [1, 1, 1]


def test_new_rows_are_computed_once(spark):
    store, seen = filled(spark), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        seen.add(1)
        return value

    new = rows(spark, [("a", h(1), 5, 1, 0, 0, 0, 0.0)]).withColumn("plays", counted("plays"))
    assert store.add("t", new, KEYS) == ["2025031401"]
    assert seen.value == 1
    store.upsert("t", new, KEYS)
    assert seen.value == 2
    assert {row["entry_id"]: row["plays"] for row in store.read("t", ["2025031401"]).collect()}["a"] == 5
