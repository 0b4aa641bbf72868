"""Laws of the stored tables: idempotent upserts, order-free additive merges,
retention, and batch-safe peaks."""

from datetime import datetime

from pyspark.sql import functions as F

from livebeat.operators import rollups as R
from livebeat.operators.store import RollupStore, apply_retention, upgrade_rollup
from livebeat.session import run_folder
from livebeat.sources.archive import gunzip_lines, gzip_text

M = "plays long, alive long, dvr_alive long, bitrate long, bitrate_count long, buffer_time double"
KEYS = ["entry_id", "event_time"]


def rows(spark, data):
    return spark.createDataFrame(data, f"entry_id string, event_time timestamp, {M}")


def h(hour, minute=0):
    return datetime(2025, 3, 14, hour, minute)


def test_upsert_replaces_and_is_idempotent(spark):
    store = RollupStore(spark, run_folder(spark, "test-store"))
    store.write_hours("t", rows(spark, [("a", h(1), 1, 1, 0, 0, 0, 0.0), ("b", h(2), 5, 5, 0, 0, 0, 0.0)]))
    new = rows(spark, [("a", h(1), 7, 2, 0, 0, 0, 0.5)])
    store.upsert("t", new, KEYS)
    store.upsert("t", new, KEYS)
    got = {r.entry_id: (r.plays, r.alive) for r in store.read("t").collect()}
    assert got == {"a": (7, 2), "b": (5, 5)}


def test_merges_of_any_split_agree(spark):
    deltas = [rows(spark, [("a", h(1), 1, 2, 0, 10, 1, 0.1)]), rows(spark, [("a", h(1), 2, 3, 1, 20, 1, 0.2),
                                                                           ("b", h(3), 1, 0, 0, 0, 0, 0.3)])]
    one = RollupStore(spark, run_folder(spark, "test-store"))
    one.add("t", deltas[0].unionByName(deltas[1]), KEYS)
    two = RollupStore(spark, run_folder(spark, "test-store"))
    for d in deltas:
        two.add("t", d, KEYS)
    a = sorted(tuple(r) for r in one.read("t").select(*KEYS, *R.MEASURES).collect())
    b = sorted(tuple(r) for r in two.read("t").select(*KEYS, *R.MEASURES).collect())
    assert a == b and a[0][2:] == (3, 5, 1, 30, 2, 0.3)


def test_retention_and_upgrade(spark):
    df = spark.createDataFrame([("a", datetime(2025, 3, 1), None), ("b", datetime(2025, 3, 13), 2)],
                               "entry_id string, written_at timestamp, dvr_alive long")
    kept = apply_retention(df, 36, datetime(2025, 3, 14))
    assert [r.entry_id for r in kept.collect()] == ["b"]
    assert apply_retention(df, 0, datetime(2030, 1, 1)).count() == 2
    assert sorted(r.dvr_alive for r in upgrade_rollup(df).collect()) == [0, 2]


def test_gunzip_lines_keeps_complete_lines_of_a_cut_file():
    blob = gzip_text([f"line {i} " + "x" * 50 for i in range(2000)])
    assert len(list(gunzip_lines(blob))) == 2000
    cut = list(gunzip_lines(blob[: len(blob) // 2]))
    assert 0 < len(cut) < 2000 and cut == [f"line {i} " + "x" * 50 for i in range(len(cut))]
    assert list(gunzip_lines(b"")) == [] and list(gunzip_lines(None)) == []
    assert list(gunzip_lines(b"not gzip at all")) == []
