"""Jobs stopped between any two writes and run again give what one clean run gives."""

import pytest
from pyspark.sql import functions as F

from livebeat.operators import rollups as R
from livebeat.operators.geo import RangeLookup, build_ip_ranges
from livebeat.operators.snapshots import Change, SnapshotStore
from livebeat.plans import loads
from livebeat.plans.closing import close_hours, deltas_of, read_rollup
from livebeat.plans.ingest import logs_to_events
from livebeat.plans.oracle import ORACLE_SQL
from livebeat.session import run_folder
from livebeat.sources.geo import read_ip_blocks
from livebeat.sources.tables import read_log_lines, read_table
from livebeat.streaming.service import AggregationService
from tests.frames import compare, data_dir, duck
from tests.test_store_laws import KEYS, h, rows


class Stopped(Exception):
    """Stands for a killed job."""


@pytest.fixture
def stop_before(monkeypatch):
    """Stop the next job just before its n-th write; the manifest is the last one."""
    left = [None]

    def stopping(method):
        def run(*args, **kwargs):
            if left[0] is not None:
                left[0] -= 1
                if left[0] < 0:
                    left[0] = None
                    raise Stopped
            return method(*args, **kwargs)
        return run

    for name in ("_write", "publish"):
        monkeypatch.setattr(Change, name, stopping(getattr(Change, name)))
    return lambda number: left.__setitem__(0, number)


def lookup(spark):
    return RangeLookup(build_ip_ranges(read_ip_blocks(spark, data_dir("sf0.001"))))


def sorted_rows(df):
    # Sums of fractions differ in their last digits when they are added in parts.
    return sorted(tuple(round(value, 6) if isinstance(value, float) else value for value in row) for row in df.collect())


def test_a_killed_stream_batch_leaves_no_trace(spark, stop_before):
    ranges, lines = lookup(spark), read_log_lines(spark, data_dir("sf0.001"))
    ids = sorted(row[0] for row in lines.select("file_id").distinct().collect())[:9]
    lines = lines.where(F.col("file_id").isin(ids)).cache()
    service = AggregationService(spark, run_folder(spark, "test-stream"), ranges)
    # Each batch is killed before another of its writes, then runs again. Files come twice
    # and in two parts, as they do when a host sends them again.
    for batch, writes in enumerate([0, 1, 3, 8, 10]):
        some = lines.where(F.col("file_id").isin(ids[2 * batch:2 * batch + 3]) & ((F.col("line_no") % 7 != batch)))
        stop_before(writes)
        with pytest.raises(Stopped):
            service.process(some, batch)
        service = AggregationService(spark, service.store.root.removesuffix("/tables"), ranges)
        service.process(some, batch)
        service.process(some, batch)
    service.process(lines, 5)
    events = logs_to_events(lines, ranges)
    for name, rollup in {"entry_10s": R.entry_10s, "referrer_hourly": R.referrer_hourly, "partner_entries": R.partner_entries}.items():
        want = rollup(events)
        assert sorted_rows(service.table(name).select(*want.columns)) == sorted_rows(want)
    assert service.events().count() == events.count()

    whole = sorted_rows(service.table("entry_hourly"))
    chosen = lines.where(F.col("file_id").isin(ids[3:5]))
    for _ in range(2):
        service.withdraw(chosen.select("file_id"))
        rest = R.entry_hourly(logs_to_events(lines.join(chosen, "file_id", "left_anti"), ranges))
        assert sorted_rows(service.table("entry_hourly").select(*rest.columns)) == sorted_rows(rest)
    service.process(chosen, 6)
    assert sorted_rows(service.table("entry_hourly")) == whole


def test_catching_up_counts_no_file_twice(spark, stop_before):
    folder = data_dir("sf0.001")
    lines, archive, ranges = read_log_lines(spark, folder), read_table(spark, folder, "log_archive"), lookup(spark)
    hour = loads.hour_id(F.col("file_id"))
    first, last = archive.select(F.max(hour), F.max(hour) + F.make_interval(hours=F.lit(1))).first()
    store = loads.open_totals(spark, run_folder(spark, "test-loads"), read_table(spark, folder, "rollup_history"),
                              read_table(spark, folder, "file_ledger"))
    arguments = (lines, archive, ranges, first, last, last)
    for writes in (0, 1, 2):
        stop_before(writes)
        with pytest.raises(Stopped):
            loads.catch_up(store, *arguments)
    ids = {row[0] for row in loads.catch_up(store, *arguments).collect()}
    assert ids and loads.catch_up(store, *arguments).count() == 0

    # The same lines as one table, for the SQL of a plain load.
    archived = loads.replay_archive(archive.join(lines, "file_id", "left_anti"))
    chosen = lines.unionByName(archived).where(F.col("file_id").isin(list(ids))).toPandas()
    con = duck(folder)
    con.register("chosen", chosen)
    con.execute("CREATE OR REPLACE VIEW log_lines AS SELECT * FROM chosen")
    problems = compare(store.read("entry_hourly").drop("written_at"), con, ORACLE_SQL["load_new_files"])
    assert not problems, "\n".join(problems)


def test_closing_hours_keeps_every_delta(spark, stop_before):
    store = SnapshotStore(spark, run_folder(spark, "test-closing"))
    change = store.change()
    for plays in (1, 2, 3):
        change.add(deltas_of("t"), rows(spark, [("a", h(hour), plays, 0, 0, 0, 0, 0.5) for hour in (1, 2)]))
    change.publish()
    before = sorted_rows(read_rollup(store, "t", KEYS))
    for writes in (0, 1):
        stop_before(writes)
        with pytest.raises(Stopped):
            close_hours(store, "t", KEYS, "2025031402")
        assert sorted_rows(read_rollup(store, "t", KEYS)) == before
    assert close_hours(store, "t", KEYS, "2025031402") == ["2025031401"]
    assert close_hours(store, "t", KEYS, "2025031402") == []
    assert sorted_rows(read_rollup(store, "t", KEYS)) == before
    assert {hour: len(parts) for hour, parts in store.hours(deltas_of("t")).items()} == {"2025031402": 3}
    # Late lines of a closed hour open it again.
    change = store.change()
    change.add(deltas_of("t"), rows(spark, [("a", h(1), 4, 0, 0, 0, 0, 0.0)]))
    change.publish()
    assert {row.event_time: row.plays for row in read_rollup(store, "t", KEYS).collect()} == {h(1): 10, h(2): 6}


def test_two_jobs_cannot_change_tables_at_once(spark):
    store = SnapshotStore(spark, run_folder(spark, "test-conflict"))
    one, other = store.change(), store.change()
    one.publish()
    with pytest.raises(RuntimeError):
        other.publish()
