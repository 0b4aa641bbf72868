"""Archived log files: damaged blobs and expiry. The log lines are made up for the test."""

import gzip
import os
import random
import time

import pytest

from livebeat.plans.files import expire_archive
from livebeat.session import run_folder
from livebeat.sources.archive import gunzip_lines, replay_archive

SOURCE = random.Random(3)
LINES = [f"line {number} {SOURCE.random()}" for number in range(20_000)]
BLOB = gzip.compress("\n".join(LINES + [""]).encode())


def damaged(at: int) -> bytes:
    blob = bytearray(BLOB)
    blob[at] ^= 0xFF
    return bytes(blob)


def test_a_wrong_checksum_loses_no_line():
    assert list(gunzip_lines(damaged(len(BLOB) - 6))) == LINES
    assert list(gunzip_lines(damaged(len(BLOB) - 1))) == LINES


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_a_damaged_file_gives_its_lines_up_to_the_damage(share):
    at = int(len(BLOB) * share)
    cut = list(gunzip_lines(BLOB[:at]))
    assert cut == LINES[:len(cut)] and len(cut) > len(LINES) * share * 0.9
    # What follows a flipped byte may still inflate, but to other text.
    found = list(gunzip_lines(damaged(at)))
    assert found[:len(cut) - 1] == LINES[:len(cut) - 1]


def test_members_and_padding():
    members = gzip.compress(b"a\nb") + b"\0\0" + gzip.compress(b"c\n") + gzip.compress(b"")
    assert list(gunzip_lines(members)) == ["a", "bc"]


def test_replay_numbers_every_line(spark):
    archive = spark.createDataFrame([("whole", BLOB), ("empty", b""), ("none", None), ("bad", b"no gzip")],
                                    "file_id string, data binary")
    got = replay_archive(archive).orderBy("line_no").collect()
    assert [(row.file_id, row.line_no, row.value) for row in got] == [("whole", n, line) for n, line in enumerate(LINES, 1)]
    assert replay_archive(archive, spark.createDataFrame([("other",)], "file_id string")).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_expiry_does_not_depend_on_the_local_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        folder = run_folder(spark, "test-expiry")
        archive = spark.sql("""SELECT * FROM VALUES
            ('a', timestamp'2025-03-14 03:10', timestamp'2025-03-14 03:00'), ('b', timestamp'2025-03-14 04:10', timestamp'2025-03-14 04:00'),
            ('c', timestamp'2025-03-14 09:10', timestamp'2025-03-14 09:00') AS t(file_id, stored_at, hour_id)""")
        for name in ("archive", "catalog"):
            archive.write.partitionBy("hour_id").parquet(f"{folder}/{name}")
        now = spark.sql("SELECT timestamp'2025-03-14 09:30'").first()[0]
        left = expire_archive(spark, f"{folder}/archive", f"{folder}/catalog", now)
        assert {row.file_id for row in left.collect()} == {"c"}
        assert {row.file_id for row in spark.read.schema(archive.schema).parquet(f"{folder}/catalog").collect()} == {"c"}
        assert sorted(os.listdir(f"{folder}/archive".removeprefix("file:")))[-1].startswith("hour_id=2025-03-14 09")
    finally:
        monkeypatch.undo()
        time.tzset()
