"""Stored tables that change in one step.

Each table is a set of Parquet folders by hour. A small manifest names the
folders that count, for all tables together. A change writes new folders first,
which nobody reads yet, and then adds the next manifest; a job stopped before
that leaves the tables as they were, and one stopped after it is complete. Jobs
that may run again note what they have done in the same manifest.

One job at a time may change the tables of a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from livebeat.operators.store import PARTITION, hour_key
from livebeat.session import stored as saved


class SnapshotStore:
    """Tables below one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(status.getPath().getName() for status in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def manifest(self) -> dict:
        """The newest manifest: its number, each table's schema and folders by hour, and notes."""
        numbers = [name for name in self._names("manifests") if name.isdigit()]
        if not numbers:
            return {"number": 0, "tables": {}, "notes": {}}
        stream = self._fs.open(self._path(f"{self.root}/manifests/{numbers[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def change(self) -> Change:
        """Begin a change of the tables as they are now."""
        return Change(self, self.manifest())

    def read(self, name: str, hours: Iterable[str] | None = None) -> DataFrame | None:
        """A table, or only the files of some hours; None if it was never written."""
        return self.change().read(name, hours)

    def hours(self, name: str) -> dict[str, list[str]]:
        """The hours (yyyyMMddHH) of a table that have files, with the folders of each."""
        return self.change().hours(name)

    def note(self, key: str, default=None):
        """What an earlier change noted under ``key``."""
        return self.manifest()["notes"].get(key, default)

    def clean(self) -> None:
        """Delete what this object wrote and no table needs any more.

        Data frames read before the last change fail afterwards.
        """
        self._delete_all_but(self.manifest())

    def _delete_all_but(self, *manifests: dict) -> None:
        used = {folder for manifest in manifests for table in manifest["tables"].values()
                for folders in table["hours"].values() for folder in folders}
        used |= {f"manifests/{manifest['number']:012d}" for manifest in manifests}
        for path in self.made - used:
            self._fs.delete(self._path(f"{self.root}/{path}"), True)
        self.made &= used


class Change:
    """New contents of some tables, which become visible together."""

    def __init__(self, store: SnapshotStore, manifest: dict):
        self.store, self.before = store, manifest
        self.after = json.loads(json.dumps(manifest))

    def hours(self, name: str) -> dict[str, list[str]]:
        return self.after["tables"].get(name, {"hours": {}})["hours"]

    def read(self, name: str, hours: Iterable[str] | None = None) -> DataFrame | None:
        """A table with this change's own files; None if it was never written."""
        if name not in self.after["tables"]:
            return None
        stored = self.hours(name)
        chosen = stored if hours is None else set(hours) & set(stored)
        return self.read_parts(name, [part for hour in sorted(chosen) for part in stored[hour]])

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Only some of a table's folders, such as those just added."""
        schema, spark = T.StructType.fromJson(self.after["tables"][name]["schema"]), self.store.spark
        if not parts:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self.store.root}/{part}" for part in parts))

    def _write(self, name: str, rows: DataFrame, hour: Column | None) -> dict[str, str]:
        """Write rows into a new folder by hour; returns the part of each hour."""
        key = hour_key(F.col("event_time")) if hour is None else hour
        folder = f"{name}/{uuid.uuid4().hex}"
        (rows.withColumn(PARTITION, F.coalesce(key, F.lit("none"))).hint("rebalance", F.col(PARTITION))
         .write.partitionBy(PARTITION).parquet(f"{self.store.root}/{folder}"))
        parts = {part.partition("=")[2]: f"{folder}/{part}" for part in self.store._names(folder)
                 if part.startswith(f"{PARTITION}=")}
        self.store.made.update(parts.values())
        self.after["tables"].setdefault(name, {"hours": {}})["schema"] = rows.schema.jsonValue()
        return parts

    def add(self, name: str, rows: DataFrame, hour: Column | None = None) -> list[str]:
        """Add rows to a table; returns their hours. ``hour`` defaults to that of ``event_time``."""
        parts = self._write(name, rows, hour)
        for key, part in parts.items():
            self.hours(name).setdefault(key, []).append(part)
        return sorted(parts)

    def replace(self, name: str, rows: DataFrame, hours: Iterable[str] = (), hour: Column | None = None) -> list[str]:
        """Let ``rows`` be all that their hours hold; of ``hours``, those without rows become empty."""
        parts = self._write(name, rows, hour)
        self.drop(name, hours)
        self.hours(name).update({key: [part] for key, part in parts.items()})
        return sorted(parts)

    def merge(self, name: str, rows: DataFrame, how: Callable[[DataFrame, DataFrame], DataFrame],
              hours: Sequence[str] | None = None) -> list[str]:
        """Replace the hours of ``rows`` by what ``how`` makes of stored and new rows; returns these hours."""
        if hours is None:
            rows = saved(rows, "new-rows")
            hours = [row[0] for row in rows.select(hour_key(F.col("event_time"))).distinct().collect()]
        old = self.read(name, hours)
        return self.replace(name, rows if old is None else how(old, rows), hours)

    def drop(self, name: str, hours: Iterable[str]) -> None:
        for hour in hours:
            self.hours(name).pop(hour, None)

    def note(self, key: str, value) -> None:
        """Keep a small value (text, number or list) beside the tables."""
        self.after["notes"][key] = value

    def publish(self) -> None:
        """Make the change visible, then delete this object's files that neither
        the new nor the last manifest names."""
        store, number = self.store, self.before["number"] + 1
        self.after["number"] = number
        name, draft = f"manifests/{number:012d}", f"manifests/draft-{uuid.uuid4().hex}"
        stream = store._fs.create(store._path(f"{store.root}/{draft}"), False)
        try:
            stream.write(bytearray(json.dumps(self.after).encode()))
        finally:
            stream.close()
        target = store._path(f"{store.root}/{name}")
        if store._fs.exists(target) or not store._fs.rename(store._path(f"{store.root}/{draft}"), target):
            raise RuntimeError(f"another job changed the tables in {store.root} meanwhile")
        store.made.add(name)
        store._delete_all_but(self.before, self.after)
