"""Archived gzip log files: gathering a folder into a table, and replaying
archived files as lines.

Decompression is the only per-row Python.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from livebeat.schemas import LOG_LINES
from livebeat.sources.catalog import hour_id

# Compressed bytes read, and text bytes given back, in one step of inflating.
READ_BYTES = 1 << 16
TEXT_BYTES = 1 << 20
LINES_AT_ONCE = 10_000


def inflate(blob: bytes) -> Iterator[bytes | None]:
    """Text of all gzip members of a blob, in pieces of bounded size.

    A damaged or cut stream gives all that inflates up to the first bad byte, and
    then None. A wrong checksum thus costs no text.
    """
    at, step = 0, READ_BYTES
    while at < len(blob):
        inflater = zlib.decompressobj(wbits=31)
        while not inflater.eof:
            if at == len(blob):
                yield inflater.flush()
                yield None
                return
            before, part = inflater.copy(), blob[at:at + step]
            try:
                text = inflater.decompress(part, TEXT_BYTES)
            except zlib.error:
                if step == 1:
                    yield None
                    return
                # The text of a failed step is lost: read up to the bad byte in smaller ones.
                inflater, step = before, step // 2
                continue
            at += len(part) - len(inflater.unconsumed_tail) - len(inflater.unused_data)
            yield text
        # Zeros may pad the end of a member.
        while blob[at:at + 1] == b"\0":
            at += 1


def gunzip_lines(blob: bytes | None) -> Iterator[str]:
    """Lines of a gzip blob. A stream cut short yields its complete lines only;
    an intact one yields every line (a final newline adds no empty line)."""
    rest = b""
    for text in inflate(blob or b""):
        if text is None:
            return
        *lines, rest = (rest + text).split(b"\n")
        for line in lines:
            yield line.decode("utf-8", errors="replace")
    if rest:
        yield rest.decode("utf-8", errors="replace")


@F.pandas_udf(T.LongType())
def _blob_line_count(blobs: pd.Series) -> pd.Series:
    return blobs.map(lambda blob: sum(1 for _ in gunzip_lines(blob))).astype("int64")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, data in zip(batch["file_id"], batch["data"]):
            for some in batched(enumerate(gunzip_lines(data.as_py()), 1), LINES_AT_ONCE):
                numbers, lines = zip(*some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id.as_py()] * len(some), pa.string()), pa.array(numbers, pa.int32()), pa.array(lines)],
                    names=["file_id", "line_no", "value"])


def replay_archive(archive: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Lines of the chosen archived files (all when ``ids`` is None).

    Unknown ids give nothing; a corrupt or cut file gives its readable lines
    and never fails the job. Lines leave a file in batches, so a task holds one
    blob and some of its lines, however long the file is.
    """
    chosen = archive if ids is None else archive.join(ids.select("file_id").distinct(), "file_id", "left_semi")
    return chosen.select("file_id", "data").mapInArrow(_replay, LOG_LINES)


def read_gz_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rotated log files ``<file_id>.gz`` of a folder as (file_id, data)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz")
             .option("recursiveFileLookup", "true").load(folder))
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(F.regexp_replace(name, r"\.gz$", "").alias("file_id"), F.col("content").alias("data"))


def archive_files(files: DataFrame) -> DataFrame:
    """Archive rows: file id, the hour it is filed under, its line count and bytes."""
    return files.select("file_id", hour_id(F.col("file_id")).alias("hour_id"),
                        _blob_line_count(F.col("data")).alias("lines"), "data")


def write_archive(archive: DataFrame, path: str) -> None:
    archive.write.mode("overwrite").partitionBy("hour_id").parquet(path)


def gzip_text(lines: list[str]) -> bytes:
    """Gzip bytes of lines, each ended by a newline."""
    return gzip.compress("".join(f"{line}\n" for line in lines).encode("utf-8"))
