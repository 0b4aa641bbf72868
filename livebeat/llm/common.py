"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# A single blank between two characters that are not blanks (U+2581 is the
# mark that piece vocabularies write for a blank).
LONE_BLANK = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` of an input folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_at_blanks(text: str, size: int) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters, each cut at a lone blank.

    The blank stays at the start of the later part. No token of the supported
    vocabularies reaches over such a place, so parts can be encoded alone.
    A text without lone blanks stays whole.
    """
    start = 0
    while len(text) - start > size:
        found = LONE_BLANK.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]
