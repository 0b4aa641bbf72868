"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.llm.common import documents, split_at_blanks, vocabulary_file

PART_CHARS = 400
BATCH_BYTES = 1 << 20
CONTEXT_TOKENS = 4096


@lru_cache(maxsize=2)
def _processor(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def balanced_batches(texts: Iterable[str | None], part_chars: int = PART_CHARS,
                     batch_bytes: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Cut texts into parts and group them into batches of about equal size.

    Yields the row number of each part and the parts. A later part loses its
    first blank, which the vocabulary puts before every text it encodes.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for number, part in enumerate(split_at_blanks(text or "", part_chars)):
            rows.append(row)
            parts.append(part[1:] if number else part)
            size += len(part)
            if size >= batch_bytes:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def token_count(text: Column, model: str) -> Column:
    """Number of tokens the piece vocabulary in file ``model`` gives a text.

    Equals the length of the library's encoding of the whole text, without
    begin and end marks. A null or empty text has 0 tokens.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for rows, parts in balanced_batches(x.as_py() for x in texts):
            lengths = [len(ids) for ids in _processor(model).encode(parts, num_threads=1)]
            np.add.at(totals, rows, lengths)
        return pa.array(totals)

    return count(text)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context.

    Repeated rows are counted each on their own; null texts have 0 bytes.
    """
    model = vocabulary_file("piece_bpe_32k.model")
    counted = documents(spark, folder).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
