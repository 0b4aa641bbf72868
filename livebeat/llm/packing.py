"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from livebeat.llm.common import documents, split_at_blanks, vocabulary_file

SEQUENCE_TOKENS = 2048
# A document leaves at most one bin open, so this is far more than a batch of rows
# opens before its short pieces come to fill them; a bin takes some 40 bytes.
OPEN_BINS = 1 << 20
END_ID = 0
PART_CHARS = 20_000

# The vocabulary's rule for cutting a text into stretches before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# The rule looks back from the end of a run of blanks, which fails on very long ones.
# They are cut out first; the rule leaves the last blank to the word that follows.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{20000,}")
ONE_STRETCH = r"(?s).+"

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "sequence_id long, offset long")


@lru_cache(maxsize=4)
def byte_encoder(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file, with its special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def token_ids(text: str | None, ranks: str) -> np.ndarray:
    """Ids of a whole text and the end mark, as unsigned 32-bit numbers."""
    ids, encoder = [], byte_encoder(ranks)
    for part in split_at_blanks(text or "", PART_CHARS):
        start = 0
        for run in LONG_BLANKS.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids.append(encoder.encode_to_numpy(part[start:run.start()], allowed_special="all"))
            ids.append(byte_encoder(ranks, ONE_STRETCH).encode_to_numpy(part[run.start():end]))
            start = end
        ids.append(encoder.encode_to_numpy(part[start:], allowed_special="all"))
    return np.concatenate([*ids, [END_ID]]).astype("<u4")


def cut(length: int, capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: full ones after a first remainder."""
    first = (length - 1) % capacity + 1
    yield 0, first
    for start in range(first, length, capacity):
        yield start, capacity


class OpenBins:
    """Best fit over a fixed number of open bins.

    Bit ``f`` of ``spaces`` is set while an open bin has ``f`` free places, so
    the tightest bin that takes an item is one shift and one lowest bit away.
    When a new bin would exceed the limit, the fullest open bin closes.
    """

    def __init__(self, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_BINS):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.bins = 0, [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """Bin number and offset for an item of ``size`` places."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        left = space - size
        if left:
            self.bins[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.capacity - space


def pack(docs: DataFrame, ranks: str, capacity: int = SEQUENCE_TOKENS,
         open_bins: int = OPEN_BINS) -> DataFrame:
    """Cut and place every document of ``docs`` (doc_id, text); one row per piece.

    Each task packs the documents it reads, in one pass and without a shuffle;
    its sequence ids carry the task's partition number. Within a batch of rows
    the longest pieces go first, which leaves the fewest gaps. A null or empty
    text is one end mark. Repeated rows are packed each on their own, and other
    columns are ignored. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base = TaskContext.get().partitionId() << 36
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = token_ids(text.as_py(), ranks)
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    pieces.append((doc_id, number, start, length, zlib.crc32(ids[start:start + length])))
            rows = []
            for piece in sorted(pieces, key=lambda piece: -piece[3]):
                bin_number, offset = bins.place(piece[3])
                rows.append((*piece, base + bin_number, offset))
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            columns = zip(*rows) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole table ``documents`` into sequences of 2,048 tokens."""
    return pack(documents(spark, folder), vocabulary_file("byte_bpe_50k.tiktoken"))
