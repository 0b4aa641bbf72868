"""Encode and decode texts with a merge-type piece vocabulary.

For every prefix of a text there is exactly one last token. A token can follow
another only if merging the two tokens' characters gives back those two, so the
last token of a prefix is the one vocabulary match ending there that fits the
last token of the prefix before it. An automaton finds the matches; the table
of last tokens is then read backwards.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.llm.common import documents, vocabulary_file

BLANK = "▁"
# No piece holds a blank after another character, so texts fall apart there.
STRETCH = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
KEPT_STRETCHES = 600_000
KEPT_PAIRS = 1_000_000
LONGEST_KEPT = 64


def stretches(text: str) -> list[str]:
    """Parts of a text with marked blanks that are encoded alone."""
    text = " " + text
    if "  " in text or BLANK in text:
        return STRETCH.findall(text.replace(" ", BLANK))
    return text.replace(" ", " " + BLANK)[1:].split(" ")


class KnownStretches(dict):
    """Ids by stretch; works out those it doesn't hold."""

    def __init__(self, work_out: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        ids = self.work_out(stretch)
        if len(stretch) <= LONGEST_KEPT:
            if len(self) >= KEPT_STRETCHES:
                self.clear()
            self[stretch] = ids
        return ids


class PieceCodec:
    """One vocabulary; remembers the ids of stretches and the pairs it tested."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.scores, self.byte_ids, self.spelled = {}, {}, {}, []
        self.matches = ahocorasick.Automaton()
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.byte_ids[int(piece[3:5], 16)] = number
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number):
                self.spelled.append(b"")
            else:
                self.ids[piece] = number
                self.scores[piece] = model.get_score(number)
                self.spelled.append(piece.replace(BLANK, " ").encode())
                if len(piece) > 1:
                    # With each piece, whether it fits the tokens it was tested after.
                    self.matches.add_word(piece, (len(piece) - 1, piece, {}))
        self.matches.make_automaton()
        self.known, self.tested = KnownStretches(self.stretch_ids), 0

    def merge(self, text: str) -> list[str]:
        """Merge characters, best-scored neighbours first; used to test pairs."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str, tested: dict[str, bool]) -> bool:
        """Test whether ``piece`` can follow ``before`` (empty at a text's start)."""
        if self.tested >= KEPT_PAIRS:
            for _, _, pairs in self.matches.values():
                pairs.clear()
            self.tested = 0
        found = self.merge(before + piece) == ([before, piece] if before else [piece])
        tested[before] = found
        self.tested += 1
        return found

    def stretch_ids(self, stretch: str) -> tuple[int, ...]:
        """Ids of a stretch, from its table of last tokens.

        Characters outside the vocabulary become byte ids.
        """
        last, done = ["", *stretch], -1
        for end, (back, piece, tested) in self.matches.iter(stretch):
            if end != done:
                before = last[end - back]
                fits = tested.get(before)
                if fits or fits is None and self.fits(before, piece, tested):
                    last[end + 1] = piece
                    done = end
        ids, at, numbers = [], len(stretch), self.ids
        while at:
            piece = last[at]
            if piece in numbers:
                ids.append(numbers[piece])
            else:
                ids.extend(map(self.byte_ids.get, reversed(piece.encode())))
            at -= len(piece)
        return tuple(reversed(ids))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for a null or empty one."""
        if not text:
            return []
        return list(chain.from_iterable(map(self.known.__getitem__, stretches(text))))

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the blank that encoding puts first."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file, kept by each worker."""
    return PieceCodec(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Ids (array of int) of a text; an empty array for a null or empty text."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([codec(model).encode(text.as_py()) for text in texts], pa.list_(pa.int32()))

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of an array of ids; empty for null."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([codec(model).decode(row.as_py() or []) for row in rows], pa.string())

    return decode(ids)


def round_trip_digests(text: Column, model: str) -> Column:
    """Token count and SHA-256 digests of a text's ids and of their decoding."""
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        pieces, rows = codec(model), []
        written = [str(number) for number in range(len(pieces.spelled))]
        for text in texts:
            ids = pieces.encode(text.as_py())
            rows.append((len(ids),
                         hashlib.sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(pieces.decode(ids).encode()).hexdigest()))
        counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests stand for ids and texts."""
    digests = round_trip_digests(F.col("text"), vocabulary_file("piece_bpe_32k.model"))
    return documents(spark, folder).select("doc_id", digests.alias("d")).select("doc_id", "d.*")
