"""Quality rules from how well a public vocabulary fits a text.

Prose splits into few, varied tokens. Shouted, mangled or machine-made text
needs more tokens per character, falls back to bytes or repeats itself. Three
measures show that: characters per token, the share of byte tokens, and the
entropy of the tokens. A text is rejected if a measure lies far outside what is
usual for texts of its language and length in the whole corpus.
"""

from __future__ import annotations

import math
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.llm.common import documents, vocabulary_file
from livebeat.session import stored

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# How many spreads (for normal data: standard deviations) a text may lie below
# and above the usual value of a measure; None where that side tells nothing.
BAND_REACH = {"chars_per_token": (5.0, 5.0), "byte_share": (None, 5.0), "token_entropy": (3.0, None)}
# Differences this small never reject a text.
BAND_SLACK = {"chars_per_token": 0.05, "byte_share": 0.05, "token_entropy": 0.01}
KEPT_WORDS = 600_000
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
MEASURES = tuple(BAND_REACH)

BASE_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "n_tokens long, chars_per_token double, byte_share double, token_entropy double")


class WordTokens:
    """Ids of words, each encoded once; a word's ids are 16-bit numbers in bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(number) for number in range(size)])
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        new = [word for word in set(words) if word not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = list(set(words))
        for word, ids in zip(new, self.model.encode([word.decode() for word in new], num_threads=1)):
            self.known[word] = array("H", ids).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint16)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The vocabulary of a file, kept by each worker."""
    return WordTokens(path)


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            for start in (before, at):
                covered[start] += 1
                covered[start + size] -= 1
    return int(np.count_nonzero(covered.cumsum()))


def entropy_share(ids: np.ndarray) -> float:
    """Entropy of ids, as a share of the most that so many ids could have."""
    if len(ids) < 2:
        return 1.0
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return float(-(share * np.log(share)).sum() / math.log(min(len(ids), len(counts))))


def measure(text: str | None, tokens: WordTokens) -> tuple:
    """Base counts and fertility measures of one text (see ``BASE_TYPE``)."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()]
    chars = len(text) - sum(map(text.count, BLANKS))
    ids = tokens.ids(words)
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(ids),
            chars / len(ids) if len(ids) else None,
            float(tokens.is_byte[ids].mean()) if len(ids) else None,
            entropy_share(ids) if len(ids) else None)


def fertility(text: Column, model: str) -> Column:
    """Struct of a text's measures; a text without words has zeros and nulls."""
    names = [field.split()[0] for field in BASE_TYPE.split(", ")]

    @F.arrow_udf(BASE_TYPE)
    def measures(texts: pa.Array) -> pa.Array:
        rows = [measure(text.as_py(), word_tokens(model)) for text in texts]
        columns = zip(*rows) if rows else [[] for _ in names]
        kinds = [pa.int64()] * 6 + [pa.float64()] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return measures(text)


def judge(measured: DataFrame, reach: dict = BAND_REACH, slack: dict = BAND_SLACK) -> DataFrame:
    """Add ``kept``: the base rules hold and every measure lies in its band.

    A language's usual value is a line over the logarithm of the token count,
    fitted on all its texts that pass the base rules. Values of longer texts
    are means of more tokens and vary less, so the band narrows with the
    square root of the count; its width comes from the quartiles. Each text
    (``text_key``) counts once there, as many copies of one would otherwise
    make its own values the only usual ones. Every row is judged.
    """
    sound = measured.filter("NOT base_failed").select("language", "text_key", "n_tokens", *reach) \
        .dropDuplicates(["language", "text_key"])
    tokens = F.greatest("n_tokens", F.lit(1))
    size, root = F.log(tokens), F.sqrt(tokens)
    # One row per language: far below any broadcast limit.
    lines = F.broadcast(sound.groupBy("language").agg(*[column for name in reach for column in (
        F.coalesce(F.regr_slope(name, size), F.lit(0.0)).alias(f"{name}_slope"),
        F.coalesce(F.regr_intercept(name, size), F.avg(name)).alias(f"{name}_base"))]))

    def off(name: str) -> Column:
        return F.col(name) - F.col(f"{name}_base") - F.col(f"{name}_slope") * size

    spreads = F.broadcast(sound.join(lines, "language").groupBy("language").agg(*[
        F.percentile_approx(off(name) * root, [0.25, 0.75], 10_000).alias(f"{name}_off") for name in reach]))
    usual = F.lit(True)
    for name, (below, above) in reach.items():
        spread = (F.col(f"{name}_off")[1] - F.col(f"{name}_off")[0]) / 1.35 / root
        if below is not None:
            usual = usual & (off(name) >= -below * spread - slack[name])
        if above is not None:
            usual = usual & (off(name) <= above * spread + slack[name])
    judged = measured.join(lines, "language", "left").join(spreads, "language", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))) \
        .select(*measured.columns, "kept")


def keep_good_documents(docs: DataFrame, model: str) -> DataFrame:
    """The rows of ``docs`` (with ``text`` and ``lang``) that pass all rules.

    All columns stay as they are, whatever their names.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    measured = stored(docs.select(row, F.col("lang"), F.xxhash64("text").alias("text_key"),
                                  fertility(F.col("text"), model).alias("f"))
                      .select("row", "lang", "text_key", "f.*"), "fertility")
    return judge(with_base_rules(measured)).filter("kept").select("row.*")


def with_base_rules(docs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``language``, where a null language is one of its own."""
    return docs.withColumn("language", F.coalesce(F.col("lang"), F.lit(""))).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, one row each.

    Null, empty and blank texts have no words and fail the base rules.
    Repeated rows are judged alike.
    """
    docs = documents(spark, folder)
    texts = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"),
                        fertility(F.col("text"), vocabulary_file("piece_bpe_32k.model")).alias("f"))
    measured = stored(texts.select("doc_id", "lang", "text_key", "f.*"), "fertility")
    judged = judge(with_base_rules(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lang", "n_tokens", *MEASURES)
