"""Log-likelihood of whole documents under a recurrent language model.

The model mixes two parts. A gated network predicts the most frequent words and
the event of any other word; the corpus-wide counts then tell those others
apart. Every training text takes part in both: tasks count and learn from the
texts they hold, counts are summed and weights averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.llm.common import documents
from livebeat.llm.gated_network import GatedNetwork
from livebeat.session import stored

END = b""
# Words the network knows. All others are one symbol to it, and only their counts
# tell them apart, so this number bounds time and memory but also shapes the scores.
NETWORK_WORDS = 2048
# Words whose counts every task gets. The counts of all other words are joined in,
# so this number bounds memory, not results.
SHARED_WORDS = 1 << 18
# Longer words always count among the others: together, the shared ones then take 16 MB at most.
SHARED_WORD_BYTES = 64
# All tasks start from weights that one task learns on so many texts of up to so many
# bytes, drawn by a hash: 16 MB at most. Longer texts are learnt from after that.
FIRST_TEXTS = 1000
FIRST_TEXT_BYTES = 1 << 14
FIRST_LANES = 64
AVERAGING_GROUPS = 32

SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, "
          "network_log double, n_rare long, rare_log double, others array<string>")


def tokens(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8 with A to Z in lower case, then one end mark."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all rows of ``texts``; the empty word is the end mark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())],
                names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words, numbered by rank with the end mark first."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int

    @staticmethod
    def of(counts: DataFrame, most: int = SHARED_WORDS) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # Counts in steps of a sixteenth of a doubling: few rows, whatever the corpus.
        short = counts.filter(F.octet_length("word") <= SHARED_WORD_BYTES)
        step = F.floor(F.log2("n") * 16)
        least = None
        for row in short.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
            most -= row["count"]
            if most < 0:
                break
            least = row["step"]
        frequent = short.filter((step >= least if least is not None else F.lit(False)) | (F.col("word") == "")).toPandas()
        frequent["other"] = frequent["word"] != ""
        frequent = frequent.sort_values(["other", "n", "word"], ascending=[True, False, True])
        words, numbers = [word.encode() for word in frequent["word"]], frequent["n"].to_numpy(np.int64)
        if not words:
            words, numbers = [END], np.zeros(1, np.int64)
        return Vocabulary({word: number for number, word in enumerate(words)}, numbers, total, distinct)

    @property
    def network_words(self) -> int:
        return min(NETWORK_WORDS, len(self.counts))

    @property
    def network_counts(self) -> np.ndarray:
        """Counts of the network's words and of all others together."""
        own = self.counts[:self.network_words]
        return np.append(own, self.total - own.sum())

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Numbers of words, -1 for those not shared."""
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))

    @cached_property
    def _network_vocabulary(self) -> dict[bytes, int]:
        return dict(islice(self.numbers.items(), self.network_words))

    def for_network(self, words: list[bytes]) -> np.ndarray:
        """Network numbers of words, found without the many words that it doesn't know."""
        return np.fromiter(map(self._network_vocabulary.get, words, repeat(self.network_words)), np.int64, len(words))

    def network_numbers(self, ranks: np.ndarray) -> np.ndarray:
        return np.where((ranks < 0) | (ranks >= self.network_words), self.network_words, ranks)


def learn(texts: DataFrame, vocabulary: Vocabulary) -> GatedNetwork:
    """Learn the network from every row of ``texts`` (doc_id, text).

    A bounded first sample gives common weights. From there each task learns on
    from its own texts, and the results are averaged by their token counts. Only
    one set of weights reaches the driver, however many tasks there are.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    fresh = GatedNetwork.fresh(vocabulary.network_counts)
    shapes = [(name, value.shape) for name, value in fresh.weights.items()]
    kind = "part int, seen long, weights binary"
    edges = np.cumsum([0, *(int(np.prod(shape)) for _, shape in shapes)])

    def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([weights[name].ravel() for name, _ in shapes]).astype(float)

    def network(flat_weights: np.ndarray) -> GatedNetwork:
        return GatedNetwork({name: flat_weights[begin:end].reshape(shape).astype(np.float32)
                             for (name, shape), begin, end in zip(shapes, edges, edges[1:])})

    def learn_first(rows: pd.DataFrame) -> pd.DataFrame:
        own = GatedNetwork.fresh(shared.value.network_counts)
        own.learn([shared.value.for_network(tokens(text)) for text in sorted(rows["text"].fillna(""))], FIRST_LANES)
        return pd.DataFrame({"part": [0], "seen": [len(rows)], "weights": [flat(own.weights).tobytes()]})

    def learn_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = network(np.frombuffer(start.value)), 0
        for batch in batches:
            rows = [shared.value.for_network(tokens(text.as_py())) for text in batch["text"]]
            if rows:
                own.learn(rows)
                seen += sum(map(len, rows))
        if seen:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId() % AVERAGING_GROUPS], pa.int32()),
                "seen": pa.array([seen], pa.int64()), "weights": [(flat(own.weights) * seen).tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(raw) for raw in parts["weights"])
        return pd.DataFrame({"part": parts["part"].iloc[:1], "seen": [parts["seen"].sum()], "weights": [total.tobytes()]})

    # Only hashes of ids are sorted; then the texts up to the last chosen one are fetched.
    key = F.xxhash64("doc_id")
    short = texts.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= FIRST_TEXT_BYTES)
    last = short.select(key.alias("key")).distinct().orderBy("key").limit(FIRST_TEXTS).agg(F.max("key")).first()[0]
    first = None if last is None else short.filter(key <= last).groupBy(key).agg(F.min("text").alias("text")) \
        .groupBy().applyInPandas(learn_first, kind).first()
    start = context.broadcast(bytes(first["weights"]) if first else flat(fresh.weights).tobytes())
    sums = texts.select("text").mapInArrow(learn_here, kind).groupBy("part").applyInPandas(add, kind) \
        .groupBy().applyInPandas(add, kind).first()
    return network(np.frombuffer(sums["weights"]) / sums["seen"]) if sums else fresh


def held_out(doc_id: Column) -> Column:
    """Rows the model never learns from: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text in ``docs`` (doc_id, text), and a unigram base.

    The model learns from the rows that are not held out. A null or empty text is
    one end mark. Repeated rows count and score each on their own. Without any
    training text all words are as likely as new ones.
    """
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    training = docs.filter("NOT held_out")
    counts = stored(count_words(training), "word-counts")
    vocabulary = Vocabulary.of(counts)
    network = learn(training, vocabulary)
    spark = docs.sparkSession
    shared, weights = spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(network.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value, GatedNetwork(weights.value)
        logs = np.log10(known.counts + 0.5)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts, columns = [], []
            for doc_id, out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
                words = tokens(text.as_py())
                ranks = known.ranks(words)
                texts.append(known.network_numbers(ranks))
                shared_ranks = ranks[ranks >= 0]
                rare = shared_ranks[shared_ranks >= known.network_words]
                columns.append((row, doc_id, out, len(words), int((known.counts[shared_ranks] > 0).sum()),
                                logs[shared_ranks].sum(), 0.0, len(words) - len(shared_ranks) + len(rare),
                                logs[rare].sum(), [words[place].decode() for place in np.flatnonzero(ranks < 0)]))
                row += 1
            if not texts:
                continue
            columns = list(zip(*columns))
            columns[6] = model.score(texts) / np.log(10)
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                     pa.int64(), pa.float64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                                             names=[field.split()[0] for field in SCORED.split(", ")])

    scored = stored(docs.mapInArrow(score, SCORED), "text-scores")
    others = scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left") \
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("others_log"),
                            F.count("n").alias("others_known"))
    total, distinct = vocabulary.total, vocabulary.distinct
    rest = int(vocabulary.network_counts[-1]), max(0, distinct - vocabulary.network_words)
    every_log, rest_log = (float(np.log10(n + 0.5 * (v + 1))) for n, v in ((total, distinct), rest))
    added = F.coalesce("others_log", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("others_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + added - F.col("n_tokens") * every_log).alias("base_score"),
        (F.col("network_log") + F.col("rare_log") + added - F.col("n_rare") * rest_log).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of them."""
    return score_texts(documents(spark, folder))
