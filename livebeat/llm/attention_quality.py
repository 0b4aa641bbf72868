"""Quality classifier that learns from whole-document labels which passages matter.

A document is a bag of passages. Every passage is encoded, a gated attention
weight says how much it tells about quality, and the weighted sum of all
passages is scored. So a few bad passages can decide about a long text although
only documents carry labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livebeat.llm.common import documents

PASSAGE_WORDS = 64
FEATURES = 256 + 3
CODE_SIZE = 32
GATE_SIZE = 16
# The classifier is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 1500
EPOCHS = 40
BATCH_DOCS = 64
LEARNING_RATE = 3e-3

_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def passage_features(text: str | None, words: int = PASSAGE_WORDS) -> np.ndarray:
    """One row per passage of a whole text: shares of its byte values, how many
    of its words differ, their mean length, and whether any word follows itself.

    A text without words is one passage of zeros.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    blank = _IS_BLANK[raw]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    first = starts[::words]
    ends = np.append(first[1:], len(raw))
    ends_before = first.copy()
    ends_before[0] = 0
    passage = np.repeat(np.arange(len(first)), ends - ends_before)
    counts = np.bincount(passage * 256 + raw, minlength=256 * len(first)).reshape(-1, 256)
    out = np.empty((len(first), FEATURES), np.float32)
    out[:, :256] = np.sqrt(counts / counts.sum(1, keepdims=True))
    split = raw.tobytes().split()
    for number in range(len(first)):
        part = split[number * words:(number + 1) * words]
        out[number, 256:] = (len(set(part)) / len(part), sum(map(len, part)) / len(part) / 10,
                             sum(map(bytes.__eq__, part, part[1:])) / len(part))
    return out


@dataclass
class AttentionModel:
    """Parameters by name; ``shift`` adjusts the score to the classes' true shares."""

    weights: dict[str, np.ndarray]
    shift: float = 0.0

    @staticmethod
    def fresh(seed: int = 0) -> AttentionModel:
        random = np.random.default_rng(seed)
        shapes = {"code": (FEATURES, CODE_SIZE), "code_base": (CODE_SIZE,), "look": (CODE_SIZE, GATE_SIZE),
                  "gate": (CODE_SIZE, GATE_SIZE), "weigh": (GATE_SIZE,), "score": (CODE_SIZE,), "score_base": (1,)}
        return AttentionModel({name: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
                               if not name.endswith("base") else np.zeros(shape, np.float32)
                               for name, shape in shapes.items()})

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores before the sigmoid of the documents whose passages start at ``starts``."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(passages)))
        code = np.tanh(passages @ w["code"] + w["code_base"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        weight = (look * gate) @ w["weigh"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        whole = np.add.reduceat(weight[:, None] * code, starts)
        return whole @ w["score"] + w["score_base"], (sizes, code, look, gate, weight, whole)

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w = self.weights
        logit, (sizes, code, look, gate, weight, whole) = self.forward(passages, starts)
        error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
        d_whole = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        d_weight = (d_whole * code).sum(1)
        d_weight = weight * (d_weight - np.repeat(np.add.reduceat(weight * d_weight, starts), sizes))
        d_look = d_weight[:, None] * w["weigh"] * gate * (1 - look ** 2)
        d_gate = d_weight[:, None] * w["weigh"] * look * gate * (1 - gate)
        d_code = (d_whole * weight[:, None] + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - code ** 2)
        return {"code": passages.T @ d_code, "code_base": d_code.sum(0), "look": code.T @ d_look,
                "gate": code.T @ d_gate, "weigh": (look * gate).T @ d_weight, "score": whole.T @ error,
                "score_base": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> None:
        """Fit by Adam over random batches of documents."""
        random = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for start in range(0, len(bags), BATCH_DOCS):
                chosen = order[start:start + BATCH_DOCS]
                sizes = np.array([len(bags[place]) for place in chosen])
                found = self.gradients(np.concatenate([bags[place] for place in chosen]),
                                       np.cumsum(sizes) - sizes, labels[chosen])
                step += 1
                for name, slope in found.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope ** 2 - square[name])
                    self.weights[name] -= (LEARNING_RATE * (mean[name] / (1 - 0.9 ** step))
                                           / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each document."""
        if not bags:
            return np.zeros(0)
        sizes = np.array([len(bag) for bag in bags])
        logit, _ = self.forward(np.concatenate(bags), np.cumsum(sizes) - sizes)
        return 1 / (1 + np.exp(-(logit.astype(float) + self.shift)))


def held_out(doc_id: Column) -> Column:
    """Rows that never take part in fitting: a third, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> AttentionModel:
    """Fit a model on ``labels`` (doc_id, quality) of the texts in ``docs``.

    A sample of at most ``per_class`` labels of each class is drawn by a hash of
    the id, held-out rows left out; the score is then shifted to the shares that
    the classes have among all labels. Ids with two labels take part as both.
    Without labels of both classes every text scores 1, so nothing is rejected.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    shares = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    model = AttentionModel.fresh()
    if len(shares) < 2:
        model.weights = {name: np.zeros_like(value) for name, value in model.weights.items()}
        model.shift = np.inf
        return model
    chosen = None
    for label in shares:
        part = usable.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([passage_features(text.as_py()).astype(np.float16).tobytes() for text in texts], pa.binary())

    # Bounded by the sample size: ids go out, passages of these documents come in.
    # One row per id, however often a table repeats it.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .groupBy("doc_id", "label").agg(F.min("text").alias("text")) \
        .select("doc_id", "label", features(F.col("text")).alias("passages")).orderBy("doc_id", "label").collect()
    bags = [np.frombuffer(row["passages"], np.float16).reshape(-1, FEATURES).astype(np.float32) for row in rows]
    found = np.array([row["label"] for row in rows], np.float32)
    if bags and 0 < found.mean() < 1:
        model.fit(bags, found)
        model.shift = float(np.log(shares[1] / shares[0]) - np.log(found.mean() / (1 - found.mean())))
    return model


def quality(text: Column, model: AttentionModel) -> Column:
    """Score from 0 to 1 of a whole text; null and empty texts get one too."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        out = [model.score([passage_features(text.as_py()) for text in texts[start:start + 256]])
               for start in range(0, len(texts), 256)]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return scores(text)


def _fitted(spark: SparkSession, docs: DataFrame, folder: str) -> AttentionModel:
    return fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels of the rows not held out."""
    docs = documents(spark, folder)
    model = _fitted(spark, docs, folder)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_quality_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with all their columns."""
    return docs.filter(quality(docs["text"], _fitted(spark, docs, folder)) >= 0.5)
