import math
import zlib
from collections import Counter

import numpy as np
import pyspark.sql.functions as F

from livebeat.llm import attention_quality, fertility, gated_network, recurrent_scores
from livebeat.llm.common import vocabulary_file
from tests.llm.corpus import SCHEMA, prose, rows

MODEL = vocabulary_file("piece_bpe_32k.model")


def test_base_counts_by_hand():
    tokens = fertility.WordTokens(MODEL)
    words, chars, symbols, lines, repeated = fertility.measure("a b é\na b é\n\n\n|#", tokens)[:5]
    assert (words, chars, symbols, lines, repeated) == (7, 8, 2, 1, 0)
    assert fertility.repeated_words(list("abcdeabcdex")) == 10
    assert fertility.repeated_words(list("aaaaaaa")) == 7
    assert fertility.measure(None, tokens)[:6] == (0,) * 6


def test_unusual_text_is_rejected_and_prose_kept(spark):
    good = [(number, prose(number, 300), "en") for number in range(60)]
    # Made up for the test: shouted text with few different tokens.
    bad = [(100 + number, " ".join(f"{word.upper()[:2]}!!" for word in prose(number, 300).split()), "en") for number in range(3)]
    df = spark.createDataFrame([row + (None, None, None, None) for row in good + bad], SCHEMA)
    kept = fertility.keep_good_documents(df, MODEL)
    assert kept.columns == df.columns
    assert {row["doc_id"] for row in kept.collect()} == set(range(60))
    odd = spark.createDataFrame(rows(), SCHEMA)
    assert None not in {row["text"] for row in fertility.keep_good_documents(odd, MODEL).collect()}
    assert fertility.keep_good_documents(odd.limit(0), MODEL).count() == 0


def test_copies_of_one_text_do_not_narrow_what_is_usual(spark):
    texts = [prose(number, 60) for number in range(40)] + [prose(99, 60)] * 60
    df = spark.createDataFrame([(number, text, "en") for number, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert fertility.keep_good_documents(df, MODEL).count() == 100


def test_attention_finds_one_bad_passage(spark):
    # Made up for the test: half of the texts hold one shouted passage.
    texts = [prose(n, 150) + (" " + prose(n + 500, 64).upper() if n % 2 else "") + " " + prose(n + 900, 100) for n in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(400)], "doc_id long, quality int")
    model = attention_quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", attention_quality.held_out(F.col("doc_id")).alias("out"),
                         attention_quality.quality(F.col("text"), model).alias("score")).collect()
    out = [row for row in scored if row["out"] and row["doc_id"] < 400]
    assert np.mean([(row["score"] >= 0.5) == (row["doc_id"] % 2 == 0) for row in out]) > 0.95
    assert all(0 <= row["score"] <= 1 for row in scored)
    nothing = attention_quality.fit_quality(docs, labels.limit(0))
    assert docs.select(attention_quality.quality(F.col("text"), nothing).alias("s")).agg(F.min("s")).first()[0] == 1


def test_network_gradients_and_whole_distribution():
    random = np.random.default_rng(1)
    texts = [random.integers(0, 131, size) for size in (40, 7, 90)]
    network = gated_network.GatedNetwork.fresh(np.arange(131) + 1)
    network.learn(texts, lanes=2)
    # The shares of all words after a text's start add up to one.
    assert abs(np.exp(network.score([np.array([word]) for word in range(131)])).sum() - 1) < 1e-4
    # A text's score doesn't depend on its neighbours or on windows.
    assert np.allclose(network.score(texts), [network.score([text])[0] for text in texts], rtol=1e-4)


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    # Two invented languages: a network can tell from the first words which one follows.
    source = np.random.default_rng(4)
    texts = [" ".join(source.choice([f"{'ab'[n % 2]}{word}" for word in range(40)], 60)) for n in range(600)]
    df = spark.createDataFrame(list(enumerate([*texts, None, "Never seen"])), "doc_id long, text string")
    scored = recurrent_scores.score_texts(df).collect()
    out = [row for row in scored if row["held_out"] and row["doc_id"] < 600]
    assert len(scored) == 602 and len(out) > 50
    assert sum(row["score"] for row in out) > sum(row["base_score"] for row in out) + len(out)
    empty = next(row for row in scored if row["doc_id"] == 600)
    assert empty["n_tokens"] == 1
    assert recurrent_scores.score_texts(df.limit(0)).count() == 0


def test_unigram_base_equals_plain_counts(spark):
    texts = [row[:2] for row in rows()] + [(50 + n, f"{'long' * 20} {'x' * n} word") for n in range(60, 70)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")

    def held(doc_id):
        return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 5 == 1

    counts = Counter(word for doc_id, text in texts if not held(doc_id) for word in recurrent_scores.tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for doc_id, text in texts:
        words = recurrent_scores.tokens(text)
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (distinct + 1))) for word in words)
        want.append((str(doc_id), held(doc_id), len(words), sum(counts[word] > 0 for word in words), total, round(base, 6)))
    got = [(str(row.doc_id), row.held_out, row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 6))
           for row in recurrent_scores.score_texts(docs).collect()]
    assert sorted(got) == sorted(want)
