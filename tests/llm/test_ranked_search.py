"""Ranked search against scoring every document with plain Python."""

import math
import re
from collections import Counter

import pytest

from livebeat.llm import ranked_search as ranked
from tests.llm.corpus import SCHEMA, SHARED, prose, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, SHARED), (2, "Again and and TEXT"), (3, None), (4, "unheard"), (5, prose(5, 40) + " one two"), (6, "é 漢字 x")]


def split(text):
    return [re.sub("[A-Z]+", lambda found: found.group().lower(), word) for word in WORD.findall(text or "")]


def expected(texts, top):
    docs = [(doc_id, Counter(split(text))) for doc_id, text in texts]
    docs = [(doc_id, count, sum(count.values())) for doc_id, count in docs if count]
    n, total = len(docs), sum(length for *_, length in docs)
    held = Counter(word for _, count, _ in docs for word in count)
    for item, text in ITEMS:
        scores = []
        for doc_id, count, length in docs:
            norm = 50 + 50 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1)))
                        * (10**9 * count[word] // (1000 * count[word] + 20 * norm)) for word in set(split(text)) if count[word])
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, doc_id if known else None, -score


@pytest.mark.parametrize("top, query_bytes", [(50, 4 << 20), (3, 1)])
def test_ranks_equal_plain_scores(spark, monkeypatch, top, query_bytes):
    # Small shards and blocks, so that bounds have something to reject.
    monkeypatch.setattr(ranked, "SHARD_DOCUMENTS", 16)
    monkeypatch.setattr(ranked, "BLOCK_POSTINGS", 4)
    made = rows() + [(100 + seed, prose(seed % 40, 5 + seed % 9) + " and text" * (seed % 3), *[None] * 5) for seed in range(300)]
    docs = spark.createDataFrame(made, SCHEMA).coalesce(2)
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")
    got = [tuple(row) for row in ranked.rank_documents(docs, items, top, query_bytes).collect()]
    assert sorted(got) == sorted(expected([row[:2] for row in made], top), key=lambda row: row[:2])


def test_bounds_leave_blocks_packed(monkeypatch):
    monkeypatch.setattr(ranked, "BLOCK_POSTINGS", 4)
    docs = [(number, 10, Counter({0: 1})) for number in range(400)]
    docs[7] = (7, 10, Counter({0: 1, 1: 5}))
    scoring = ranked.Scoring(400, 4000, ranked.np.array([1, 5000]))
    shard = ranked.Shard(ranked.index_shard(docs), scoring)
    scores, ids = shard.search(ranked.np.array([0, 1]), 1, 1)
    assert ids.tolist() == [7] and len(shard.unpacked) == 2


def test_empty_tables(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked.rank_documents(docs.limit(0), items).count() == 0
    assert ranked.rank_documents(docs, items.limit(0)).count() == 0
