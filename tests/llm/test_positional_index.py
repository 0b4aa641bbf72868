"""Passages found by the index against a plain scan of every text."""

import re

import pytest

from livebeat.llm import positional_index as leaks
from tests.llm.corpus import SCHEMA, SHARED, prose, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, SHARED), (2, SHARED), (3, prose(5, 3000)[:200]), (4, "One"), (5, "AGAIN and"), (6, "not in any text at all"),
         (7, None), (8, " ."), (None, "same text here"), (9, "é 漢字"), (9, "x y")]


def split(text):
    lower = re.sub("[A-Z]+", lambda found: found.group().lower(), text or "")
    return WORD.findall(lower)


def expected(text, size):
    places, items, found = set(), set(), split(text)
    for item, item_text in ITEMS:
        wanted = split(item_text)
        length = min(size, len(wanted))
        windows = {tuple(wanted[i:i + length]) for i in range(len(wanted) - length + 1)} if length else set()
        for start in range(len(found) - length + 1 if length else 0):
            if tuple(found[start:start + length]) in windows:
                places.update(range(start, start + length))
                items.add("" if item is None else str(item))
    return len(found), len(places), sorted(items)


@pytest.mark.parametrize("size", [10, 3])
def test_leaks_equal_a_scan(spark, size):
    docs = spark.createDataFrame(rows(), SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = [(row.doc_id, row.n_words, row.n_hit, row["items"]) for row in leaks.find_leaks(docs, items, size).collect()]
    want = [(row[0], *expected(row[1], size)) for row in rows()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert {row.n_hit for row in leaks.find_leaks(docs, none).collect()} == {0}
    assert leaks.find_leaks(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_words_near_their_places(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red big green blue"), (3, "blue green red"),
                                  (4, "red a b c green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    windows = leaks.test_windows(items).select("window").withColumn("window_id", leaks.F.lit(0).cast("long"))
    terms = leaks.index_terms(windows)
    index = leaks.build_index(docs, terms)
    ids = index.where("doc_id IS NOT NULL").select("doc", "doc_id")
    ordered = leaks.order_by_rarity(windows, terms, index)

    def found(reach):
        return {row.doc_id for row in leaks.find_windows(index, ordered, reach).join(ids, "doc").collect()}

    assert found(0) == {1}
    assert found(1) == {1, 2}
    assert found(3) == {1, 2, 4}
    assert found(4) == {1, 2, 3, 4}


