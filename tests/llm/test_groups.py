from collections import Counter, defaultdict

import numpy as np
import pytest
import pyspark.sql.functions as F
import xxhash

from livebeat.llm import hash_tree, simhash, suffix_repeats, vector_search
from tests.llm.corpus import SCHEMA, rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def groups(values, budget):
    """Smallest linked value of each value, by comparing all pairs."""
    label = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= budget and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_trie_join_finds_every_link(spark):
    random = np.random.default_rng(5)
    centres = random.integers(0, 2 ** 63, 12, np.uint64)
    values = {int(centre) ^ sum(1 << int(bit) for bit in random.integers(0, 64, random.integers(0, 4)))
              for centre in centres for _ in range(12)} | {0, 3, 2 ** 64 - 1}
    signed = [(value - 2 ** 64 if value >= 2 ** 63 else value,) for value in values]
    edges = simhash.links(spark.createDataFrame(signed, "fingerprint long"), 2)
    found = {row["node"] % 2 ** 64: row["root"] % 2 ** 64 for row in simhash.components(edges).collect()}
    want = groups(sorted(values), 2)
    same = defaultdict(set)
    for value in values:
        same[found.get(value, value)].add(value)
    assert sorted(map(sorted, same.values())) == sorted(
        sorted(value for value in values if want[value] == root) for root in set(want.values()))


def test_near_duplicates_of_odd_rows(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    found = simhash.near_duplicates(df).collect()
    assert sorted((str(row["doc_id"]), row["fingerprint"] % 2 ** 64) for row in found) == \
        sorted((str(row[0]), plain_fingerprint(row[1])) for row in rows())
    by_id = {row["doc_id"]: row["component_id"] for row in found}
    assert by_id[0] == by_id[1] == by_id[2] == 0 and by_id[6] == 5 and by_id[15] == 14
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert kept.count() == len({row["group_fingerprint"] for row in found})
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_repeated_passages_equal_a_plain_count(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    size = suffix_repeats.PASSAGE_WORDS
    words = [(row[1] or "").encode().split() for row in rows()]
    windows = Counter(tuple(own[at:at + size]) for own in words for at in range(len(own) - size + 1))
    want = Counter()
    for own in words:
        covered = {place for at in range(len(own) - size + 1) if windows[tuple(own[at:at + size])] > 1
                   for place in range(at, at + size)}
        want[b" ".join(word for place, word in enumerate(own) if place not in covered)] += 1
    cut = suffix_repeats.cut_repeats(df)
    assert cut.columns == df.columns
    assert Counter(b" ".join((row["text"] or "").encode().split()) for row in cut.collect()) == want
    assert suffix_repeats.cut_repeats(df.limit(0)).count() == 0


def test_texts_are_shuffled_once_whatever_is_read_later(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(str(tmp_path / "docs"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        cut = suffix_repeats.cut_repeats(spark.read.parquet(str(tmp_path / "docs"))) \
            .withColumn("n_chars", F.length("text").cast("long")).drop("lang")
        cut.collect()
        assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = hash_tree.shard_tree(24)
    grown = hash_tree.with_new_shard(tree, 24, weight=2.0)
    key = F.col("id")
    rows_ = spark.range(20_000).select(hash_tree.shard_of(key, tree).alias("old"),
                                       hash_tree.shard_of(key, grown).alias("new")).collect()
    assert {row["new"] for row in rows_ if row["new"] != row["old"]} == {24}
    share = sum(row["new"] == 24 for row in rows_) / len(rows_)
    assert abs(share - 2 / 26) < 0.01
    assert max(Counter(row["old"] for row in rows_).values()) < 1.25 * len(rows_) / 24


def test_a_shard_without_weight_takes_no_rows(spark):
    shards = [hash_tree.Node(f"shard {n}", shard=n, own_weight=weight) for n, weight in enumerate([1.0, 0.0, 2.0])]
    tree = hash_tree.Node("all", (hash_tree.Node("rack 0", tuple(shards)),
                                  hash_tree.Node("rack 1", (hash_tree.Node("shard 3", shard=3, own_weight=0.0),))))
    placed = spark.range(3000).select(hash_tree.shard_of(F.col("id"), tree).alias("shard")).groupBy("shard").count().collect()
    counts = {row["shard"]: row["count"] for row in placed}
    assert counts.keys() == {0, 2} and 1.7 < counts[2] / counts[0] < 2.3


def test_slots_are_gapless(spark):
    rows_ = [(1, 5), (2, 1), (3, 3), (None, 2)]
    df = spark.createDataFrame([(key, 1 if key is None else key % 2, copies) for key, copies in rows_],
                               "k long, shard int, copies long")
    slots = defaultdict(list)
    for row in hash_tree.number_rows(df, "shard", "copies", F.xxhash64("k")).collect():
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots[1]) == list(range(10)) and slots[0] == [0]


@pytest.mark.parametrize("group_bytes", [vector_search.GROUP_BYTES, 300])
def test_nearest_vectors_with_ties_and_odd_rows(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(vector_search, "GROUP_BYTES", group_bytes)
    random = np.random.default_rng(2)
    vectors = [(number, [float(x) for x in random.integers(-2, 3, 4) / 8]) for number in range(90)]
    odd = [(91, None), (92, [1.0, None, 1.0, 1.0]), (93, [float("nan")] * 4), (94, [float("inf")] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(5)
    usable = vector_search.usable_vectors(df)
    found = defaultdict(list)
    for row in vector_search.nearest(usable.filter("vec_id % 20 = 0"), usable, 7).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    whole = {number: np.floor(64 * np.array(vector)).astype(int) for number, vector in vectors}
    for query in range(0, 90, 20):
        scores = sorted((-int(whole[query] @ other), number) for number, other in whole.items() if number != query)
        assert found[query] == [(number, -score) for score, number in scores[:7]]
    assert vector_search.nearest(usable.limit(0), usable).count() == 0
