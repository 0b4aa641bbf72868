"""Place rows on shards through a weighted tree of regions, racks and shards.

At every level a row draws one number per child from a hash of its key and the
child's name; dividing by the weight makes a heavier child win more often. A
changed weight moves rows only into or out of the subtree that changed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livebeat.llm.common import documents

SHARDS = 24
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
ROW_OVERHEAD_BYTES = 8
NUMBERING_BUCKETS = 1024


@dataclass(frozen=True)
class Node:
    """A subtree; a leaf is a shard and has a number and a weight of its own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children) if self.children else self.own_weight


def shard_tree(shards: int = SHARDS) -> Node:
    """A tree of equal shards, filled rack by rack and region by region."""
    racks = [Node(f"rack {first // SHARDS_PER_RACK}",
                  tuple(Node(f"shard {n}", shard=n)
                        for n in range(first, min(first + SHARDS_PER_RACK, shards))))
             for first in range(0, shards, SHARDS_PER_RACK)]
    return Node("all", tuple(Node(f"region {first // RACKS_PER_REGION}",
                                  tuple(racks[first:first + RACKS_PER_REGION]))
                             for first in range(0, len(racks), RACKS_PER_REGION)))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own.

    All rows that move go to the new shard. A shard put into an old region
    would raise that region's weight and draw rows to its neighbours too.
    """
    leaf = Node(f"shard {shard}", shard=shard, own_weight=weight)
    region = Node(f"region of shard {shard}", (Node(f"rack of shard {shard}", (leaf,)),))
    return Node(tree.name, (*tree.children, region))


def draw(key: Column, node: Node) -> Column:
    """Waiting time of a node for a key: exponential, with the weight as rate.

    A node of weight 0 waits for ever: it is being emptied and takes no rows.
    """
    if not node.weight:
        return F.lit(math.inf)
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(uniform) / F.lit(node.weight)


def shard_of(key: Column, tree: Node) -> Column:
    """Shard number of a key. Equal keys share a shard, null keys too."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])
    waits = F.array_min(F.array(*[F.struct(draw(key, child).alias("wait"), F.lit(number).alias("child"))
                                  for number, child in enumerate(tree.children)]))

    def descend(winner: Column) -> Column:
        shard = F.lit(None)
        for number, child in enumerate(tree.children):
            shard = F.when(winner == number, shard_of(key, child)).otherwise(shard)
        return shard

    # The one-element array holds the winner, so its draws are not repeated.
    return F.transform(F.array(waits["child"]), descend)[0]


def number_rows(distinct: DataFrame, group: str, copies: str, order: Column) -> DataFrame:
    """Expand rows with a count of copies and number them from 0 within a group.

    Groups are numbered in parts: hashed buckets get their first number from
    the buckets before them, so no task holds a whole group. Adds ``slot``.
    """
    bucketed = distinct.withColumn("bucket", F.pmod(order, F.lit(NUMBERING_BUCKETS)))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = bucketed.groupBy(group, "bucket").agg(F.sum(copies).alias("n")) \
        .select(group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(group, "bucket").orderBy(order, *distinct.columns) \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = bucketed.withColumn("earlier", F.coalesce(F.sum(copies).over(within), F.lit(0))) \
        .join(firsts, [group, "bucket"])
    return placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1))) \
        .withColumn("slot", F.col("first") + F.col("earlier") + F.col("copy")) \
        .drop("bucket", "first", "earlier", "copy", copies)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document on 24 shards, and the shard among 25.

    Law ``key``: the document id and the number of shards decide the shard, and
    a 25th shard takes rows only into itself. Equal rows are counted before the
    shuffle and get slots of their own. A null text has 0 bytes.
    """
    text = F.coalesce("text", F.lit(""))
    tree = shard_tree(SHARDS)
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")) \
        .withColumn("shard", shard_of(F.col("doc_id"), tree))
    numbered = number_rows(distinct, "shard", "copies", F.xxhash64("doc_id", "text_crc32"))
    grown = shard_of(F.col("doc_id"), with_new_shard(tree, SHARDS))
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                           grown.alias("grown_shard"))
