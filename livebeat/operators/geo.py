"""IPv4 range lookup: closing block starts into ranges and the range join.

A plain inequality join would plan as a nested loop. Ranges are instead
exploded into the /16 prefixes they cover (at most 65,536 prefixes plus one
row per block), and events join on their own prefix with the range as a
residual condition: an equi-join that Spark plans as a broadcast hash join.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window, functions as F

from livebeat.functions import ipv4_number
from livebeat.sources.geo import require_unique

IPV4_END = 4294967296  # one past the last IPv4 address
UNKNOWN = "N/A"

# Largest exploded range table that is broadcast; beyond it the join shuffles
# both sides on the prefix instead.
BROADCAST_RANGE_ROWS = 2_000_000

RANGE_COLUMNS = ["ip_from", "ip_to", "country_code", "country_name", "region", "city",
                 "latitude", "longitude", "zip_code", "time_zone"]


def build_ip_ranges(blocks: DataFrame) -> DataFrame:
    """Each block ends where the next larger start begins; the last at 2^32.

    The next start is found within each /8 prefix; a prefix's last block takes
    the smallest start of the next non-empty prefix (a 256-row lookup), so no
    step sorts the whole table in one task.
    """
    require_unique(blocks.select("ip_from"), ["ip_from"], "ip_blocks")
    with_prefix = blocks.withColumn("prefix8", F.shiftright("ip_from", 24))
    next_in_prefix = F.lead("ip_from").over(Window.partitionBy("prefix8").orderBy("ip_from"))
    firsts = (with_prefix.groupBy("prefix8").agg(F.min("ip_from").alias("first_start"))
              .withColumn("next_prefix_start", F.lead("first_start").over(Window.orderBy("prefix8")))
              .select("prefix8", "next_prefix_start"))
    return (with_prefix
            .withColumn("next_start", next_in_prefix)
            .join(F.broadcast(firsts), "prefix8", "left")
            .withColumn("ip_to", F.coalesce("next_start", "next_prefix_start", F.lit(IPV4_END)).cast("long"))
            .select(*[c for c in RANGE_COLUMNS if c in with_prefix.columns or c == "ip_to"]))


def ranges_by_prefix(ranges: DataFrame) -> DataFrame:
    """One row per range and /16 prefix it covers."""
    return (ranges
            .withColumn("prefix16", F.explode(F.sequence(F.shiftright("ip_from", 16),
                                                         F.shiftright(F.col("ip_to") - 1, 16))))
            .select("prefix16", "ip_from", "ip_to",
                    F.col("country_name").alias("geo_country"), F.col("city").alias("geo_city")))


class RangeLookup:
    """The exploded range table, built once and reused by every batch.

    The table is cached, and broadcast only when its row count (checked once
    here) is within ``BROADCAST_RANGE_ROWS``; otherwise both sides shuffle on
    the prefix. Cached rows keep their partitions, so there is one for each core
    and not one for each shuffle partition: every use reads them all again.
    """

    def __init__(self, ranges: DataFrame):
        cores = ranges.sparkSession.sparkContext.defaultParallelism
        self.table = ranges_by_prefix(ranges).coalesce(cores).cache()
        self.rows = self.table.count()
        self.broadcast = self.rows <= BROADCAST_RANGE_ROWS

    def side(self) -> DataFrame:
        return F.broadcast(self.table) if self.broadcast else self.table


def as_lookup(ranges: DataFrame | RangeLookup) -> RangeLookup:
    return ranges if isinstance(ranges, RangeLookup) else RangeLookup(ranges)


@cache
def _address_number(ip_col: str) -> Column:
    """Built once for each column name, as every batch of a stream uses it."""
    return ipv4_number(F.col(ip_col))


def geolocate(df: DataFrame, ranges: DataFrame | RangeLookup, ip_col: str = "ip") -> DataFrame:
    """Add ``ip_number``, ``country`` and ``city`` by a left range join.

    A bad address, an address in no range or a null attribute gives 'N/A'.
    """
    lookup = as_lookup(ranges).side()
    located = df.withColumn("ip_number", _address_number(ip_col))
    cond = ((F.shiftright(located["ip_number"], 16) == lookup["prefix16"])
            & (located["ip_number"] >= lookup["ip_from"]) & (located["ip_number"] < lookup["ip_to"]))
    return (located.join(lookup, cond, "left")
            .withColumns({"country": F.coalesce("geo_country", F.lit(UNKNOWN)), "city": F.coalesce("geo_city", F.lit(UNKNOWN))})
            .drop("prefix16", "ip_from", "ip_to", "geo_country", "geo_city"))


def derive_city_coordinates(blocks: DataFrame) -> DataFrame:
    """Per (country, city), the coordinates of its lowest block, to 4 decimals.

    ``min_by`` keeps this a hash aggregation with no sort per city.
    """
    first = F.min_by(F.struct("latitude", "longitude"), "ip_from")
    return (blocks
            .where(F.col("country_name").isNotNull() & F.col("city").isNotNull())
            .groupBy(F.col("country_name").alias("country"), "city")
            .agg(first.alias("c"))
            .select("country", "city",
                    F.round(F.col("c.latitude"), 4).alias("latitude"),
                    F.round(F.col("c.longitude"), 4).alias("longitude")))
