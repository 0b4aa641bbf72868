"""The geo database and the country coordinates lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from livebeat.sources.tables import read_table


def read_ip_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ip_blocks")


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key repeats. Runs one aggregation over the (small) table."""
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what}: repeated key {repeated[0].asDict()}")


def load_country_coordinates(countries: DataFrame) -> DataFrame:
    """One row per country name; identical repeats collapse, conflicts fail.

    The lookup is a few hundred rows, so the check and the dedup are cheap.
    """
    distinct = countries.select("country", "latitude", "longitude").distinct()
    require_unique(distinct, ["country"], "country coordinates with conflicting values")
    return distinct


def read_country_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_country_coordinates(read_table(spark, source_dir, "country_coords"))


def any_country_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per country name; of conflicting repeats, the most southern counts.

    For reports, which should not fail over a faulty lookup.
    """
    pair = F.struct("latitude", "longitude")
    return (read_table(spark, source_dir, "country_coords").groupBy("country").agg(F.min(pair).alias("pair"))
            .select("country", "pair.*"))
