"""Geo lookups built from the geo database and the country coordinates file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livebeat.operators import geo
from livebeat.sources.geo import read_country_coordinates, read_ip_blocks

RANGE_OUTPUT = ["ip_from", "ip_to", "country_code", "country_name", "region", "city", "latitude",
                "longitude", "zip_code", "time_zone"]


def build_ip_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed [ip_from, ip_to) ranges with their place attributes."""
    return geo.build_ip_ranges(read_ip_blocks(spark, source_dir)).select(*RANGE_OUTPUT)


def derive_city_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One coordinate pair per (country, city): its lowest block's."""
    return geo.derive_city_coordinates(read_ip_blocks(spark, source_dir))


def load_country_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country coordinates, one row per name; conflicting repeats fail."""
    return read_country_coordinates(spark, source_dir)
