"""Readers of the small lookup tables and the raw weather file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Zero-based positions of the used fields in the raw weather file.
WEATHER_POSITIONS = {"date_raw": 1, "mean_temp_raw": 3, "events": 22, "city": 24}


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Zone lookup with declared types: location_id int, borough, zone."""
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    df = reader.format(fmt).load(path)
    return df.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
    )


def read_places(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reverse-geocoding places: place_id, name, admin2, lat, lon (degrees)."""
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    df = reader.format(fmt).load(path)
    return df.select(
        F.col("place_id").cast("bigint"),
        F.col("name").cast("string"),
        F.col("admin2").cast("string"),
        F.col("lat").cast("double"),
        F.col("lon").cast("double"),
    )


def read_weather_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Pick the date, mean temperature, events and city texts out of raw weather by position."""
    reader = spark.read.option("header", True).option("inferSchema", False) if fmt == "csv" else spark.read
    df = reader.format(fmt).load(path)
    cols = df.columns
    return df.select(*[
        F.col(f"`{cols[pos]}`").cast("string").alias(name) for name, pos in WEATHER_POSITIONS.items()
    ])
