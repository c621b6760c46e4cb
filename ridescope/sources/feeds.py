"""Readers of the four raw pickup feed layouts.

Every feed becomes the common ``raw_trips`` shape: the service, the layout and the raw texts of the pickup
time, coordinates and zone id, unchanged. Columns are selected by header name, so extra or reordered feed
columns do not matter, and only the used columns are read from columnar files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedLayout:
    """Where a feed keeps the fields the cleaning needs."""

    name: str
    service: str
    time_format: str  # "ymd" for yyyy-M-d H:m:s, "mdy" for M/d/yyyy H:m:s
    pickup: str
    lat: str | None = None
    lon: str | None = None
    location_id: str | None = None
    columns: tuple[str, ...] = ()

    @property
    def used(self) -> list[str]:
        """Names of the columns that the cleaning needs."""
        return [name for name in (self.pickup, self.lat, self.lon, self.location_id) if name]

    @property
    def by_coordinates(self) -> bool:
        return self.location_id is None


TAXI_2014 = FeedLayout(
    "taxi_2014", "taxi", "ymd", "pickup_datetime", lat="pickup_latitude", lon="pickup_longitude",
    columns=("vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
             "pickup_longitude", "pickup_latitude", "store_and_fwd_flag", "dropoff_longitude",
             "dropoff_latitude", "payment_type", "fare_amount", "total_amount"),
)
TAXI_2015 = FeedLayout(
    "taxi_2015", "taxi", "ymd", "tpep_pickup_datetime", lat="pickup_latitude", lon="pickup_longitude",
    columns=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
             "trip_distance", "pickup_longitude", "pickup_latitude", "RatecodeID",
             "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
             "fare_amount", "total_amount"),
)
UBER_2014 = FeedLayout(
    "uber_2014", "uber", "mdy", "Date_Time", lat="Lat", lon="Lon",
    columns=("Date_Time", "Lat", "Lon", "Base"),
)
UBER_2015 = FeedLayout(
    "uber_2015", "uber", "ymd", "Pickup_date", location_id="locationID",
    columns=("Dispatching_base_num", "Pickup_date", "Affiliated_base_num", "locationID"),
)

#: App rides with their vehicle and drop-off: a delivery of its own whose pickups are checked like those of UBER_2015.
APP_RIDES = FeedLayout("app_rides", "uber", "ymd", "pickup_datetime", location_id="pickup_zone")

LAYOUTS = {f.name: f for f in (TAXI_2014, TAXI_2015, UBER_2014, UBER_2015)}
COORDINATE_LAYOUTS = tuple(n for n, f in LAYOUTS.items() if f.by_coordinates)


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_feed_file(spark: SparkSession, layout: FeedLayout, paths, fmt: str = "parquet") -> DataFrame:
    """Load raw feed files as text columns. CSV needs a header row and is never inferred.

    CSV files may differ in the order of their columns: files with the same header are read together.
    """
    paths = _paths(paths)
    if fmt != "csv":
        return spark.read.format(fmt).load(paths)
    parts = []
    for header, files in csv_headers(spark, layout, paths).items():
        df = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(files)
        # Some exports put a space before each header name (" pickup_datetime").
        parts.append(df.toDF(*[c.strip() for c in header]).select(*layout.used))
    return reduce(DataFrame.unionByName, parts)


def csv_headers(spark: SparkSession, layout: FeedLayout, paths: list[str]) -> dict[tuple, list[str]]:
    """The files below ``paths`` by their header row.

    A file's header is its first line, and the first one that names all used columns; only the part of a
    file that holds its beginning is looked at.
    """
    names = [F.col("value").contains(name) for name in layout.used]
    found = (spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where(reduce(lambda a, b: a & b, names) & (F.col("file_block_start") == 0))
             .groupBy("file_path").agg(F.first("value").alias("header")).collect())
    if not found:
        raise ValueError(f"No header with the columns {', '.join(layout.used)} in {', '.join(paths)}")
    files = defaultdict(list)
    for row in sorted(found):
        files[tuple(next(csv.reader([row["header"]])))].append(row["file_path"])
    return files


def to_raw_trips(df: DataFrame, layout: FeedLayout, more: dict[str, str] | None = None) -> DataFrame:
    """Project a feed onto the ``raw_trips`` shape by header name, values unchanged.

    ``more`` names further columns of the result and the feed's columns they come from.
    """

    def text(name: str | None):
        return F.col(f"`{name}`").cast("string") if name else F.lit(None).cast("string")

    return df.select(
        F.lit(layout.service).alias("service"),
        F.lit(layout.name).alias("layout"),
        text(layout.pickup).alias("pickup_raw"),
        text(layout.lat).alias("lat_raw"),
        text(layout.lon).alias("lon_raw"),
        text(layout.location_id).alias("location_id_raw"),
        *[text(name).alias(alias) for alias, name in (more or {}).items()],
    )


def read_feed(spark: SparkSession, layout: str | FeedLayout, paths, fmt: str = "parquet") -> DataFrame:
    """Read one feed layout into ``raw_trips``."""
    layout = LAYOUTS[layout] if isinstance(layout, str) else layout
    return to_raw_trips(read_feed_file(spark, layout, paths, fmt), layout)


def read_taxi_2014(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """First taxi layout: pickup_datetime, pickup_latitude, pickup_longitude."""
    return read_feed(spark, TAXI_2014, paths, fmt)


def read_taxi_2015(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Second taxi layout: tpep_pickup_datetime, pickup_latitude, pickup_longitude."""
    return read_feed(spark, TAXI_2015, paths, fmt)


def read_uber_2014(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """First app layout: month-first Date_Time, Lat, Lon."""
    return read_feed(spark, UBER_2014, paths, fmt)


def read_uber_2015(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Zone-based app layout: Pickup_date and locationID."""
    return read_feed(spark, UBER_2015, paths, fmt)
