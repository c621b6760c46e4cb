"""Writers and readers of trips, rejects, results and the legacy headerless text form.

Trips, rejected rows and outcome counts of a feed are tables with the partition levels ``layout`` (the feed)
and ``delivery``. Loading a feed replaces all it had in a table, and loading one of its deliveries replaces
that delivery, whatever months its rows fall in. A feed is loaded either whole or by deliveries. Other
writers refuse an existing path unless the caller asks to overwrite it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope import constants as C
from ridescope import schemas, storage
from ridescope.functions.calendar import time_text
from ridescope.functions.parsing import parse_timestamp

WHOLE_FEED = "whole"
TRIP_LEVELS = ("service", "year", "month")


def write_feed_table(df: DataFrame, path: str, layout: str, delivery: str | None = None, partition_by=()) -> None:
    """Replace what the table at ``path`` has of a feed or, with a name, of one of its deliveries.

    The new rows are complete before they take the place of the old ones, so a load that fails changes nothing.
    Old versions are kept in the table's folder ``_replaced``, which readers skip, until its owner deletes them.
    A delivery of a feed that was loaded whole is refused: its trips would count twice.
    """
    spark, folder, load = df.sparkSession, f"{path}/layout={layout}", uuid.uuid4().hex
    if delivery is None:
        df, partition_by = df.withColumn("delivery", F.lit(WHOLE_FEED)), ("delivery", *partition_by)
    elif storage.exists(spark, f"{folder}/delivery={WHOLE_FEED}"):
        raise ValueError(f"{path} holds the whole feed {layout}: load it whole again, or into another table.")
    else:
        folder = f"{folder}/delivery={delivery}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/_incoming/{load}")
    storage.put_in_place(spark, f"{path}/_incoming/{load}", folder, f"{path}/_replaced/{load}")


def read_feed_table(spark: SparkSession, path: str, columns: T.StructType, levels=()) -> DataFrame:
    """A table of :func:`write_feed_table` with its partition levels as columns; it may be empty."""
    kinds = {"year": T.IntegerType(), "month": T.IntegerType()}
    names = {f.name for f in columns.fields}
    extra = [T.StructField(n, kinds.get(n, T.StringType())) for n in ("layout", "delivery", *levels) if n not in names]
    return spark.read.schema(T.StructType(columns.fields + extra)).parquet(path)


def with_trip_levels(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"year": F.year("pickup_date"), "month": F.month("pickup_date")})


def write_trips(trips: DataFrame, path: str, layout: str, delivery: str | None = None) -> None:
    """Write a feed's clean trips, partitioned by service, year and month below the feed and delivery."""
    write_feed_table(with_trip_levels(trips), path, layout, delivery, TRIP_LEVELS)


def read_stored_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips table with its partition levels: ``layout``, ``delivery``, ``year`` and ``month``."""
    return read_feed_table(spark, path, schemas.TRIPS, TRIP_LEVELS)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips table in the trips shape."""
    return read_stored_trips(spark, path).select(*schemas.TRIPS.fieldNames())


def write_rejects(rejects: DataFrame, path: str, layout: str, delivery: str | None = None) -> None:
    """Write a feed's rejected raw rows with their reason."""
    write_feed_table(rejects.drop("layout"), path, layout, delivery)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_feed_table(spark, path, schemas.REJECTS).select(*schemas.REJECTS.fieldNames())


def write_result(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False,
                 mode: str = "errorifexists") -> None:
    """Save a result, in parallel unless the caller knows it to be small and wants a single file.

    An existing path is left alone unless the caller passes ``mode="overwrite"``.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def trips_text_lines(trips: DataFrame) -> DataFrame:
    """Legacy headerless 'yyyy-MM-dd,HH:mm:ss,borough' line of every trip, per service."""
    return trips.select(
        "service",
        F.concat_ws(",", F.date_format("pickup_date", "yyyy-MM-dd"), F.col("pickup_time"),
                    F.col("borough")).alias("line"),
    )


def write_trips_text(trips: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless text files, one set of files per service (``service=...`` folders)."""
    trips_text_lines(trips).write.mode(mode).partitionBy("service").text(path)


def parse_trip_lines(lines: DataFrame, service: str | None = None) -> DataFrame:
    """Legacy trip lines (``value``) with their fields in the trips shape; ``borough`` is NULL where a line is
    no trip.

    A trip has exactly three fields: a real date, a real time of day and one of the five boroughs. Spaces and
    carriage returns around them are ignored. ``service`` names the service of all lines; else they have a column of
    that name.
    """
    parts = F.transform(F.split("value", ","), lambda x: F.regexp_replace(x, r"\A[ \r]+|[ \r]+\z", ""))
    ts = parse_timestamp(F.concat_ws(" ", F.get(parts, F.lit(0)), F.get(parts, F.lit(1))))
    valid = (F.size(parts) == 3) & F.get(parts, F.lit(2)).isin(*C.BOROUGHS)
    read = lines.select("value", (F.lit(service) if service else F.col("service")).cast("string").alias("service"),
                        F.when(valid, ts).alias("pickup_ts"), F.get(parts, F.lit(2)).alias("_place"))
    return read.select("value", "service", "pickup_ts", F.to_date("pickup_ts").alias("pickup_date"),
                       time_text("pickup_ts").alias("pickup_time"),
                       F.when(F.col("pickup_ts").isNotNull(), F.col("_place")).alias("borough"))


def legacy_trips(lines: DataFrame, service: str | None = None) -> DataFrame:
    """The trips among legacy lines (``value``), repeats included."""
    return parse_trip_lines(lines, service).where("borough is not null").select(*schemas.TRIPS.fieldNames())


def rejected_trip_lines(lines: DataFrame, service: str | None = None) -> DataFrame:
    """The other lines, unchanged."""
    return parse_trip_lines(lines, service).where("borough is null").select("service", "value")


def read_trips_text(spark: SparkSession, path: str, service: str | None = None) -> DataFrame:
    """Legacy trip files in the trips shape. ``service`` names the service of files outside ``service=...``
    folders.
    """
    return legacy_trips(spark.read.text(path), service)


def weather_text_lines(weather: DataFrame) -> DataFrame:
    """Legacy headerless 'yyyy-MM-dd,temperature,condition' line; NULL temperature is empty."""
    return weather.select(
        F.concat_ws(",", F.date_format("weather_date", "yyyy-MM-dd"),
                    F.coalesce(F.col("mean_temp").cast("string"), F.lit("")),
                    F.col("condition")).alias("line"),
    )


def write_weather_text(weather: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless weather lines; an existing path is kept unless ``mode`` says otherwise."""
    weather_text_lines(weather).write.mode(mode).text(path)


def read_weather_text(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy weather lines back into the clean weather shape."""
    parts = F.split("value", ",", 3)
    return spark.read.text(path).select(
        F.to_date(parts.getItem(0), "yyyy-MM-dd").alias("weather_date"),
        F.nullif(parts.getItem(1), F.lit("")).try_cast("double").alias("mean_temp"),
        parts.getItem(2).alias("condition"),
    )
