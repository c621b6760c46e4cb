"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

RAW_TRIPS = T.StructType([
    T.StructField("service", _S),
    T.StructField("layout", _S),
    T.StructField("pickup_raw", _S),
    T.StructField("lat_raw", _S),
    T.StructField("lon_raw", _S),
    T.StructField("location_id_raw", _S),
])

TRIPS = T.StructType([
    T.StructField("service", _S),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("pickup_time", _S),
    T.StructField("borough", _S),
])

REJECTS = T.StructType(RAW_TRIPS.fields + [T.StructField("reason", _S)])

ZONES = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", _S),
    T.StructField("zone", _S),
])

PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", _S),
    T.StructField("admin2", _S),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

RAW_WEATHER = T.StructType([
    T.StructField("date_raw", _S),
    T.StructField("mean_temp_raw", _S),
    T.StructField("events", _S),
    T.StructField("city", _S),
])

WEATHER = T.StructType([
    T.StructField("weather_date", T.DateType()),
    T.StructField("mean_temp", T.DoubleType()),
    T.StructField("condition", _S),
])


def feed_schema(columns) -> T.StructType:
    """All-text schema of a raw feed file with the given header names."""
    return T.StructType([T.StructField(c, _S) for c in columns])
