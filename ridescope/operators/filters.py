"""Row filters of the cleaning steps, usable on their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions import calendar as cal
from ridescope.functions.parsing import parse_decimal
from ridescope.operators.cleaning import coordinate_status


def filter_study_windows(df: DataFrame, ts: str = "pickup_ts", windows=C.STUDY_WINDOWS) -> DataFrame:
    """Keep rows whose time lies in one of the half-open study windows; repeats stay."""
    return df.where(cal.in_study_windows(F.col(ts), windows))


def filter_year(df: DataFrame, year: int, date: str = "pickup_date") -> DataFrame:
    """Keep rows of one calendar year, as a date range so it can reach partition pruning."""
    return df.where((F.col(date) >= F.lit(dt.date(year, 1, 1))) & (F.col(date) < F.lit(dt.date(year + 1, 1, 1))))


def combine_trips(*frames: DataFrame) -> DataFrame:
    """Concatenate cleaned trip chunks by column name; repeated trips stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_coordinate_status(df: DataFrame) -> DataFrame:
    """Parse ``lat_raw``/``lon_raw`` and add ``status``: kept, out_of_bounds or bad_coordinate."""
    return (df.withColumn("lat", parse_decimal(F.col("lat_raw")))
              .withColumn("lon", parse_decimal(F.col("lon_raw")))
              .withColumn("status", coordinate_status(F.col("lat"), F.col("lon"))))


def filter_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows whose coordinates parse and lie inside the rough bounds."""
    return with_coordinate_status(df).where(F.col("status") == "kept")


def filter_known_boroughs(df: DataFrame, borough: str = "borough") -> DataFrame:
    """Drop rows whose borough is 'Unknown' or the airport zone 'EWR' (exact match)."""
    b = F.col(borough)
    return df.where(b.isNotNull() & ~b.isin(C.UNKNOWN_BOROUGH, C.AIRPORT_BOROUGH))


def filter_weather_city(df: DataFrame, city: str = C.WEATHER_CITY) -> DataFrame:
    """Keep rows whose city contains ``city`` as a case-sensitive substring; NULL fails."""
    return df.where(F.coalesce(F.col("city").contains(city), F.lit(False)))
