"""Legacy text exports of the clean tables, each from (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridescope.plans import tables
from ridescope.sources import sinks


def export_clean_trips_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips as headerless 'date,time,borough' lines, with their service."""
    return sinks.trips_text_lines(tables.trips(spark, tables_dir))


def export_clean_weather_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weather as headerless 'date,temperature,condition' lines."""
    return sinks.weather_text_lines(tables.weather(spark, tables_dir))
