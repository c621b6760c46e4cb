"""Chart data: dense matrices and map frames, each from (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridescope.operators import demand, matrices
from ridescope.plans import tables


def month_borough_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense month x borough matrix of unweighted rides per service, zero-filled."""
    return matrices.month_borough_matrix(tables.trips(spark, tables_dir))


def slot_borough_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense six-slot x borough matrix of unweighted rides per service."""
    return matrices.slot_borough_matrix(demand.slot_borough_rides(tables.trips(spark, tables_dir)))


def month_axis_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the month x borough matrix, one row per cell, zeros included."""
    return matrices.unpivot_boroughs(month_borough_matrix(spark, tables_dir), "month")


def month_map_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly borough map frames with shared colour-scale bounds per service."""
    return matrices.month_map_frames(month_axis_rides(spark, tables_dir))


def slot_map_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day borough map frames with shared colour-scale bounds per service."""
    return matrices.slot_map_frames(slot_borough_matrix(spark, tables_dir))


def month_map_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly map frames with each count placed on a 0-1 colour scale."""
    return matrices.min_max_normalize(month_map_frames(spark, tables_dir))


def slot_map_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day map frames with each count placed on a 0-1 colour scale."""
    return matrices.min_max_normalize(slot_map_frames(spark, tables_dir))
