"""Chart-ready matrices and map frames.

A period x borough matrix has one row per period and a column per borough, zero-filled. Map frames are its
long form with the shared colour-scale bounds of each service, and the intensity is a count's position on
that scale. Everything here works on aggregated rows (tens per service), so the windows and the pivot are
cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions import calendar as cal
from ridescope.functions.codes import borough_code


def _month_axis(start: dt.date, periods: int):
    return F.sequence(F.lit(start), F.add_months(F.lit(start), periods - 1), F.expr("interval 1 month"))


def _pivot(df: DataFrame, period: str) -> DataFrame:
    """Pivot ``rides`` per (service, period, borough) to the five borough columns."""
    return (df.groupBy("service", period)
            .pivot("borough", list(C.BOROUGHS))
            .agg(F.sum("rides"))
            .select("service", period, *[
                F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("bigint").alias(c)
                for b, c in zip(C.BOROUGHS, C.BOROUGH_COLUMNS)]))


def fill_time_gaps(matrix: DataFrame, period: str, axis) -> DataFrame:
    """A matrix with all periods of a regular time axis for every service; gaps become 0.

    Each row brings the whole axis along as zeros, and equal periods are summed: the rides behind the matrix
    are read once. Periods off the axis survive, so no counted trip disappears.
    """
    own = F.struct(F.col(period).alias("p"), *C.BOROUGH_COLUMNS)
    empty = F.transform(axis, lambda p: F.struct(p.alias("p"), *[F.lit(0).cast("bigint").alias(c) for c in C.BOROUGH_COLUMNS]))
    return (matrix.select("service", F.explode(F.concat(F.array(own), empty)).alias("cell"))
            .groupBy("service", F.col("cell.p").alias(period))
            .agg(*[F.sum(f"cell.{c}").cast("bigint").alias(c) for c in C.BOROUGH_COLUMNS]))


def month_borough_matrix(trips: DataFrame, start: dt.date = C.MONTH_AXIS_START,
                         periods: int = C.MONTH_AXIS_PERIODS) -> DataFrame:
    """Unweighted rides per service and month, one column per borough, zero-filled.

    Every service gets the months of the axis (April to June 2014 by default) plus any other month it has
    trips in.
    """
    per = (trips.where(F.col("borough").isin(*C.BOROUGHS))
           .groupBy("service", cal.month_start("pickup_date").alias("month"), "borough")
           .agg(F.count(F.lit(1)).alias("rides")))
    matrix = _pivot(per, "month")
    return fill_time_gaps(matrix, "month", _month_axis(start, periods)).orderBy("service", "month")


def slot_borough_matrix(slot_rides: DataFrame, slot_hours: int = C.SLOT_HOURS) -> DataFrame:
    """Exactly 24 / slot_hours rows per service, one column per borough, zero-filled.

    Takes ``slot_borough_rides``.
    """
    matrix = _pivot(slot_rides, "slot_start")
    starts = F.array(*[F.lit(f"{h:02d}:00:00") for h in range(0, 24, slot_hours)])
    return fill_time_gaps(matrix, "slot_start", starts).orderBy("service", "slot_start")


def unpivot_boroughs(matrix: DataFrame, period: str) -> DataFrame:
    """Long form of a borough matrix: one row per service, period and borough."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(b).alias("borough"), F.col(c).alias("rides"))
        for b, c in zip(C.BOROUGHS, C.BOROUGH_COLUMNS)]))
    return (matrix.select("service", period, pairs.alias("cell"))
            .select("service", period, F.col("cell.borough").alias("borough"),
                    F.col("cell.rides").cast("bigint").alias("rides")))


def map_frames(long: DataFrame, period_ts) -> DataFrame:
    """One row per period and borough with the borough code and the service's scale bounds.

    ``period_ts`` is the column expression giving the frame's real period as a timestamp; scale bounds are
    the least and greatest rides of the service, zeros included, so every frame of a service shares one
    colour scale.
    """
    w = Window.partitionBy("service")
    return (long.withColumn("period", period_ts)
            .select("service", "period",
                    cal.epoch_seconds("period").alias("period_epoch"),
                    "borough",
                    borough_code("borough").alias("borough_code"),
                    "rides",
                    F.min("rides").over(w).alias("scale_min"),
                    F.max("rides").over(w).alias("scale_max")))


def month_map_frames(month_long: DataFrame) -> DataFrame:
    """Monthly map frames; the period is the real month start at midnight."""
    return map_frames(month_long, F.col("month").cast("timestamp_ntz"))


def slot_map_frames(slot_matrix: DataFrame, anchor: dt.datetime = C.SLOT_ANCHOR) -> DataFrame:
    """Time-of-day map frames; a slot's period is the anchor day plus the slot start."""
    long = unpivot_boroughs(slot_matrix, "slot_start")
    hours = F.substring("slot_start", 1, 2).cast("int")
    period = F.timestamp_add("HOUR", hours, F.lit(anchor.isoformat(sep=" ")).cast("timestamp_ntz"))
    return map_frames(long, period)


def min_max_normalize(df: DataFrame, value: str = "rides", lo: str = "scale_min",
                      hi: str = "scale_max") -> DataFrame:
    """Add ``intensity`` = (value - lo) / (hi - lo), from 0 to 1; NULL when hi equals lo."""
    span = (F.col(hi) - F.col(lo)).cast("double")
    return df.withColumn("intensity", F.try_divide((F.col(value) - F.col(lo)).cast("double"),
                                                   F.nullif(span, F.lit(0.0))))
