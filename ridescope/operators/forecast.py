"""A forecast of rides by date, time of day and borough, learned from the days before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions import calendar as cal

#: Rides on a weekday that weigh as much as the assumption that all weekdays are alike.
PRIOR_RIDES = 50


def _days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The dates from ``first`` to ``last`` as ``pickup_date``."""
    return df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))


def forecast_demand(trips: DataFrame, first: dt.date, last: dt.date, history_days: int = 61) -> DataFrame:
    """Actual and forecast rides of every service, date from ``first`` to ``last``, slot and borough.

    The forecast is the mean of the slot and borough over the ``history_days`` before ``first``, times a factor
    for the weekday. A weekday's factor is its share of the service's rides in that time against that of an
    average day, drawn towards 1 where few rides speak for it. Trips from ``first`` on only count as actual
    ``rides``.
    """
    began = first - dt.timedelta(days=history_days)
    slot = cal.slot("pickup_ts").cast("int").alias("slot")
    counts = (trips.where(F.col("pickup_date").between(began, last))
              .groupBy("service", "pickup_date", slot, "borough").agg(F.count("*").alias("rides")))
    past, actual = counts.where(F.col("pickup_date") < first), counts.where(F.col("pickup_date") >= first)

    level = past.groupBy("service", "slot", "borough").agg((F.sum("rides") / history_days).alias("level"))
    weekday = F.weekday("pickup_date").alias("weekday")
    calendar = _days(trips, began, first - dt.timedelta(days=1)).groupBy(weekday).agg((F.count("*") / history_days).alias("share"))
    whole = past.groupBy("service").agg(F.sum("rides").alias("total"))
    factors = (past.groupBy("service", weekday).agg(F.sum("rides").alias("seen")).join(F.broadcast(whole), "service")
               .join(F.broadcast(calendar), "weekday")
               .select("service", "weekday", ((F.col("seen") + PRIOR_RIDES) / (F.col("total") * F.col("share") + PRIOR_RIDES)).alias("factor")))

    every = _days(trips, first, last).select(
        F.explode(F.array(*map(F.lit, C.SERVICES))).alias("service"), "pickup_date", weekday)
    every = every.select("*", F.explode(F.sequence(F.lit(0), F.lit(24 // C.SLOT_HOURS - 1))).alias("slot"))
    every = every.select("*", F.explode(F.array(*map(F.lit, C.BOROUGHS))).alias("borough"))
    return (every.join(actual, ["service", "pickup_date", "slot", "borough"], "left").join(level, ["service", "slot", "borough"], "left")
            .join(factors, ["service", "weekday"], "left")
            .select("service", "pickup_date", "slot", "borough", F.coalesce("rides", F.lit(0)).alias("rides"),
                    (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast")))
