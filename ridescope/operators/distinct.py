"""Estimates of how many different trips deliveries hold, from small summaries that can be added up.

A summary is a HyperLogLog sketch of the delivery's trips in one month. Two summaries together tell how many
different trips both deliveries hold, without reading either again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope.functions import calendar as cal

#: Summaries take at most 2^18 bytes each and are then off by 0.2% in the root mean square.
LOG_BYTES = 18


def summarise_trips(trips: DataFrame) -> DataFrame:
    """``service``, ``month``, the number of trips and a ``summary`` of their pickup times and boroughs."""
    return trips.groupBy("service", cal.month_start("pickup_date").alias("month")).agg(
        F.count("*").alias("n_trips"), F.hll_sketch_agg(F.xxhash64("pickup_ts", "borough"), LOG_BYTES).alias("summary"))


def estimate_trips(summaries: DataFrame) -> DataFrame:
    """Trips and estimated different ones by service, ``delivery`` and month, and for all deliveries together."""
    every = F.explode(F.array(F.col("delivery"), F.lit("all"))).alias("delivery")
    summed = summaries.select("service", every, "month", "n_trips", "summary").groupBy("service", "delivery", "month").agg(
        F.sum("n_trips").alias("n_trips"), F.hll_union_agg("summary").alias("summary"))
    # A sketch remembers the order it was filled in for a finer estimate; united with itself it forgets it.
    return summed.select("service", "delivery", "month", "n_trips", F.hll_sketch_estimate(
        F.hll_union("summary", "summary")).alias("n_distinct"))
