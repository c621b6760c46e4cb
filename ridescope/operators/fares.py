"""What taxi rides earn and where they go.

Both take kept taxi pickups with raw texts of their fare or drop-off beside the clean columns.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions import calendar as cal
from ridescope.functions.parsing import parse_decimal, parse_number, parse_timestamp
from ridescope.operators.cleaning import coordinate_status
from ridescope.operators.places import PlaceIndex, assign_nearest_place

#: The largest finite double.
MAX_NUMBER = sys.float_info.max


def taxi_revenue(kept: DataFrame) -> DataFrame:
    """Trips, paid trips and revenue per month and pickup borough, from ``amount_raw``.

    A trip whose amount is no finite number counts as a trip but not as a paid one.
    """
    number = parse_number("amount_raw")
    paid = kept.withColumn("amount", F.when(F.abs(number) < float("inf"), number))
    return (paid.groupBy(cal.month_start(F.to_date("pickup_ts")).alias("month"), "borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("amount").alias("paid_trips"),
                 F.sum("amount").alias("revenue"), F.avg("amount").alias("avg_paid")))


def place_flows(kept: DataFrame, places: PlaceIndex) -> DataFrame:
    """``from_place`` and ``to_place`` of every trip whose drop-off can be placed like a pickup."""
    read = kept.select(F.col("place_id").alias("from_place"), parse_decimal("dropoff_lat_raw").alias("lat"),
                       parse_decimal("dropoff_lon_raw").alias("lon")).where(coordinate_status(F.col("lat"), F.col("lon")) == "kept")
    return assign_nearest_place(read, places).select("from_place", F.col("place_id").alias("to_place"))


def with_dropoff_borough(rides: DataFrame, places: PlaceIndex) -> DataFrame:
    """Add ``dropoff_borough``: the drop-off placed like a pickup, or 'Unknown' where that fails."""
    read = rides.withColumns({"lat": parse_decimal("dropoff_lat_raw"), "lon": parse_decimal("dropoff_lon_raw")}).withColumnRenamed("borough", "pickup_borough").drop("place_id")
    placed = assign_nearest_place(read, places, active=coordinate_status(F.col("lat"), F.col("lon")) == "kept")
    return placed.withColumn("dropoff_borough", F.coalesce("borough", F.lit(C.UNKNOWN_BOROUGH)))


def borough_flows(kept: DataFrame, places: PlaceIndex) -> DataFrame:
    """Trips and their mean minutes per year from each pickup borough to each drop-off borough.

    The drop-off (``dropoff_raw``, ``dropoff_lat_raw``, ``dropoff_lon_raw``) is placed like a pickup; it is
    'Unknown' where that fails. Durations count where the drop-off time can be read and is not before the
    pickup.
    """
    read = kept.select("pickup_ts", "borough", parse_timestamp("dropoff_raw").alias("dropoff_ts"), "dropoff_lat_raw", "dropoff_lon_raw")
    seconds = F.when(F.col("dropoff_ts") >= F.col("pickup_ts"), F.timestamp_diff("SECOND", "pickup_ts", "dropoff_ts"))
    return (with_dropoff_borough(read, places).groupBy(F.year("pickup_ts").cast("int").alias("year"), "pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"), (F.avg(seconds) / 60).alias("mean_minutes")))


def journey_prices(taxi: DataFrame, app: DataFrame) -> DataFrame:
    """Rides and median price of both services per pair of boroughs and whole miles, and what the app costs more.

    Both inputs have ``pickup_borough``, ``dropoff_borough`` and the texts ``distance_raw`` and ``amount_raw``; rides
    count where both are finite numbers of at least 0. Rides are first counted by price, so a median is taken
    over the different prices of a journey, however many rides it has.
    """
    miles, amount = parse_number("distance_raw"), parse_number("amount_raw")
    journey = ("pickup_borough", "dropoff_borough", "miles")

    def usable(rides: DataFrame, service: str) -> DataFrame:
        return (rides.where(miles.between(0, MAX_NUMBER) & amount.between(0, MAX_NUMBER))
                .select(F.lit(service).alias("service"), *journey[:2], F.floor(miles).alias("miles"), amount.alias("price")))

    priced = usable(taxi, "taxi").unionByName(usable(app, "app")).groupBy("service", *journey, "price").agg(F.count(F.lit(1)).alias("n"))

    def of(service: str, column: str):
        return F.when(F.col("service") == service, F.col(column))

    both = priced.groupBy(*journey).agg(
        *[F.coalesce(F.sum(of(s, "n")), F.lit(0)).alias(f"{s}_rides") for s in ("taxi", "app")],
        *[F.percentile(of(s, "price"), F.lit(0.5), F.col("n")).alias(f"{s}_price") for s in ("taxi", "app")])
    return both.withColumn("app_extra", F.when(F.col("taxi_price") != 0, F.col("app_price") / F.col("taxi_price") - 1))
