"""App rides with their vehicles: where rides lead, where vehicles go next, and what a shift earns.

Rides are shuffled once, by vehicle. What one vehicle can drive bounds the rows that a task sorts together; rides
without a vehicle are counted without that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions.parsing import parse_integer, parse_number, parse_timestamp
from ridescope.operators.cleaning import classify_feed
from ridescope.sources.feeds import APP_RIDES, to_raw_trips

#: Columns of the feed that stay beside the checked pickup, and the names they get.
DETAILS = {"ride_id": "ride_id", "vehicle_id": "vehicle_id", "dropoff_raw": "dropoff_datetime", "dropoff_zone_raw": "dropoff_zone",
           "distance_raw": "trip_miles", "amount_raw": "total_amount", "pay_raw": "driver_pay"}


def classify_rides(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Every ride of the feed with the outcome of its pickup's checks, its drop-off time and its drop-off zone.

    ``dropoff_ts`` is null where the text is no real time, and ``dropoff_zone`` where it names no known zone;
    ``dropoff_borough`` is 'Unknown' outside the five boroughs. Such rides are kept all the same.
    """
    rides = classify_feed(to_raw_trips(files, APP_RIDES, DETAILS), APP_RIDES, zones=zones, more=tuple(DETAILS))
    ends = zones.select(F.col("location_id").alias("dropoff_zone"), F.lit(True).alias("_known"),
                        F.when(F.col("borough").isin(*C.BOROUGHS), F.col("borough")).alias("_borough"))
    read = rides.withColumns({"ride_id": F.col("ride_id").cast("bigint"), "vehicle_id": F.col("vehicle_id").cast("bigint"),
                              "dropoff_ts": parse_timestamp("dropoff_raw"), "dropoff_zone": parse_integer("dropoff_zone_raw")})
    return (read.join(ends, "dropoff_zone", "left")
            .withColumns({"dropoff_zone": F.when(F.col("_known"), F.col("dropoff_zone")),
                          "dropoff_borough": F.coalesce("_borough", F.lit(C.UNKNOWN_BOROUGH))})
            .drop("_known", "_borough"))


def zone_flows(rides: DataFrame) -> DataFrame:
    """Rides from each pickup zone to each drop-off zone, and the zones where their vehicles pick up next.

    The next pickup is the vehicle's earliest later one; of several at the same time, that with the lowest
    ``ride_id``. ``to_zone`` is null for unknown drop-off zones and for rides without a next pickup. Both counts
    of a zone add up to its rides.
    """
    start = F.col("location_id").alias("from_zone")
    known = F.col("vehicle_id").isNotNull()
    # Rides of one vehicle that start together share their next pickup.
    starts = (rides.where(known).select("vehicle_id", "pickup_ts", "ride_id", "location_id").repartition("vehicle_id")
              .groupBy("vehicle_id", "pickup_ts")
              .agg(F.min(F.struct("ride_id", "location_id"))["location_id"].alias("first_zone"), F.collect_list("location_id").alias("zones")))
    following = F.lead("first_zone").over(Window.partitionBy("vehicle_id").orderBy("pickup_ts"))
    moves = starts.select("zones", following.alias("to_zone")).select(F.explode("zones").alias("from_zone"), "to_zone")
    moves = moves.unionByName(rides.where(~known).select(start, F.lit(None).cast("int").alias("to_zone")))

    def counted(pairs: DataFrame, rides_weight: int) -> DataFrame:
        n = F.count(F.lit(1))
        return pairs.groupBy("from_zone", "to_zone").agg((n * rides_weight).alias("rides"), (n * (1 - rides_weight)).alias("next_pickups"))

    both = counted(rides.select(start, F.col("dropoff_zone").alias("to_zone")), 1).unionByName(counted(moves, 0))
    return both.groupBy("from_zone", "to_zone").agg(F.sum("rides").alias("rides"), F.sum("next_pickups").alias("next_pickups"))


def driver_shifts(rides: DataFrame, pause_hours: int = 4) -> DataFrame:
    """Each vehicle's shifts: their length, the time with riders, and pay in all and per hour.

    A shift ends where the vehicle has no ride under way for more than ``pause_hours``. Time that several rides
    share counts once as busy. Rides without a vehicle, or without a drop-off time at or after the pickup, are
    left out. Pay that is no finite number adds nothing; a shift without any has null.
    """
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("pickup_ts", "dropoff_ts", "ride_id")
    earlier, so_far = (by_vehicle.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    number = parse_number("pay_raw")
    timed = (rides.where("vehicle_id is not null and dropoff_ts >= pickup_ts")
             .select("vehicle_id", "ride_id", "pickup_ts", "dropoff_ts", F.when(F.abs(number) < float("inf"), number).alias("pay"))
             # The latest end of all earlier rides: until then the vehicle was busy or in a pause that has been counted.
             .withColumn("free_from", F.max("dropoff_ts").over(earlier)))
    idle = F.timestamp_diff("SECOND", F.col("free_from"), F.col("pickup_ts"))
    alone_from = F.greatest("free_from", "pickup_ts")
    busy = F.greatest(F.timestamp_diff("SECOND", alone_from, F.col("dropoff_ts")), F.lit(0))
    numbered = (timed.withColumns({"begins": F.when(F.coalesce(idle > pause_hours * 3600, F.lit(True)), 1).otherwise(0), "busy": busy})
                .withColumn("shift", F.sum("begins").over(so_far)))
    shifts = numbered.groupBy("vehicle_id", "shift").agg(
        F.min("pickup_ts").alias("shift_start"), F.max("dropoff_ts").alias("shift_end"), F.count(F.lit(1)).alias("rides"),
        (F.sum("busy") / 60).alias("busy_minutes"), F.sum("pay").alias("pay"))
    seconds = F.timestamp_diff("SECOND", F.col("shift_start"), F.col("shift_end"))
    return shifts.drop("shift").withColumn("pay_per_hour", F.when(seconds > 0, F.col("pay") * 3600 / seconds))
