"""Vehicles, shared rides, prices and unusual demand on made-up rides."""

import datetime as dt
import random

from pyspark import TaskContext
from pyspark.sql import functions as F

from ridescope import storage
from ridescope.operators.demand import unusual_demand
from ridescope.operators.fares import journey_prices
from ridescope.operators.sharing import blocks_around, shareable_rides
from ridescope.operators.vehicles import driver_shifts, zone_flows
from ridescope.plans import tables

DAY = dt.datetime(2015, 4, 7)
RIDE = "ride_id long, vehicle_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, location_id int, dropoff_zone int, pay_raw string"


def at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def test_next_pickup_is_the_earliest_later_one(spark):
    rides = spark.createDataFrame([
        (1, 7, at(8), None, 10, 20, None), (2, 7, at(8), None, 11, 20, None), (4, 7, at(9), None, 13, None, None),
        (3, 7, at(9), None, 12, 30, None), (5, None, at(8), None, 10, 20, None), (6, 8, at(10), None, 10, 10, None)], RIDE)
    got = {(r.from_zone, r.to_zone): (r.rides, r.next_pickups) for r in zone_flows(rides).collect()}
    assert got == {(10, 20): (2, 0), (10, 10): (1, 0), (10, 12): (0, 1), (10, None): (0, 2), (11, 20): (1, 0), (11, 12): (0, 1),
                   (12, 30): (1, 0), (12, None): (0, 1), (13, None): (1, 1)}


def test_shifts_end_at_long_pauses_and_count_shared_time_once(spark):
    rides = spark.createDataFrame([
        (1, 7, at(0), at(3), 1, 1, " 10 "), (2, 7, at(1), at(2), 1, 1, "-4"), (3, 7, at(7), at(7, 30), 1, 1, "x"),
        (4, 7, at(11, 31), at(11, 31), 1, 1, "NaN"), (5, 7, at(12), at(11), 1, 1, "5"), (6, None, at(12), at(13), 1, 1, "5"),
        (7, 7, at(12), None, 1, 1, "5")], RIDE)
    got = sorted(map(tuple, driver_shifts(rides).collect()))
    assert got == [(7, at(0), at(7, 30), 3, 210.0, 6.0, 0.8), (7, at(11, 31), at(11, 31), 1, 0.0, None, None)]


def test_rejected_app_rides_keep_their_raw_values(spark, scratch_dir):
    files = spark.createDataFrame(
        [(1, 7, "2015-04-07 08:00:00", "2015-04-07 08:10:00", " 4 ", "1", "1", "2", "3"), (2, 7, "soon", None, "4", None, None, None, None),
         (3, 7, "2015-04-07 08:00:00", "x", "99", None, None, None, None), (4, None, "2015-04-07 08:00:00", "x", "4", "0", None, None, None)],
        "ride_id long, vehicle_id long, pickup_datetime string, dropoff_datetime string, pickup_zone string, dropoff_zone string, "
        "trip_miles string, total_amount string, driver_pay string")
    zones = spark.createDataFrame([(4, "Queens"), (1, "EWR")], "location_id int, borough string")
    kept = tables.store_app_rides(files, zones, f"{scratch_dir}/rides")
    assert sorted((r.ride_id, r.dropoff_zone, r.dropoff_borough) for r in kept.collect()) == [(1, 1, "Unknown"), (4, None, "Unknown")]
    rejects = spark.read.parquet(f"{scratch_dir}/rides/rejects")
    assert sorted((r.pickup_raw, r.location_id_raw, r.reason) for r in rejects.collect()) == [
        ("2015-04-07 08:00:00", "99", "bad_location_id"), ("soon", "4", "bad_timestamp")]


def test_shareable_rides_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(900):
        # Some gather at one spot, the others spread thinly.
        wide = rnd.choice([0.0, 0.004, 0.05])
        spot = [round(x + rnd.uniform(-wide, wide), 4) for x in (40.75, -73.98, 40.7, -74.0)]
        rows.append((at(8) + dt.timedelta(seconds=rnd.randrange(0, 50_000, 30)), rnd.choice(["Queens", "Bronx"]), *spot[:2], *map(str, spot[2:])))
    rows += rows[:50] + [(at(8), "Queens", 40.75, -73.98, text, "-74") for text in ("NaN", "", None, "1e999", "1e999", "1e20")]
    rows += [(at(8, 5), "Queens", 40.75, -73.98, "1e20", "-74")]

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return float("nan")

    rides = [(r[0], r[2], r[3], number(r[4]), number(r[5])) for r in rows]

    def near(a, b):
        return (a != b and abs((a[0] - b[0]).total_seconds()) <= 600 and (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 1e-4
                and (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 <= 1e-4)

    want = {}
    for row, a in zip(rows, rides):
        key = (row[0].date(), row[1])
        n, shared = want.get(key, (0, 0))
        want[key] = (n + 1, shared + any(near(a, b) for b in rides))
    got = shareable_rides(spark.createDataFrame(
        rows, "pickup_ts timestamp_ntz, borough string, lat double, lon double, dropoff_lat_raw string, dropoff_lon_raw string"))
    assert {(r.pickup_date, r.borough): (r.rides, r.shareable) for r in got.collect()} == want
    assert 0 < sum(s for _, s in want.values()) < len(rows)


def test_a_ride_is_sent_to_few_blocks(spark):
    rides = spark.range(2000).select((F.rand(1) * 1e6).cast("long").alias("second"), *[F.rand(i).alias(c) for i, c in enumerate(
        ("lat", "lon", "dropoff_lat", "dropoff_lon"), 2)])
    assert 2000 < blocks_around(rides, 600, 0.01).count() < 4 * 2000


def test_prices_are_medians_of_readable_amounts(spark):
    kind = "pickup_borough string, dropoff_borough string, distance_raw string, amount_raw string"
    taxi = spark.createDataFrame([("Bronx", "Queens", "1.9", a) for a in ("4", "8", " 10 ", "1", "-3", "NaN", None)], kind)
    app = spark.createDataFrame([("Bronx", "Queens", "1", "9"), ("Bronx", "Queens", "2", "9"), ("Bronx", "Queens", "1e999", "9")], kind)
    got = {r.miles: tuple(r)[3:] for r in journey_prices(taxi, app).collect()}
    assert got == {1: (4, 1, 6.0, 9.0, 0.5), 2: (0, 1, None, 9.0, None)}


def test_unusual_demand_sees_missing_rides_and_needs_four_weeks(spark):
    start = dt.date(2014, 4, 1)
    rows = [("taxi", start + dt.timedelta(days=d), 2, "Bronx", 100) for d in range(60) if d != 40] + [("uber", start, 0, "Queens", 500)]
    counts = spark.createDataFrame(rows, "service string, pickup_date date, slot int, borough string, rides long")
    got = {(r.service, (r.pickup_date - start).days): (r.rides, r.usual, r.direction) for r in unusual_demand(counts).collect()}
    assert got.pop(("taxi", 40)) == (0, 100.0, "low")
    # After the counts end, the same weekdays keep missing their usual rides for a while.
    assert got and all(day >= 60 and found[2] == "low" for (_, day), found in got.items())


def test_versions_replace_each_other_and_may_be_empty(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for n in (5, 4, 3, 2, 0):
        storage.write_version(spark.range(n), path, keep=2)
        assert storage.read_version(spark, path).count() == n
    assert [storage.exists(spark, f"{path}/version={n}") for n in range(5)] == [False] * 3 + [True] * 2
    assert storage.read_version(spark, path).where(F.col("id") > 0).count() == 0


def test_a_version_is_one_file_computed_by_many_tasks(spark, scratch_dir):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    storage.write_version(spark.range(0, 8, 1, 4).select(task("id").alias("task")), f"{scratch_dir}/table")
    written = storage.read_version(spark, f"{scratch_dir}/table")
    assert len(written.inputFiles()) == 1 and {r.task for r in written.collect()} == {0, 1, 2, 3}
