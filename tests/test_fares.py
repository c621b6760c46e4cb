"""Revenue and flows on made-up pickups, and their totals on the test tables."""

import datetime as dt

from pyspark.sql import functions as F

from ridescope.operators.fares import borough_flows, taxi_revenue
from ridescope.operators.places import build_place_index
from ridescope.plans import analyses

PICKUP = dt.datetime(2014, 4, 7, 23, 50)


def test_revenue_counts_only_readable_amounts(spark):
    amounts = ["10.5", " 2 ", "-1", "x", "", None, "NaN", "1e999"]
    kept = spark.createDataFrame([(PICKUP, "Bronx", a) for a in amounts] + [(PICKUP, "Queens", "free")],
                                 "pickup_ts timestamp_ntz, borough string, amount_raw string")
    got = {r.borough: tuple(r)[2:] for r in taxi_revenue(kept).collect()}
    assert got == {"Bronx": (8, 3, 11.5, 11.5 / 3), "Queens": (1, 0, None, None)}


def test_flows_keep_trips_without_a_drop_off(spark):
    places = build_place_index(spark.createDataFrame(
        [(1, "Brooklyn", None, 40.7, -74.0), (2, "Newark", None, 41.0, -74.5)], "place_id bigint, name string, admin2 string, lat double, lon double"))
    rows = [("2014-04-08 00:05:30", "40.71", "-74.0"), ("2014-04-07 23:40:00", "40.71", "-74.0"), ("soon", "40.7", "-74"),
            ("2014-04-08 00:00:00", "41.0", "-74.5"), ("2014-04-07 23:50:00", None, "-74"), ("bad", "0", "0")]
    kept = spark.createDataFrame([(PICKUP, "Queens", *r) for r in rows],
                                 "pickup_ts timestamp_ntz, borough string, dropoff_raw string, dropoff_lat_raw string, dropoff_lon_raw string")
    got = {r.dropoff_borough: (r.year, r.trips, r.mean_minutes) for r in borough_flows(kept, places).collect()}
    assert got == {"Brooklyn": (2014, 3, 15.5), "Unknown": (2014, 3, 5.0)}


def test_totals_equal_those_of_the_demand_reports(spark, sf001):
    taxis = analyses.monthly_borough_rides(spark, sf001).where("service = 'taxi'")
    revenue = analyses.taxi_revenue(spark, sf001)
    assert sorted((r.month, r.borough, r.trips) for r in revenue.collect()) == sorted((r.month, r.borough, r.rides) for r in taxis.collect())
    flows = analyses.borough_flows(spark, sf001).groupBy("year", "pickup_borough").agg(F.sum("trips")).collect()
    share = analyses.borough_share(spark, sf001).where("service = 'taxi'").select("year", "borough", "rides").collect()
    assert sorted(map(tuple, flows)) == sorted(map(tuple, share))
