import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridescope.operators import distinct, drift, forecast, hotspots
from ridescope.operators import weather as wx
from ridescope.plans import analyses

TRIPS = "service string, pickup_ts timestamp_ntz, pickup_date date, borough string"


def trip(service, ts, borough):
    return service, ts, ts.date(), borough


# Hotspots ----------------------------------------------------------------------------

def plain_cost(points, centres):
    return np.min(((points[:, None] - np.array(centres)[None]) ** 2).sum(axis=2), axis=1).sum()


def plain_clustering(points, k, tries=20):
    """The best of many plain searches over all points."""
    rng, best = np.random.default_rng(0), math.inf
    for _ in range(tries):
        centres = [points[rng.integers(len(points))]]
        while len(centres) < k:
            far = np.min(((points[:, None] - np.array(centres)[None]) ** 2).sum(axis=2), axis=1)
            centres.append(points[rng.choice(len(points), p=far / far.sum())])
        for _ in range(30):
            near = ((points[:, None] - np.array(centres)[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = [points[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)]
        best = min(best, plain_cost(points, centres))
    return best


def test_hotspots_come_near_a_plain_clustering(spark):
    rng = np.random.default_rng(7)
    spots = rng.uniform([40.5, -74.2], [40.9, -73.7], (14, 2))
    points = np.concatenate([rng.normal(s, 0.01, (n, 2)) for s, n in zip(spots, range(50, 1450, 100))] + [np.tile(spots[:1], (3000, 1))])
    rows = [("taxi", *map(float, p)) for p in points] + [("uber", 40.0 + i % 3, -74.0) for i in range(9)]
    got = hotspots.pickup_hotspots(spark.createDataFrame(rows, "service string, lat double, lon double").repartition(5)).collect()
    taxi = sorted([r for r in got if r.service == "taxi"], key=lambda r: r.cluster)
    assert [r.cluster for r in taxi] == list(range(1, 11)) and sum(r.n_pickups for r in taxi) == len(points)
    assert [r.n_pickups for r in taxi] == sorted((r.n_pickups for r in taxi), reverse=True)
    centres = [(r.lat, r.lon) for r in taxi]
    assert plain_cost(points, centres) <= 1.25 * plain_clustering(points, 10)
    near = ((points[:, None] - np.array(centres)[None]) ** 2).sum(axis=2).argmin(axis=1)
    for number, r in enumerate(taxi):
        assert abs((near == number).sum() - r.n_pickups) <= 0.01 * len(points)
        assert np.abs(points[near == number].mean(axis=0) - centres[number]).max() < 0.001
    assert {(r.lat, r.lon, r.n_pickups) for r in got if r.service == "uber"} == {(40.0, -74.0, 3), (41.0, -74.0, 3), (42.0, -74.0, 3)}


# Forecast ----------------------------------------------------------------------------

def test_forecast_knows_weekdays_but_not_the_future(spark):
    rng = random.Random(1)
    first, rows = dt.date(2015, 6, 1), []
    for day in range(-61, 30):
        date = first + dt.timedelta(days=day)
        for hour, borough in ((9, "Queens"), (20, "Bronx")):
            for _ in range(rng.randint(5, 9) * (4 if date.weekday() > 4 else 1)):
                rows.append(trip("taxi", dt.datetime.combine(date, dt.time(hour, rng.randint(0, 59))), borough))
    trips = spark.createDataFrame(rows, TRIPS)
    key = lambda r: (r.service, r.pickup_date, r.slot, r.borough)
    got = {key(r): r for r in forecast.forecast_demand(trips, first, dt.date(2015, 6, 30)).collect()}
    assert len(got) == 1800 and sum(r.rides for r in got.values()) == trips.where(F.col("pickup_date") >= first).count()
    plain = {k: sum(r[2] < first and r[1].hour // 4 == k[2] and r[3] == k[3] for r in rows) / 61 for k in got if k[0] == "taxi" and k[1] == first}
    errors = lambda guess: math.sqrt(sum((guess(k) - r.rides) ** 2 for k, r in got.items() if k[0] == "taxi") / 900)
    assert errors(lambda k: got[k].forecast) < 0.5 * errors(lambda k: plain[k[0], first, k[2], k[3]])
    later = forecast.forecast_demand(trips.where(F.col("pickup_date") < first), first, dt.date(2015, 6, 30)).collect()
    assert all(r.forecast == pytest.approx(got[key(r)].forecast) and r.rides == 0 for r in later)


def test_forecast_of_the_feeds_is_no_worse_than_the_plain_mean(spark, sf001):
    got = analyses.demand_forecast(spark, sf001).toPandas()
    trips = analyses.slot_borough_rides(spark, sf001)  # the feeds are read at all
    assert trips.count() and len(got) == 1800 and (got["forecast"] >= 0).all()
    counts = analyses.date_slot_borough_rides(spark, sf001).where("pickup_date >= '2015-04-01' and pickup_date < '2015-06-01'").toPandas()
    plain = (counts.groupby(["service", "slot", "borough"])["rides"].sum() / 61).rename("plain").reset_index()
    both = got.merge(plain, how="left").fillna({"plain": 0})
    for _, rows in both.groupby("service"):
        error = lambda guess: math.sqrt(((rows[guess] - rows["rides"]) ** 2).mean())
        assert error("forecast") <= 1.1 * error("plain")


# Weather -----------------------------------------------------------------------------

def test_weather_effect_is_told_apart_from_weekday_and_month(spark):
    rng = random.Random(3)
    rows = []
    for day in range(90):
        date = dt.date(2014, 4, 1) + dt.timedelta(days=day)
        condition = rng.choice(["normal", "normal", "Rain", "Snow"])
        change = {"normal": 1, "Rain": 1.25, "Snow": 0.5}[condition]
        rows.append(("taxi", date, round(1e9 * change * (1 + date.weekday()) * date.month), condition))
        # All of one service's June is rainy, and it rains in no other month.
        rows.append(("uber", date, 1000 * (1 + day % 5), "Rain" if date.month == 6 else "normal"))
    joined = spark.createDataFrame(rows, "service string, pickup_date date, rides long, condition string")
    got = {(r.service, r.condition): r for r in wx.weather_effect(joined).collect()}
    assert got["taxi", "Rain"].effect == pytest.approx(0.25) and got["taxi", "Snow"].effect == pytest.approx(-0.5)
    assert got["taxi", "Snow"].n_days == sum(r[0] == "taxi" and r[3] == "Snow" for r in rows)
    assert got["uber", "Rain"].effect is None and got["uber", "Rain"].n_days == 29 and len(got) == 3


def test_weather_as_of_takes_the_last_known_day(spark):
    day = lambda n: dt.date(2014, 4, n)
    daily = spark.createDataFrame([(s, day(n), 10 * n) for n in (1, 2, 3, 5, 9) for s in ("taxi", "uber")], "service string, pickup_date date, rides long")
    seen = [(day(2), 50.0, "normal"), (day(2), None, "Rain"), (day(2), 60.0, "normal"), (day(4), None, "Snow"), (day(4), None, "Rain"), (day(20), 1.0, "Snow")]
    got = wx.weather_as_of(daily, spark.createDataFrame(seen, "weather_date date, mean_temp double, condition string")).collect()
    assert len(got) == 10
    want = {1: (None,) * 4, 2: (day(2), "Rain", 55.0, 0), 3: (day(2), "Rain", 55.0, 1), 5: (day(4), "Snow", None, 1), 9: (day(4), "Snow", None, 5)}
    assert all(tuple(r)[3:] == want[r.pickup_date.day] and r.rides == 10 * r.pickup_date.day for r in got)


# Repeated trips ----------------------------------------------------------------------

def test_summaries_estimate_different_trips(spark):
    ts = F.expr("timestamp_ntz'2014-04-01 00:00:00' + make_dt_interval(0, 0, 0, id % 700000)")
    trips = spark.range(1_000_000).select(F.lit("taxi").alias("service"), ts.alias("pickup_ts"), F.lit("Bronx").alias("borough"))
    trips = trips.withColumn("pickup_date", F.to_date("pickup_ts"))
    halves = [trips.where("hour(pickup_ts) < 14"), trips.where("hour(pickup_ts) >= 10")]
    summaries = [distinct.summarise_trips(half).withColumn("delivery", F.lit(name)) for half, name in zip(halves, "ab")]
    got = {r.delivery: r for r in distinct.estimate_trips(summaries[0].union(summaries[1])).collect()}
    for name, true in (("a", halves[0]), ("b", halves[1]), ("all", trips)):
        assert got[name].n_distinct == pytest.approx(true.select("pickup_ts").distinct().count(), rel=0.01)
    assert got["all"].n_trips == sum(half.count() for half in halves)
    turned = {r.delivery: r for r in distinct.estimate_trips(summaries[1].union(summaries[0])).collect()}
    assert turned == got


def test_few_different_trips_of_the_feeds_are_counted_exactly(spark, sf001):
    got = {(r.service, r.month): r for r in analyses.repeated_trip_estimate(spark, sf001).where("delivery = 'all'").collect()}
    trips = analyses._trips(spark, sf001)
    for r in trips.groupBy("service", F.trunc("pickup_date", "month").alias("month")).agg(
            F.count("*").alias("n"), F.countDistinct("pickup_ts", "borough").alias("different")).collect():
        assert got[r.service, r.month].n_trips == r.n and got[r.service, r.month].n_distinct == pytest.approx(r.different, rel=0.001)


# Drift -------------------------------------------------------------------------------

def test_drift_solves_the_equations_of_a_small_matrix(spark):
    rng = random.Random(4)
    # No ride starts in place 9, and few lead away from places 7 and 8.
    rides = [(rng.randint(1, 6), rng.choice([1, 2, 3, 4, 5, 6, 7, 9])) for _ in range(400)] + [(7, 8), (8, 7), (8, 1)] * 3
    got = {r.place_id: r for r in drift.vehicle_drift(spark.createDataFrame(rides, "from_place long, to_place long")).collect()}
    places = sorted(got)
    counts = np.array([[rides.count((p, q)) for q in places] for p in places], float)
    start = counts.sum(axis=1) / len(rides)
    moves = np.array([row / row.sum() if row.sum() else start for row in counts])
    want = np.linalg.solve(np.eye(len(places)) - 0.85 * moves.T, 0.15 * start)
    assert [got[p].presence for p in places] == pytest.approx(want, abs=1e-9) and places == list(range(1, 10))
    assert [got[p].pickups for p in places] == counts.sum(axis=1).tolist() and [got[p].dropoffs for p in places] == counts.sum(axis=0).tolist()
