"""Identities the cleaning and the analyses must keep on real tables."""

from pyspark.sql import functions as F

from ridescope.operators.cleaning import classify_feed, clean_trips
from ridescope.plans import analyses, cleaning, tables


def _sum(df, col="rides", **where):
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    return df.agg(F.sum(col)).first()[0]


def test_totals_reconcile(spark, sf001):
    trips = tables.trips(spark, sf001)
    n_taxi = trips.where(F.col("service") == "taxi").count()
    n_uber = trips.where(F.col("service") == "uber").count()
    monthly = analyses.monthly_rides(spark, sf001)
    borough = analyses.borough_rides(spark, sf001)
    assert _sum(monthly, service="taxi") == _sum(borough, service="taxi") == n_taxi
    assert _sum(monthly, service="uber") == 2 * _sum(borough, service="uber") == 2 * n_uber
    totals = {(r.service, r.weekday): r.rides for r in analyses.weekday_totals(spark, sf001).collect()}
    for r in analyses.weekday_average(spark, sf001).collect():
        assert abs(r.n_days * r.avg_rides - totals[(r.service, r.weekday)]) < 1e-6
    slots = analyses.date_slot_borough_rides(spark, sf001).groupBy("service", "pickup_date", "borough").agg(
        F.sum("rides").alias("rides"))
    daily = analyses.daily_borough_rides(spark, sf001)
    assert sorted(slots.collect()) == sorted(daily.select(*slots.columns).collect())


def test_every_raw_row_has_one_outcome(spark, sf001):
    counts = {}
    for r in cleaning.trip_outcome_counts(spark, sf001).collect():
        counts[r.layout] = counts.get(r.layout, 0) + r.n_rows
    for layout, name in tables.FEED_TABLES.items():
        assert counts[layout] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    kept = {r.layout: r.n_rows for r in cleaning.trip_outcome_counts(spark, sf001).collect() if r.outcome == "kept"}
    assert sum(kept.values()) == tables.trips(spark, sf001).count()


def test_cleaning_does_not_depend_on_partitioning(spark, sf001):
    raw = tables.raw_feed(spark, sf001, "taxi_2015")
    index = tables.place_index(spark, sf001)
    one = clean_trips(classify_feed(raw.coalesce(1), "taxi_2015", places=index)).collect()
    many = clean_trips(classify_feed(raw.repartition(7), "taxi_2015", places=index)).collect()
    assert sorted(one) == sorted(many) == sorted(cleaning.clean_taxi_2015(spark, sf001).collect())
