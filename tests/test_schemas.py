"""Reports produce the declared schemas; small operators behave as documented.

The daily rows in the last test are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope import schemas
from ridescope.operators import demand, filters
from ridescope.plans import analyses, cleaning, tables


def _fields(df):
    return [(f.name, f.dataType) for f in df.schema.fields]


def _declared(struct):
    return [(f.name, f.dataType) for f in struct.fields]


def test_declared_schemas(spark, sf001):
    for read in (cleaning.read_taxi_2014, cleaning.read_taxi_2015, cleaning.read_uber_2014, cleaning.read_uber_2015):
        assert _fields(read(spark, sf001)) == _declared(schemas.RAW_TRIPS)
    assert _fields(cleaning.build_trips_table(spark, sf001)) == _declared(schemas.TRIPS)
    assert _fields(cleaning.quarantine_rejected_trips(spark, sf001)) == _declared(schemas.REJECTS)
    assert _fields(cleaning.read_zones(spark, sf001)) == _declared(schemas.ZONES)
    assert _fields(cleaning.read_weather_raw(spark, sf001)) == _declared(schemas.RAW_WEATHER)
    assert _fields(analyses.clean_weather(spark, sf001)) == _declared(schemas.WEATHER)


def test_outcomes_use_the_known_vocabulary(spark, sf001):
    got = {r.outcome for r in cleaning.trip_outcome_counts(spark, sf001).collect()}
    assert got <= set(C.OUTCOMES) and "kept" in got
    wx = {r.outcome for r in analyses.weather_outcome_counts(spark, sf001).collect()}
    assert wx <= set(C.WEATHER_OUTCOMES)
    assert {r.service for r in tables.trips(spark, sf001).select("service").distinct().collect()} == set(C.SERVICES)


def test_observed_days_filter_year_and_union(spark):
    daily = spark.createDataFrame(
        [("taxi", dt.date(2014, 4, 7), 3), ("taxi", dt.date(2014, 4, 14), 1), ("taxi", dt.date(2015, 4, 6), 2)],
        "service string, pickup_date date, rides bigint")
    by_weekday = demand.observed_days(daily.withColumn("weekday", F.weekday("pickup_date")), "weekday")
    assert [(r.weekday, r.n_days) for r in by_weekday.collect()] == [(0, 3)]
    assert filters.filter_year(daily, 2014).count() == 2
    both = filters.combine_trips(daily, daily.select("rides", "pickup_date", "service"))
    assert both.count() == 6 and both.columns == daily.columns
