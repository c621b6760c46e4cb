"""Analyses on small hand-built trips. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from ridescope.operators import demand, matrices, weather

TRIPS = "service string, pickup_ts timestamp_ntz, pickup_date date, pickup_time string, borough string"


def _trips(spark, rows):
    out = []
    for service, ts, borough in rows:
        t = dt.datetime.fromisoformat(ts)
        out.append((service, t, t.date(), t.strftime("%H:%M:%S"), borough))
    return spark.createDataFrame(out, TRIPS)


def test_app_rides_weigh_two_in_monthly_but_one_in_boroughs(spark):
    trips = _trips(spark, [("uber", "2014-04-07 08:00:00", "Queens")])
    assert demand.monthly_rides(trips).first().rides == 2
    assert demand.borough_rides(trips).first().rides == 1


def test_months_sort_as_dates(spark):
    trips = _trips(spark, [("taxi", "2014-10-01 08:00:00", "Bronx"), ("taxi", "2014-04-01 08:00:00", "Bronx")])
    rows = demand.monthly_rides(trips).collect()
    assert [r.month_label for r in rows] == ["2014-4", "2014-10"]


def test_weekday_average_counts_days_with_rides(spark):
    # Three trips one Monday, one the next, none the third.
    trips = _trips(spark, [("taxi", "2014-04-07 08:00:00", "Bronx")] * 3 + [("taxi", "2014-04-14 09:00:00", "Bronx")])
    avg = demand.weekday_average(demand.daily_rides(trips)).first()
    assert (avg.weekday, avg.weekday_name, avg.n_days, avg.avg_rides) == (0, "Monday", 2, 2.0)
    tot = demand.weekday_totals(trips).first()
    assert tot.rides == 4


def test_identical_trips_both_count(spark):
    trips = _trips(spark, [("taxi", "2014-04-07 08:00:00", "Bronx")] * 2)
    assert demand.borough_rides(trips).first().rides == 2
    rep = demand.repeated_trip_report(trips).first()
    assert (rep.n_trips, rep.n_distinct, rep.n_repeated) == (2, 1, 1)


def test_borough_shares_sum_to_one(spark):
    trips = _trips(spark, [("taxi", "2014-04-07 08:00:00", b) for b in ["Bronx", "Queens", "Queens"]] +
                   [("taxi", "2015-04-07 08:00:00", "Bronx")])
    rows = demand.borough_share(trips).collect()
    for year in (2014, 2015):
        assert abs(sum(r.share for r in rows if r.year == year) - 1.0) < 1e-9


def test_weather_join_keeps_repeats_and_drops_missing_days(spark):
    daily = spark.createDataFrame([("taxi", dt.date(2014, 4, 7), 5), ("taxi", dt.date(2014, 4, 8), 3)],
                                  "service string, pickup_date date, rides bigint")
    wx = spark.createDataFrame([(dt.date(2014, 4, 7), 50.0, "Rain"), (dt.date(2014, 4, 7), 50.0, "Rain")],
                               "weather_date date, mean_temp double, condition string")
    joined = weather.daily_weather_rides(daily, wx)
    assert joined.count() == 2
    filled = {(r.condition, r.n_days, r.avg_rides) for r in weather.weather_average_by_year_filled(joined).collect()}
    assert filled == {("Rain", 2, 5.0), ("Snow", 0, 0.0), ("normal", 0, 0.0)}
    cover = weather.weather_join_coverage(daily, wx).first()
    assert (cover.ride_days, cover.days_matched, cover.days_unmatched, cover.days_repeated) == (2, 1, 1, 1)


def test_month_matrix_is_dense_and_keeps_months_off_the_axis(spark):
    trips = _trips(spark, [("taxi", "2014-04-07 08:00:00", "Bronx"), ("taxi", "2015-04-07 08:00:00", "Queens")])
    rows = {r.month: r for r in matrices.month_borough_matrix(trips).collect()}
    assert sorted(rows) == [dt.date(2014, 4, 1), dt.date(2014, 5, 1), dt.date(2014, 6, 1), dt.date(2015, 4, 1)]
    assert rows[dt.date(2014, 5, 1)].bronx == 0 and rows[dt.date(2014, 4, 1)].bronx == 1


def test_map_frames_share_one_scale_and_keep_the_real_period(spark):
    trips = _trips(spark, [("taxi", "2015-04-07 08:00:00", "Manhattan")] * 3 + [("taxi", "2015-04-07 08:00:00", "Bronx")])
    long = matrices.unpivot_boroughs(matrices.month_borough_matrix(trips), "month")
    frames = matrices.min_max_normalize(matrices.month_map_frames(long)).collect()
    bronx = [r for r in frames if r.borough == "Bronx" and r.period == dt.datetime(2015, 4, 1)][0]
    assert (bronx.borough_code, bronx.rides, bronx.scale_min, bronx.scale_max) == (4, 1, 0, 3)
    assert abs(bronx.intensity - 1 / 3) < 1e-12
    assert {r.borough for r in frames} == {"Staten Island", "Queens", "Brooklyn", "Manhattan", "Bronx"}


def test_equal_counts_have_no_intensity(spark):
    df = spark.createDataFrame([(5, 5, 5)], "rides bigint, scale_min bigint, scale_max bigint")
    assert matrices.min_max_normalize(df).first().intensity is None


def test_slot_matrix_has_six_rows(spark):
    trips = _trips(spark, [("uber", "2014-04-07 08:00:00", "Bronx")])
    m = matrices.slot_borough_matrix(demand.slot_borough_rides(trips)).collect()
    assert [r.slot_start for r in m] == ["00:00:00", "04:00:00", "08:00:00", "12:00:00", "16:00:00", "20:00:00"]
    assert [r.bronx for r in m] == [0, 0, 1, 0, 0, 0]


def test_rolling_mean_skips_days_without_rides(spark):
    daily = spark.createDataFrame([("taxi", dt.date(2014, 4, d), r) for d, r in [(1, 10), (3, 20), (9, 30)]],
                                  "service string, pickup_date date, rides bigint")
    got = {r.pickup_date.day: (r.n_days, r.avg_7d) for r in demand.rolling_7day_rides(daily).collect()}
    assert got == {1: (1, 10.0), 3: (2, 15.0), 9: (2, 25.0)}


def test_previous_month_is_matched_by_date(spark):
    mb = spark.createDataFrame([("taxi", dt.date(2014, 4, 1), "Bronx", 5), ("taxi", dt.date(2014, 6, 1), "Bronx", 7),
                                ("taxi", dt.date(2014, 5, 1), "Queens", 2)],
                               "service string, month date, borough string, rides bigint")
    got = {(r.month, r.borough): (r.prev_rides, r.change) for r in demand.month_over_month_change(mb).collect()}
    assert got[(dt.date(2014, 6, 1), "Bronx")] == (None, None)


def test_busiest_days_break_ties_by_date(spark):
    daily = spark.createDataFrame([("taxi", dt.date(2014, 4, d), 5) for d in range(1, 15)],
                                  "service string, pickup_date date, rides bigint")
    rows = demand.busiest_days(daily).orderBy("rank").collect()
    assert len(rows) == 10 and [r.pickup_date.day for r in rows] == list(range(1, 11))


def test_peak_slot_ties_go_to_the_lowest_slot(spark):
    trips = _trips(spark, [("taxi", "2014-04-07 09:00:00", "Bronx"), ("taxi", "2014-04-07 01:00:00", "Bronx")])
    r = demand.peak_slot_per_borough(trips).first()
    assert (r.slot, r.rides, r.share) == (0, 1, 0.5)


def test_growth_is_null_without_2014_rides(spark):
    trips = _trips(spark, [("taxi", "2015-04-07 09:00:00", "Bronx")])
    r = demand.borough_growth(trips).first()
    assert (r.rides_2014, r.rides_2015, r.growth) == (0, 1, None)


def test_temperature_bands_floor_negative_values(spark):
    joined = spark.createDataFrame([("taxi", dt.date(2014, 4, 7), 4, "Rain", -3.0), ("taxi", dt.date(2014, 4, 8), 2, "Rain", 52.0),
                                    ("taxi", dt.date(2014, 4, 9), 2, "Rain", None)],
                                   "service string, pickup_date date, rides bigint, condition string, mean_temp double")
    got = {r.temp_band: r.n_days for r in weather.temperature_band_rides(joined).collect()}
    assert got == {-10: 1, 50: 1}


def test_weights_default_to_one_for_other_services(spark):
    trips = _trips(spark, [("bike", "2014-04-07 08:00:00", "Bronx")])
    assert demand.weighted_trips(trips).select(F.col("weight")).first().weight == 1
