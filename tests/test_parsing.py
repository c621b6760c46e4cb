"""Strict parsers on edge-case texts, made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from ridescope.functions import (
    in_study_windows,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_number,
    parse_timestamp,
    slot,
    slot_start,
    weather_condition,
    weekday,
    weekday_name,
)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_ymd_timestamps_are_strict(spark):
    cases = {
        "2014-04-07 08:15:00": dt.datetime(2014, 4, 7, 8, 15),
        "2014-4-7 8:15:0": dt.datetime(2014, 4, 7, 8, 15),
        "2014-04-31 08:00:00": None,       # no April 31
        "2014-04-07 24:00:00": None,       # hour 24
        "2014-04-07 08:15:60": None,       # second 60
        "2014-04-07 08:15:00.5": None,     # fractions are not whole seconds
        " 2014-04-07 08:15:00": None,      # nothing else in the text
        "2014-04-07T08:15:00": None,
        "06/02/2014 08:15:00": None,       # another layout
        "2015-05-17 8h40": None,
        "pickup_datetime": None,           # a repeated header word
        "": None,
        None: None,
        "2015-03-08 02:30:00": dt.datetime(2015, 3, 8, 2, 30),  # no daylight-saving shift
    }
    df = _one_col(spark, list(cases)).select("v", parse_timestamp("v").alias("ts"))
    got = {r.v: r.ts for r in df.collect()}
    assert got == cases


def test_month_first_timestamps(spark):
    cases = {
        "4/7/2014 8:15:00": dt.datetime(2014, 4, 7, 8, 15),
        "04/07/2014 08:15:00": dt.datetime(2014, 4, 7, 8, 15),
        "4/31/2014 8:00:00": None,
        "13/2/2014 8:00:00": None,
        "4/7/2014 25:00:00": None,
        "5/7/2014": None,
        "2014-05-07 08:10:00": None,
        "Date/Time": None,
    }
    df = _one_col(spark, list(cases)).select("v", parse_timestamp("v", "mdy").alias("ts"))
    assert {r.v: r.ts for r in df.collect()} == cases


def test_study_window_edges(spark):
    times = [dt.datetime(2014, 3, 31, 23, 59, 59), dt.datetime(2014, 4, 1), dt.datetime(2014, 6, 30, 23, 59, 59),
             dt.datetime(2014, 7, 1), dt.datetime(2015, 4, 1), dt.datetime(2015, 7, 1), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r.ok for r in df.select(in_study_windows("ts").alias("ok")).collect()]
    assert got == [False, True, True, False, True, False, False]


def test_study_windows_not_on_month_boundaries(spark):
    windows = ((dt.datetime(2014, 4, 15, 12), dt.datetime(2014, 4, 16)),)
    times = [dt.datetime(2014, 4, 15, 11, 59, 59), dt.datetime(2014, 4, 15, 12), dt.datetime(2014, 4, 16)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r.ok for r in df.select(in_study_windows("ts", windows).alias("ok")).collect()]
    assert got == [False, True, False]


def test_decimal_text(spark):
    cases = {"-73.97": -73.97, " 40.7 ": 40.7, "0": 0.0, "-60": -60.0, "1e2": 100.0, ".5": 0.5,
             "40.7.1": None, "n/a": None, "": None, None: None, "Infinity": None}
    df = _one_col(spark, list(cases)).select("v", parse_decimal("v").alias("d"))
    got = {r.v: r.d for r in df.collect()}
    assert got == cases
    nans = _one_col(spark, ["NaN", "nan", " NAN "]).select(F.isnan(parse_decimal("v")).alias("n"))
    assert all(r.n for r in nans.collect())


def test_integer_text(spark):
    cases = {"42": 42, " 42": 42, "-3": -3, "+5": 5, "0": 0, "12.0": None, "x": None, "": None, None: None,
             "99999999999": None}
    df = _one_col(spark, list(cases)).select("v", parse_integer("v").alias("i"))
    assert {r.v: r.i for r in df.collect()} == cases


def test_weather_dates(spark):
    cases = {"2014-4-7": dt.date(2014, 4, 7), "2014-04-07": dt.date(2014, 4, 7), "2014/4/7": dt.date(2014, 4, 7),
             "4/7/2014": dt.date(2014, 4, 7), "2014-4-31": None, "2013-12-17T00:00": None, "N/A": None,
             "": None, None: None}
    df = _one_col(spark, list(cases)).select("v", parse_date("v").alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_weather_condition(spark):
    cases = {"Rain-Snow": "Snow", "Fog-Rain": "Rain", "Fog": "normal", "rain": "normal", None: "normal",
             "": "normal", "Fog-Rain-Snow": "Snow", "Rain-Thunderstorm": "Rain"}
    df = _one_col(spark, list(cases)).select("v", weather_condition("v").alias("c"))
    assert {r.v: r.c for r in df.collect()} == cases


def test_slots_and_weekdays(spark):
    times = ["03:59:59", "04:00:00", "08:00:00", "11:59:59", "23:59:59"]
    df = spark.createDataFrame([(dt.datetime.combine(dt.date(2014, 4, 7), dt.time.fromisoformat(t)),) for t in times],
                               "ts timestamp_ntz")
    rows = df.select(slot("ts").alias("s"), slot_start("ts").alias("ss"), weekday(F.to_date("ts")).alias("w"),
                     weekday_name(F.to_date("ts")).alias("n")).collect()
    assert [r.s for r in rows] == [0, 1, 2, 2, 5]
    assert [r.ss for r in rows] == ["00:00:00", "04:00:00", "08:00:00", "08:00:00", "20:00:00"]
    assert {(r.w, r.n) for r in rows} == {(0, "Monday")}


def test_numbers_are_decimal_text_only(spark):
    texts = ["52", " -3.5 ", "1e2", "52F", "52d", "Infinity", "NaN", "", "T", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in df.select("i", parse_number(F.col("t")).alias("n")).orderBy("i").collect()]
    assert got == [52.0, -3.5, 100.0] + [None] * 7
