"""Daily weather: cleaning, the join to daily rides and the weather averages.

Clean weather is one row per observation day and city station, a few hundred rows a
year; it is broadcast after a size check. Rides are always reduced to daily totals
before the join, so the join sees one row per service and day, not trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions.calendar import slot
from ridescope.functions.codes import service_weight, weather_condition
from ridescope.functions.parsing import parse_date, parse_number
from ridescope.operators.broadcast import broadcast_if_small


def city_matches(city: str = C.WEATHER_CITY):
    return F.coalesce(F.col("city").contains(city), F.lit(False))


def in_weather_season(date) -> F.Column:
    """Years 2014 and 2015, months April to July inclusive."""
    lo, hi = C.WEATHER_MONTHS
    return F.coalesce(F.year(date).isin(*C.WEATHER_YEARS) & F.month(date).between(lo, hi), F.lit(False))


def classify_weather(raw: DataFrame) -> DataFrame:
    """Reduce every raw events text to Snow, Rain or normal."""
    return raw.select("events", weather_condition(F.col("events")).alias("condition"))


def weather_outcomes(raw: DataFrame, city: str = C.WEATHER_CITY) -> DataFrame:
    """Every raw weather row with its parsed fields and the first failing check.

    Outcomes in check order: other_city, bad_date, out_of_season, kept.
    """
    d = parse_date(F.col("date_raw"))
    return (raw.withColumn("weather_date", d)
            .withColumn("outcome",
                        F.when(~city_matches(city), F.lit("other_city"))
                        .when(F.col("weather_date").isNull(), F.lit("bad_date"))
                        .when(~in_weather_season(F.col("weather_date")), F.lit("out_of_season"))
                        .otherwise(F.lit("kept"))))


def clean_weather(raw: DataFrame, city: str = C.WEATHER_CITY, all_dates: bool = False) -> DataFrame:
    """One clean row per kept observation: weather_date, mean_temp and condition.

    Repeated rows and repeated dates stay; a row whose date cannot be read is dropped
    (see :func:`quarantine_weather_rows`), and so is one outside the season unless ``all_dates``.
    """
    kept = ("kept", "out_of_season") if all_dates else ("kept",)
    return (weather_outcomes(raw, city).where(F.col("outcome").isin(*kept))
            .select("weather_date",
                    parse_number(F.col("mean_temp_raw")).alias("mean_temp"),
                    weather_condition(F.col("events")).alias("condition")))


def weather_outcome_counts(raw: DataFrame, city: str = C.WEATHER_CITY) -> DataFrame:
    return weather_outcomes(raw, city).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantine_weather_rows(raw: DataFrame, city: str = C.WEATHER_CITY) -> DataFrame:
    """New York rows whose date text cannot be read, with the four raw texts unchanged."""
    return (weather_outcomes(raw, city).where(F.col("outcome") == "bad_date")
            .select("date_raw", "mean_temp_raw", "events", "city"))


def weather_season_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date parses and lies in the weather season; city is not checked."""
    return (raw.withColumn("weather_date", parse_date(F.col("date_raw")))
            .where(in_weather_season(F.col("weather_date")))
            .select("weather_date", "mean_temp_raw", "events", "city"))


def daily_weather_rides(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of daily rides and clean weather on the date (as dates, not text).

    A day without weather gives no row; a day with two weather rows gives two rows.
    """
    w = broadcast_if_small(weather.select("weather_date", "condition", "mean_temp"))
    return (daily.join(w, daily["pickup_date"] == w["weather_date"], "inner")
            .select("service", "pickup_date", "rides", "condition", "mean_temp"))


def _average(joined: DataFrame, *keys) -> DataFrame:
    return (joined.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("rides").alias("_rides"))
            .withColumn("avg_rides", F.col("_rides") / F.col("n_days"))
            .drop("_rides"))


def weather_average_by_year(joined: DataFrame) -> DataFrame:
    """Mean weighted daily rides per service, year and condition (joined days only)."""
    return (_average(joined.withColumn("year", F.year("pickup_date")), "service", "year", "condition")
            .select("service", "year", "condition", "n_days", "avg_rides")
            .orderBy("service", "year", "condition"))


def weather_average_by_year_filled(joined: DataFrame) -> DataFrame:
    """As :func:`weather_average_by_year` with every condition present, 0 when absent."""
    per = _average(joined.withColumn("year", F.year("pickup_date")), "service", "year", "condition")
    cell = lambda condition, n, avg: F.struct(condition.alias("condition"), n.cast("bigint").alias("n_days"), avg.alias("avg_rides"))
    cells = F.array(cell(F.col("condition"), F.col("n_days"), F.col("avg_rides")),
                    *[cell(F.lit(c), F.lit(0), F.lit(0.0)) for c in C.WEATHER_CONDITIONS])
    # Every average brings zeros for all conditions along, so the rides are read once.
    return (per.select("service", "year", F.explode(cells).alias("cell"))
            .groupBy("service", "year", F.col("cell.condition").alias("condition"))
            .agg(F.sum("cell.n_days").alias("n_days"), F.sum("cell.avg_rides").alias("avg_rides")))


def weather_average(joined: DataFrame) -> DataFrame:
    """Mean weighted daily rides per service and condition, pooled over all joined days."""
    return _average(joined, "service", "condition").select("service", "condition", "n_days", "avg_rides")


def observed_days_by_condition(joined: DataFrame) -> DataFrame:
    """Joined rows per service, year and condition (a day matching twice counts twice)."""
    return (joined.groupBy("service", F.year("pickup_date").alias("year"), "condition")
            .agg(F.count(F.lit(1)).alias("n_days")))


def temperature_band_rides(joined: DataFrame, band: int = 10) -> DataFrame:
    """Mean weighted daily rides per service and band of the day's mean temperature."""
    banded = (joined.where(F.col("mean_temp").isNotNull() & ~F.isnan("mean_temp"))
              .withColumn("temp_band", (F.floor(F.col("mean_temp") / band) * band).cast("int")))
    return _average(banded, "service", "temp_band").select("service", "temp_band", "n_days", "avg_rides")


def weather_join_coverage(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Per service and year: ride days, days matched by weather, unmatched and repeated.

    Weather is first counted per date, so every ride day joins at most one row.
    """
    per_date = broadcast_if_small(
        weather.groupBy("weather_date").agg(F.count(F.lit(1)).alias("n_weather")))
    j = daily.select("service", "pickup_date").join(
        per_date, F.col("pickup_date") == F.col("weather_date"), "left")
    n = F.coalesce(F.col("n_weather"), F.lit(0))
    return (j.groupBy("service", F.year("pickup_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("ride_days"),
                 F.count(F.when(n >= 1, 1)).alias("days_matched"),
                 F.count(F.when(n == 0, 1)).alias("days_unmatched"),
                 F.count(F.when(n >= 2, 1)).alias("days_repeated")))


def borough_weather_average(trips: DataFrame, weather: DataFrame, weights: dict | None = None) -> DataFrame:
    """Mean weighted daily rides per service, year, borough and condition."""
    daily = (trips.groupBy("service", "borough", "pickup_date")
             .agg(F.sum(service_weight(F.col("service"), weights)).cast("bigint").alias("rides")))
    w = broadcast_if_small(weather.select("weather_date", "condition"))
    j = daily.join(w, daily["pickup_date"] == w["weather_date"], "inner")
    return (_average(j.withColumn("year", F.year("pickup_date")), "service", "year", "borough", "condition")
            .select("service", "year", "borough", "condition", "n_days", "avg_rides"))


def slot_weather_average(trips: DataFrame, weather: DataFrame, slot_hours: int = 4,
                         weights: dict | None = None) -> DataFrame:
    """Mean weighted rides per service, time-of-day slot and condition over joined days.

    Trips are reduced to (service, day, slot) totals before the broadcast weather join;
    n_days counts joined (day, weather row) pairs in which the slot had rides.
    """
    per = (trips.groupBy("service", "pickup_date", slot("pickup_ts", slot_hours).alias("slot"))
           .agg(F.sum(service_weight(F.col("service"), weights)).cast("bigint").alias("rides")))
    w = broadcast_if_small(weather.select("weather_date", "condition"))
    j = per.join(w, per["pickup_date"] == w["weather_date"], "inner")
    return _average(j, "service", "slot", "condition").select("service", "slot", "condition", "n_days", "avg_rides")


def weather_as_of(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Every row of ``daily`` with the latest weather known by its date, and how many days old that is.

    The rows of one date count together: snow before rain before normal, and their mean temperature. Before the
    first observation the weather is null.
    """
    severity = F.when(F.col("condition") == "Snow", 2).when(F.col("condition") == "Rain", 1).otherwise(0)
    observed = (weather.groupBy("weather_date").agg(F.max(severity).alias("severity"), F.avg("mean_temp").alias("mean_temp"))
                .select(F.col("weather_date").alias("date"), F.struct(
                    "weather_date", F.element_at(F.array(*map(F.lit, ("normal", "Rain", "Snow"))), F.col("severity") + 1).alias("condition"),
                    "mean_temp").alias("seen")))
    dates = daily.select(F.col("pickup_date").alias("date")).distinct().join(observed, "date", "full")
    # One row for each calendar day: a few hundred a year.
    known = dates.select("date", F.last("seen", ignorenulls=True).over(Window.orderBy("date")).alias("seen"))
    return (daily.join(broadcast_if_small(known), F.col("pickup_date") == F.col("date"))
            .select("service", "pickup_date", "rides", "seen.*", F.date_diff("pickup_date", "seen.weather_date").alias("days_old")))


def weather_effect(joined: DataFrame) -> DataFrame:
    """How much more rides a day with rain or snow has than a normal one of the same weekday and month.

    Fits the logarithm of a service's daily rides by least squares on weather, weekday and month, each row of
    ``joined`` counting once. ``effect`` is a share: 0.05 means 5% more. It is null where the days cannot tell the
    weather's effect from the others'. ``n_days`` counts the days with that condition.
    """
    cells = joined.groupBy("service", "condition", F.weekday("pickup_date").alias("weekday"), F.trunc("pickup_date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.avg(F.log("rides")).alias("log_rides"))

    # Days of one kind share a row, so a service has at most 21 rows for each month.
    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        conditions = [c for c in ("Rain", "Snow") if (cells["condition"] == c).any()]
        design = np.column_stack([cells["condition"] == c for c in conditions]
                                 + [cells[key] == value for key in ("weekday", "month") for value in cells[key].unique()]).astype(float)
        weight = np.sqrt(cells["n"].to_numpy(float))
        inverse = np.linalg.pinv(design * weight[:, None])
        coefficients = inverse @ (cells["log_rides"] * weight)
        # A coefficient is determined if no combination of the other columns can stand in for its own.
        fixed = np.abs(np.eye(design.shape[1]) - inverse @ (design * weight[:, None])).max(axis=1) < 1e-8
        return pd.DataFrame({"service": cells["service"].iloc[0], "condition": conditions,
                             "n_days": [cells.loc[cells["condition"] == c, "n"].sum() for c in conditions],
                             "effect": [np.expm1(coefficients[i]) if fixed[i] else None for i in range(len(conditions))]})

    return cells.groupBy("service").applyInPandas(fit, "service string, condition string, n_days long, effect double")
