"""Ride demand aggregations over the clean trips table.

All of them are grouped hash aggregations with partial aggregation on the map side, so
a hot borough or day costs one partial row per task before the shuffle. Every result is
also grouped by ``service``. Weighted results count app rides twice (a half sample);
unweighted ones count every trip once, as the published figures did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions import calendar as cal
from ridescope.functions.codes import service_weight


def weighted_trips(trips: DataFrame, weights: dict | None = None) -> DataFrame:
    """Attach ``weight``: 2 for app rides, 1 for taxis and any other service."""
    return trips.withColumn("weight", service_weight(F.col("service"), weights))


def _rides(weighted: bool, weights: dict | None = None):
    if weighted:
        return F.sum(service_weight(F.col("service"), weights)).cast("bigint").alias("rides")
    return F.count(F.lit(1)).alias("rides")


def monthly_rides(trips: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted rides per service and calendar month, ordered by month as a date."""
    return (trips.groupBy("service", cal.month_start("pickup_date").alias("month"))
            .agg(_rides(True, weights))
            .select("service", "month", cal.month_label("month").alias("month_label"), "rides")
            .orderBy("service", "month"))


def borough_rides(trips: DataFrame) -> DataFrame:
    """Unweighted rides per service and borough."""
    return trips.groupBy("service", "borough").agg(_rides(False)).orderBy("service", "borough")


def monthly_borough_rides(trips: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted rides per service, month and borough."""
    return (trips.groupBy("service", cal.month_start("pickup_date").alias("month"), "borough")
            .agg(_rides(True, weights))
            .select("service", "month", cal.month_label("month").alias("month_label"), "borough", "rides")
            .orderBy("service", "borough", "month"))


def yearly_rides(trips: DataFrame) -> DataFrame:
    """Unweighted rides per service and calendar year."""
    return (trips.groupBy("service", F.year("pickup_date").alias("year"))
            .agg(_rides(False)).orderBy("service", "year"))


def date_slot_borough_rides(trips: DataFrame, slot_hours: int = C.SLOT_HOURS) -> DataFrame:
    """Unweighted rides per service, date, time-of-day slot and borough."""
    return (trips.groupBy("service", "pickup_date", cal.slot("pickup_ts", slot_hours).alias("slot"), "borough")
            .agg(_rides(False))
            .orderBy("service", "borough", "pickup_date", "slot"))


def slot_borough_rides(trips: DataFrame, slot_hours: int = C.SLOT_HOURS) -> DataFrame:
    """Unweighted time-of-day profile: rides per service, slot start text and borough."""
    return (trips.groupBy("service", cal.slot_start("pickup_ts", slot_hours).alias("slot_start"), "borough")
            .agg(_rides(False)))


def hour_borough_rides(trips: DataFrame) -> DataFrame:
    """Unweighted rides per service, hour of day and borough (slot width of one hour)."""
    return (trips.groupBy("service", F.hour("pickup_ts").cast("int").alias("hour"), "borough")
            .agg(_rides(False)))


def daily_rides(trips: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted rides per service and day; days without trips are absent."""
    return trips.groupBy("service", "pickup_date").agg(_rides(True, weights))


def daily_borough_rides(trips: DataFrame) -> DataFrame:
    """Unweighted rides per service, day and borough."""
    return trips.groupBy("service", "pickup_date", "borough").agg(_rides(False))


def observed_days(daily: DataFrame, *by) -> DataFrame:
    """Days that have rides, per service and the given keys (columns of ``daily``)."""
    return daily.groupBy("service", *by).agg(F.count(F.lit(1)).alias("n_days"))


def observed_days_by_weekday(daily: DataFrame) -> DataFrame:
    """Per service and weekday (Monday 0), the number of distinct dates with trips."""
    return (daily.groupBy("service", cal.weekday("pickup_date").alias("weekday"))
            .agg(F.count_distinct("pickup_date").alias("n_days")))


def weekday_average(daily: DataFrame) -> DataFrame:
    """Mean weighted daily rides per weekday, over the days that have rides.

    Takes ``daily_rides``; calendar days without trips are not counted.
    """
    return (daily.groupBy("service", cal.weekday("pickup_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("rides").alias("_rides"),
                 F.min("pickup_date").alias("_any_date"))
            .select("service", "weekday", cal.weekday_name("_any_date").alias("weekday_name"),
                    "n_days", (F.col("_rides") / F.col("n_days")).alias("avg_rides"))
            .orderBy("service", "weekday"))


def weekday_totals(trips: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted total rides per weekday (what was once reported as the taxi average)."""
    return (trips.groupBy("service", cal.weekday("pickup_date").alias("weekday"))
            .agg(_rides(True, weights), F.min("pickup_date").alias("_any_date"))
            .select("service", "weekday", cal.weekday_name("_any_date").alias("weekday_name"), "rides"))


def weekday_slot_rides(trips: DataFrame, slot_hours: int = C.SLOT_HOURS) -> DataFrame:
    """Unweighted rides per service, weekday and slot: the weekly rhythm."""
    return (trips.groupBy("service", cal.weekday("pickup_date").alias("weekday"),
                          cal.slot("pickup_ts", slot_hours).alias("slot"))
            .agg(_rides(False)))


def borough_share(trips: DataFrame) -> DataFrame:
    """Each borough's fraction of its service's unweighted rides in each year.

    The yearly total is a window over the already aggregated rows (a handful per
    service and year), so the division happens once per borough.
    """
    per = (trips.groupBy("service", F.year("pickup_date").alias("year"), "borough")
           .agg(_rides(False)))
    total = F.sum("rides").over(Window.partitionBy("service", "year"))
    return (per.withColumn("share", F.col("rides") / total)
            .orderBy("service", "borough", "year"))


def borough_growth(trips: DataFrame) -> DataFrame:
    """Each borough's unweighted rides in 2014 and 2015 and the relative change."""
    year = F.year("pickup_date")
    per = (trips.groupBy("service", "borough")
           .agg(F.count(F.when(year == 2014, 1)).alias("rides_2014"),
                F.count(F.when(year == 2015, 1)).alias("rides_2015")))
    return per.withColumn(
        "growth", F.try_divide(F.col("rides_2015").cast("double"), F.nullif("rides_2014", F.lit(0))) - 1)


def service_month_comparison(monthly: DataFrame) -> DataFrame:
    """Taxi and app weighted rides side by side per month, with the app's share.

    Takes ``monthly_rides``; a month missing for a service counts 0.
    """
    return _side_by_side(monthly, "month")


def _side_by_side(rides: DataFrame, *keys: str) -> DataFrame:
    def rides_of(service: str):
        return F.sum(F.when(F.col("service") == service, F.col("rides")).otherwise(0)).cast("bigint")

    wide = rides.groupBy(*keys).agg(rides_of("taxi").alias("taxi_rides"), rides_of("uber").alias("uber_rides"))
    return wide.withColumn(
        "uber_share", F.try_divide(F.col("uber_rides").cast("double"), F.col("taxi_rides") + F.col("uber_rides")))


def busiest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the most weighted rides per service, ties to the earlier date.

    The limit is the report itself. The window sorts only daily rows (a few hundred per
    service), never trips.
    """
    w = Window.partitionBy("service").orderBy(F.col("rides").desc(), F.col("pickup_date").asc())
    return (daily.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("service", F.col("rank").cast("int"), "pickup_date", "rides"))


def month_over_month_change(monthly_borough: DataFrame) -> DataFrame:
    """Change in weighted rides from the previous calendar month per service and borough.

    A gap gives NULL: the row before counts only if it is of the month before.
    """
    before = Window.partitionBy("service", "borough").orderBy("month")
    prev = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("rides").over(before))
    return (monthly_borough.select("service", "month", "borough", "rides", prev.alias("prev_rides"))
            .withColumn("change", F.col("rides") - F.col("prev_rides")))


def service_borough_month_share(monthly_borough: DataFrame) -> DataFrame:
    """Taxi and app weighted rides per month and borough, with the app's share of both."""
    return _side_by_side(monthly_borough, "month", "borough")


def rolling_7day_rides(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of weighted daily rides over the last ``days`` calendar days.

    A range frame over the day number counts only days that have rides.
    """
    day_no = F.unix_date("pickup_date")
    w = (Window.partitionBy("service").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    return (daily.select("service", "pickup_date", "rides",
                         F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
                         F.sum("rides").over(w).alias("_sum"))
            .withColumn("avg_7d", F.col("_sum") / F.col("n_days"))
            .drop("_sum"))


def peak_slot_per_borough(trips: DataFrame, slot_hours: int = C.SLOT_HOURS) -> DataFrame:
    """The busiest time-of-day slot of each borough per service, ties to the lowest slot.

    Aggregates to (service, borough, slot) first; the pick is a max over structs.
    """
    per = (trips.groupBy("service", "borough", cal.slot("pickup_ts", slot_hours).alias("slot"))
           .agg(_rides(False)))
    best = (per.groupBy("service", "borough")
            .agg(F.max(F.struct(F.col("rides"), (-F.col("slot")).alias("neg_slot"))).alias("best"),
                 F.sum("rides").alias("total")))
    return best.select("service", "borough",
                       (-F.col("best.neg_slot")).cast("int").alias("slot"),
                       F.col("best.rides").alias("rides"),
                       (F.col("best.rides") / F.col("total")).alias("share"))


def repeated_trip_report(trips: DataFrame) -> DataFrame:
    """Per service and day: trips, distinct (pickup_ts, borough) pairs and the repeats.

    Counts pairs in a first aggregation, then sums per day, so no day's trips are ever
    gathered into one task.
    """
    pairs = (trips.groupBy("service", "pickup_date", "pickup_ts", "borough")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("service", "pickup_date")
            .agg(F.sum("n").cast("bigint").alias("n_trips"), F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_repeated", F.col("n_trips") - F.col("n_distinct")))


def borough_weekday_average(trips: DataFrame, weights: dict | None = None) -> DataFrame:
    """Mean weighted daily rides per service, borough and weekday, over days with rides.

    Trips are reduced to one row per service, borough and day first, so the weekday
    step only sees daily rows.
    """
    daily = (trips.groupBy("service", "borough", "pickup_date").agg(_rides(True, weights)))
    return (daily.groupBy("service", "borough", cal.weekday("pickup_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("rides").alias("_rides"))
            .select("service", "borough", "weekday", "n_days",
                    (F.col("_rides") / F.col("n_days")).alias("avg_rides")))


def zone_monthly_rides(zone_trips: DataFrame) -> DataFrame:
    """Unweighted rides per pickup zone and month; takes kept zone-based pickups."""
    return (zone_trips.groupBy("location_id", cal.month_start(F.to_date("pickup_ts")).alias("month"))
            .agg(_rides(False)))


def unusual_demand(counts: DataFrame, weeks: int = 4, times: float = 3.0, windows=C.STUDY_WINDOWS) -> DataFrame:
    """Slots whose rides are far from those of the same slot in the ``weeks`` weeks before, slots without rides included.

    ``counts`` has rides per service, date, slot and borough. A slot is reported if it differs from the earlier
    mean, ``usual``, by more than ``times`` the largest of their standard deviation, the root of ``usual``, and 1. Dates without a
    full history in their study window are not judged.
    """
    def each(values) -> Column:
        return F.explode(F.array(*[F.lit(v) for v in values]))

    days = F.explode(F.flatten(F.array(*[F.sequence(F.lit(a.date()), F.date_sub(F.lit(b.date()), 1)) for a, b in windows])))
    slots = (counts.sparkSession.range(1).select(each(C.SERVICES).alias("service")).select("*", each(C.BOROUGHS).alias("borough"))
             .select("*", each(range(24 // C.SLOT_HOURS)).alias("slot")).select("*", days.alias("pickup_date")))
    same_slot = Window.partitionBy("service", "borough", "slot", F.year("pickup_date")).orderBy("pickup_date")
    before = [F.lag("rides", 7 * week).over(same_slot) for week in range(1, weeks + 1)]
    judged = (slots.join(counts, ["service", "pickup_date", "slot", "borough"], "left").na.fill(0, ["rides"])
              .withColumn("before", F.array(*before)).where(F.get("before", F.lit(weeks - 1)).isNotNull())
              .withColumn("usual", F.aggregate("before", F.lit(0).cast("bigint"), lambda a, x: a + x) / weeks))
    spread = F.aggregate("before", F.lit(0.0), lambda a, x: a + (x - F.col("usual")) * (x - F.col("usual"))) / weeks
    off = F.col("rides") - F.col("usual")
    return (judged.where(off * off > times * times * F.greatest(spread, "usual", F.lit(1.0)))
            .select("service", "pickup_date", "slot", "borough", "rides", "usual", F.when(off > 0, "high").otherwise("low").alias("direction")))
