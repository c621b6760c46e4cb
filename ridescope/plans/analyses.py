"""Demand and weather analyses: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridescope import storage
from ridescope.operators import demand, distinct, drift, fares, forecast, hotspots, sharing, vehicles
from ridescope.operators import weather as wx
from ridescope.operators.cleaning import clean_trips
from ridescope.plans import tables
from ridescope.sources import feeds, sinks


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.trips(spark, tables_dir)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.daily_rides(_trips(spark, tables_dir))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.daily_weather_rides(_daily(spark, tables_dir), tables.weather(spark, tables_dir))


# Demand ------------------------------------------------------------------------------

def monthly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted rides per service and calendar month."""
    return demand.monthly_rides(_trips(spark, tables_dir))


def borough_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service and borough."""
    return demand.borough_rides(_trips(spark, tables_dir))


def monthly_borough_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted rides per service, month and borough."""
    return demand.monthly_borough_rides(_trips(spark, tables_dir))


def yearly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service and year."""
    return demand.yearly_rides(_trips(spark, tables_dir))


def date_slot_borough_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service, date, four-hour slot and borough."""
    return demand.date_slot_borough_rides(_trips(spark, tables_dir))


def slot_borough_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service, four-hour slot start and borough over all dates."""
    return demand.slot_borough_rides(_trips(spark, tables_dir))


def hour_borough_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service, hour of day and borough."""
    return demand.hour_borough_rides(_trips(spark, tables_dir))


def daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted rides per service and day."""
    return _daily(spark, tables_dir)


def daily_borough_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service, day and borough."""
    return demand.daily_borough_rides(_trips(spark, tables_dir))


def weekday_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted daily rides per weekday over the days that have rides."""
    return demand.weekday_average(_daily(spark, tables_dir))


def weekday_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted total rides per weekday."""
    return demand.weekday_totals(_trips(spark, tables_dir))


def observed_days_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with rides per service and weekday."""
    return demand.observed_days_by_weekday(_daily(spark, tables_dir))


def weekday_slot_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted rides per service, weekday and four-hour slot."""
    return demand.weekday_slot_rides(_trips(spark, tables_dir))


def peak_slot_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest four-hour slot of each borough per service."""
    return demand.peak_slot_per_borough(_trips(spark, tables_dir))


def borough_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's fraction of its service's unweighted rides per year."""
    return demand.borough_share(_trips(spark, tables_dir))


def borough_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's unweighted rides in 2014 and 2015 and the growth between them."""
    return demand.borough_growth(_trips(spark, tables_dir))


def service_month_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi and app weighted rides side by side per month with the app's share."""
    return demand.service_month_comparison(demand.monthly_rides(_trips(spark, tables_dir)))


def service_borough_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi and app weighted rides per month and borough with the app's share."""
    return demand.service_borough_month_share(demand.monthly_borough_rides(_trips(spark, tables_dir)))


def taxi_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What taxi riders paid per month and pickup borough."""
    return fares.taxi_revenue(tables.taxi_rides(spark, tables_dir))


def borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi trips and their mean duration between boroughs per year."""
    return fares.borough_flows(tables.taxi_rides(spark, tables_dir), tables.place_index(spark, tables_dir))


def vehicle_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where taxis gather in the long run if each next ride starts where the last one ended."""
    return drift.vehicle_drift(fares.place_flows(tables.taxi_rides(spark, tables_dir), tables.place_index(spark, tables_dir)))


def shareable_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi rides per day and borough that could have been shared with another one."""
    return sharing.shareable_rides(tables.taxi_rides(spark, tables_dir))


def journey_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the same journey costs by taxi and by app, per pair of boroughs and whole miles, in 2015."""
    taxi = fares.with_dropoff_borough(tables.taxi_rides(spark, tables_dir, ["taxi_2015"]), tables.place_index(spark, tables_dir))
    return fares.journey_prices(taxi, tables.app_rides(spark, tables_dir).withColumnRenamed("borough", "pickup_borough"))


def zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where app rides lead from each pickup zone, and where their vehicles pick up next."""
    return vehicles.zone_flows(tables.app_rides(spark, tables_dir))


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app vehicle's shifts with their length, time with riders and pay per hour."""
    return vehicles.driver_shifts(tables.app_rides(spark, tables_dir))


def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten days with the most weighted rides per service."""
    return demand.busiest_days(_daily(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in weighted rides from the previous calendar month per service and borough."""
    return demand.month_over_month_change(demand.monthly_borough_rides(_trips(spark, tables_dir)))


def rolling_7day_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean of weighted daily rides per service."""
    return demand.rolling_7day_rides(_daily(spark, tables_dir))


def repeated_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that repeat another trip exactly, per service and day."""
    return demand.repeated_trip_report(_trips(spark, tables_dir))


# Weather -----------------------------------------------------------------------------

def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per New York observation in the season, with its condition."""
    return tables.weather(spark, tables_dir)


def classify_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw events text with its Snow, Rain or normal condition."""
    return wx.classify_weather(tables.weather_raw(spark, tables_dir))


def weather_season_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather rows dated April to July of 2014 or 2015."""
    return wx.weather_season_rows(tables.weather_raw(spark, tables_dir))


def weather_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather rows per cleaning outcome."""
    return wx.weather_outcome_counts(tables.weather_raw(spark, tables_dir))


def quarantine_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New York weather rows whose date cannot be read."""
    return wx.quarantine_weather_rows(tables.weather_raw(spark, tables_dir))


def daily_weather_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted daily rides joined to the clean weather of the same date."""
    return _joined(spark, tables_dir)


def weather_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well clean weather covers the days that have rides."""
    return wx.weather_join_coverage(_daily(spark, tables_dir), tables.weather(spark, tables_dir))


def weather_average_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted daily rides per service, year and weather condition."""
    return wx.weather_average_by_year(_joined(spark, tables_dir))


def weather_average_by_year_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly weather averages with every condition present, zero when it never occurred."""
    return wx.weather_average_by_year_filled(_joined(spark, tables_dir))


def weather_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted daily rides per service and condition, pooled over both years."""
    return wx.weather_average(_joined(spark, tables_dir))


def observed_days_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride days the weather join matched, per service, year and condition."""
    return wx.observed_days_by_condition(_joined(spark, tables_dir))


def temperature_band_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted daily rides per ten-degree band of the day's mean temperature."""
    return wx.temperature_band_rides(_joined(spark, tables_dir))


def borough_weather_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted daily rides per service, year, borough and weather condition."""
    return wx.borough_weather_average(_trips(spark, tables_dir), tables.weather(spark, tables_dir))


def borough_weekday_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted daily rides per service, borough and weekday over days with rides."""
    return demand.borough_weekday_average(_trips(spark, tables_dir))


def slot_weather_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted rides per service, four-hour slot and weather condition over joined days."""
    return wx.slot_weather_average(_trips(spark, tables_dir), tables.weather(spark, tables_dir))


def weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of a service's daily rides in rain and snow with weekday and month held equal."""
    return wx.weather_effect(_joined(spark, tables_dir))


def weather_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weighted rides with the latest weather known by that day, from observations of all months."""
    weather = wx.clean_weather(tables.weather_raw(spark, tables_dir), all_dates=True)
    return wx.weather_as_of(_daily(spark, tables_dir), weather)


# Models ------------------------------------------------------------------------------

def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides of June 2015 by service, date, slot and borough, as forecast from the days before."""
    return forecast.forecast_demand(_trips(spark, tables_dir), dt.date(2015, 6, 1), dt.date(2015, 6, 30))


def pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten centres around which each service's pickups with coordinates gather."""
    located = tables.classified(spark, tables_dir, feeds.COORDINATE_LAYOUTS).where("outcome = 'kept'")
    return hotspots.pickup_hotspots(located.select("service", "lat", "lon"))


def repeated_trip_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and estimated different trips of each feed and of all together, from one stored summary per feed."""
    stored = storage.new_folder(spark, "summaries")
    for layout in tables.FEED_TABLES:
        sinks.write_feed_table(distinct.summarise_trips(clean_trips(tables.classified(spark, tables_dir, [layout]))), stored, layout)
    return distinct.estimate_trips(spark.read.parquet(stored).drop("delivery").withColumnRenamed("layout", "delivery"))
