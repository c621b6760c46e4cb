"""Cleaning reports: each function takes (spark, tables_dir) and returns a DataFrame.

They expose every step of turning the raw feeds into trips, so each check can be
audited on its own: reading by header name, parsing times, the study windows, the
coordinate bounds, the nearest place, the zone lookup, rejects and outcome counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.operators import boundaries, cleaning, demand, filters, places
from ridescope.operators.broadcast import broadcast_if_small
from ridescope.plans import tables
from ridescope.sources import feeds


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# Readers -----------------------------------------------------------------------------

def read_taxi_2014(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_feed(spark, tables_dir, "taxi_2014")


def read_taxi_2015(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_feed(spark, tables_dir, "taxi_2015")


def read_uber_2014(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_feed(spark, tables_dir, "uber_2014")


def read_uber_2015(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_feed(spark, tables_dir, "uber_2015")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.zones(spark, tables_dir)


def read_weather_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.weather_raw(spark, tables_dir)


# Step by step ------------------------------------------------------------------------

def parse_pickup_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of the four feeds with its parsed pickup time (NULL if unreadable)."""
    return _union([
        cleaning.parse_pickup_times(tables.raw_feed(spark, tables_dir, layout), layout)
        .select("layout", "pickup_raw", "pickup_ts")
        for layout in tables.FEED_TABLES])


def filter_study_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed pickups inside the April-June windows of 2014 or 2015."""
    parsed = parse_pickup_times(spark, tables_dir).where(F.col("pickup_ts").isNotNull())
    return filters.filter_study_windows(parsed)


def _in_window_coordinates(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    raw = cleaning.parse_pickup_times(tables.raw_feed(spark, tables_dir, layout), layout)
    # Times that cannot be read are in no window.
    return filters.with_coordinate_status(filters.filter_study_windows(raw))


def filter_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-window coordinate pickups with parsed lat/lon and their bounds status."""
    return _union([
        _in_window_coordinates(spark, tables_dir, layout)
        .select("layout", "pickup_ts", "lat", "lon", "status")
        for layout in feeds.COORDINATE_LAYOUTS])


def normalize_place_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place with the borough its name, else its county, stands for."""
    return (places.normalize_place_boroughs(tables.places(spark, tables_dir))
            .select("place_id", "name", "admin2", "borough"))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate pickups that passed the bounds, with their exact nearest place."""
    return (tables.classified(spark, tables_dir, feeds.COORDINATE_LAYOUTS)
            .where(F.col("outcome").isin("kept", "unknown_borough")))


def nearest_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-bounds coordinate pickup with its nearest place, distance and borough."""
    return _located(spark, tables_dir).select(
        "layout", "pickup_ts", "lat", "lon", "place_id", "dist2", "borough")


def nearest_place_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-bounds coordinate pickup with a near place found through a lattice lookup.

    At most 2^-8 * sqrt(2) degrees farther than the nearest place, for every row.
    """
    located = filter_coordinates(spark, tables_dir).where("status = 'kept'").drop("status")
    placed = places.assign_place_on_lattice(located, tables.place_index(spark, tables_dir),
                                            answers=tables.lattice_answers(spark, tables_dir))
    return placed.select("layout", "pickup_ts", "lat", "lon", "place_id", "dist2", "borough")


def place_pickups_by_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-bounds coordinate pickup with the borough whose boundary holds it."""
    located = filter_coordinates(spark, tables_dir).where("status = 'kept'").drop("status")
    return boundaries.assign_boundary_borough(located, tables.shapes(spark, tables_dir))


def borough_assignment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per layout, borough of the nearest place and borough by boundary, to judge the former."""
    placed = nearest_place(spark, tables_dir).select("layout", "lat", "lon", F.col("borough").alias("place_borough"))
    both = boundaries.assign_boundary_borough(placed, tables.shapes(spark, tables_dir))
    return (both.groupBy("layout", "place_borough", F.col("borough").alias("boundary_borough"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def coordinate_boroughs_no_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean coordinate pickups per service and borough when places map by name only.

    Reproduces published counts in which the county fallback never ran, so Queens only
    appears through a place literally named 'Queens County'. The nearest place does not
    depend on the mapping, so the located pickups are reused and only re-mapped.
    """
    by_name = broadcast_if_small(
        places.normalize_place_boroughs(tables.places(spark, tables_dir), admin2_fallback=False)
        .select("place_id", F.col("borough").alias("name_borough")))
    located = _located(spark, tables_dir).select("service", "place_id")
    return (located.join(by_name, "place_id")
            .where(F.col("name_borough") != C.UNKNOWN_BOROUGH)
            .groupBy("service", F.col("name_borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("rides")))


def zone_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-window zone-based pickup with its zone id, borough and lookup status."""
    c = tables.classified(spark, tables_dir, ["uber_2015"])
    return (c.where(~F.col("outcome").isin("bad_timestamp", "outside_window"))
            .select("pickup_ts", "location_id", "borough",
                    F.when(F.col("outcome") == "bad_location_id", F.lit("bad_location_id"))
                    .when(F.col("outcome") == "unknown_borough", F.lit("unknown_borough"))
                    .otherwise(F.lit("kept")).alias("status")))


def filter_known_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located pickups of all four layouts without the Unknown and airport boroughs."""
    coords = _located(spark, tables_dir).select("layout", "pickup_ts", "borough")
    zoned = (zone_boroughs(spark, tables_dir).where(F.col("status") != "bad_location_id")
             .select(F.lit("uber_2015").alias("layout"), "pickup_ts", "borough"))
    return filters.filter_known_boroughs(coords.unionByName(zoned))


def place_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located coordinate pickups per service and place, to audit the borough assignment."""
    per = (_located(spark, tables_dir).groupBy("service", "place_id")
           .agg(F.count(F.lit(1)).alias("rides")))
    named = broadcast_if_small(normalize_place_boroughs(spark, tables_dir).select("place_id", "name", "borough"))
    return per.join(named, "place_id", "left").select("service", "place_id", "name", "borough", "rides")


def _zone_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pickups of the zone-based feed, with their zone id."""
    return tables.classified(spark, tables_dir, ["uber_2015"]).where(F.col("outcome") == "kept")


def zone_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean zone-based app rides per pickup zone, with the zone's borough and name."""
    per = _zone_kept(spark, tables_dir).groupBy("location_id").agg(F.count(F.lit(1)).alias("rides"))
    z = broadcast_if_small(tables.zones(spark, tables_dir))
    return per.join(z, "location_id", "left").select("location_id", "borough", "zone", "rides")


def zone_monthly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean zone-based app rides per pickup zone and month."""
    return demand.zone_monthly_rides(_zone_kept(spark, tables_dir))


# Whole feeds -------------------------------------------------------------------------

def _clean_feed(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    return cleaning.clean_trips(tables.classified(spark, tables_dir, [layout]))


def clean_taxi_2014(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pickups of the first taxi layout."""
    return _clean_feed(spark, tables_dir, "taxi_2014")


def clean_taxi_2015(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pickups of the second taxi layout."""
    return _clean_feed(spark, tables_dir, "taxi_2015")


def clean_uber_2014(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pickups of the first app layout (month-first times)."""
    return _clean_feed(spark, tables_dir, "uber_2014")


def clean_uber_2015(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pickups of the zone-based app layout."""
    return _clean_feed(spark, tables_dir, "uber_2015")


def build_trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table: clean pickups of all four feeds, repeats kept."""
    return tables.trips(spark, tables_dir)


def weighted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with their sample weight (app rides 2, taxis 1)."""
    return demand.weighted_trips(tables.trips(spark, tables_dir))


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable raw pickup of the four feeds with its raw texts and reason."""
    return tables.rejected(spark, tables_dir)


def rejected_rows_by_feed_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable raw pickups per feed, reason and month of the raw time text, to follow the feeds' quality."""
    return cleaning.rejects_by_month(tables.rejected(spark, tables_dir))


def trip_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per layout and cleaning outcome; per layout they sum to the feed's rows."""
    return cleaning.outcome_counts(tables.classified(spark, tables_dir))


# Weather cleaning --------------------------------------------------------------------

def weather_city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather rows whose city contains 'New York City' (case-sensitive)."""
    return filters.filter_weather_city(tables.weather_raw(spark, tables_dir), C.WEATHER_CITY)
