"""Loading the input tables of a folder and the shared cleaned views built from them.

A folder holds either raw tables or stored ones. Raw tables are files named ``taxi_feed_2014``,
``taxi_feed_2015``, ``uber_feed_2014``, ``uber_feed_2015``, ``taxi_zones``, ``geo_places`` and
``weather_raw`` (Parquet by default). Stored ones are the folders ``trips`` and ``weather`` that an earlier
run wrote: analyses read them where they exist, and then need no raw feed.

Each raw feed is classified once within a Spark application and written to the session's shared folder, from
the tables that this feed needs. When one of them changes, the feed is classified anew and the old copy is
deleted. The texts of a taxi ride's drop-off, distance and amount are most of its bytes and few reports read
them, so the kept rides are stored with them apart, once such a report asks.
"""

from __future__ import annotations

import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope import schemas, storage
from ridescope.operators.broadcast import broadcast_if_small
from ridescope.operators.cleaning import classify_feed, clean_trips, rejected_trips
from ridescope.operators.partitioning import FEED_PARTITIONS, spread
from ridescope.operators.places import PlaceIndex, build_place_index
from ridescope.operators.places import lattice_answers as lattice_answers_of
from ridescope.operators.vehicles import classify_rides
from ridescope.operators.weather import clean_weather
from ridescope.sources import dimensions, feeds, sinks

FEED_TABLES = {
    "taxi_2014": "taxi_feed_2014",
    "taxi_2015": "taxi_feed_2015",
    "uber_2014": "uber_feed_2014",
    "uber_2015": "uber_feed_2015",
}

#: Further raw columns that taxi rides are stored with, by the name they get.
_RIDE_DETAILS = {"dropoff_lat_raw": "dropoff_latitude",
                 "dropoff_lon_raw": "dropoff_longitude", "distance_raw": "trip_distance", "amount_raw": "total_amount"}
TAXI_DETAILS = {"taxi_2014": {**_RIDE_DETAILS, "dropoff_raw": "dropoff_datetime"},
                "taxi_2015": {**_RIDE_DETAILS, "dropoff_raw": "tpep_dropoff_datetime"}}

_memo: dict = {}
_lock = threading.RLock()


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def _memoized(spark: SparkSession, name: str, tables_dir: str, inputs, build, *options):
    """What ``build(folder)`` made of the folder's ``inputs`` in this application, as long as they have not
    changed.

    ``folder`` is a new one that the build may write to; it is deleted once the result is replaced.
    """
    key = (spark.sparkContext.applicationId, name, tables_dir.rstrip("/"), *options)
    state = [storage.state_of(spark, table_path(tables_dir, table)) for table in inputs]
    with _lock:
        known = _memo.get(key)
        if known is None or known[0] != state:
            if known:
                storage.release(known[1])
            folder = storage.new_folder(spark, name)
            _memo[key] = known = (state, folder, build(folder))
        return known[2]


def raw_feed(spark: SparkSession, tables_dir: str, layout: str, more: dict[str, str] | None = None) -> DataFrame:
    """One raw feed of the folder in the ``raw_trips`` shape; ``more`` names further columns and their source.

    The session setting ``spark.ridescope.feedPartitions`` deals its rows out to that many tasks.
    """
    files = feeds.read_feed_file(spark, feeds.LAYOUTS[layout], table_path(tables_dir, FEED_TABLES[layout]))
    return spread(feeds.to_raw_trips(files, feeds.LAYOUTS[layout], more), spark.conf.get(FEED_PARTITIONS, None))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.read_zones(spark, table_path(tables_dir, "taxi_zones"))


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.read_places(spark, table_path(tables_dir, "geo_places"))


def shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough boundaries: one ring of points in each row."""
    return spark.read.parquet(table_path(tables_dir, "borough_shapes")).select("borough", "ring")


def weather_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.read_weather_raw(spark, table_path(tables_dir, "weather_raw"))


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weather of the folder (a few hundred rows a year): stored by an earlier run, or built from the raw
    file.
    """
    if storage.exists(spark, f"{tables_dir}/weather"):
        return spark.read.schema(schemas.WEATHER).parquet(f"{tables_dir}/weather")
    return _memoized(spark, "weather", tables_dir, ["weather_raw"], lambda folder: storage.materialize(
        clean_weather(weather_raw(spark, tables_dir)), "weather", path=folder))


def place_index(spark: SparkSession, tables_dir: str, admin2_fallback: bool = True) -> PlaceIndex:
    return _memoized(spark, "places", tables_dir, ["geo_places"], lambda _: build_place_index(
        places(spark, tables_dir), admin2_fallback), admin2_fallback)


def lattice_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precomputed lattice answers of the folder's places, built once."""
    return _memoized(spark, "lattice", tables_dir, ["geo_places"], lambda folder: storage.materialize(
        lattice_answers_of(place_index(spark, tables_dir)), "lattice", path=folder))


def classify(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    """Every raw row of one feed with its cleaning outcome (lazy, not remembered); taxi rides with their details."""
    more = TAXI_DETAILS.get(layout, {})
    raw = raw_feed(spark, tables_dir, layout, more)
    if feeds.LAYOUTS[layout].by_coordinates:
        return classify_feed(raw, layout, places=place_index(spark, tables_dir), more=tuple(more))
    return classify_feed(raw, layout, zones=broadcast_if_small(zones(spark, tables_dir)))


CLASSIFIED = ("service", "pickup_ts", "lat", "lon", "location_id", "place_id", "dist2", "borough", "outcome")


def _classified_feed(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    lookup = "geo_places" if feeds.LAYOUTS[layout].by_coordinates else "taxi_zones"

    def build(folder: str) -> DataFrame:
        rows = classify(spark, tables_dir, layout).select(*CLASSIFIED)
        return storage.materialize(rows, layout, ("outcome",), folder)

    return _memoized(spark, f"classified-{layout}", tables_dir, [FEED_TABLES[layout], lookup], build)


def classified(spark: SparkSession, tables_dir: str, layouts=tuple(FEED_TABLES)) -> DataFrame:
    """The rows of the given feeds with their outcome, each feed classified once.

    Only the columns later steps need are kept (times, coordinates, zone id, place and borough, outcome).
    The tables are partitioned by outcome, so trips read only kept rows.
    """
    return reduce(DataFrame.unionByName, [
        _classified_feed(spark, tables_dir, layout).select("*", F.lit(layout).alias("layout")) for layout in layouts])


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean trips of the folder: stored by an earlier run, or the kept rows of all four feeds."""
    if storage.exists(spark, f"{tables_dir}/trips"):
        return sinks.read_trips(spark, f"{tables_dir}/trips")
    return clean_trips(classified(spark, tables_dir))


def _taxi_feed_rides(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    def build(folder: str) -> DataFrame:
        rows = classify(spark, tables_dir, layout).where("outcome = 'kept'")
        return storage.materialize(
            rows.select("pickup_ts", "lat", "lon", "borough", "place_id", *_RIDE_DETAILS, "dropoff_raw"), layout, path=folder)

    return _memoized(spark, f"rides-{layout}", tables_dir, [FEED_TABLES[layout], "geo_places"], build)


def taxi_rides(spark: SparkSession, tables_dir: str, layouts=tuple(TAXI_DETAILS)) -> DataFrame:
    """Kept taxi pickups with the raw texts of their drop-off, distance and amount, each feed's stored once."""
    return reduce(DataFrame.unionByName, [_taxi_feed_rides(spark, tables_dir, layout) for layout in layouts])


def app_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App rides of the folder whose pickup passes all checks, with vehicle, drop-off, distance and amounts."""
    def build(folder: str) -> DataFrame:
        files = feeds.read_feed_file(spark, feeds.APP_RIDES, table_path(tables_dir, "uber_rides_2015"))
        return store_app_rides(files, broadcast_if_small(zones(spark, tables_dir)), folder)

    return _memoized(spark, "app-rides", tables_dir, ["uber_rides_2015", "taxi_zones"], build)


def store_app_rides(files: DataFrame, known_zones: DataFrame, out_dir: str) -> DataFrame:
    """Write the usable app rides to ``out_dir/rides``, and the rejected ones with raw values and reason to
    ``out_dir/rejects``. Returns the usable ones.
    """
    spark = files.sparkSession
    classify_rides(files, known_zones).write.partitionBy("outcome").parquet(f"{out_dir}/classified")
    rows = spark.read.parquet(f"{out_dir}/classified")
    rejected_trips(rows).write.parquet(f"{out_dir}/rejects")
    return rows.where("outcome = 'kept'").drop("outcome")


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable raw rows of all four feeds. Whether a row is one does not depend on places."""
    known = broadcast_if_small(zones(spark, tables_dir))
    return reduce(DataFrame.unionByName, [
        rejected_trips(classify_feed(raw_feed(spark, tables_dir, layout), layout, zones=known)) for layout in FEED_TABLES])


def forget(spark: SparkSession | None = None) -> None:
    """Drop what is remembered (of one application, or all), and the tables written for it."""
    with _lock:
        for key in [k for k in _memo if spark is None or k[0] == spark.sparkContext.applicationId]:
            storage.release(_memo.pop(key)[1])
