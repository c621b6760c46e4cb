"""Batch jobs that write their results: loading feeds, storing clean tables, and writing reports.

``load_feed`` classifies every row of a raw feed once and, from that single classification, writes

* the clean trips, partitioned by feed, delivery, service, year and month,
* the rejected rows with their raw texts and reason, and
* the row counts of every outcome (kept, dropped at each check, rejected).

All three replace what the feed, or one delivery of it, had before. ``store_tables`` does this for all feeds
of a folder; reports then run on the stored tables with that folder's path in place of the raw one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope import schemas, storage
from ridescope.operators import weather as wx
from ridescope.operators.broadcast import broadcast_if_small
from ridescope.operators.cleaning import classify_feed, clean_trips, outcome_counts, rejected_trips
from ridescope.operators.partitioning import spread
from ridescope.operators.places import PlaceIndex, build_place_index
from ridescope.plans import analyses, tables
from ridescope.sources import dimensions, feeds, sinks


def load_feed(raw: DataFrame, layout: str, out_dir: str, places: PlaceIndex | None = None,
              zones: DataFrame | None = None, delivery: str | None = None) -> DataFrame:
    """Clean the rows of one feed (``raw_trips`` shape) into the tables under ``out_dir``.

    Without ``delivery``, the rows are the whole feed and replace all it had. With a name, they replace that
    delivery and nothing else. Returns the outcome counts of this load.
    """
    classified = storage.materialize(classify_feed(raw, layout, places=places, zones=zones), f"load-{layout}")
    sinks.write_trips(clean_trips(classified), f"{out_dir}/trips", layout, delivery)
    sinks.write_rejects(rejected_trips(classified), f"{out_dir}/rejects", layout, delivery)
    counts = outcome_counts(classified)
    sinks.write_feed_table(counts.drop("layout"), f"{out_dir}/outcome_counts", layout, delivery)
    return counts


def clean_feed_job(spark: SparkSession, layout: str, feed_paths, out_dir: str, places_path: str | None = None,
                   zones_path: str | None = None, fmt: str = "parquet", delivery: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Load feed files: see :func:`load_feed`. ``partitions`` spreads files that cannot be split over so many
    tasks.
    """
    raw = spread(feeds.read_feed(spark, layout, feed_paths, fmt), partitions)
    if feeds.LAYOUTS[layout].by_coordinates:
        places = build_place_index(dimensions.read_places(spark, places_path))
        return load_feed(raw, layout, out_dir, places=places, delivery=delivery)
    zones = broadcast_if_small(dimensions.read_zones(spark, zones_path))
    return load_feed(raw, layout, out_dir, zones=zones, delivery=delivery)


def build_trips_table_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean all four feeds of a table folder into ``out_dir``; return the trips table."""
    for layout in tables.FEED_TABLES:
        by_coordinates = feeds.LAYOUTS[layout].by_coordinates
        load_feed(tables.raw_feed(spark, tables_dir, layout), layout, out_dir,
                  places=tables.place_index(spark, tables_dir) if by_coordinates else None,
                  zones=None if by_coordinates else broadcast_if_small(tables.zones(spark, tables_dir)))
    return sinks.read_trips(spark, f"{out_dir}/trips")


def import_trips_job(spark: SparkSession, path: str, service: str, out_dir: str) -> None:
    """Add a headerless file of trips that were cleaned earlier to the trips table of ``out_dir``.

    The service's legacy trips of an earlier import are replaced. Lines that are no trips go to
    ``rejected_lines`` unchanged.
    """
    import_trips(spark.read.text(path), service, out_dir)


def import_trips(lines: DataFrame, service: str, out_dir: str) -> DataFrame:
    """As :func:`import_trips_job` for lines in a column ``value``. Returns the imported trips."""
    sinks.write_trips(sinks.legacy_trips(lines, service), f"{out_dir}/trips", f"legacy_{service}")
    sinks.write_feed_table(sinks.rejected_trip_lines(lines, service), f"{out_dir}/rejected_lines", f"legacy_{service}")
    stored = sinks.read_stored_trips(lines.sparkSession, f"{out_dir}/trips")
    return stored.where(F.col("layout") == f"legacy_{service}").select(*schemas.TRIPS.fieldNames())


def clean_weather_job(spark: SparkSession, weather_path: str, out_dir: str, fmt: str = "parquet",
                      mode: str = "errorifexists") -> None:
    """Write clean weather and the New York rows whose date cannot be read."""
    raw = dimensions.read_weather_raw(spark, weather_path, fmt)
    wx.clean_weather(raw).write.mode(mode).parquet(f"{out_dir}/weather")
    wx.quarantine_weather_rows(raw).write.mode(mode).parquet(f"{out_dir}/weather_rejects")


def store_tables(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Clean all feeds and the weather of a folder into ``out_dir``, from which every analysis can run."""
    build_trips_table_job(spark, tables_dir, out_dir)
    clean_weather_job(spark, tables.table_path(tables_dir, "weather_raw"), out_dir, mode=mode)


def write_report(spark: SparkSession, report, tables_dir: str, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists", single_file: bool = False) -> None:
    """Run a report function (spark, tables_dir) and save its result."""
    sinks.write_result(report(spark, tables_dir), path, fmt, single_file=single_file, mode=mode)


#: The published set of analyses: each with the columns that label its rows and its value.
PUBLISHED = {
    "monthly_rides": (analyses.monthly_rides, ["month_label"], "rides"),
    "borough_rides": (analyses.borough_rides, ["borough"], "rides"),
    "monthly_borough_rides": (analyses.monthly_borough_rides, ["month_label", "borough"], "rides"),
    "borough_share": (analyses.borough_share, ["year", "borough"], "share"),
    "date_slot_borough_rides": (analyses.date_slot_borough_rides, ["pickup_date", "slot", "borough"], "rides"),
    "weekday_average": (analyses.weekday_average, ["weekday_name"], "avg_rides"),
    "weather_average_by_year": (analyses.weather_average_by_year, ["year", "condition"], "avg_rides"),
}


def publish_reports(spark: SparkSession, stored_dir: str, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Make the published analyses from stored tables, each written as its own table.

    Returns all of them in one chart-ready shape: ``report``, ``service``, ``label`` (the other keys, joined
    by ``|``) and ``value``.
    """
    parts = []
    for name, (report, keys, value) in PUBLISHED.items():
        write_report(spark, report, stored_dir, f"{out_dir}/{name}", mode=mode)
        label = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        parts.append(spark.read.parquet(f"{out_dir}/{name}").select(
            F.lit(name).alias("report"), "service", label.alias("label"), F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def publish_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and store all feeds of a folder, then make the published analyses from the stored tables."""
    stored = storage.new_folder(spark, "stored")
    store_tables(spark, tables_dir, stored)
    return publish_reports(spark, stored, storage.new_folder(spark, "reports"))


def import_legacy_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips of the folder's ``legacy_taxi_trips`` table, one text line each, imported as taxi trips."""
    lines = spark.read.parquet(tables.table_path(tables_dir, "legacy_taxi_trips")).select(F.col("line").alias("value"))
    return import_trips(lines, "taxi", storage.new_folder(spark, "imported"))
