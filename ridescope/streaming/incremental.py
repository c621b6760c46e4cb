"""Incremental cleaning and daily counts with Structured Streaming.

Raw feed files are read as streams with their declared all-text schemas; places and zones are static lookups
joined to every micro-batch. Progress lives in a checkpoint folder, so a stopped job resumes where it left
off.

* :func:`start_clean_stream` adds each micro-batch's clean trips and rejected rows to the same tables that
  batch loads write, as a delivery of its own. A batch that is replayed after a failure replaces that
  delivery, so a restart neither loses nor repeats rows.
* :func:`start_daily_stream` keeps weighted rides per service and day in streaming state (one row per day:
  it stays small however many trips stream in, and late rows still land in their own day) and writes the
  small result as a new version after each batch.
* :func:`start_unusual_stream` does the same for reports of four-hour slots with far more or fewer rides than usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridescope import storage
from ridescope.functions.calendar import slot
from ridescope.operators.broadcast import broadcast_if_small
from ridescope.operators.cleaning import classify_feed, clean_trips, rejected_trips
from ridescope.operators.demand import daily_rides, unusual_demand
from ridescope.operators.places import PlaceIndex
from ridescope.plans import tables
from ridescope.schemas import feed_schema
from ridescope.sources import feeds, sinks

#: Files of each feed that one micro-batch reads at most, so that a backlog does not become one huge batch.
MAX_FILES = 1000


def read_feed_stream(spark: SparkSession, layout: str, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """A raw feed as a stream of ``raw_trips`` rows; ``path`` is a folder or a glob.

    CSV files must have the declared columns in their declared order; the stream fails at one whose header
    differs.
    """
    lay = feeds.LAYOUTS[layout]
    reader = spark.readStream.schema(feed_schema(lay.columns)).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return feeds.to_raw_trips(reader.format(fmt).load(path), lay)


def classified_stream(spark: SparkSession, sources: dict[str, str], places: PlaceIndex,
                      zones: DataFrame, fmt: str = "parquet",
                      max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """The union of the given feed streams, every row with its cleaning outcome."""
    parts = []
    for layout, path in sources.items():
        raw = read_feed_stream(spark, layout, path, fmt, max_files_per_trigger)
        parts.append(classify_feed(raw, layout, places=places, zones=zones))
    return reduce(DataFrame.unionByName, parts)


def add_batch(batch: DataFrame, out_dir: str, name: str) -> None:
    """Add classified rows to the trips and rejects tables as delivery ``name`` of their feeds."""
    def write(df: DataFrame, path: str, levels=()) -> None:
        # Only partitions of this delivery are written, and so only they are replaced.
        (df.withColumn("delivery", F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("layout", "delivery", *levels).parquet(path))

    batch.persist()
    try:
        kept = batch.where("outcome = 'kept'").select("layout", "outcome", "service", "pickup_ts", "borough")
        trips = clean_trips(kept, "layout")
        write(sinks.with_trip_levels(trips), f"{out_dir}/trips", sinks.TRIP_LEVELS)
        write(rejected_trips(batch), f"{out_dir}/rejects")
    finally:
        batch.unpersist()


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_clean_stream(classified: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       name: str = "stream") -> StreamingQuery:
    """Add clean trips to ``out_dir/trips`` and rejects to ``out_dir/rejects``.

    Streams that share the tables need names of their own.
    """
    return _start(classified.writeStream.foreachBatch(
        lambda batch, batch_id: add_batch(batch, out_dir, f"{name}-{batch_id}")), checkpoint, available_now)


def _keep_current(counts: DataFrame, path: str, checkpoint: str, available_now: bool, report=lambda counts: counts) -> StreamingQuery:
    """Write ``report`` of all counts so far as a new version of the table at ``path`` after each batch."""
    return _start(counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: storage.write_version(report(batch), path)), checkpoint, available_now)


def start_daily_stream(classified: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep weighted rides per service and day up to date; read them with :func:`read_daily_rides`."""
    return _keep_current(daily_rides(clean_trips(classified)), f"{out_dir}/daily_rides", checkpoint, available_now)


def read_daily_rides(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of the daily rides; earlier ones stay readable while the next is written."""
    return storage.read_version(spark, f"{out_dir}/daily_rides").select("service", "pickup_date", F.col("rides").cast("bigint"))


def start_unusual_stream(classified: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the reports of unusual demand up to date; read them with :func:`read_unusual_demand`.

    The state is a count for each service, date, slot and borough, however many trips stream in. Late rows count
    in their own slot: a report that no longer holds is gone from the next version, and a missing one is there.
    """
    trips = clean_trips(classified)
    counts = trips.groupBy("service", "pickup_date", slot("pickup_ts").alias("slot"), "borough").agg(F.count(F.lit(1)).alias("rides"))
    return _keep_current(counts, f"{out_dir}/unusual_demand", checkpoint, available_now, unusual_demand)


def read_unusual_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports that hold after the latest batch."""
    return storage.read_version(spark, f"{out_dir}/unusual_demand")


def folder_sources(tables_dir: str) -> dict[str, str]:
    """Stream sources for the feed files of a table folder (a glob matching one file)."""
    return {layout: f"{tables_dir.rstrip('/')}/{name}.parque[t]"
            for layout, name in tables.FEED_TABLES.items()}


def _folder_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = broadcast_if_small(tables.zones(spark, tables_dir))
    return classified_stream(spark, folder_sources(tables_dir), tables.place_index(spark, tables_dir), zones)


def stream_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the folder's feeds as streams until all input is read; return the trips."""
    run = storage.new_folder(spark, "stream")
    start_clean_stream(_folder_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return sinks.read_trips(spark, f"{run}/out/trips")


def stream_daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily weighted rides of the folder's feeds as streams; return the counts."""
    run = storage.new_folder(spark, "stream")
    start_daily_stream(_folder_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_daily_rides(spark, f"{run}/out")


def unusual_demand_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the folder's feeds as streams; return the slots whose demand was far from usual."""
    run = storage.new_folder(spark, "stream")
    start_unusual_stream(_folder_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_unusual_demand(spark, f"{run}/out")
