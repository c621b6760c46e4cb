"""Cleaning of raw pickup feeds: one outcome for every raw row.

``classify_feed`` runs the checks of a feed in their fixed order and records the first
that fails: a bad timestamp, a time outside the study windows, a bad zone id, a bad
coordinate, coordinates out of bounds, or an unknown borough; otherwise the row is kept.
Clean trips, rejected rows and the outcome counts are all projections of that one
narrow plan, so a job can write all three from a single pass over the feed. Every step
is a row-local expression or a broadcast lookup: cleaning never shuffles trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.functions import calendar as cal
from ridescope.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from ridescope.operators.places import PlaceIndex, assign_nearest_place
from ridescope.sources.feeds import LAYOUTS, FeedLayout

CLASSIFIED_COLUMNS = (
    "service", "layout", "pickup_raw", "lat_raw", "lon_raw", "location_id_raw",
    "pickup_ts", "lat", "lon", "location_id", "place_id", "dist2", "borough", "outcome",
)


def _layout(layout: str | FeedLayout) -> FeedLayout:
    return LAYOUTS[layout] if isinstance(layout, str) else layout


def parse_pickup_times(raw: DataFrame, layout: str | FeedLayout) -> DataFrame:
    """Add ``pickup_ts``: the raw time parsed in its layout's form, NULL if not a real time."""
    return raw.withColumn("pickup_ts", parse_timestamp(F.col("pickup_raw"), _layout(layout).time_format))


def coordinate_status(lat: Column, lon: Column) -> Column:
    """Coordinate check in order: longitude parse, longitude bound, latitude parse, bound.

    NaN is a number but fails both bounds; the bounds are strict.
    """
    def failed(coordinate: Column) -> Column:
        return F.when(coordinate.isNull(), F.lit("bad_coordinate")).otherwise(F.lit("out_of_bounds"))

    # A filter on the outcome parses a coordinate anew for each mention of it, so good ones are told by one. NaN is
    # greater than any number.
    north = F.nanvl(lat, F.lit(C.MIN_LAT)) > F.lit(C.MIN_LAT)
    return (F.when(lon < F.lit(C.MAX_LON), F.when(north, F.lit("kept")).otherwise(failed(lat)))
            .otherwise(failed(lon)))


def classify_feed(raw: DataFrame, layout: str | FeedLayout, places: PlaceIndex | None = None,
                  zones: DataFrame | None = None, windows=C.STUDY_WINDOWS, more=()) -> DataFrame:
    """Give every raw row of one feed its cleaning outcome and, when kept, its borough.

    Coordinate layouts need ``places`` (a :class:`PlaceIndex`); the zone layout needs
    ``zones`` (location_id, borough), which the caller broadcasts after checking its size. Without places, coordinate
    pickups stay without a borough and count as kept once they pass the other checks, which is enough to find
    the rejected ones. ``more`` names columns of ``raw`` to keep as they are.
    """
    lay = _layout(layout)
    df = parse_pickup_times(raw, lay)
    ts = F.col("pickup_ts")
    head = (F.when(ts.isNull(), F.lit("bad_timestamp"))
            .when(~cal.in_study_windows(ts, windows), F.lit("outside_window")))
    if lay.by_coordinates:
        df = (df.withColumn("lat", parse_decimal(F.col("lat_raw")))
                .withColumn("lon", parse_decimal(F.col("lon_raw")))
                .withColumn("location_id", F.lit(None).cast("int"))
                .withColumn("_pre", F.coalesce(head, coordinate_status(F.col("lat"), F.col("lon")))))
        # Raw texts are only kept for rejected rows, so the place search moves less data.
        rejected = F.col("_pre").isin(*C.REJECT_REASONS)
        df = df.select(*[F.when(rejected, F.col(c)).alias(c) if c.endswith("_raw") and c not in more else F.col(c)
                         for c in df.columns])
        if places is None:
            df = df.select("*", F.lit(None).cast("bigint").alias("place_id"), F.lit(None).cast("double").alias("dist2"),
                           F.lit(None).cast("string").alias("borough"))
        else:
            df = assign_nearest_place(df, places, active=F.col("_pre") == "kept")
        outcome = (F.when(F.col("_pre") != "kept", F.col("_pre"))
                   .when(F.col("borough") == C.UNKNOWN_BOROUGH, F.lit("unknown_borough"))
                   .otherwise(F.lit("kept")))
    else:
        lid = F.col("location_id")
        df = (df.withColumn("lat", F.lit(None).cast("double"))
                .withColumn("lon", F.lit(None).cast("double"))
                .withColumn("location_id", parse_integer(F.col("location_id_raw")))
                .withColumn("_pre", head)
                # Only in-window ids other than 0 look up the zone table.
                .withColumn("_zone_key", F.when(F.col("_pre").isNull() & (lid != 0), lid)))
        z = zones.select(F.col("location_id").alias("_zone_key"), F.col("borough").alias("_zone_borough"))
        df = df.join(z, "_zone_key", "left")
        borough = F.when(lid == 0, F.lit(C.UNKNOWN_BOROUGH)).otherwise(F.col("_zone_borough"))
        df = (df.withColumn("borough", borough)
                .withColumn("place_id", F.lit(None).cast("bigint"))
                .withColumn("dist2", F.lit(None).cast("double")))
        outcome = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
                   .when(F.col("borough").isNull(), F.lit("bad_location_id"))
                   .when(F.col("borough").isin(C.UNKNOWN_BOROUGH, C.AIRPORT_BOROUGH), F.lit("unknown_borough"))
                   .otherwise(F.lit("kept")))
    return df.withColumn("outcome", outcome).select(*CLASSIFIED_COLUMNS, *more)


def clean_trips(classified: DataFrame, *more: str) -> DataFrame:
    """The kept rows in the trips shape: service, pickup_ts, pickup_date, pickup_time, borough, and ``more`` columns."""
    return (classified.where(F.col("outcome") == "kept")
            .select("service", "pickup_ts",
                    F.to_date("pickup_ts").alias("pickup_date"),
                    cal.time_text("pickup_ts").alias("pickup_time"),
                    "borough", *more))


def rejected_trips(classified: DataFrame) -> DataFrame:
    """Unusable rows with their raw texts unchanged and the first failing check as reason."""
    return (classified.where(F.col("outcome").isin(*C.REJECT_REASONS))
            .select("service", "layout", "pickup_raw", "lat_raw", "lon_raw", "location_id_raw",
                    F.col("outcome").alias("reason")))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Rows per layout and outcome; per layout they sum to the feed's row count."""
    return (classified.groupBy("layout", "outcome")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def rejects_by_month(rejects: DataFrame) -> DataFrame:
    """Rejected rows per layout, reason and the month that their raw time begins with.

    The text may begin with ``yyyy-M-`` or ``M/d/yyyy``, whether or not it goes on to name a real time; the month is NULL
    for all others.
    """
    def part(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("pickup_raw", pattern, group), F.lit(""))

    dashed, slashed = r"\A *(\d{4})-(\d{1,2})-", r"\A *(\d{1,2})/\d{1,2}/(\d{4})(?!\d)"
    year = F.coalesce(part(dashed, 1), part(slashed, 2))
    month = F.coalesce(part(dashed, 2), part(slashed, 1))
    real = F.when(year != "0000", F.try_to_date(F.concat_ws("-", year, month, F.lit("1")), "yyyy-M-d"))
    return (rejects.groupBy("layout", "reason", real.alias("month")).agg(F.count(F.lit(1)).alias("n_rows")))
