"""Feeds read from CSV clean to the same trips as from Parquet."""

import os

import pyarrow.csv as pacsv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridescope.operators.demand import (
    borough_rides,
    date_slot_borough_rides,
    monthly_borough_rides,
    monthly_rides,
)
from ridescope.operators.weather import weather_average_by_year
from ridescope.plans import analyses, jobs, tables
from ridescope.sources import dimensions, feeds, sinks
from ridescope.streaming import incremental


def _to_csv(src, dst, lead_space=False):
    table = pq.read_table(src)
    if lead_space:
        table = table.rename_columns([" " + c for c in table.column_names])
    pacsv.write_csv(table, dst)


def test_csv_feeds_clean_like_parquet(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    out_csv, out_pq = f"{scratch_dir}/csv", f"{scratch_dir}/pq"
    for layout, name in tables.FEED_TABLES.items():
        path = f"{scratch_dir}/{name}.csv"
        # Header names with a leading space, as some taxi exports have.
        _to_csv(f"{src}/{name}.parquet", path, lead_space=(layout == "taxi_2014"))
        kw = ({"zones_path": f"{src}/taxi_zones.parquet"} if layout == "uber_2015"
              else {"places_path": f"{src}/geo_places.parquet"})
        jobs.clean_feed_job(spark, layout, path, out_csv, fmt="csv", **kw)
        jobs.clean_feed_job(spark, layout, f"{src}/{name}.parquet", out_pq, **kw)
    a = sinks.read_trips(spark, f"{out_csv}/trips").collect()
    b = sinks.read_trips(spark, f"{out_pq}/trips").collect()
    assert sorted(a) == sorted(b) and len(a) > 0
    assert sorted(b) == sorted(tables.trips(spark, src).collect())


def test_weather_by_position_from_csv(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001/weather_raw.parquet"
    path = f"{scratch_dir}/weather.csv"
    _to_csv(src, path)
    # CSV cannot tell an empty field from a missing one; the weather rules treat both alike.
    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=str)

    a = dimensions.read_weather_raw(spark, path, fmt="csv").collect()
    b = dimensions.read_weather_raw(spark, src).collect()
    assert norm(a) == norm(b)


def test_reports_are_sorted_as_published(spark, sf001):
    trips = tables.trips(spark, sf001)
    m = monthly_rides(trips).collect()
    assert [(r.service, r.month) for r in m] == sorted((r.service, r.month) for r in m)
    b = borough_rides(trips).collect()
    assert [(r.service, r.borough) for r in b] == sorted((r.service, r.borough) for r in b)
    mb = monthly_borough_rides(trips).collect()
    assert [(r.service, r.borough, r.month) for r in mb] == sorted((r.service, r.borough, r.month) for r in mb)
    ds = date_slot_borough_rides(trips).collect()
    keys = [(r.service, r.borough, r.pickup_date, r.slot) for r in ds]
    assert keys == sorted(keys)
    share = analyses.borough_share(spark, sf001).collect()
    assert [(r.service, r.borough, r.year) for r in share] == sorted((r.service, r.borough, r.year) for r in share)
    wy = weather_average_by_year(analyses.daily_weather_rides(spark, sf001)).collect()
    assert [(r.service, r.year, r.condition) for r in wy] == sorted((r.service, r.year, r.condition) for r in wy)
    sm = analyses.slot_borough_rides(spark, sf001)
    assert sm.count() > 0


def test_csv_files_may_order_their_columns_differently(spark, data_root, scratch_dir):
    feed = pq.read_table(f"{data_root}/sf0.001/uber_feed_2014.parquet")
    half = feed.num_rows // 2
    os.makedirs(f"{scratch_dir}/in")
    pacsv.write_csv(feed.slice(0, half), f"{scratch_dir}/in/a.csv")
    pacsv.write_csv(feed.slice(half).select(["Base", "Lon", "Lat", "Date_Time"]), f"{scratch_dir}/in/b.csv")
    got = feeds.read_uber_2014(spark, f"{scratch_dir}/in", "csv").groupBy("lat_raw", "lon_raw").count()
    want = feeds.read_uber_2014(spark, f"{data_root}/sf0.001/uber_feed_2014.parquet")
    # CSV has no difference between an empty text and none.
    want = want.groupBy(*[F.nullif(c, F.lit("")).alias(c) for c in ("lat_raw", "lon_raw")]).count()
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    with pytest.raises(ValueError, match="No header"):
        feeds.read_uber_2015(spark, f"{scratch_dir}/in", "csv")


def test_a_stream_fails_at_a_csv_file_with_other_columns(spark, scratch_dir):
    # A made-up pickup whose columns are in another order than declared.
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.csv", "w") as file:
        file.write("Base,Lon,Lat,Date_Time\nB1,-74,40.7,4/7/2014 8:00:00\n")
    stream = incremental.read_feed_stream(spark, "uber_2014", f"{scratch_dir}/in", "csv")
    with pytest.raises(Exception, match="a.csv|FAILED_READ_FILE|header"):
        query = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start()
        query.awaitTermination()
