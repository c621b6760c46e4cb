"""Physical plan properties that matter at scale."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ridescope.plans import analyses, charts, cleaning, jobs, tables
from ridescope.sources import sinks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    cleaning.build_trips_table, cleaning.nearest_place, cleaning.zone_boroughs, analyses.monthly_rides,
    analyses.weather_average_by_year, analyses.borough_share, charts.slot_map_intensity,
    analyses.rolling_7day_rides, cleaning.nearest_place_grid,
])
def test_no_python_evaluation(spark, sf001, report):
    plan = _plan(report(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cleaning_never_shuffles_trips(spark, sf001):
    for layout in tables.FEED_TABLES:
        plan = _plan(tables.classify(spark, sf001, layout))
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert "BroadcastHashJoin" in plan
        # The only shuffles build the small place index or zone lookup under a broadcast.
        trip_side = plan.split("BroadcastExchange")[0]
        assert "Exchange hashpartitioning" not in trip_side


def test_filtered_coordinates_are_parsed_sparingly(spark, sf001):
    plan = _plan(cleaning.filter_coordinates(spark, sf001).where("status = 'kept'"))
    kept = next(line for line in plan.splitlines() if "Filter" in line and "RLIKE(pickup_datetime" in line)
    # One mention tells a good value; only the others need the second, for their reason.
    assert [kept.count(f"RLIKE({name}") for name in ("pickup_datetime", "pickup_latitude", "pickup_longitude")] == [1, 2, 2]


def test_feed_scans_read_only_used_columns(spark, sf001):
    df = cleaning.parse_pickup_times(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pickup_datetime:string>" in plan or "struct<pickup_datetime:string>" in plan
    assert "vendor_id" not in plan and "fare_amount" not in plan


def test_weather_is_broadcast_into_the_daily_join(spark, sf001):
    plan = _plan(analyses.daily_weather_rides(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture(scope="module")
def stored(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.store_tables(spark, sf001, folder)
    return folder


def _trip_scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "/trips]" in line]


def test_year_filter_reaches_the_scan_of_stored_trips(spark, stored):
    trips = sinks.read_stored_trips(spark, f"{stored}/trips")
    scan, = _trip_scans(trips.where((F.col("year") == 2015) & (F.col("service") == "uber")))
    filters = re.search(r"PartitionFilters: \[(.*?)\]", scan)[1]
    assert "year" in filters and "2015" in filters and "service" in filters


@pytest.mark.parametrize("report", [
    charts.month_borough_matrix, charts.month_axis_rides, charts.month_map_frames, charts.month_map_intensity,
    charts.slot_borough_matrix, charts.slot_map_frames, charts.slot_map_intensity,
    analyses.weather_average_by_year_filled, analyses.month_over_month_change,
])
def test_trips_are_read_once(spark, stored, report):
    assert len(_trip_scans(report(spark, stored))) == 1


def test_near_places_need_no_exact_search_first(spark, sf001):
    plan = _plan(cleaning.nearest_place_grid(spark, sf001))
    assert "pickup_datetime" in plan and "outcome" not in plan  # read from the raw feeds, not from located pickups


def test_reports_prune_the_written_classification(spark, sf001):
    monthly = _plan(analyses.monthly_rides(spark, sf001))
    assert "(outcome" in monthly and "= kept)" in monthly
    assert "ReadSchema: struct<service:string,pickup_ts:timestamp_ntz>" in monthly


def test_trips_are_stored_without_the_details_of_taxi_rides(spark, sf001):
    for layout in tables.TAXI_DETAILS:
        files = tables.classified(spark, sf001, [layout]).inputFiles()
        assert not set(spark.read.parquet(*files).columns) & set(tables.TAXI_DETAILS[layout])
