import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridescope.operators.places import build_place_index
from ridescope.plans import analyses, cleaning, jobs, tables
from ridescope.sources import sinks


def test_clean_feed_job_writes_trips_rejects_and_counts(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/clean"
    counts = jobs.clean_feed_job(spark, "uber_2015", f"{sf001}/uber_feed_2015.parquet", out,
                                 zones_path=f"{sf001}/taxi_zones.parquet", partitions=3)
    n_feed = spark.read.parquet(f"{sf001}/uber_feed_2015.parquet").count()
    by_outcome = {r.outcome: r.n_rows for r in counts.collect()}
    assert sum(by_outcome.values()) == n_feed
    trips = sinks.read_stored_trips(spark, f"{out}/trips")
    assert trips.count() == by_outcome["kept"]
    assert sinks.read_rejects(spark, f"{out}/rejects").count() == sum(v for k, v in by_outcome.items() if k.startswith("bad_"))
    assert {(r.layout, r.service) for r in trips.select("layout", "service").distinct().collect()} == {("uber_2015", "uber")}


def _load(spark, out, times, delivery=None, layout="uber_2014"):
    """Load made-up pickups with the given time texts."""
    raw = spark.createDataFrame([("uber", layout, t, "40.7", "-74.0", None) for t in times],
                                "service string, layout string, pickup_raw string, lat_raw string, lon_raw string, location_id_raw string")
    places = spark.createDataFrame([(1, "Brooklyn", None, 40.7, -74.0)], "place_id bigint, name string, admin2 string, lat double, lon double")
    jobs.load_feed(raw, layout, out, places=build_place_index(places), delivery=delivery)


def _stored(spark, out):
    trips = sorted((r.layout, r.delivery, str(r.pickup_date)) for r in sinks.read_stored_trips(spark, f"{out}/trips").collect())
    counts = spark.read.parquet(f"{out}/outcome_counts").agg(F.sum("n_rows")).first()[0]
    return trips, sinks.read_rejects(spark, f"{out}/rejects").count(), counts


def test_loading_a_feed_replaces_all_it_had(spark, scratch_dir):
    out = f"{scratch_dir}/replace"
    _load(spark, out, ["4/7/2014 8:00:00", "5/7/2014 8:00:00", "bad"])
    _load(spark, out, ["5/8/2014 9:00:00"])
    assert _stored(spark, out) == ([("uber_2014", "whole", "2014-05-08")], 0, 1)
    _load(spark, out, ["bad"])
    assert _stored(spark, out) == ([], 1, 1)


def test_a_delivery_replaces_only_itself(spark, scratch_dir):
    out = f"{scratch_dir}/deliveries"
    _load(spark, out, ["5/1/2014 8:00:00"] * 3 + ["bad"], "may")
    _load(spark, out, ["6/1/2014 8:00:00", "5/31/2014 23:00:00"], "june")  # a late row of May
    assert _stored(spark, out)[1:] == (1, 6) and len(_stored(spark, out)[0]) == 5
    _load(spark, out, ["5/1/2014 8:00:00"], "may")
    trips = [("uber_2014", "june", "2014-05-31"), ("uber_2014", "june", "2014-06-01"), ("uber_2014", "may", "2014-05-01")]
    assert _stored(spark, out) == (trips, 0, 3)


def test_a_load_that_fails_leaves_the_old_rows(spark, scratch_dir):
    out = f"{scratch_dir}/failing"
    _load(spark, out, ["5/1/2014 8:00:00", "bad"], "may")
    before = _stored(spark, out)
    broken = sinks.read_trips(spark, f"{out}/trips").withColumn("borough", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        sinks.write_trips(broken, f"{out}/trips", "uber_2014", "may")
    assert _stored(spark, out) == before


def test_a_whole_feed_takes_no_deliveries(spark, scratch_dir):
    out = f"{scratch_dir}/mixed"
    _load(spark, out, ["5/1/2014 8:00:00"], "may")
    _load(spark, out, ["5/1/2014 8:00:00", "6/1/2014 8:00:00"])
    with pytest.raises(ValueError, match="whole feed"):
        _load(spark, out, ["5/1/2014 8:00:00"], "may")
    assert len(_stored(spark, out)[0]) == 2


def test_reports_run_on_stored_tables(spark, sf001, scratch_dir):
    stored = f"{scratch_dir}/stored"
    jobs.store_tables(spark, sf001, stored)
    for report in (analyses.monthly_rides, analyses.weather_average_by_year):
        assert report(spark, stored).collect() == report(spark, sf001).collect()
    published = jobs.publish_reports(spark, stored, f"{scratch_dir}/reports")
    shown = {(r.report, r.service, r.label): r.value for r in published.collect()}
    assert len(shown) == published.count() and {k[0] for k in shown} == set(jobs.PUBLISHED)
    month = analyses.monthly_borough_rides(spark, sf001).first()
    assert shown["monthly_borough_rides", month.service, f"{month.month_label}|{month.borough}"] == month.rides


def test_a_single_feed_needs_only_its_own_tables(spark, sf001, scratch_dir):
    os.symlink(f"{sf001}/uber_feed_2014.parquet", f"{scratch_dir}/uber_feed_2014.parquet")
    os.symlink(f"{sf001}/geo_places.parquet", f"{scratch_dir}/geo_places.parquet")
    assert cleaning.clean_uber_2014(spark, scratch_dir).count() == cleaning.clean_uber_2014(spark, sf001).count()


def test_changed_input_changes_the_result(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/weather_raw.parquet"
    raw = spark.read.parquet(f"{sf001}/weather_raw.parquet")
    raw.write.parquet(path)
    n = analyses.clean_weather(spark, scratch_dir).count()
    raw.write.mode("append").parquet(path)
    assert analyses.clean_weather(spark, scratch_dir).count() == 2 * n > 0


def test_a_legacy_file_is_imported_with_its_service(spark, scratch_dir):
    # Made-up lines with the faults of files joined by hand.
    lines = ["2014-04-07,08:15:00,Manhattan", " 2014-4-7 , 8:15:00,Manhattan\r", "date,time,borough", "", "2014-04-31,08:15:00,Bronx",
             "2014-04-07,24:00:00,Bronx", "2014-04-07,08:15:00,bronx", "2014-04-07,08:15:00", "2014-04-07,08:15:00,Bronx,x", "2014-04-07,08:15:00,\tBronx"]
    with open(f"{scratch_dir}/trips.txt", "w", newline="") as file:
        file.write("\n".join(lines))
    out = f"{scratch_dir}/imported"
    jobs.import_trips_job(spark, f"{scratch_dir}/trips.txt", "taxi", out)
    trips = sinks.read_trips(spark, f"{out}/trips").collect()
    assert [(r.service, str(r.pickup_ts), str(r.pickup_date), r.pickup_time, r.borough) for r in trips] == [
        ("taxi", "2014-04-07 08:15:00", "2014-04-07", "08:15:00", "Manhattan")] * 2
    rejected = spark.read.parquet(f"{out}/rejected_lines")
    assert sorted(r.value for r in rejected.collect()) == sorted(lines[2:])
    assert analyses.monthly_rides(spark, out).first().rides == 2


def test_trips_text_round_trip(spark, sf001, scratch_dir):
    trips = tables.trips(spark, sf001)
    path = f"{scratch_dir}/trips_text"
    sinks.write_trips_text(trips, path)
    back = sinks.read_trips_text(spark, path)
    assert sorted(back.collect()) == sorted(trips.collect())
    services = {p.name for p in Path(path).iterdir() if p.is_dir()}
    assert services == {"service=taxi", "service=uber"}


def test_weather_text_round_trip(spark, sf001, scratch_dir):
    wx = tables.weather(spark, sf001)
    path = f"{scratch_dir}/weather_text"
    sinks.write_weather_text(wx, path)
    back = sinks.read_weather_text(spark, path)
    assert sorted(back.collect(), key=str) == sorted(wx.collect(), key=str)
    assert wx.where(F.col("mean_temp").isNull()).count() == back.where(F.col("mean_temp").isNull()).count()


def test_reports_are_written_in_parallel_unless_asked_otherwise(spark, sf001, scratch_dir):
    files = lambda path: len(list(Path(path).glob("part-*")))
    jobs.write_report(spark, cleaning.build_trips_table, sf001, f"{scratch_dir}/many")
    jobs.write_report(spark, cleaning.build_trips_table, sf001, f"{scratch_dir}/one", single_file=True)
    assert files(f"{scratch_dir}/many") > 1 == files(f"{scratch_dir}/one")


def test_result_writers_keep_an_existing_path(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/kept"
    jobs.write_report(spark, analyses.yearly_rides, sf001, path)
    with pytest.raises(Exception):
        jobs.write_report(spark, analyses.yearly_rides, sf001, path)
    jobs.write_report(spark, analyses.yearly_rides, sf001, path, mode="overwrite")
    assert spark.read.parquet(path).count() == analyses.yearly_rides(spark, sf001).count()
