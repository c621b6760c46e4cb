"""Cleaning check order, rejects and zone ids. All rows are made up for the test."""

from pyspark.sql import functions as F

from ridescope.operators.cleaning import classify_feed, clean_trips, coordinate_status, outcome_counts, rejected_trips
from ridescope.operators.places import build_place_index
from ridescope.sources.feeds import to_raw_trips, TAXI_2014, UBER_2014, UBER_2015

PLACES = [
    (1, "Manhattan", "New York County", 40.78, -73.97),
    (2, "Brooklyn", "Kings County", 40.65, -73.95),
    (3, "The Bronx", "Bronx County", 40.85, -73.87),
    (5, "Jamaica", "Queens County", 40.69, -73.81),
    (6, "Newark", "Essex County", 40.74, -74.17),
]


def _index(spark, admin2_fallback=True):
    df = spark.createDataFrame(PLACES, "place_id bigint, name string, admin2 string, lat double, lon double")
    return build_place_index(df, admin2_fallback)


def _taxi(spark, rows):
    cols = ["pickup_datetime", "pickup_latitude", "pickup_longitude"]
    return to_raw_trips(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), TAXI_2014)


def test_coordinate_status_of_odd_numbers(spark):
    nan, far = float("nan"), float("inf")
    rows = [(40.7, -73.9, "kept"), (far, -far, "kept"), (40.7, None, "bad_coordinate"), (None, None, "bad_coordinate"), (None, -73.9, "bad_coordinate"),
            (None, -60.0, "out_of_bounds"), (None, nan, "out_of_bounds"), (40.7, nan, "out_of_bounds"), (nan, -73.9, "out_of_bounds"),
            (40.7, far, "out_of_bounds"), (-far, -73.9, "out_of_bounds"), (30.0, -73.9, "out_of_bounds"), (nan, None, "bad_coordinate")]
    df = spark.createDataFrame(rows, "lat double, lon double, expected string")
    assert df.where(coordinate_status(F.col("lat"), F.col("lon")).eqNullSafe(F.col("expected"))).count() == len(rows)


def test_coordinate_checks_run_in_order(spark):
    rows = [
        ("2014-04-07 08:15:00", "40.78", "-73.97", "kept"),
        ("2014-04-31 08:15:00", "x", "y", "bad_timestamp"),
        ("2014-03-31 23:59:59", "x", "y", "outside_window"),     # a bad coordinate outside the window is dropped
        ("2014-04-07 08:15:00", "40.78", "", "bad_coordinate"),
        ("2014-04-07 08:15:00", "x", "-50", "out_of_bounds"),      # longitude out of bounds before latitude parse
        ("2014-04-07 08:15:00", "30", "-73.9", "out_of_bounds"),   # bounds are strict
        ("2014-04-07 08:15:00", "40.7", "-60", "out_of_bounds"),
        ("2014-04-07 08:15:00", "0", "0", "out_of_bounds"),
        ("2014-04-07 08:15:00", "NaN", "-73.9", "out_of_bounds"),  # NaN fails the bound, it is not rejected
        ("2014-04-07 08:15:00", "40.7.1", "-73.9", "bad_coordinate"),
        ("2014-04-07 08:15:00", "40.69", "-73.81", "kept"),        # Queens through the county
        ("2014-04-07 08:15:00", "40.74", "-74.17", "unknown_borough"),
        ("2014-04-07 08:15:00", "40.78", "-73.97", "kept"),        # an exact repeat stays
    ]
    raw = _taxi(spark, [r[:3] for r in rows])
    got = [r.outcome for r in classify_feed(raw, "taxi_2014", places=_index(spark)).collect()]
    assert sorted(got) == sorted(r[3] for r in rows)
    trips = clean_trips(classify_feed(raw, "taxi_2014", places=_index(spark)))
    assert sorted(r.borough for r in trips.collect()) == ["Manhattan", "Manhattan", "Queens"]
    assert set(trips.columns) == {"service", "pickup_ts", "pickup_date", "pickup_time", "borough"}


def test_queens_vanishes_without_the_county_fallback(spark):
    raw = _taxi(spark, [("2014-04-07 08:15:00", "40.69", "-73.81")])
    out = classify_feed(raw, "taxi_2014", places=_index(spark, admin2_fallback=False)).first()
    assert out.outcome == "unknown_borough"


def test_rejects_keep_raw_texts(spark):
    raw = _taxi(spark, [("2014-04-07 08:15:00", " 40.7x", "-73.9"), (None, "1", "2")])
    rej = rejected_trips(classify_feed(raw, "taxi_2014", places=_index(spark))).collect()
    got = {(r.pickup_raw, r.lat_raw, r.lon_raw, r.location_id_raw, r.reason) for r in rej}
    assert got == {("2014-04-07 08:15:00", " 40.7x", "-73.9", None, "bad_coordinate"),
                   (None, "1", "2", None, "bad_timestamp")}


def test_month_first_layout(spark):
    df = spark.createDataFrame([("4/7/2014 8:15:00", "40.78", "-73.97", "B1")], "Date_Time string, Lat string, Lon string, Base string")
    out = clean_trips(classify_feed(to_raw_trips(df, UBER_2014), "uber_2014", places=_index(spark))).first()
    assert (out.service, out.pickup_time, out.borough, str(out.pickup_date)) == ("uber", "08:15:00", "Manhattan", "2014-04-07")


def test_zone_ids(spark):
    zones = spark.createDataFrame([(1, "EWR", "Airport"), (42, "Brooklyn", None), (264, "Unknown", "NV")],
                                  "location_id int, borough string, zone string")
    cases = {" 42": "kept", "42": "kept", "0": "unknown_borough", "1": "unknown_borough", "264": "unknown_borough",
             "266": "bad_location_id", "-3": "bad_location_id", "x": "bad_location_id", "12.0": "bad_location_id",
             "": "bad_location_id", None: "bad_location_id"}
    df = spark.createDataFrame([("2015-06-30 12:00:00", k) for k in cases], "Pickup_date string, locationID string")
    out = classify_feed(to_raw_trips(df, UBER_2015), "uber_2015", zones=F.broadcast(zones)).collect()
    assert {r.location_id_raw if r.outcome == "bad_location_id" else None for r in out} >= {"x", "-3"}
    got = {}
    for r in classify_feed(to_raw_trips(df, UBER_2015), "uber_2015", zones=zones).select(
            F.col("outcome"), F.col("location_id"), F.col("borough")).collect():
        got.setdefault(r.outcome, 0)
        got[r.outcome] += 1
    want = {}
    for v in cases.values():
        want[v] = want.get(v, 0) + 1
    assert got == want


def test_every_row_is_accounted_for(spark):
    rows = [("2014-04-07 08:15:00", "40.78", "-73.97"), ("bad", "1", "2"), ("2014-08-01 00:00:00", "1", "2"),
            ("2014-04-07 08:15:00", "1", "2")] * 3
    counts = outcome_counts(classify_feed(_taxi(spark, rows), "taxi_2014", places=_index(spark)))
    assert sum(r.n_rows for r in counts.collect()) == len(rows)
