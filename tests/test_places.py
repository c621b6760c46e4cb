"""Nearest-place search against a brute force.

Places and points are made up for the test, except in the last test, which uses the
sf0.01 tables.
"""

import dataclasses

import numpy as np
from pyspark.sql import functions as F

from ridescope.operators.places import (
    assign_nearest_place,
    assign_place_on_lattice,
    build_place_index,
    normalize_place_boroughs,
)
from ridescope.plans import cleaning

PLACE_SCHEMA = "place_id bigint, name string, admin2 string, lat double, lon double"


def _places(spark):
    rng = np.random.default_rng(7)
    rows = [
        (1, "Manhattan", "New York County", 40.78, -73.97),
        (2, "Brooklyn", "Kings County", 40.65, -73.95),
        (3, "The Bronx", "Bronx County", 40.85, -73.87),
        (4, "Staten Island", "Richmond County", 40.56, -74.14),
        (5, "Jamaica", "Queens County", 40.69, -73.81),
        (6, "Newark", "Essex County", 40.74, -74.17),
        (7, "Staten Island", "Other County", 40.56, -74.14),   # same spot as 4: ties go to 4
        (8, "manhattan", "New York County ", 40.70, -74.00),   # near-copies map to Unknown
        (9, "Queens", None, 40.72, -73.80),
    ]
    # Places spread over the world, and a dense cluster around the city.
    for i in range(60):
        rows.append((100 + i, f"P{i}", "", float(rng.uniform(-80, 80)), float(rng.uniform(-179, 179))))
    for i in range(40):
        rows.append((200 + i, f"C{i}", None, float(40.5 + rng.uniform(0, 0.5)), float(-74.3 + rng.uniform(0, 0.6))))
    return spark.createDataFrame(rows, PLACE_SCHEMA), rows


def _brute(points, rows):
    ids = np.array([r[0] for r in rows])
    plat = np.array([r[3] for r in rows])
    plon = np.array([r[4] for r in rows])
    out = []
    for lat, lon in points:
        d2 = (lat - plat) * (lat - plat) + (lon - plon) * (lon - plon)
        best = min(zip(d2, ids))
        out.append((int(best[1]), float(best[0])))
    return out


def _points():
    rng = np.random.default_rng(11)
    pts = [(40.56, -74.14), (40.715, -73.96), (45.0, -100.0), (31.0, -61.0), (89.0, -179.9),
           (1e6, -1e6), (40.78, -73.97), (40.655, -73.95)]
    pts += [(float(40.4 + rng.uniform(0, 0.7)), float(-74.4 + rng.uniform(0, 0.8))) for _ in range(400)]
    pts += [(float(rng.uniform(30.01, 80)), float(rng.uniform(-179, -60.01))) for _ in range(200)]
    return pts


def test_nearest_place_is_exact(spark):
    places, rows = _places(spark)
    index = build_place_index(places)
    pts = _points()
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "i int, lat double, lon double")
    got = {r.i: (r.place_id, r.dist2) for r in assign_nearest_place(df, index).collect()}
    want = _brute(pts, rows)
    for i, (pid, d2) in enumerate(want):
        assert got[i][0] == pid, (pts[i], got[i], want[i])
        assert got[i][1] == d2 or abs(got[i][1] - d2) <= 1e-12 * max(1.0, d2)


def test_ties_go_to_the_lowest_place_id(spark):
    places, _ = _places(spark)
    df = spark.createDataFrame([(40.56, -74.14)], "lat double, lon double")
    r = assign_nearest_place(df, build_place_index(places)).first()
    assert (r.place_id, r.dist2, r.borough) == (4, 0.0, "Staten Island")


def test_place_boroughs_name_then_county(spark):
    places, _ = _places(spark)
    got = {r.place_id: r.borough for r in normalize_place_boroughs(places).collect()}
    assert got[3] == "Bronx" and got[5] == "Queens" and got[8] == "Unknown" and got[9] == "Unknown"
    by_name = {r.place_id: r.borough for r in normalize_place_boroughs(places, admin2_fallback=False).collect()}
    assert by_name[5] == "Unknown" and by_name[1] == "Manhattan"


def test_places_too_many_to_broadcast_give_the_same_answers(spark):
    places, _ = _places(spark)
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(_points())], "i int, lat double, lon double")
    small, large = build_place_index(places), build_place_index(places, max_broadcast_rows=0)
    answers = assign_nearest_place(df, large).select("i", "place_id", "dist2")
    assert sorted(answers.collect()) == sorted(assign_nearest_place(df, small).select("i", "place_id", "dist2").collect())
    # Rows that have their answer do not meet under one key in the joins of later levels.
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert "1099511627776" in plan
    lattice = assign_place_on_lattice(df, small, max_broadcast_rows=0).select("i", "place_id", "dist2")
    assert sorted(lattice.collect()) == sorted(answers.collect())


def test_inactive_rows_get_no_place(spark):
    places, _ = _places(spark)
    df = spark.createDataFrame([(40.7, -74.0, True), (40.7, -74.0, False), (None, -74.0, True)],
                               "lat double, lon double, go boolean")
    got = [r.place_id for r in assign_nearest_place(df, build_place_index(places), active=F.col("go")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None


def test_lattice_assignment_stays_within_its_error(spark):
    places, rows = _places(spark)
    index = build_place_index(places)
    pts = _points()
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "i int, lat double, lon double")
    got = {r.i: (r.place_id, r.dist2) for r in assign_place_on_lattice(df, index).collect()}
    want = _brute(pts, rows)
    plat = {r[0]: (r[3], r[4]) for r in rows}
    for i, (pid, d2) in enumerate(want):
        gid, gd2 = got[i]
        la, lo = plat[gid]
        true_d2 = (pts[i][0] - la) ** 2 + (pts[i][1] - lo) ** 2
        assert abs(gd2 - true_d2) <= 1e-9
        assert np.sqrt(gd2) - np.sqrt(d2) <= 0.01


def test_lattice_bound_holds_on_real_tables(spark, sf001):
    keys = ["layout", "pickup_ts", "lat", "lon"]
    exact = cleaning.nearest_place(spark, sf001).select(*keys, F.col("dist2").alias("d_exact")).distinct()
    grid = cleaning.nearest_place_grid(spark, sf001)
    assert grid.count() == cleaning.nearest_place(spark, sf001).count()
    worst = (grid.join(exact, keys)
             .select(F.max(F.sqrt("dist2") - F.sqrt("d_exact")).alias("w"), F.count(F.lit(1)).alias("n"))
             .first())
    assert worst.n > 0 and worst.w <= 0.01


def test_few_places_are_compared_at_once_with_the_same_result(spark):
    index = build_place_index(_places(spark)[0])
    rng = np.random.default_rng(3)
    # Besides points in the city and the world: equal distances, far away, not numbers, and missing coordinates.
    points = [(40.56, -74.14), (-89.0, 179.0), (float("nan"), 1.0), (float("inf"), 1.0), (1e300, 0.0), (None, 1.0), (1.0, None), (0.0, 0.0)]
    points += [(float(rng.uniform(40.4, 41.1)), float(rng.uniform(-74.4, -73.6))) for _ in range(3000)]
    points += [(float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for _ in range(500)]
    pickups = spark.createDataFrame(points, "lat double, lon double")
    few = assign_nearest_place(pickups, index)
    grid = assign_nearest_place(pickups, dataclasses.replace(index, points=None))
    assert few.columns == grid.columns and sorted(map(str, few.collect())) == sorted(map(str, grid.collect()))
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (few, grid)]
    assert joins == [1, 5]
