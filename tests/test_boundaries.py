"""Boroughs by boundary against a plain point-in-polygon test. Rings and points are made up for the test."""

import numpy as np

from ridescope.operators.boundaries import assign_boundary_borough, boundary_bands, boundary_grid, settled_cells
from ridescope.plans import cleaning

RINGS = [
    ("Bronx", [(-74.0, 40.7), (-73.8, 40.7), (-73.8, 40.9), (-74.0, 40.9), (-74.0, 40.7)]),
    ("Bronx", [(-73.95, 40.75), (-73.9, 40.75), (None, 40.0), (-73.9, 40.8), (-73.95, 40.8)]),  # a hole
    ("Manhattan", [(-73.94, 40.76), (-73.94, 40.79), (-73.91, 40.79), (-73.91, 40.76)]),  # inside the hole
    ("Queens", [(-73.85, 40.6), (-73.7, 40.95), (-73.6, 40.6)]),  # overlaps the first ring
]


SHAPES = "borough string, ring array<struct<lon: double, lat: double>>"


def plain_borough(lat, lon):
    odd = {}
    for name, ring in RINGS:
        ring = [p for p in ring if None not in p]
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > lat) != (y2 > lat) and lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1):
                odd[name] = not odd.get(name, False)
    return min((name for name, inside in odd.items() if inside), default="Unknown")


def test_boundaries_equal_a_plain_test(spark):
    shapes = spark.createDataFrame(RINGS, SHAPES)
    rng = np.random.default_rng(3)
    points = [(float(a), float(o)) for a, o in zip(rng.uniform(40.55, 41, 1500), rng.uniform(-74.1, -73.5, 1500))] + [(89.0, -170.0)]
    got = assign_boundary_borough(spark.createDataFrame(points, "lat double, lon double"), shapes).collect()
    assert sorted(tuple(r) for r in got) == sorted((lat, lon, plain_borough(lat, lon)) for lat, lon in points)
    assert {r.borough for r in got} == {"Bronx", "Manhattan", "Queens", "Unknown"}


def test_settled_cells_answer_for_all_their_points(spark):
    shapes = spark.createDataFrame(RINGS, SHAPES)
    grid = boundary_grid(shapes)
    settled = settled_cells(shapes, grid, boundary_bands(shapes)).collect()
    # The slanting edges of Queens take up half of the grid.
    assert grid.rows * grid.columns / 3 < len(settled) < grid.rows * grid.columns
    rng = np.random.default_rng(4)
    for cell, borough in settled:
        lat = (cell // grid.columns + grid.south + rng.uniform()) / grid.per_degree
        lon = (cell % grid.columns + grid.west + rng.uniform()) / grid.per_degree
        assert plain_borough(lat, lon) == borough


def test_odd_points_and_shapes(spark):
    nan, far = float("nan"), float("inf")
    # The square holds latitude and longitude 0, which a missing coordinate must not be taken for.
    square = ("Bronx", [(-1.0, -1.0), (1.0, -1.0), (1.0, 1.0), (-1.0, 1.0)])
    points = [(0.5, 0.5), (0.5, 0.5), (None, 0.5), (0.5, None), (nan, 0.5), (0.5, nan), (far, 0.5), (0.5, -far), (0.5, -3.0), (3.0, 0.5)]
    df = spark.createDataFrame(points, "lat double, lon double")
    for rings, inside in (([square], 2), ([square, ("Queens", [(nan, 0.0), (5.0, 5.0), (5.0, 6.0)])], 2),
                          ([("Bronx", square[1][:2])], 0), ([("Bronx", [(0.5, 0.5)] * 4)], 0), ([], 0)):
        got = assign_boundary_borough(df, spark.createDataFrame(rings, SHAPES)).collect()
        assert sorted(r.borough for r in got) == ["Bronx"] * inside + ["Unknown"] * (len(points) - inside)


def test_audit_covers_every_located_pickup(spark, sf001):
    audit = cleaning.borough_assignment_audit(spark, sf001).collect()
    assert sum(r.n_rows for r in audit) == cleaning.place_pickups_by_boundary(spark, sf001).count()
    assert sum(r.n_rows for r in audit if r.place_borough == r.boundary_borough) > sum(r.n_rows for r in audit) / 2
