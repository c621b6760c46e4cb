"""Reverse geocoding: place boroughs and nearest-place assignment.

A pickup's place is the one with the least squared distance in degrees,
``(lat - place.lat)^2 + (lon - place.lon)^2``, ties going to the lowest ``place_id``.

Exact search without comparing every pickup with every place uses a grid index of
several levels. At a level with cell size ``g`` (a power of two, so cell numbers are
exact in floating point) each place is listed in its own cell and the eight around it,
and every cell keeps the array of places listed in it. A pickup looks up its own cell:
any place outside that 3 x 3 block is more than ``g`` away, so a candidate closer than
``g`` is the true nearest place, ties included. Pickups without such a candidate move to
the next, coarser level; the last level holds every place, so every pickup gets an
answer. Each level is one equi-join against a small broadcast table and a short array
scan per row: trips are never shuffled and never paired with all places.

Up to ``MAX_COMPARED`` places need no grid: comparing a batch of pickups with all of them
at once is several times faster than the joins, and gives the same places.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope.functions.codes import place_borough
from ridescope.operators.broadcast import MAX_BROADCAST_ROWS

# Grid levels as powers of two: cell sizes 1/32, 1/4 and 4 degrees.
GRID_SHIFTS = (5, 2, -2)

# Up to so many places, every pickup is compared with all of them.
MAX_COMPARED = 1000

# The last level has cells of 2^21 degrees: every clamped coordinate falls in cell -1 or
# 0, so each cell's 3 x 3 block lists every place and the answer there is always exact.
WORLD_SHIFT = -21

# Coordinates are clamped to this magnitude before cell numbering, so that absurd
# values still give valid cell numbers (they then fall through to the world level).
_CLAMP = 1.0e6

# Lattice step of the approximate assignment, 2^-8 degrees. A pickup is at most
# step * sqrt(2) / 2 from its lattice point, so the returned place is at most
# step * sqrt(2) (about 0.0055 degrees) farther than the nearest one.
LATTICE_SHIFT = 8

# Lattice points precomputed per place: the 9 finest cells around it, each holding
# (2^(LATTICE_SHIFT - finest shift))^2 points.
LATTICE_ROWS_PER_PLACE = 9 * 4 ** (LATTICE_SHIFT - GRID_SHIFTS[0])


def normalize_place_boroughs(places: DataFrame, admin2_fallback: bool = True) -> DataFrame:
    """Give every place the borough its name, else its county, stands for.

    With ``admin2_fallback=False`` only the name is consulted, which reproduces published
    counts in which the county fallback never ran and Queens vanished.
    """
    return places.select(
        "place_id", "name", "admin2", "lat", "lon",
        place_borough("name", "admin2", admin2_fallback).alias("borough"),
    )


def _cell(c: Column, shift: int) -> Column:
    clamped = F.greatest(F.least(c, F.lit(_CLAMP)), F.lit(-_CLAMP))
    return F.floor(clamped * F.lit(2.0 ** shift)).cast("bigint")


def _place_struct() -> Column:
    return F.struct("place_id", "lat", "lon")


@dataclass
class PlaceIndex:
    """Grid tables of one place table, finest level first, ready for joining.

    ``places`` maps place_id to its borough and coordinates; it joins the answer once,
    after the search, so the search itself only moves numbers. ``points`` holds place_id,
    lat and lon of all places in ascending order of place_id, if they are few.
    """

    levels: list[tuple[int, DataFrame]]
    places: DataFrame
    n_places: int
    small: bool = True
    points: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


def build_place_index(places: DataFrame, admin2_fallback: bool = True,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> PlaceIndex:
    """Build the grid tables from a place table (place_id, name, admin2, lat, lon).

    Every level table has at most nine rows per place, so one count of the places bounds
    the size of all of them; they are broadcast only within ``max_broadcast_rows``. The
    tables are cached: they are small, and a lost block is rebuilt from the places.
    """
    boroughs = normalize_place_boroughs(places, admin2_fallback).select(
        "place_id", "lat", "lon", "borough")
    n_places = boroughs.count()
    small = 9 * n_places <= max_broadcast_rows
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    levels = []
    for shift in GRID_SHIFTS + (WORLD_SHIFT,):
        table = (boroughs
                 .withColumn("dx", F.explode(offsets))
                 .withColumn("dy", F.explode(offsets))
                 .select((_cell(F.col("lat"), shift) + F.col("dx")).alias(f"cell_lat_{shift}"),
                         (_cell(F.col("lon"), shift) + F.col("dy")).alias(f"cell_lon_{shift}"),
                         _place_struct().alias("p"))
                 .groupBy(f"cell_lat_{shift}", f"cell_lon_{shift}")
                 .agg(F.collect_list("p").alias(f"cands_{shift}"))
                 .cache())
        levels.append((shift, F.broadcast(table) if small else table))
    answers = boroughs.select(
        F.col("place_id").alias("_pid"), F.col("borough"),
        F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon")).cache()
    points = None
    if small and n_places <= MAX_COMPARED:
        rows = boroughs.select("place_id", "lat", "lon").dropna().orderBy("place_id").collect()
        if rows:
            ids, lats, lons = zip(*rows)
            points = np.array(ids, np.int64), np.array(lats, np.float64), np.array(lons, np.float64)
    return PlaceIndex(levels, F.broadcast(answers) if small else answers, n_places, small, points)


def _nearest_of(points: tuple[np.ndarray, np.ndarray, np.ndarray], lat: Column, lon: Column) -> Column:
    """The place_id of the nearest of a few places; NULL without coordinates."""
    ids, lats, lons = points

    @F.arrow_udf("long")
    def nearest(lat: pa.Array, lon: pa.Array) -> pa.Array:
        missing = np.asarray(lat.is_null()) | np.asarray(lon.is_null())
        y, x, found = lat.to_numpy(zero_copy_only=False), lon.to_numpy(zero_copy_only=False), np.zeros(len(lat), np.int64)
        asked = np.flatnonzero(~missing)
        # The distances of one step fit into a core's cache.
        step = max(1, 50_000 // len(ids))
        with np.errstate(all="ignore"):
            for at in range(0, len(asked), step):
                rows = asked[at:at + step]
                dy, dx = y[rows, None] - lats, x[rows, None] - lons
                # Of equal distances, argmin takes the first, which has the lowest place_id.
                found[rows] = ids[(dy * dy + dx * dx).argmin(axis=1)]
        return pa.array(found, mask=missing)

    return nearest(lat, lon)


def _best(cands: str, lat: Column, lon: Column) -> Column:
    """Least (d2, place_id) over a candidate array."""
    return F.array_min(F.transform(F.col(cands), lambda p: F.struct(
        ((lat - p["lat"]) * (lat - p["lat"]) + (lon - p["lon"]) * (lon - p["lon"])).alias("d2"),
        p["place_id"].alias("place_id"),
    )))


def assign_nearest_place(df: DataFrame, index: PlaceIndex, lat: str = "lat", lon: str = "lon",
                         active: Column | None = None) -> DataFrame:
    """Add ``place_id``, ``dist2``, ``borough``, ``place_lat``, ``place_lon`` to every active row.

    ``active`` selects the rows that need a place (default: non-null coordinates);
    the others get NULLs. The assignment is exact.
    """
    lat_c, lon_c = F.col(lat), F.col(lon)
    need = lat_c.isNotNull() & lon_c.isNotNull()
    if active is not None:
        need = need & F.coalesce(active, F.lit(False))
    keep = list(df.columns)
    if index.points is not None:
        nearest = _nearest_of(index.points, F.when(need, lat_c), F.when(need, lon_c))
        dy, dx = lat_c - F.col("place_lat"), lon_c - F.col("place_lon")
        return (df.select("*", nearest.alias("place_id")).join(index.places, F.col("place_id") == F.col("_pid"), "left")
                .select(*keep, "place_id", (dy * dy + dx * dx).alias("dist2"), "borough", "place_lat", "place_lon"))
    out = df.select("*", need.alias("_need"))
    last = len(index.levels) - 1
    # Clamped coordinates have far smaller cell numbers at every level.
    nowhere = F.lit(1 << 40) + F.pmod(F.hash(*keep), F.lit(1 << 20)) if not index.small else F.lit(None).cast("bigint")
    for i, (shift, table) in enumerate(index.levels):
        # Only rows still without an answer look up this level. The others get cells beyond all places, each
        # its own: where the level is too large to broadcast, they spread over all tasks of the join.
        open_ = F.col("_need") if i == 0 else F.col("_need") & F.col("_best").isNull()
        prev = [] if i == 0 else ["_best"]
        cand = (out.select(*keep, "_need", *prev,
                           F.when(open_, _cell(lat_c, shift)).otherwise(nowhere).alias(f"cell_lat_{shift}"),
                           F.when(open_, _cell(lon_c, shift)).otherwise(nowhere).alias(f"cell_lon_{shift}"))
                .join(table, [f"cell_lat_{shift}", f"cell_lon_{shift}"], "left")
                .select(*keep, "_need", *prev, _best(f"cands_{shift}", lat_c, lon_c).alias("_cand")))
        if i == last:
            # The last level lists every place in every cell: its answer is final.
            accepted = F.col("_cand")
        else:
            # Within the cell size the candidate is provably the nearest place.
            radius2 = (2.0 ** -shift) ** 2 * (1.0 - 1e-9)
            accepted = F.when(F.col("_cand")["d2"] < F.lit(radius2), F.col("_cand"))
        merged = accepted if i == 0 else F.coalesce(F.col("_best"), accepted)
        out = cand.select(*keep, "_need", merged.alias("_best"))
    b = F.col("_best")
    found = out.select(*keep, b["place_id"].alias("place_id"), b["d2"].alias("dist2"))
    return (found.join(index.places, found["place_id"] == index.places["_pid"], "left")
            .drop("_pid"))


def lattice_answers(index: PlaceIndex) -> DataFrame:
    """Exact nearest place of every lattice point inside the finest cells near places.

    The finest level lists the cells around each place; a cell of 2^-5 degrees holds
    8 x 8 lattice points of 2^-8 degrees, so the table has at most
    ``LATTICE_ROWS_PER_PLACE`` rows per place, a bound set by the places, not the pickups.
    """
    shift, cells = index.levels[0]
    per_cell = 2 ** (LATTICE_SHIFT - shift)
    steps = F.sequence(F.lit(0), F.lit(per_cell - 1))
    scale = F.lit(2.0 ** LATTICE_SHIFT)
    points = (cells.select(F.col(f"cell_lat_{shift}").alias("cy"), F.col(f"cell_lon_{shift}").alias("cx"),
                           F.explode(steps).alias("dy"))
              .select("cy", "cx", "dy", F.explode(steps).alias("dx"))
              .select((F.col("cy") * per_cell + F.col("dy")).alias("_key_lat"),
                      (F.col("cx") * per_cell + F.col("dx")).alias("_key_lon"))
              .select("_key_lat", "_key_lon",
                      (F.col("_key_lat") / scale).alias("_plat"), (F.col("_key_lon") / scale).alias("_plon")))
    return (assign_nearest_place(points, index, "_plat", "_plon")
            .select("_key_lat", "_key_lon", F.col("place_id").alias("_lattice_place")))


def assign_place_on_lattice(df: DataFrame, index: PlaceIndex, lat: str = "lat", lon: str = "lon",
                            answers: DataFrame | None = None,
                            max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Near place for very large inputs through one lookup per pickup.

    Every pickup is snapped to its lattice point of 2^-8 degrees and takes that point's
    precomputed nearest place (:func:`lattice_answers`, broadcast: its size is bounded
    by the place table). The returned place is at most 2^-8 * sqrt(2) degrees (about
    0.0055) farther than the nearest one; ``dist2`` is the true squared distance to it.
    Pickups whose lattice point is not in the table lie far from every place and get
    the exact search instead, and so do all pickups if there are too many places to broadcast the table.
    Nothing is shuffled and the pickups are read once.
    """
    # The answer table holds at most LATTICE_ROWS_PER_PLACE rows per place.
    if LATTICE_ROWS_PER_PLACE * index.n_places > max_broadcast_rows:
        return assign_nearest_place(df, index, lat, lon)
    answers = F.broadcast(lattice_answers(index) if answers is None else answers)
    scale = F.lit(2.0 ** LATTICE_SHIFT)

    def key(c: str) -> Column:
        return F.round(F.greatest(F.least(F.col(c), F.lit(_CLAMP)), F.lit(-_CLAMP)) * scale).cast("bigint")

    keep = list(df.columns)
    keyed = (df.select("*", key(lat).alias("_key_lat"), key(lon).alias("_key_lon"))
             .join(answers, ["_key_lat", "_key_lon"], "left"))
    # The grid keeps this plan free of Python, which all pickups would pass for the few that need the search.
    exact = assign_nearest_place(keyed, replace(index, points=None), lat, lon, active=F.col("_lattice_place").isNull())
    lat_c, lon_c = F.col(lat), F.col(lon)
    pid = F.coalesce(F.col("_lattice_place"), F.col("place_id"))
    found = exact.select(*keep, pid.alias("_pid_found"))
    placed = found.join(index.places, found["_pid_found"] == index.places["_pid"], "left")
    return placed.select(
        *keep,
        F.col("_pid_found").alias("place_id"),
        ((lat_c - F.col("place_lat")) * (lat_c - F.col("place_lat"))
         + (lon_c - F.col("place_lon")) * (lon_c - F.col("place_lon"))).alias("dist2"),
        "borough", "place_lat", "place_lon")
