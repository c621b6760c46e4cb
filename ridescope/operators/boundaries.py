"""Boroughs of pickups by the boundaries that hold them.

A point is inside a borough if a ray from it crosses that borough's rings an odd number of times. The rays
run along a latitude, so only edges that span the pickup's latitude matter: edges are listed by narrow bands
of latitude, and a pickup looks up the list of its own band.

Few pickups need that. A grid lies over the boundaries, and most of its cells touch no edge: such a cell is in
one borough as a whole, which is found once for its centre. Its pickups take that answer, and only those in the
other cells are compared with edges. Both lookups are broadcast joins against tables bounded by the boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope import constants as C
from ridescope.operators.broadcast import broadcast_if_small

BANDS_PER_DEGREE = 256

# The grid has about so many rows and columns together at most, however far the boundaries reach.
GRID_LINES = 256


def _edges(shapes: DataFrame) -> DataFrame:
    """``borough`` and ``edge`` (points ``a`` and ``b``) of all rings.

    Points with a null coordinate are left out, and the last point is joined to the first.
    """
    points = shapes.select("borough", F.filter("ring", lambda p: p["lon"].isNotNull() & p["lat"].isNotNull()).alias("ring"))
    return points.where(F.size("ring") > 2).select("borough", F.explode(F.expr(
        "transform(ring, (p, i) -> struct(p as a, ring[(i + 1) % size(ring)] as b))")).alias("edge"))


def boundary_bands(shapes: DataFrame) -> DataFrame:
    """Edges of all rings by band of latitude: ``band`` and ``edges``.

    ``shapes`` has ``borough`` and ``ring``, a list of points (``lon``, ``lat``).
    """
    band = lambda lat: F.floor(lat * BANDS_PER_DEGREE)
    low, high = F.least("edge.a.lat", "edge.b.lat"), F.greatest("edge.a.lat", "edge.b.lat")
    return (_edges(shapes).where("edge.a.lat <> edge.b.lat")
            .select(F.explode(F.sequence(band(low), band(high))).alias("band"),
                    F.struct("borough", "edge.a", "edge.b").alias("edge"))
            .groupBy("band").agg(F.collect_list("edge").alias("edges")))


@dataclass(frozen=True)
class Grid:
    """Cells numbered row by row. The outermost ones also stand for all that lies beyond them."""

    south: int
    west: int
    rows: int
    columns: int
    per_degree: float

    def row(self, lat: Column) -> Column:
        return self._position(lat, self.south, self.rows)

    def column(self, lon: Column) -> Column:
        return self._position(lon, self.west, self.columns)

    def number(self, row: Column, column: Column) -> Column:
        return row * self.columns + column

    def _position(self, degrees: Column, first: int, count: int) -> Column:
        return F.floor(F.greatest(F.least(degrees * self.per_degree - first, F.lit(count - 1.0)), F.lit(0.0)))


def boundary_grid(shapes: DataFrame) -> Grid | None:
    """A grid over all boundaries with a free cell on each side; None if they have no finite extent."""
    point = F.col("edge.a")
    south, north, west, east = _edges(shapes).agg(
        F.min(point["lat"]), F.max(point["lat"]), F.min(point["lon"]), F.max(point["lon"])).first()
    extent = (north - south) + (east - west) if south is not None else 0.0
    if not 0 < extent < math.inf:
        return None
    per_degree = 2.0 ** math.floor(math.log2(GRID_LINES / extent))
    first = [math.floor(x * per_degree) - 1 for x in (south, west)]
    count = [math.floor(x * per_degree) + 2 - start for x, start in zip((north, east), first)]
    return Grid(*first, *count, per_degree)


def settled_cells(shapes: DataFrame, grid: Grid, bands: DataFrame) -> DataFrame:
    """Cells outside the rectangles around all edges: ``_cell`` and ``_settled``, the borough of every point in it, or 'Unknown'."""
    def span(position, axis: str) -> Column:
        a, b = F.col(f"edge.a.{axis}"), F.col(f"edge.b.{axis}")
        return F.explode(F.sequence(position(F.least(a, b)), position(F.greatest(a, b))))

    touched = (_edges(shapes).select("edge", span(grid.row, "lat").alias("row"))
               .select("row", span(grid.column, "lon").alias("column"))
               .select(grid.number(F.col("row"), F.col("column")).alias("_cell")))
    cells = shapes.sparkSession.range(grid.rows * grid.columns).withColumnRenamed("id", "_cell").join(touched, "_cell", "left_anti")
    centres = cells.select("_cell", ((F.floor(F.col("_cell") / grid.columns) + grid.south + 0.5) / grid.per_degree).alias("lat"),
                           ((F.col("_cell") % grid.columns + grid.west + 0.5) / grid.per_degree).alias("lon"))
    return _compare_with_edges(centres, bands).select("_cell", F.coalesce("_inside", F.lit(C.UNKNOWN_BOROUGH)).alias("_settled"))


def _compare_with_edges(df: DataFrame, bands: DataFrame, needed: Column | None = None) -> DataFrame:
    """Add ``_inside``: the first borough by name whose edges enclose the row's point, NULL if there is none.

    Only rows that ``needed`` selects are compared.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def crossed(edge):
        a, b = edge["a"], edge["b"]
        at = a["lon"] + (b["lon"] - a["lon"]) * (lat - a["lat"]) / (b["lat"] - a["lat"])
        return ((a["lat"] > lat) != (b["lat"] > lat)) & (lon < at)

    own_band = F.floor(lat * BANDS_PER_DEGREE) == F.col("band")
    joined = df.join(bands, own_band if needed is None else own_band & needed, "left")
    names = F.transform(F.filter("edges", crossed), lambda edge: edge["borough"])
    return (joined.withColumn("_crossed", names)
            .withColumn("_inside", F.expr(
                "array_min(filter(array_distinct(_crossed), n -> size(filter(_crossed, m -> m = n)) % 2 = 1))")))


def assign_boundary_borough(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``borough`` to rows with ``lat`` and ``lon``: the one whose boundary holds them, else 'Unknown'.

    Where several boroughs hold a point, the first by name wins.
    """
    bands, grid = broadcast_if_small(boundary_bands(shapes)), boundary_grid(shapes)
    if grid is None:
        return _compare_with_edges(df, bands).select(*df.columns, F.coalesce("_inside", F.lit(C.UNKNOWN_BOROUGH)).alias("borough"))
    # The grid's size has a fixed bound.
    settled = F.broadcast(settled_cells(shapes, grid, bands))
    looked_up = df.join(settled, grid.number(grid.row(F.col("lat")), grid.column(F.col("lon"))) == F.col("_cell"), "left")
    return (_compare_with_edges(looked_up, bands, needed=F.col("_settled").isNull())
            .select(*df.columns, F.coalesce("_settled", "_inside", F.lit(C.UNKNOWN_BOROUGH)).alias("borough")))
