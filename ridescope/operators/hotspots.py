"""Centres around which pickups gather.

Pickups are first added up to small cells, whose number is bounded by the area they cover and not by the number
of rides, so the search for centres runs over a small weighted table however many pickups there are. Only the
last step, counting each centre's pickups, reads them again.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridescope.storage import materialize

CELLS_PER_DEGREE = 2048


def weighted_cells(pickups: DataFrame, least: int = 1000) -> DataFrame:
    """``lat``, ``lon`` and ``n`` of small cells with pickups: their mean spot and their number.

    Where pickups fill fewer than ``least`` cells, every different spot is a cell of its own.
    """
    def added_up(*keys: Column) -> DataFrame:
        return pickups.groupBy(*keys).agg(F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"), F.count("*").alias("n")).select(
            F.col("mean_lat").alias("lat"), F.col("mean_lon").alias("lon"), F.col("n").cast("double"))

    cells = materialize(added_up(F.floor(F.col("lat") * CELLS_PER_DEGREE).alias("y"), F.floor(F.col("lon") * CELLS_PER_DEGREE).alias("x")), "cells")
    return cells if cells.count() >= least else materialize(added_up(F.col("lat").alias("y"), F.col("lon").alias("x")), "spots")


def find_centres(cells: DataFrame, k: int, tries: int = 4) -> list[tuple[float, float]]:
    """At most ``k`` centres with a small sum of squared distances: the best of several searches."""
    if cells.count() <= k:
        return [(r.lat, r.lon) for r in cells.collect()]
    # Distances are taken from differences of squares, which keep more digits near the origin.
    lat, lon = cells.agg(F.avg("lat"), F.avg("lon")).first()
    points = cells.select(array_to_vector(F.array(F.col("lat") - lat, F.col("lon") - lon)).alias("features"), "n")
    found = [KMeans(k=k, weightCol="n", seed=seed, maxIter=60, tol=1e-5).fit(points) for seed in range(tries)]
    best = min(found, key=lambda model: model.summary.trainingCost)
    return [(c[0] + lat, c[1] + lon) for c in best.clusterCenters()]


def pickup_hotspots(pickups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hotspots of each service: ``cluster``, ``lat``, ``lon`` and ``n_pickups``, the busiest first.

    ``pickups`` has ``service``, ``lat`` and ``lon``. Every pickup belongs to its nearest centre, by plain distance in
    degrees, and a hotspot lies at the mean of its pickups. A service with fewer than ``k`` different spots has
    one hotspot for each.
    """
    services = [r.service for r in pickups.select("service").distinct().orderBy("service").collect()]
    nearest = F.lit(None).cast("int")
    for service in services:
        centres = find_centres(weighted_cells(pickups.where(F.col("service") == service)), k)
        distances = F.array(*[F.struct(((F.col("lat") - lat) ** 2 + (F.col("lon") - lon) ** 2).alias("d"), F.lit(number).alias("number"))
                              for number, (lat, lon) in enumerate(centres)])
        nearest = F.when(F.col("service") == service, F.array_min(distances)["number"]).otherwise(nearest)
    hotspots = pickups.groupBy("service", nearest.alias("centre")).agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count("*").alias("n_pickups"))
    busiest = Window.partitionBy("service").orderBy(F.desc("n_pickups"), "centre")
    return hotspots.select("service", F.row_number().over(busiest).alias("cluster"), "lat", "lon", "n_pickups")
