"""Where vehicles gather if each next ride starts where the last one ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize


def vehicle_drift(rides: DataFrame, follow: float = 0.85, tolerance: float = 1e-11, steps: int = 4) -> DataFrame:
    """``pickups``, ``dropoffs`` and long-run ``presence`` of every place; presence adds up to 1.

    ``rides`` has one row for each ride, with ``from_place`` and ``to_place``. A vehicle goes on from where it is
    with probability ``follow``, to a place that a ride from there leads to. Otherwise, and where no ride starts,
    it goes to wherever rides start. Presence is followed step by step, and ``steps`` steps are one Spark job, until
    it changes by less than ``tolerance`` in all. Only the counted rides between places are kept, so the work
    does not grow with the number of rides.
    """
    flows = materialize(rides.groupBy("from_place", "to_place").agg(F.count("*").alias("rides")), "flows")
    ends = F.explode(F.array(F.struct(F.col("from_place").alias("place_id"), F.col("rides").alias("pickups"), F.lit(0).cast("long").alias("dropoffs")),
                             F.struct(F.col("to_place").alias("place_id"), F.lit(0).cast("long").alias("pickups"), F.col("rides").alias("dropoffs"))))
    counts = flows.select(ends.alias("end")).select("end.*").groupBy("place_id").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    # One row for each place from here on.
    everywhere = Window.partitionBy()
    places = materialize(counts.withColumn("start", F.col("pickups") / F.sum("pickups").over(everywhere)), "places")
    moves = materialize(flows.join(broadcast_if_small(places.select(F.col("place_id").alias("from_place"), "pickups")), "from_place")
                        .select("from_place", "to_place", (F.col("rides") / F.col("pickups")).alias("share")), "moves")

    n_places = places.count()
    presence, change = places.withColumns({"presence": F.col("start"), "last": F.lit(0.0)}), 1.0
    while change > tolerance:
        for _ in range(steps):
            here = broadcast_if_small(presence.select(F.col("place_id").alias("from_place"), "presence"), n_rows=n_places)
            arriving = (moves.join(here, "from_place").groupBy(F.col("to_place").alias("place_id"))
                        .agg((follow * F.sum(F.col("presence") * F.col("share"))).alias("arriving")))
            arrived = presence.withColumnRenamed("presence", "before").drop("last").join(arriving, "place_id", "left").na.fill(0.0, ["arriving"])
            elsewhere = 1 - F.sum("arriving").over(everywhere)
            presence = arrived.select("place_id", "pickups", "dropoffs", "start", (
                F.col("arriving") + F.col("start") * elsewhere).alias("presence"), F.col("before").alias("last"))
        presence = materialize(presence, "presence")
        change = presence.agg(F.sum(F.abs(F.col("presence") - F.col("last")))).first()[0] or 0.0
    return presence.select("place_id", "pickups", "dropoffs", "presence")
