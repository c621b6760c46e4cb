"""Rides that could have been shared: near another one in time, at the pickup and at the drop-off.

Rides are dealt into small cells of time and place. All rides of a small cell are near each other, so a cell with
two different rides settles them without a comparison, however many it holds. Only rides that are alone in
their cell and borough look for a partner around them; there is at most one of them per cell and borough, so the work
grows with the rides and not with their pairs, also at a taxi stand where a tenth of all rides begin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope.functions.parsing import parse_decimal

SPOT = ("lat", "lon", "dropoff_lat", "dropoff_lon")
RIDE = ("second", *SPOT)
#: Beyond this many degrees, cell numbers are not exact; such rides are always compared one by one.
FAR = 1e6
#: Side of the blocks in which a ride looks for partners, as a multiple of the limits. Smaller ones hold fewer rides, but a
#: ride has to be sent to more of them.
BLOCK = 8


def shareable_rides(rides: DataFrame, minutes: int = 10, degrees: float = 0.01) -> DataFrame:
    """Rides per day and borough, and those with a partner at most ``minutes`` and ``degrees`` away.

    ``rides`` has ``pickup_ts``, ``borough``, ``lat``, ``lon`` and the texts ``dropoff_lat_raw`` and
    ``dropoff_lon_raw``. Distances are plain ones in degrees, and both pickups and drop-offs must be near. Rides that
    agree in time and all coordinates are one ride delivered twice, and no partners. A ride without a readable
    drop-off has no partner. ``minutes`` must divide a day.
    """
    day, seconds = F.to_date("pickup_ts").alias("pickup_date"), minutes * 60
    read = rides.select("borough", F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_ts")).alias("second"),
                        "lat", "lon", *[parse_decimal(f"{c}_raw").alias(c) for c in SPOT[2:]])
    ended = read.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in SPOT[2:]]))

    # The diagonal of a cell is a little shorter than the limit.
    side = degrees * 0.7
    far = reduce(lambda a, b: a | b, [F.abs(c) >= min(FAR, side * 2 ** 30) for c in SPOT])

    def cell(lat: str, lon: str) -> Column:
        return F.when(~far, F.floor(F.col(lat) / side) * 2 ** 32 + F.floor(F.col(lon) / side))

    cells = (ended.groupBy(F.floor(F.col("second") / seconds).alias("t"), cell(*SPOT[:2]).alias("from"), cell(*SPOT[2:]).alias("to"),
                           F.when(far, F.struct("second", *SPOT)).alias("apart"), "borough")
             .agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in RIDE], *[F.max(c).alias(f"{c}_max") for c in RIDE]))
    one = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{c}_max") for c in RIDE])
    # Cells with one ride look for partners, and the others have them.
    alone, settled = cells.where(one).select("borough", "n", *RIDE), cells.where(~one)

    matched = _with_partner(alone, ended.select(*RIDE).distinct(), seconds, degrees)
    date = F.date_from_unix_date(F.floor(F.col("second") / 86400).cast("int")).alias("pickup_date")
    shareable = (settled.select("second", "borough", "n").unionByName(matched.select("second", "borough", "n"))
                 .groupBy(date, "borough").agg(F.sum("n").alias("shareable")))
    counts = rides.groupBy(day, "borough").agg(F.count(F.lit(1)).alias("rides"))
    found = F.coalesce("shareable", F.lit(0))
    return (counts.join(shareable, ["pickup_date", "borough"], "left")
            .select("pickup_date", "borough", "rides", found.alias("shareable"), (found / F.col("rides")).alias("share")))


def blocks_around(rides: DataFrame, seconds: int, degrees: float) -> DataFrame:
    """``rides`` with each ``block`` that their surroundings touch: one or two in each of five directions, three in all on
    average.

    A block goes by a hash of its numbers; where two blocks share one, the distances tell their rides apart.
    """
    for name, limit in _reach(seconds, degrees).items():
        touched = F.array_distinct(F.array(*[F.floor((F.col(name) + x) / (BLOCK * limit)) for x in (-limit, limit)]))
        rides = rides.select("*", F.explode(touched).alias(f"{name}_block"))
    blocks = [f"{c}_block" for c in RIDE]
    return rides.select("*", F.xxhash64(*blocks).alias("block")).drop(*blocks)


def _reach(seconds: int, degrees: float) -> dict[str, float]:
    return {"second": seconds, **dict.fromkeys(SPOT, degrees * 1.000001)}


def _with_partner(rides: DataFrame, others: DataFrame, seconds: int, degrees: float) -> DataFrame:
    """Those of ``rides`` that are near one of ``others`` but differ from it."""
    own = F.xxhash64(*[F.floor(F.col(c) / (BLOCK * limit)) for c, limit in _reach(seconds, degrees).items()])
    places = others.select(own.alias("other_block"), *[F.col(c).alias(f"other_{c}") for c in RIDE])

    def off(c: str) -> Column:
        return F.col(c) - F.col(f"other_{c}")

    def near(lat: str, lon: str) -> Column:
        return off(lat) * off(lat) + off(lon) * off(lon) <= degrees * degrees

    differ = reduce(lambda a, b: a | b, [F.col(c) != F.col(f"other_{c}") for c in RIDE])
    partner = ((F.col("block") == F.col("other_block")) & (F.abs(off("second")) <= seconds)
               & near(*SPOT[:2]) & near(*SPOT[2:]) & differ)
    # A ride may find partners in several blocks.
    return blocks_around(rides, seconds, degrees).join(places, partner, "left_semi").select("borough", "n", *RIDE).distinct()
