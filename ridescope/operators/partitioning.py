"""Keeping every core busy when inputs cannot be split."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session setting with the number of partitions for raw feeds. Unset: as their files are split.
FEED_PARTITIONS = "spark.ridescope.feedPartitions"


def spread(df: DataFrame, partitions: int | str | None) -> DataFrame:
    """Deal the rows of ``df`` out to ``partitions`` tasks; without a number, leave them as they arrive.

    This is for feeds delivered as a few files that cannot be split (one Parquet row group, a gzipped CSV),
    each of which would keep a single task busy with parsing and placing its rows. It shuffles the feed
    once, so feeds in many splits are better left alone. Spark sorts rows before dealing them out, so a
    retried task gets the same ones.
    """
    return df.repartition(int(partitions)) if partitions else df
