"""Size-checked broadcasting of lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables up to this many rows and bytes are shipped whole to every task. Beyond it the
# join falls back to a shuffle join, which adaptive execution can still split on skew.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 200_000_000


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value of type ``kind`` takes: its texts and, for each number, eight."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.StructType):
        size = reduce(lambda a, b: a + b, [value_bytes(value[f.name], f.dataType) for f in kind.fields], F.lit(0))
    elif isinstance(kind, T.MapType):
        size = (value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + value_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.MapType, T.ArrayType)):
            size = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + value_bytes(x, kind.elementType))
        else:
            size = 8 * F.size(value)
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size, F.lit(0)).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, n_rows: int | None = None,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    ``n_rows`` may carry a bound already known to the caller, for a table of numbers; otherwise the table is
    measured, which is one small job on a lookup table.
    """
    if n_rows is not None:
        return F.broadcast(df) if n_rows <= max_rows else df
    # Only columns whose values can be long need reading.
    long = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType, T.StructType, T.MapType, T.ArrayType))]
    size = reduce(lambda a, b: a + b, [value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in long], F.lit(8 * (len(df.columns) - len(long))))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return F.broadcast(df) if rows <= max_rows and (total or 0) <= max_bytes else df
