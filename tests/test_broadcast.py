"""Lookup tables are broadcast by rows and by bytes."""

import pytest

from ridescope.operators.broadcast import broadcast_if_small


def broadcast(df):
    return "hint" in df._jdf.queryExecution().analyzed().toString().lower()


@pytest.mark.parametrize("column", ["repeat('x', 50000)", "array_repeat(id, 7000)", "array_repeat('abcdefgh', 7000)", "map('k', repeat('x', 50000))",
                                    "array(named_struct('a', repeat('x', 50000)))"])
def test_few_rows_with_long_values_are_not_broadcast(spark, column):
    df = spark.range(20).selectExpr("id", f"{column} AS value", "CAST(NULL AS string) AS nothing")
    assert broadcast(broadcast_if_small(df))
    assert not broadcast(broadcast_if_small(df, max_bytes=1_000_000))
    assert not broadcast(broadcast_if_small(df, max_rows=10))
    assert broadcast(broadcast_if_small(df.where("id < 0"), max_bytes=0))
