"""Lookups of small fixed code tables as literal-map expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridescope import constants as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column | str) -> Column:
    """Exact lookup of a key in a literal map; NULL when the key is absent or NULL."""
    key = _col(key)
    return F.when(key.isNotNull(), F.try_element_at(literal_map(mapping), key))


def borough_code(borough: Column | str) -> Column:
    """Staten Island 0, Queens 1, Brooklyn 2, Manhattan 3, Bronx 4; NULL otherwise."""
    codes = {b: i for i, b in enumerate(C.BOROUGHS)}
    return lookup(codes, borough).cast("int")


def service_weight(service: Column | str, weights: dict | None = None) -> Column:
    """Sample weight of a service: app rides 2, taxi and anything else 1."""
    weights = C.SERVICE_WEIGHTS if weights is None else weights
    return F.coalesce(lookup(weights, service), F.lit(C.DEFAULT_WEIGHT)).cast("int")


def place_borough(name: Column | str, admin2: Column | str, admin2_fallback: bool = True) -> Column:
    """Borough a place stands for: its name, else (optionally) its county, else Unknown."""
    by_name = lookup(C.PLACE_BOROUGH_ALIASES, name)
    if admin2_fallback:
        by_name = F.coalesce(by_name, lookup(C.PLACE_BOROUGH_ALIASES, admin2))
    return F.coalesce(by_name, F.lit(C.UNKNOWN_BOROUGH))


def weather_condition(events: Column | str) -> Column:
    """'Snow' if the events text contains Snow, else 'Rain' if it contains Rain, else 'normal'.

    Case-sensitive; NULL or empty events are 'normal'.
    """
    events = _col(events)
    return (
        F.when(F.coalesce(events.contains("Snow"), F.lit(False)), F.lit("Snow"))
        .when(F.coalesce(events.contains("Rain"), F.lit(False)), F.lit("Rain"))
        .otherwise(F.lit("normal"))
    )
