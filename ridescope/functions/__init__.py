"""Column expressions: parsers, calendar keys and code lookups."""

from ridescope.functions.calendar import (
    epoch_seconds,
    in_study_windows,
    month_label,
    month_start,
    slot,
    slot_start,
    time_text,
    weekday,
    weekday_name,
)
from ridescope.functions.codes import (
    borough_code,
    lookup,
    place_borough,
    service_weight,
    weather_condition,
)
from ridescope.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_number,
    parse_timestamp,
)

__all__ = [
    "borough_code",
    "epoch_seconds",
    "in_study_windows",
    "lookup",
    "month_label",
    "month_start",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "parse_number",
    "parse_timestamp",
    "place_borough",
    "service_weight",
    "slot",
    "slot_start",
    "time_text",
    "weather_condition",
    "weekday",
    "weekday_name",
]
