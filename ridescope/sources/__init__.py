"""Sources and sinks: raw feed readers, lookup readers and table writers."""

from ridescope.sources.dimensions import read_places, read_weather_raw, read_zones
from ridescope.sources.feeds import (
    COORDINATE_LAYOUTS,
    LAYOUTS,
    FeedLayout,
    read_feed,
    read_taxi_2014,
    read_taxi_2015,
    read_uber_2014,
    read_uber_2015,
)
from ridescope.sources.sinks import (
    read_trips,
    read_trips_text,
    read_weather_text,
    trips_text_lines,
    weather_text_lines,
    write_rejects,
    write_result,
    write_trips,
    write_trips_text,
    write_weather_text,
)

__all__ = [
    "COORDINATE_LAYOUTS",
    "LAYOUTS",
    "FeedLayout",
    "read_feed",
    "read_places",
    "read_taxi_2014",
    "read_taxi_2015",
    "read_trips",
    "read_trips_text",
    "read_uber_2014",
    "read_uber_2015",
    "read_weather_raw",
    "read_weather_text",
    "read_zones",
    "trips_text_lines",
    "weather_text_lines",
    "write_rejects",
    "write_result",
    "write_trips",
    "write_trips_text",
    "write_weather_text",
]
