"""Fixed values of the pickup study: boroughs, windows, weights and codes."""

from __future__ import annotations

import datetime as dt

# The five boroughs in chart order; the position is the borough code used by maps
# (Staten Island 0, Queens 1, Brooklyn 2, Manhattan 3, Bronx 4).
BOROUGHS = ("Staten Island", "Queens", "Brooklyn", "Manhattan", "Bronx")

# Column names of the borough matrices, in the same order as BOROUGHS.
BOROUGH_COLUMNS = ("staten_island", "queens", "brooklyn", "manhattan", "bronx")

# Place name or county -> borough. Exact, case-sensitive, untrimmed match.
PLACE_BOROUGH_ALIASES = {
    "Manhattan": "Manhattan",
    "Staten Island": "Staten Island",
    "Queens County": "Queens",
    "Brooklyn": "Brooklyn",
    "The Bronx": "Bronx",
}

UNKNOWN_BOROUGH = "Unknown"
AIRPORT_BOROUGH = "EWR"

# Half-open pickup windows [start, end): April to June of 2014 and of 2015.
STUDY_WINDOWS = (
    (dt.datetime(2014, 4, 1), dt.datetime(2014, 7, 1)),
    (dt.datetime(2015, 4, 1), dt.datetime(2015, 7, 1)),
)

# Weather is kept for these years and for months 4 to 7 inclusive (July too).
WEATHER_YEARS = (2014, 2015)
WEATHER_MONTHS = (4, 7)
WEATHER_CITY = "New York City"
WEATHER_CONDITIONS = ("Rain", "Snow", "normal")

# App rides were collected as a half sample, so they count twice in estimates.
SERVICE_WEIGHTS = {"taxi": 1, "uber": 2}
DEFAULT_WEIGHT = 1

# Default slot width of the time-of-day analyses, in hours.
SLOT_HOURS = 4

# Map time-of-day frames are anchored on this day.
SLOT_ANCHOR = dt.datetime(2014, 1, 1)

# Month axis of the month x borough matrix.
MONTH_AXIS_START = dt.date(2014, 4, 1)
MONTH_AXIS_PERIODS = 3

# Coordinate bounds: keep lon < MAX_LON and lat > MIN_LAT, both strict.
MAX_LON = -60.0
MIN_LAT = 30.0

SERVICES = ("taxi", "uber")

# Cleaning outcomes, in check order.
OUTCOMES = (
    "bad_timestamp",
    "outside_window",
    "bad_location_id",
    "bad_coordinate",
    "out_of_bounds",
    "unknown_borough",
    "kept",
)
REJECT_REASONS = ("bad_timestamp", "bad_coordinate", "bad_location_id")

WEATHER_OUTCOMES = ("other_city", "bad_date", "out_of_season", "kept")
