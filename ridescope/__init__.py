"""ridescope: taxi and app pickup analytics on Spark.

Raw pickup feeds of four layouts are cleaned into one typed trips table (each pickup
placed in a borough by its coordinates or its zone id), joined with daily weather, and
reported by month, borough, weekday, time of day and weather, with borough shares and
chart-ready matrices. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
