"""Strict text parsers as Spark column expressions.

Raw feeds are text. Each parser first checks the whole text against a pattern and only
then converts it with a ``try_`` function, so an impossible value (April 31, hour 24)
becomes NULL instead of failing the job under ANSI mode, and nothing passes through a
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole text; Java's $ would also accept a trailing newline.
_YMD_HMS = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
_MDY_HMS = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
_YMD_DASH = r"\A(\d{4})-(\d{1,2})-(\d{1,2})\z"
_YMD_SLASH = r"\A(\d{4})/(\d{1,2})/(\d{1,2})\z"
_MDY_SLASH = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"

# Decimal text with an optional exponent, or NaN in any case; white space around is allowed.
_DECIMAL = r"(?i)\A\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|nan)\s*\z"
_NUMBER = r"(?i)\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?\s*\z"
_INTEGER = r"\A\s*[+-]?\d+\s*\z"

# Pickup time layouts: the whole-text pattern and, where it is not year-first, how its groups make a year-first text.
TIME_LAYOUTS = {
    "ymd": (_YMD_HMS, None),
    "mdy": (_MDY_HMS, "$3-$1-$2 $4:$5:$6"),
}

# Date forms of the weather file: whole-text pattern and datetime pattern.
DATE_FORMS = (
    (_YMD_DASH, "yyyy-M-d"),
    (_YMD_SLASH, "yyyy/M/d"),
    (_MDY_SLASH, "M/d/yyyy"),
)


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def parse_timestamp(text: Column | str, layout: str = "ymd") -> Column:
    """Parse ``yyyy-M-d H:m:s`` (``ymd``) or ``M/d/yyyy H:m:s`` (``mdy``) text.

    Padding is optional, seconds are whole and nothing else may be in the text. The
    result is a ``timestamp_ntz`` wall-clock time, NULL when the text is not a real time.
    The whole-text pattern fixes the form; the cast tells real times from impossible ones
    (April 31, hour 24) and knows no time zone, so a wall-clock time inside a
    daylight-saving gap is not shifted. A cast reads a time several times faster than a
    datetime pattern does.
    """
    text = F.col(text) if isinstance(text, str) else text
    pattern, order = TIME_LAYOUTS[layout]
    year_first = F.regexp_replace(text, pattern, order) if order else text
    return F.when(_matches(text, pattern), year_first.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Parse a whole ``yyyy-M-d``, ``yyyy/M/d`` or ``M/d/yyyy`` text into a date.

    Padding is optional; anything else, or an impossible date, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.when(_matches(text, pattern), F.try_to_date(text, fmt))
                        for pattern, fmt in DATE_FORMS])


def parse_decimal(text: Column | str) -> Column:
    """Decimal text (surrounding white space ignored, NaN in any case) as a double."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(_matches(text, _DECIMAL), F.trim(text).try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Integer text (digits with an optional sign, white space ignored) as an int.

    Text that is not integer text, or that does not fit an int, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(_matches(text, _INTEGER), F.trim(text).try_cast("int"))


def parse_number(text: Column | str) -> Column:
    """Decimal text as a double; NULL if empty or anything else, ``NaN`` and ``Infinity`` included."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(_matches(text, _NUMBER), F.trim(text).try_cast("double"))
