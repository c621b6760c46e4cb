"""Calendar and time-of-day expressions used as grouping keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridescope import constants as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_aligned(windows) -> bool:
    return all(b.day == 1 and (b.hour, b.minute, b.second, b.microsecond) == (0, 0, 0, 0)
               for w in windows for b in w)


def _months(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    while (y, m) < (end.year, end.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def in_study_windows(ts: Column | str, windows=C.STUDY_WINDOWS) -> Column:
    """True when a timestamp lies in one of the half-open ``[start, end)`` windows.

    Windows that start and end on month boundaries are tested as a set of months, which
    references the timestamp once: a filter pushed below the parsing step then parses
    each row once instead of once per bound.
    """
    ts = _col(ts)
    if _month_aligned(windows):
        months = sorted({m for start, end in windows for m in _months(start, end)})
        return F.coalesce(F.trunc(ts.cast("date"), "month").isin(*months), F.lit(False))
    cond = F.lit(False)
    for start, end in windows:
        lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
        cond = cond | ((ts >= lo) & (ts < hi))
    return F.coalesce(cond, F.lit(False))


def month_start(date: Column | str) -> Column:
    """First day of the month of a date, as a date (sorts as a date, not as text)."""
    return F.trunc(_col(date), "month")


def month_label(date: Column | str) -> Column:
    """Year and unpadded month joined by '-', e.g. '2014-4'."""
    date = _col(date)
    return F.concat_ws("-", F.year(date).cast("string"), F.month(date).cast("string"))


def weekday(date: Column | str) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(_col(date))


def weekday_name(date: Column | str) -> Column:
    """Full English name of the day of the week, e.g. 'Monday'."""
    return F.date_format(_col(date), "EEEE")


def slot(ts: Column | str, slot_hours: int = C.SLOT_HOURS) -> Column:
    """Time-of-day slot: floor(hour / slot_hours), 0 to 24 / slot_hours - 1."""
    return F.floor(F.hour(_col(ts)) / F.lit(slot_hours)).cast("int")


def slot_start(ts: Column | str, slot_hours: int = C.SLOT_HOURS) -> Column:
    """Start of the slot as 'HH:00:00' text, e.g. '08:00:00'."""
    return F.format_string("%02d:00:00", slot(ts, slot_hours) * F.lit(slot_hours))


def time_text(ts: Column | str) -> Column:
    """Time of day of a wall-clock timestamp as 'HH:mm:ss', read without a time zone."""
    ts = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    ts = _col(ts)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", base, ts).cast("bigint")
