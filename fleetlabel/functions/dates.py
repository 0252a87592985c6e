"""Calendar rules on event times.

Event times are UTC wall times held as ``TIMESTAMP_NTZ``.  Every rule here stays in NTZ or in
dates, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BEIJING_ZONE = "Asia/Shanghai"
# Reporting days are Beijing days computed with a fixed +8 hour offset (no summer time).
REPORT_OFFSET_HOURS = 8


def as_ntz(ts: Column) -> Column:
    return ts.cast("timestamp_ntz")


def event_month(ts: Column) -> Column:
    """Two-digit month of the unshifted time: the text between the first two ``-`` of
    ``yyyy-MM-dd HH:mm:ss``."""
    return F.split_part(as_ntz(ts).cast("string"), F.lit("-"), F.lit(2))


def report_day(ts: Column) -> Column:
    """Beijing reporting day as a date: event time plus exactly eight hours."""
    return F.to_date(as_ntz(ts) + F.expr(f"INTERVAL {REPORT_OFFSET_HOURS} HOURS"))


def compact_date(day: Column) -> Column:
    """``yyyyMMdd`` text of a date, independent of the session time zone."""
    return F.regexp_replace(day.cast("string"), "-", "")


def report_date(ts: Column) -> Column:
    """Beijing reporting day as ``yyyyMMdd`` text; NULL time gives NULL."""
    return compact_date(report_day(ts))


def folder_day_date(folder_day: Column) -> Column:
    """A ``yyyyMMdd`` folder day as a date."""
    return F.to_date(folder_day, "yyyyMMdd")


def beijing_time(ts: Column) -> Column:
    """The UTC instant as Beijing local wall time (with the zone's historical rules)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(BEIJING_ZONE), as_ntz(ts))


def local_day_anchors(ts: Column, prefix: str = "beijing", offsets: tuple[int, ...] = (1, 10)) -> list[Column]:
    """Beijing time, date and the dates ``offsets`` days earlier, as named columns."""
    local = beijing_time(ts)
    day = F.to_date(local)
    cols = [local.alias(f"{prefix}_time"), day.alias(f"{prefix}_date")]
    names = {1: f"{prefix}_yesterday"}
    for n in offsets:
        cols.append(F.date_sub(day, n).alias(names.get(n, f"{prefix}_minus_{n}")))
    return cols


def week_start(day: Column, weeks_back: int = 0) -> Column:
    """Monday on or before ``day`` (weeks run Monday to Sunday), ``weeks_back`` weeks earlier."""
    return F.date_sub(day, F.weekday(day) + F.lit(7 * weeks_back))


def snapshot_day(run_time: Column, cutoff_hour: int = 8) -> Column:
    """Snapshot date for a run: the day before when the run's hour is past ``cutoff_hour``,
    else the run's own day."""
    day = F.to_date(run_time)
    return F.when(F.hour(run_time) > cutoff_hour, F.date_sub(day, 1)).otherwise(day)
