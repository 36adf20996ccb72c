"""Time helpers.

All of them are independent of the session time zone: naive timestamps
(``timestamp_ntz``) are built from epoch seconds with interval arithmetic,
and differences are taken from calendar fields, so a job returns the same
wall-clock values whatever zone the cluster runs in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """The naive timestamp 1970-01-01 00:00:00."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def epoch_ms_to_seconds(ms: Column) -> Column:
    """Whole UTC seconds of an epoch-millisecond value, rounded down."""
    return F.floor(ms / F.lit(1000)).cast("long")


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """Naive UTC wall-clock timestamp for whole epoch seconds."""
    return epoch_ntz() + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def epoch_ms_to_instant(ms: Column) -> Column:
    """Instant (``timestamp``) of the whole second of an epoch-millisecond value.

    Watermarks need instants rather than naive timestamps.
    """
    return F.timestamp_seconds(epoch_ms_to_seconds(ms))


def minute_bucket_seconds(seconds: Column) -> Column:
    """Epoch seconds of the nearest whole minute; exact halves go to the even minute."""
    return (F.rint(seconds / F.lit(60.0)) * F.lit(60)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp, read field by field.

    ``timestamp_diff`` converts naive timestamps to instants in the session
    zone first, which shifts differences across daylight-saving changes;
    calendar fields of a naive timestamp carry no zone.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = days * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """True elapsed whole seconds from ``start`` to ``end`` (days included, may be negative, truncated toward zero)."""
    return _trunc_div(epoch_micros(end) - epoch_micros(start), 1_000_000)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return _trunc_div(epoch_micros(end) - epoch_micros(start), 3_600_000_000)


def _trunc_div(x: Column, d: int) -> Column:
    """Integer division truncated toward zero."""
    return (F.when(x >= 0, F.floor(x / F.lit(d))).otherwise(-F.floor(-x / F.lit(d)))).cast("long")


def wall_clock_date(text: Column) -> Column:
    """Date written at the start of a ``yyyy-MM-dd ...`` text, ignoring any offset.

    ``2025-08-02 00:00:00+03:00`` gives 2025-08-02: the local date is kept and
    never converted to another zone.  Unreadable text gives null.
    """
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def week_start(ts: Column) -> Column:
    """Monday of the ISO week, as a date."""
    return F.trunc(F.to_date(ts), "week")


def months_apart(earlier: Column, later: Column) -> Column:
    """Calendar months from ``earlier`` to ``later``: 12 x year difference + month difference."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


_PY_TO_SPARK = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss", "%f": "SSSSSS",
                "%y": "yy", "%b": "MMM", "%B": "MMMM", "%z": "XX", "%j": "DDD"}


def spark_pattern(fmt: str) -> str:
    """Translate a ``strftime`` pattern such as ``%Y-%m-%dT%H:%M:%S`` to Spark's datetime pattern."""
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "%" and fmt[i:i + 2] in _PY_TO_SPARK:
            out.append(_PY_TO_SPARK[fmt[i:i + 2]])
            i += 2
        elif fmt[i].isalpha():
            out.append(f"'{fmt[i]}'")
            i += 1
        else:
            out.append(fmt[i])
            i += 1
    return "".join(out)


def parse_timestamp(text: Column, fmt: str | None = None) -> Column:
    """Parse text into a naive timestamp; unreadable text gives null.

    ``fmt`` may be a Spark pattern or a ``strftime`` pattern (``%Y-%m-%d``).
    """
    if fmt and "%" in fmt:
        fmt = spark_pattern(fmt)
    ts = F.try_to_timestamp(text, F.lit(fmt)) if fmt else F.try_to_timestamp(text)
    return F.when(text.isNotNull(), F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, ISO week, date, weekday (Monday is 0) and ``YYYY-MM`` month label."""
    return {"year": F.year(ts), "month": F.month(ts), "week": F.weekofyear(ts), "date": F.to_date(ts),
            "weekday": F.weekday(ts), "month_label": F.date_format(ts, "yyyy-MM")}


def elapsed(start: Column, end: Column, unit: str = "second", wrap_days: bool = False) -> Column:
    """Time between two timestamps in seconds, whole hours or calendar months.

    ``wrap_days=True`` reproduces a seconds-within-a-day reading of the
    difference (25 hours gives 3,600 s and -60 s gives 86,340 s).
    """
    if unit == "month":
        return months_apart(start, end)
    if unit == "hour":
        return whole_hours_between(start, end)
    s = elapsed_seconds(start, end)
    return F.pmod(s, F.lit(86400)) if wrap_days else s


def seconds_since_epoch(value) -> int:
    """Whole seconds of a naive UTC time, given as text (``2026-02-05 18:00:00``), datetime or seconds."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return int((value.replace(tzinfo=None) - dt.datetime(1970, 1, 1)).total_seconds())
    return int(value)
