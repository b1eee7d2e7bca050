"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e) - F.unix_micros(s)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def whole_days_until(ts: Column | str, run_date: str) -> Column:
    """Whole days from ``ts`` to 00:00 UTC of ``run_date``, rounded down, 0 if negative."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = F.unix_micros(F.to_timestamp(F.lit(f"{run_date} 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))
    days = F.floor((start - F.unix_micros(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.greatest(days, F.lit(0))
