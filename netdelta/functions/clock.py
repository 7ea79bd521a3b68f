"""Clock arithmetic on zoneless timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down, of a zoneless timestamp."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000)).cast("long")


def second_boundaries(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (00:00:00.9 -> 00:00:01.1 is 1)."""
    return epoch_seconds(end) - epoch_seconds(start)


def whole_seconds(start: Column, end: Column) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return (micros / F.lit(1_000_000)).cast("long")


def ts_literal(value: dt.datetime | str) -> Column:
    """A zoneless timestamp literal from a naive datetime or ISO text."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def boundaries_between(start: dt.datetime, end: dt.datetime) -> int:
    """Driver-side twin of :func:`second_boundaries` for two Python datetimes."""
    def floor_seconds(t: dt.datetime) -> int:
        return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
    return floor_seconds(end) - floor_seconds(start)
