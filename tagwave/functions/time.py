"""Time expressions: durations, UTC buckets, window ends and tick grids.

All bucketing works on microseconds since the epoch, so results do not
depend on the session time zone: days and hours are UTC.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

DAY_US = _UNITS["day"]
HOUR_US = _UNITS["hour"]
SECOND_US = _UNITS["second"]


def duration_us(value: str | int | float | timedelta) -> int:
    """Microseconds in a duration: '60 seconds', '12 hours', a timedelta or seconds."""
    if isinstance(value, timedelta):
        return int(value / timedelta(microseconds=1))
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    total = 0
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", value.strip().lower())
    if not parts:
        raise ValueError(f"cannot read duration {value!r}")
    for number, unit in parts:
        if unit not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {value!r}")
        total += int(round(float(number) * _UNITS[unit]))
    if total < 0:
        raise ValueError(f"duration must not be negative: {value!r}")
    return total


def interval(value: str | int | float | timedelta) -> str:
    """The duration as an interval string Spark's ``window`` accepts."""
    return f"{duration_us(value)} microseconds"


def to_instant(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_us(value) -> int:
    """Microseconds since the epoch of a datetime or ISO text (naive means UTC)."""
    delta = to_instant(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return delta // timedelta(microseconds=1)


def micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def floor_to(c: str | Column, step_us: int) -> Column:
    """Timestamp truncated down to a multiple of ``step_us`` since the epoch."""
    return F.timestamp_micros(F.floor(micros(c) / F.lit(step_us)) * F.lit(step_us))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(DAY_US)).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return floor_to(c, HOUR_US)


def first_window_end_us(ts_us: Column, slide_us: int) -> Column:
    """Microseconds of the earliest epoch-aligned window end after ``ts_us``."""
    return (F.floor(ts_us / F.lit(slide_us)) + 1) * F.lit(slide_us)


def last_window_end_us(ts_us: Column, size_us: int, slide_us: int) -> Column:
    """Microseconds of the latest window end ``e`` with ``e - size <= ts``."""
    return F.floor((ts_us + F.lit(size_us)) / F.lit(slide_us)) * F.lit(slide_us)


def expand_ticks(
    bounds: DataFrame,
    first_us: str,
    last_us: str,
    step_us: int | str,
    out: str = "window_end",
    chunk: int = 4096,
) -> DataFrame:
    """One row per tick from ``first_us`` to ``last_us`` (both included), per bounds row.

    ``step_us`` is a number of microseconds or the name of a column holding
    one per row.  Ticks are produced in two steps, chunks then ticks, with a
    shuffle in between, so one key with a long range is spread over many
    tasks instead of being generated by one.  The other columns of
    ``bounds`` are carried.
    """
    step_name = step_us if isinstance(step_us, str) else None
    keys = [c for c in bounds.columns if c not in (first_us, last_us, step_name)]
    step = F.col(step_name).cast("long") if step_name else F.lit(step_us).cast("long")
    chunks = bounds.where(F.col(first_us) <= F.col(last_us)).select(
        *keys,
        step.alias("_step"),
        F.col(last_us).alias("_last"),
        F.explode(F.sequence(F.col(first_us), F.greatest(first_us, last_us), step * F.lit(chunk))).alias("_chunk"),
    )
    spread = chunks.repartition(F.col("_chunk"), *keys)
    ticks = spread.select(
        *keys,
        F.explode(
            F.sequence(
                F.col("_chunk"),
                F.least(F.col("_chunk") + F.col("_step") * F.lit(chunk - 1), F.col("_last")),
                F.col("_step"),
            )
        ).alias("_tick"),
    )
    return ticks.select(*keys, F.timestamp_micros("_tick").alias(out))
