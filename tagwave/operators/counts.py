"""Windowed and bucketed tag counts.

Sliding windows are epoch-aligned ``[window_end - size, window_end)``; a tag
occurrence counts in every window holding its timestamp, so it lies in
``size / slide`` windows.  Spark combines counts map-side before the shuffle,
so a flood of one tag in one language is reduced to one row per task and
slide before it moves.

Most counts stay equal for many windows.  Boards are therefore ranked from the *changes* of counts between
ticks, at most two rows for each slide that holds a tag, and not from a row per tag and window.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.functions.time import HOUR_US, duration_us, floor_to, interval, micros, utc_day

DEFAULT_SIZE = "60 seconds"
DEFAULT_SLIDE = "5 seconds"

#: Length of the time spans that changes are dealt out by, in window sizes.
SPAN_SIZES = 4


def common_step_us(size, slide) -> int:
    """Longest step that divides size and slide: the same windows hold all instants of such a step."""
    return gcd(duration_us(size), duration_us(slide))


def step_counts(tags: DataFrame, keys: Sequence[str] = (), size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, ts: str = "ts") -> DataFrame:
    """``(at, *keys, tag, n)``: occurrences per common step of size and slide, ``at`` being its start."""
    at = floor_to(ts, common_step_us(size, slide)).alias("at")
    return tags.where(F.col(ts).isNotNull()).groupBy(at, *keys, "tag").agg(F.count(F.lit(1)).alias("n"))


def window_ends_us(ts_us: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """Microseconds of the ends of the first and the last window that hold ``ts_us``; windows start at multiples of slide."""
    first_start = (F.floor((ts_us - size_us) / F.lit(slide_us)) + 1) * F.lit(slide_us)
    return first_start + size_us, F.floor(ts_us / F.lit(slide_us)) * F.lit(slide_us) + size_us


def changes_of(steps: DataFrame, keys: Sequence[str] = (), size=DEFAULT_SIZE, slide=DEFAULT_SLIDE) -> DataFrame:
    """``(span_end, end_us, *keys, tag, change)``: by how much window counts change at a window end.

    ``steps`` is as ``step_counts`` gives it.  Time is cut into spans, each with all changes that its own windows
    need, counts starting at zero.  All rows of a span lie in one partition, so that summing and ranking them needs
    no further shuffle.  Spans of more than an hour hold many tags, which are dealt out to as many parts as there are
    hours; then there also is a column ``part``.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    span_us = -(-SPAN_SIZES * size_us // slide_us) * slide_us
    span_end = lambda end: (F.floor((end - size_us) / F.lit(span_us)) + 1) * F.lit(span_us) + size_us
    first, last = window_ends_us(micros("at"), size_us, slide_us)
    spans = F.explode(F.sequence(span_end(first), span_end(last), F.lit(span_us).cast("long")))
    partitions = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-span_us // HOUR_US)
    group = {"span_end": F.col("span_end")} | ({"part": F.pmod(F.xxhash64("tag"), F.lit(parts))} if parts > 1 else {})
    dealt = steps.select("at", *keys, "tag", "n", spans.alias("span_end")).withColumns(group).repartition(partitions, *group)
    rise = F.struct(F.greatest(first, F.col("span_end") - span_us).alias("end_us"), F.col("n").alias("change"))
    fall = F.struct((last + slide_us).alias("end_us"), (-F.col("n")).alias("change"))
    changes = dealt.select(*group, *keys, "tag", F.explode(F.array(rise, fall)).alias("_c"))
    return changes.where(F.col("_c.end_us") < F.col("span_end")).select(*group, "_c.end_us", *keys, "tag", "_c.change")


def window_changes(tags: DataFrame, keys: Sequence[str] = (), size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, ts: str = "ts") -> DataFrame:
    """The counts of ``window_counts`` as changes from tick to tick (see ``changes_of``)."""
    return changes_of(step_counts(tags, keys, size, slide, ts), keys, size, slide)


def window_counts(
    tags: DataFrame,
    keys: Sequence[str] = (),
    size="60 seconds",
    slide="5 seconds",
    ts: str = "ts",
) -> DataFrame:
    """``(window_end, *keys, tag, cnt)`` for every window and key with cnt >= 1.

    Where windows are whole numbers of slides, occurrences are counted once per slide and only these
    counts are added up for each window that holds the slide.
    """
    whole_slides = duration_us(size) % duration_us(slide) == 0
    at = floor_to(ts, duration_us(slide)) if whole_slides else F.col(ts)
    slides = tags.groupBy(at.alias("_at"), *keys, "tag").agg(F.count(F.lit(1)).alias("_n"))
    win = F.window("_at", interval(size), interval(slide))
    return (
        slides.groupBy(win.alias("_w"), *keys, "tag")
        .agg(F.sum("_n").alias("cnt"))
        .select(F.col("_w.end").alias("window_end"), *keys, "tag", "cnt")
    )


def tag_counts(tags: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, ts: str = "ts", changes: bool = False) -> DataFrame:
    """Occurrences of each tag per sliding window, over all languages; as ``window_changes`` with ``changes``."""
    return (window_changes if changes else window_counts)(tags, (), size, slide, ts)


def language_tag_counts(
    tags: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, ts: str = "ts", changes: bool = False
) -> DataFrame:
    """Occurrences of each tag per sliding window and post language (null lang is a group).

    With ``changes`` they come as ``window_changes``, which is all that ranking needs.
    """
    return (window_changes if changes else window_counts)(tags, ("lang",), size, slide, ts)


def global_from_language_counts(lang_counts: DataFrame) -> DataFrame:
    """Global counts summed from per-language counts of the same windows.

    Lets one scan and one tokenizing pass feed both the global and the
    per-language boards.
    """
    return lang_counts.groupBy("window_end", "tag").agg(F.sum("cnt").cast("long").alias("cnt"))


def hourly_tag_counts(tags: DataFrame, ts: str = "ts") -> DataFrame:
    """``(hour_start, lang, tag, cnt, posts)`` over tumbling UTC hours.

    ``tags`` must carry ``post_id``; ``posts`` counts distinct posts holding the tag.
    """
    return tags.groupBy(floor_to(ts, HOUR_US).alias("hour_start"), "lang", "tag").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("post_id").alias("posts")
    )


def daily_counts(tags: DataFrame, keys: Sequence[str] = ("lang",), ts: str = "ts") -> DataFrame:
    """``(day, *keys, tag, cnt)`` over UTC days."""
    return tags.groupBy(utc_day(ts).alias("day"), *keys, "tag").agg(F.count(F.lit(1)).alias("cnt"))
