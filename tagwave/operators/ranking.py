"""Grouped top-k: boards ranked by count, ties broken by tag.

``row_number`` over a partition filtered to ``<= k`` becomes Spark's
WindowGroupLimit on both sides of the shuffle, so each task forwards at
most k rows per board before the exchange, whatever a board's vocabulary.

Boards of every tick are ranked from the changes of their counts, where a caller gives the ``slide`` of the
ticks.  Spark deals the changes out by time span, and each span is added up and ranked in arrays.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import duration_us

DEFAULT_K = 10

#: Counts that a task holds at once while it ranks a board.
CELLS = 2_000_000

# Tasks get the functions below with their code, so that executors can rank boards without this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rank_boards(counts: DataFrame, board: Sequence[str], k: int = DEFAULT_K, item: str = "tag") -> DataFrame:
    """Keep the k largest ``cnt`` per ``board`` key, ``rnk`` 1..k without gaps.

    Order: ``cnt`` descending, then ``item`` ascending by code point (Spark
    compares strings as UTF-8 bytes, which is code-point order).
    """
    order = Window.partitionBy(*board).orderBy(F.col("cnt").desc(), F.col(item).asc())
    return (
        counts.withColumn("rnk", F.row_number().over(order))
        .where(F.col("rnk") <= k)
        .withColumn("rnk", F.col("rnk").cast("long"))
    )


def numbered(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The distinct values in ascending order, null last, and for each row the place of its value there."""
    found = values.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.sort_indices(found.dictionary).to_numpy()
    place = np.empty(len(order), "int64")
    place[order] = np.arange(len(order))
    return place[found.indices.to_numpy()], found.dictionary.take(pa.array(order))


def largest_by_tick(tick: np.ndarray, tag: np.ndarray, change: np.ndarray, ticks: int, k: int | None) -> np.ndarray:
    """Rows ``tick, rank, tag, count`` of one board: its k largest counts at every tick, or all of them.

    Counts are held for a few ticks at a time, ``CELLS`` of them at most.  As one number stands for count and tag,
    the largest numbers are the board.
    """
    tags, line = np.unique(tag, return_inverse=True)
    n, held, found = len(tags), 0, []
    width = max(1, CELLS // n)
    for start in range(0, ticks, width):
        now = (tick >= start) & (tick < start + width)
        counts = np.zeros((min(width, ticks - start), n), "int64")
        np.add.at(counts, (tick[now] - start, line[now]), change[now])
        counts[0] += held
        np.cumsum(counts, axis=0, out=counts)
        held = counts[-1].copy()
        score = counts * n - np.arange(n)
        if k is not None and k < n:
            score = np.partition(score, n - k, axis=1)[:, n - k:]
        score = np.sort(score, axis=1)[:, ::-1]
        at, rank = np.nonzero(score > 0)
        count = -(-score[at, rank] // n)
        found.append(np.stack([at + start, rank + 1, tags[count * n - score[at, rank]], count]))
    return np.concatenate(found, axis=1)


def span_boards(span: pa.Table, board: Sequence[str], slide_us: int, k: int, overall: bool, shown_only: bool) -> pa.Table:
    """The boards of a span's ticks (see ``rank_ticks`` and ``shown_parts``) from the changes of its counts."""
    end, first = span["span_end"][0].as_py(), pc.min(span["end_us"]).as_py()
    ticks = (end - first) // slide_us
    tick = (span["end_us"].to_numpy() - first) // slide_us
    change = span["change"].to_numpy()
    tag, tags = numbered(span["tag"])
    key = np.zeros(len(tag), "int64")
    for column in board:
        place, values = numbered(span[column])
        key = key * len(values) + place
    _, example, key = np.unique(key, return_index=True, return_inverse=True)
    found = []
    if overall or shown_only:
        total = largest_by_tick(tick, tag, change, ticks, k)
        found.append((None, total))
    if shown_only:
        shown, found = total[0] * len(tags) + total[2], []
        kept = np.isin(tag, total[2])
        tick, tag, change, key = tick[kept], tag[kept], change[kept], key[kept]
    by_board = np.argsort(key, kind="stable")
    for rows in np.split(by_board, np.flatnonzero(np.diff(key[by_board])) + 1):
        ranked = largest_by_tick(tick[rows], tag[rows], change[rows], ticks, None if shown_only else k)
        if shown_only:
            ranked = ranked[:, np.isin(ranked[0] * len(tags) + ranked[2], shown)]
        found.append((example[key[rows[0]]], ranked))
    row = pa.array([r for r, _ in found], "int64").take(pa.array(np.repeat(np.arange(len(found)), [x.shape[1] for _, x in found])))
    at, rank, tag, count = np.concatenate([x for _, x in found], axis=1)
    return pa.table(
        {"span_end": np.full(len(at), end)}
        | {column: span[column].combine_chunks().take(row) for column in board}
        | {"overall": row.is_null(), "tag": tags.take(pa.array(tag)), "cnt": count, "end_us": first + at * slide_us, "rnk": rank}
    )


def boards_of_spans(changes: DataFrame, board: Sequence[str], slide, k: int, overall: bool = False, shown_only: bool = False) -> DataFrame:
    """``span_boards`` of every span, or of every part of one (see ``counts.changes_of``)."""
    slide_us = duration_us(slide)
    columns = [f"{c} {changes.schema[c].dataType.simpleString()}" for c in board]
    schema = ", ".join(["span_end long", *columns, "overall boolean, tag string, cnt long, end_us long, rnk long"])
    spans = changes.groupBy("span_end", *[c for c in ("part",) if c in changes.columns])
    ranked = spans.applyInArrow(lambda span: span_boards(span, board, slide_us, k, overall, shown_only), schema)
    return ranked.withColumn("window_end", F.timestamp_micros("end_us")).drop("end_us")


def rank_ticks(changes: DataFrame, board: Sequence[str], slide, k: int = DEFAULT_K, overall: bool = False) -> DataFrame:
    """``(span_end, *board, overall, tag, cnt, rnk, window_end)``: boards of every tick from the changes of their counts.

    ``changes`` are summed over all columns that ``board`` leaves out.  With ``overall`` there also is a board of
    the counts over all boards at each tick, whose rows have ``overall`` true and no ``board`` values.  A task adds
    up and ranks one span at a time, so no row per tag and tick is ever sorted or stored.
    """
    ranked = boards_of_spans(changes, board, slide, k, overall)
    return rank_boards(ranked.drop("rnk"), [*board, "overall", "window_end"], k) if "part" in changes.columns else ranked


def shown_parts(changes: DataFrame, column: str, slide, k: int = DEFAULT_K) -> DataFrame:
    """``(window_end, tag, column, cnt)``: counts by ``column`` of the tags with the k largest counts over all its values.

    Where spans have parts, these are the k largest of each part.
    """
    return boards_of_spans(changes, [column], slide, k, shown_only=True).select("window_end", "tag", column, "cnt")


def top_tags(tag_counts: DataFrame, k: int = DEFAULT_K, slide=None) -> DataFrame:
    """Global board per tick: ``(window_end, rnk, tag, cnt)``.

    With ``slide``, here and below, the counts are given as changes (see ``counts.window_changes``).
    """
    ranked = rank_ticks(tag_counts, [], slide, k) if slide else rank_boards(tag_counts, ["window_end"], k)
    return ranked.select("window_end", "rnk", "tag", "cnt")


def top_tags_by_language(lang_counts: DataFrame, k: int = DEFAULT_K, slide=None) -> DataFrame:
    """Board per tick and language: ``(window_end, lang, rnk, tag, cnt)``."""
    ranked = rank_ticks(lang_counts, ["lang"], slide, k) if slide else rank_boards(lang_counts, ["window_end", "lang"], k)
    return ranked.select("window_end", "lang", "rnk", "tag", "cnt")


def scoped_boards(lang_counts: DataFrame, k: int = DEFAULT_K, slide=None) -> DataFrame:
    """Global and language boards in one frame: ``(window_end, scope, lang, rnk, tag, cnt)``.

    ``scope`` is ``'global'`` (lang null) or ``'lang'``.  The global counts
    are summed from the language counts, so both boards share one scan, one
    shuffle of the counts and one ranking.
    """
    if slide:
        ranked = rank_ticks(lang_counts, ["lang"], slide, k, overall=True).withColumn(
            "scope", F.when(F.col("overall"), "global").otherwise("lang")
        )
    else:
        sets = [["window_end", "tag", "lang"], ["window_end", "tag"]]
        both = lang_counts.groupingSets(sets, "window_end", "tag", "lang").agg(
            F.when(F.grouping("lang") == 1, "global").otherwise("lang").alias("scope"), F.sum("cnt").cast("long").alias("cnt")
        )
        ranked = rank_boards(both, ["window_end", "scope", "lang"], k)
    return ranked.select("window_end", "scope", "lang", "rnk", "tag", "cnt")


def top_tags_at(posts: DataFrame, at_us: int, size_us: int, lang: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Top k tags among posts with ``ts`` in ``[at - size, at)``, optionally of one language.

    The time range is a literal, so it reaches the Parquet scan as a pushed
    filter; one ranking of at most k rows is taken without a full sort.
    """
    from tagwave.operators.tokens import tag_occurrences

    lo, hi = F.timestamp_micros(F.lit(at_us - size_us)), F.timestamp_micros(F.lit(at_us))
    chosen = posts.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    if lang is not None:
        chosen = chosen.where(F.col("lang") == F.lit(lang))
    counts = tag_occurrences(chosen, ()).groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("tag").asc()).limit(k)
    order = Window.orderBy(F.col("cnt").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(order).cast("long").alias("rnk"), "tag", "cnt")
