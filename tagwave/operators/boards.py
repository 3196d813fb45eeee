"""Operators over ranked boards.

A *board* is one ranked list, keyed by its tick ``window_end`` and a scope
key.  Frames here carry one row per board entry; the scope columns are
``('scope', 'lang')`` for mixed global and language boards, ``('lang',)``
for language boards alone and ``()`` for the global board.  A null ``lang``
is a key of its own, so joins on it are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import HOUR_US, expand_ticks, first_window_end_us, last_window_end_us, micros
from tagwave.operators.ranking import rank_boards, shown_parts

SCOPED = ("scope", "lang")


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Spark plans ``<=>`` as ordinary hash or sort-merge join keys.  Key columns
    come out once (coalesced for outer joins), followed by the other columns
    of the left and then the right side.
    """
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = lhs.join(rhs, cond, how)
    outer = how in ("full", "full_outer", "outer", "right", "right_outer")
    key_cols = [
        (F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")) if outer else F.col(f"_l.{k}")).alias(k) for k in keys
    ]
    rest = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    if how not in ("left_semi", "left_anti", "semi", "anti"):
        rest += [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def nest_boards(boards: DataFrame, keys: Sequence[str] = SCOPED) -> DataFrame:
    """One row per board: ``(window_end, *keys, topTags)``.

    ``topTags`` is ``array<struct<tag, count>>`` in rank order, as the
    published messages carry it.  A board has at most k entries, so the
    array stays small.
    """
    return (
        boards.groupBy("window_end", *keys)
        .agg(F.array_sort(F.collect_list(F.struct("rnk", "tag", "cnt"))).alias("_e"))
        .select(
            "window_end",
            *keys,
            F.transform("_e", lambda e: F.struct(e["tag"].alias("tag"), e["cnt"].alias("count"))).alias("topTags"),
        )
    )


def full_boards(boards: DataFrame, keys: Sequence[str] = SCOPED, k: int = 10) -> DataFrame:
    """Entries of boards that have exactly ``k`` entries; shorter boards are dropped whole."""
    size = F.count(F.lit(1)).over(Window.partitionBy("window_end", *keys))
    return boards.withColumn("_n", size).where(F.col("_n") == k).drop("_n")


def exclude_languages(lang_boards: DataFrame, codes: DataFrame) -> DataFrame:
    """Language board rows whose ``lang`` equals none of ``codes.lang`` exactly.

    Null languages are never excluded; rankings are not recomputed.
    """
    return lang_boards.join(codes.select("lang").distinct(), "lang", "left_anti").select(*lang_boards.columns)


def label_languages(lang_boards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Board rows whose ``lang`` is in the catalog, with its ``name`` and ``status``.

    Matching is exact; null and unknown codes are dropped.
    """
    return lang_boards.join(catalog.select("lang", "name", "status"), "lang", "inner")


def featured_boards(global_boards: DataFrame, lang_boards: DataFrame, featured: DataFrame) -> DataFrame:
    """Global board as panel ``'all'`` (position 0) beside the featured languages' boards.

    ``featured`` holds ``(lang, position)``; other languages give no rows.
    """
    glob = global_boards.select(
        "window_end", F.lit("all").alias("panel"), "rnk", F.lit(0).alias("position"), "tag", "cnt"
    )
    langs = lang_boards.join(featured.select("lang", "position").distinct(), "lang", "inner").select(
        "window_end", F.col("lang").alias("panel"), "rnk", F.col("position").cast("int"), "tag", "cnt"
    )
    return glob.unionByName(langs)


def pad_boards(
    boards: DataFrame,
    panels: DataFrame,
    first_us: int,
    last_us: int,
    slide_us: int,
    k: int = 10,
) -> DataFrame:
    """Exactly ``k`` slots per (tick, panel), blank where the board is short or missing.

    ``boards`` holds ``(window_end, panel, rnk, tag, cnt)``; ``panels`` one
    column ``panel``.  Ticks run from ``first_us`` to ``last_us`` (both
    included), ``slide_us`` apart.  Nothing is carried forward from earlier
    ticks.  The grid grows with the time range and the panel list, not with
    the posts, and is generated in parallel chunks.
    """
    bounds = panels.select("panel").distinct().select(
        "panel", F.lit(first_us).cast("long").alias("_first"), F.lit(last_us).cast("long").alias("_last")
    )
    grid = expand_ticks(bounds, "_first", "_last", slide_us).select(
        "window_end", "panel", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(k).cast("long"))).alias("slot")
    )
    entries = boards.select("window_end", "panel", F.col("rnk").alias("slot"), "tag", "cnt")
    return grid.join(entries, ["window_end", "panel", "slot"], "left").select(
        "window_end", "panel", "slot", "tag", "cnt"
    )


def _beside(boards: DataFrame, keys: Sequence[str], column: str, out: str, after: bool, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: ``column`` of the key's next board by tick if ``after``, else of the one before it.

    Boards are ordered within time buckets; then only the edge of each bucket is passed on to its
    neighbour, so a key's whole history is never ordered in one task.
    """
    shift, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    cut = boards.withColumn("_bucket", F.floor(micros("window_end") / F.lit(bucket_us)))
    inside = cut.withColumn(out, shift(column).over(Window.partitionBy(*keys, "_bucket").orderBy("window_end")))
    edges = cut.groupBy(*keys, "_bucket").agg(edge(column, "window_end").alias("_edge"))
    across = edges.withColumn("_edge", shift("_edge").over(Window.partitionBy(*keys).orderBy("_bucket")))
    return join_on(inside, across, [*keys, "_bucket"]).withColumn(out, F.coalesce(out, "_edge")).drop("_bucket", "_edge")


def board_changes(boards: DataFrame, keys: Sequence[str] = SCOPED) -> DataFrame:
    """Each board against the previous existing board of its key, tag by tag.

    ``change`` is ``'enter'`` (current only), ``'update'`` (both) or
    ``'exit'`` (previous only); ``window_end`` is the current board's.  The
    first board of a key has only entries and the last board's tags do not
    exit.  Boards are nested into arrays of at most k entries, and each is
    compared in place with the one before it (see ``_beside``).
    """
    nested = boards.groupBy("window_end", *keys).agg(
        F.collect_list(F.struct("tag", "rnk", "cnt")).alias("_cur")
    )
    paired = _beside(nested, keys, "_cur", "_prev", after=False).withColumn(
        "_prev", F.coalesce("_prev", F.array().cast(nested.schema["_cur"].dataType))
    )

    def match(entries: str, other: str):
        return lambda e: F.struct(
            e["tag"].alias("tag"),
            e["rnk"].alias("rnk"),
            e["cnt"].alias("cnt"),
            F.try_element_at(F.filter(other, lambda o: o["tag"] == e["tag"]), F.lit(1)).alias("_o"),
        )

    current = F.transform("_cur", match("_cur", "_prev"))
    gone = F.filter(
        F.transform("_prev", match("_prev", "_cur")),
        lambda e: e["_o"].isNull(),
    )
    rows = paired.select(
        "window_end",
        *keys,
        F.explode(
            F.concat(
                F.transform(
                    current,
                    lambda e: F.struct(
                        e["tag"].alias("tag"),
                        F.when(e["_o"].isNull(), "enter").otherwise("update").alias("change"),
                        e["rnk"].alias("rnk"),
                        e["cnt"].alias("cnt"),
                        e["_o"]["rnk"].alias("prev_rnk"),
                        e["_o"]["cnt"].alias("prev_cnt"),
                    ),
                ),
                F.transform(
                    gone,
                    lambda e: F.struct(
                        e["tag"].alias("tag"),
                        F.lit("exit").alias("change"),
                        F.lit(None).cast("long").alias("rnk"),
                        F.lit(None).cast("long").alias("cnt"),
                        e["rnk"].alias("prev_rnk"),
                        e["cnt"].alias("prev_cnt"),
                    ),
                ),
            )
        ).alias("_c"),
    )
    return rows.select(
        "window_end", *keys, "_c.tag", "_c.change", "_c.rnk", "_c.cnt", "_c.prev_rnk", "_c.prev_cnt"
    )


def scale_boards(boards: DataFrame, keys: Sequence[str] = SCOPED, floor: int = 5) -> DataFrame:
    """Add ``scale_max`` (larger of the board's top count and ``floor``), ``ratio`` and ``label``.

    ``label`` is the count with ``,`` between thousands, as the bars show it.
    """
    top = F.max("cnt").over(Window.partitionBy("window_end", *keys))
    return (
        boards.withColumn("scale_max", F.greatest(top, F.lit(floor)).cast("long"))
        .withColumn("ratio", F.col("cnt").cast("double") / F.col("scale_max").cast("double"))
        .withColumn("label", F.format_number(F.col("cnt"), 0))
    )


def board_totals(boards: DataFrame, keys: Sequence[str] = SCOPED) -> DataFrame:
    """Sum and number of the entries shown on each board."""
    return boards.groupBy("window_end", *keys).agg(
        F.sum("cnt").cast("long").alias("total"), F.count(F.lit(1)).alias("entries")
    )


def latest_boards(
    lang_boards: DataFrame,
    first_us: int,
    last_us: int,
    slide_us: int,
    keys: Sequence[str] = ("lang",),
) -> DataFrame:
    """At every tick, each key's most recent board at or before it, with ``as_of``.

    A board stays current from its own tick until the key's next board; the
    ticks it covers are generated per board, so work follows the number of
    boards and ticks, and no key's history is gathered in one place.
    """
    nested = nest_boards(lang_boards, keys)
    covered = _beside(nested, keys, "window_end", "_next", after=True).select(
        *keys,
        "topTags",
        F.col("window_end").alias("as_of"),
        F.greatest(micros("window_end"), F.lit(first_us)).alias("_from"),
        F.least(
            F.coalesce(micros("_next") - F.lit(slide_us), F.lit(last_us)), F.lit(last_us)
        ).alias("_to"),
    )
    ticks = expand_ticks(covered, "_from", "_to", slide_us)
    return ticks.select(
        "window_end", *keys, "as_of", F.posexplode("topTags").alias("_p", "_e")
    ).select(
        "window_end",
        *keys,
        (F.col("_p") + 1).cast("long").alias("rnk"),
        "as_of",
        F.col("_e.tag").alias("tag"),
        F.col("_e.count").alias("cnt"),
    )


def current_boards(tags: DataFrame, size_us: int, slide_us: int, k: int = 10, until_us: int | None = None) -> DataFrame:
    """``(lang, rnk, as_of, tag, cnt)``: each language's newest board, at or before ``until_us`` if given.

    ``tags`` holds tag occurrences ``(ts, lang, tag)``.  The last one of a language gives its newest tick
    ``as_of``; only the occurrences of that window are counted.
    """
    us = micros("ts")
    end = last_window_end_us(F.max(us), size_us, slide_us)
    if until_us is not None:
        tags = tags.where(first_window_end_us(us, slide_us) <= until_us)
        end = F.least(end, F.lit(until_us // slide_us * slide_us))
    newest = tags.groupBy("lang").agg(end.alias("_end"))
    shown = join_on(tags, newest, ["lang"]).where((us < F.col("_end")) & (us >= F.col("_end") - size_us))
    counts = shown.groupBy("lang", F.timestamp_micros("_end").alias("as_of"), "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return rank_boards(counts, ["lang", "as_of"], k).select("lang", "rnk", "as_of", "tag", "cnt")


def board_streaks(lang_boards: DataFrame, slide_us: int, keys: Sequence[str] = ("lang",)) -> DataFrame:
    """Unbroken runs of consecutive ticks at which a tag holds a place on its key's board.

    Gaps and islands: ticks minus the tag's running row number is constant
    within a run.  Each (key, tag) partition holds at most one row per tick.
    """
    tick_no = F.floor(micros("window_end") / F.lit(slide_us))
    seq = F.row_number().over(Window.partitionBy(*keys, "tag").orderBy("window_end"))
    return (
        lang_boards.withColumn("_run", tick_no - seq)
        .groupBy(*keys, "tag", "_run")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count(F.lit(1)).alias("ticks"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("_run")
    )


def new_trending_tags(lang_boards: DataFrame, keys: Sequence[str] = ("lang",)) -> DataFrame:
    """First tick at which each tag reached its key's board, with its place and count there."""
    first = F.min(F.struct("window_end", "rnk", "cnt"))
    return lang_boards.groupBy(*keys, "tag").agg(first.alias("_f")).select(
        *keys,
        "tag",
        F.col("_f.window_end").alias("first_end"),
        F.col("_f.rnk").alias("rnk"),
        F.col("_f.cnt").alias("cnt"),
    )


def tag_languages(lang_changes: DataFrame, slide, k: int = 10) -> DataFrame:
    """Language breakdown of every tag on the global board of its tick.

    ``lang_changes`` are language counts as changes (see ``counts.window_changes``).  Only tags that can have a place
    on the global board are broken down; their languages travel in their own row through the ranking.  ``rnk``
    orders languages by count descending, then code with null last; the parts sum to the tag's global count.
    """
    part = F.struct((-F.col("cnt")).alias("less"), F.col("lang").isNull().alias("unnamed"), "lang")
    tags = shown_parts(lang_changes, "lang", slide, k).groupBy("window_end", "tag").agg(
        F.sum("cnt").alias("cnt"), F.collect_list(part).alias("_parts")
    )
    shown = rank_boards(tags, ["window_end"], k).select("window_end", "tag", F.posexplode(F.array_sort("_parts")).alias("_at", "_part"))
    return shown.select(
        "window_end", "tag", (F.col("_at") + 1).cast("long").alias("rnk"), "_part.lang", (-F.col("_part.less")).alias("cnt"))
