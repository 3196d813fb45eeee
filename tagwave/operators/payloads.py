"""The messages the service publishes per tick, and its console report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.operators.boards import nest_boards

JSON_OPTIONS = {"ignoreNullFields": "false"}


def global_payload(global_boards: DataFrame, ticks: DataFrame) -> DataFrame:
    """``(window_end, payload)`` for every tick in ``ticks``.

    ``payload`` is the JSON array ``[{"tag": ..., "count": ...}, ...]`` in
    rank order, or ``[]`` for a tick whose window holds no tags.
    """
    nested = nest_boards(global_boards, ())
    return ticks.select("window_end").join(nested, "window_end", "left").select(
        "window_end",
        F.coalesce(F.to_json("topTags", JSON_OPTIONS), F.lit("[]")).alias("payload"),
    )


def language_payload(lang_boards: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(window_end, *keys, payload)``: every language board of a tick in one JSON array.

    Elements are ``{"lang": ..., "topTags": [...]}`` ordered by language code,
    null last; ticks without any language board give no row.  With ``keys``,
    such as the feed, each of their values has messages of its own.  All boards of a message are brought together
    once, before they are nested.
    """
    nested = nest_boards(lang_boards.repartition("window_end", *keys), (*keys, "lang"))
    per_tick = nested.groupBy("window_end", *keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("lang").isNull().alias("_n"), "lang", "topTags"))).alias("_b")
    )
    return per_tick.select(
        "window_end",
        *keys,
        F.to_json(
            F.transform("_b", lambda b: F.struct(b["lang"].alias("lang"), b["topTags"].alias("topTags"))),
            JSON_OPTIONS,
        ).alias("payload"),
    )


def board_report(lang_boards: DataFrame) -> DataFrame:
    """``(window_end, lang, report)``: the console text of each language board.

    ``<lang> :`` (``null`` for a null language), a line feed, then
    `` (<tag>,<count>)`` per entry in rank order.
    """
    nested = nest_boards(lang_boards, ("lang",))
    entries = F.array_join(
        F.transform("topTags", lambda e: F.format_string(" (%s,%d)", e["tag"], e["count"])), ""
    )
    return nested.select(
        "window_end",
        "lang",
        F.concat(F.coalesce(F.col("lang"), F.lit("null")), F.lit(" :\n"), entries).alias("report"),
    )
