"""The two pages the service draws, as tables.

The table page shows, at one tick, the global board and the most recent
board of every shown catalog language in ten labelled slots.  The chart page
shows full boards of the global panel and the featured languages, scaled
for bars, with each tag's change since the panel's previous full board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.operators.boards import board_changes, featured_boards, full_boards


def table_page_boards(
    global_board: DataFrame,
    current: DataFrame,
    panels: DataFrame,
    at: F.Column,
    k: int = 10,
) -> DataFrame:
    """``(panel, slot, name, tag, cnt, as_of)``: k slots per shown panel at tick ``at``.

    ``panels`` holds ``(panel, name)`` for the language panels.  The global
    panel shows ``global_board``, that of tick ``at`` (blank if none), with
    ``as_of = at``; a language panel shows its board in ``current``, that of
    its latest tick by then, ``as_of`` null when it never had one.
    """
    glob = global_board.select(
        F.lit("global").alias("panel"), "rnk", "tag", "cnt", F.lit(None).cast("timestamp").alias("as_of")
    )
    held = current.select(F.col("lang").alias("panel"), "rnk", "tag", "cnt", "as_of")
    slots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(k).cast("long")))
    grid = panels.select("panel", "name").unionByName(
        panels.sparkSession.range(1).select(F.lit("global").alias("panel"), F.lit(None).cast("string").alias("name"))
    ).select("panel", "name", slots.alias("slot"))
    entries = glob.unionByName(held)
    as_of = entries.groupBy("panel").agg(F.max("as_of").alias("_as_of"))
    return (
        grid.join(entries.withColumnRenamed("rnk", "slot"), ["panel", "slot"], "left")
        .drop("as_of")
        .join(as_of, "panel", "left")
        .select(
            "panel",
            "slot",
            "name",
            "tag",
            "cnt",
            F.when(F.col("panel") == "global", at).otherwise(F.col("_as_of")).alias("as_of"),
        )
    )


def chart_page_panels(
    global_boards: DataFrame,
    lang_boards: DataFrame,
    featured: DataFrame,
    k: int = 10,
    floor: int = 5,
) -> DataFrame:
    """Changes between consecutive full boards of each chart panel, scaled for bars.

    Panels are the global board (``'all'``, position 0) and the featured
    languages.  Only boards with exactly k entries count.
    """
    panels = featured_boards(global_boards, lang_boards, featured)
    full = full_boards(panels, ("panel", "position"), k)
    changes = board_changes(full, ("panel", "position"))
    scale = full.groupBy("window_end", "panel").agg(
        F.greatest(F.max("cnt"), F.lit(floor)).cast("long").alias("scale_max")
    )
    return changes.join(scale, ["window_end", "panel"], "inner").select(
        "window_end",
        "panel",
        "tag",
        F.col("position").cast("int").alias("position"),
        "change",
        "cnt",
        "rnk",
        "prev_cnt",
        "prev_rnk",
        "scale_max",
        (F.col("cnt").cast("double") / F.col("scale_max").cast("double")).alias("ratio"),
    )
