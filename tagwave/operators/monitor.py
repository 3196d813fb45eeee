"""Tick status and the relay's idle-feed alert rule.

The idle rule is sequential: a counter ``n`` starts at 0; at each tick, if
``n > limit`` an alert is raised and ``n`` resets (the tick is otherwise
not counted), else an empty tick adds 1.  Non-empty ticks never reset it.

The counter only takes ``limit + 2`` values, so each tick is a small
function from counter to counter, and a run of ticks is the composition of
those functions.  The fold is therefore split into time chunks: each chunk
computes, in parallel, its end state for every possible start state; one
sequential pass over a key's chunk functions (``limit + 2`` integers per
chunk) gives each chunk's true start state; then every chunk replays its
own ticks to place the alerts.  No key's ticks are gathered into one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import DAY_US, expand_ticks, first_window_end_us, last_window_end_us, micros
from tagwave.operators.counts import window_changes
from tagwave.operators.messages import with_json
from tagwave.operators.ranking import rank_ticks


def _step(n: Column, empty: Column, limit: int) -> Column:
    return F.when(n > limit, F.lit(0)).when(empty, n + 1).otherwise(n)


def _fold_chunks(
    ticks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    empty: str,
    limit: int,
    chunk_us: int,
    chunk_of: str | None,
    start: DataFrame | None,
) -> DataFrame:
    """Chunks of each key's ticks with ``_msgs``, ``_trans`` and their true start state ``_start``."""
    chunk_col = chunk_of or order[0]
    msgs = ticks.select(
        *keys,
        F.floor(micros(chunk_col) / F.lit(chunk_us)).alias("_chunk"),
        F.struct(*[F.col(c) for c in order], F.col(empty).alias("_empty")).alias("_m"),
    )
    chunks = msgs.groupBy(*keys, "_chunk").agg(F.array_sort(F.collect_list("_m")).alias("_msgs"))
    states = F.sequence(F.lit(0), F.lit(limit + 1))
    chunks = chunks.withColumn(
        "_trans",
        F.transform(states, lambda s: F.aggregate("_msgs", s, lambda n, m: _step(n, m["_empty"], limit))),
    )
    per_key = chunks.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_trans"))).alias("_all")
    )
    initial = F.lit(0)
    if start is not None:
        per_key = per_key.join(start.select(*keys, F.col("n").alias("_n0")), list(keys), "left")
        initial = F.coalesce(F.col("_n0"), F.lit(0))
    no_starts = F.filter(F.transform("_all", lambda c: c["_chunk"]), lambda c: F.lit(False))
    scan = F.aggregate(
        "_all",
        F.struct(initial.alias("s"), no_starts.alias("starts")),
        lambda acc, c: F.struct(
            F.element_at(c["_trans"], acc["s"] + 1).alias("s"),
            F.array_append(acc["starts"], acc["s"].cast("long")).alias("starts"),
        ),
    )
    starts = per_key.select(
        *keys,
        F.explode(F.arrays_zip(F.transform("_all", lambda c: c["_chunk"]).alias("_chunk"), scan["starts"].alias("_start"))).alias("_z"),
    ).select(*keys, F.col("_z._chunk").alias("_chunk"), F.col("_z._start").cast("int").alias("_start"))
    return chunks.join(starts, [*keys, "_chunk"], "inner")


def idle_alerts(
    ticks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    empty: str = "is_empty",
    limit: int = 3,
    chunk_us: int = DAY_US,
    chunk_of: str | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Alerts of the idle rule: ``(*keys, *order, alert_no)``.

    ``ticks`` holds one row per tick with its ``keys``, ordering columns
    ``order`` (compared in that sequence) and the boolean ``empty``.  Chunks
    are ``chunk_us`` wide on the timestamp column ``chunk_of`` (default: the
    first ordering column).  ``start`` optionally gives each key's counter
    ``n`` before its first tick, for continuing a fold.
    """
    chunks = _fold_chunks(ticks, keys, order, empty, limit, chunk_us, chunk_of, start)
    no_alerts = F.filter("_msgs", lambda m: F.lit(False))
    replay = F.aggregate(
        "_msgs",
        F.struct(F.col("_start").alias("n"), no_alerts.alias("alerts")),
        lambda acc, m: F.when(
            acc["n"] > limit, F.struct(F.lit(0).alias("n"), F.array_append(acc["alerts"], m).alias("alerts"))
        ).otherwise(
            F.struct(_step(acc["n"], m["_empty"], limit).alias("n"), acc["alerts"].alias("alerts"))
        ),
    )
    alerts = chunks.select(*keys, F.explode(replay["alerts"]).alias("_a")).select(
        *keys, *[F.col(f"_a.{c}").alias(c) for c in order]
    )
    numbered = Window.partitionBy(*keys).orderBy(*order)
    return alerts.withColumn("alert_no", F.row_number().over(numbered).cast("long"))


def idle_state_after(
    ticks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    empty: str = "is_empty",
    limit: int = 3,
    chunk_us: int = DAY_US,
    chunk_of: str | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, n)``: each key's counter after its last tick."""
    chunks = _fold_chunks(ticks, keys, order, empty, limit, chunk_us, chunk_of, start)
    last = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc())
    return (
        chunks.withColumn("_r", F.row_number().over(last))
        .where(F.col("_r") == 1)
        .select(*keys, F.element_at("_trans", F.col("_start") + 1).alias("n"))
    )


def tick_status(
    posts: DataFrame,
    tags: DataFrame,
    size_us: int,
    slide_us: int,
    k: int = 10,
    key: str = "feed",
) -> DataFrame:
    """Every tick of each key's global board, empty ones included.

    ``posts`` holds ``(key, ts)`` for every row (tagless included) and sets
    each key's tick range; ``tags`` holds ``(key, ts, tag)``.  A board's
    entry count is ``min(k, distinct tags in the window)``.
    """
    spans = posts.groupBy(key).agg(
        first_window_end_us(F.min(micros("ts")), slide_us).alias("_first"),
        last_window_end_us(F.max(micros("ts")), size_us, slide_us).alias("_last"),
    )
    grid = expand_ticks(spans, "_first", "_last", slide_us)
    size, slide = f"{size_us} microseconds", f"{slide_us} microseconds"
    boards = rank_ticks(window_changes(tags, (key,), size, slide), [key], slide, k)
    sizes = boards.groupBy(key, "window_end").agg(F.count(F.lit(1)).alias("n_entries"))
    return grid.join(sizes, [key, "window_end"], "left").select(
        key,
        "window_end",
        F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        (F.coalesce("n_entries", F.lit(0)) == 0).alias("is_empty"),
    )


def relay_idle_watchdog(messages: DataFrame, limit: int = 3, chunk_us: int = DAY_US) -> DataFrame:
    """Replay the idle rule over logged global messages: ``(feed, alert_no, msg_id, received_at)``.

    Messages with a null payload or one that is not a JSON array are
    skipped; every other row counts, repeated ``msg_id`` included.
    """
    arr = F.try_variant_get("_v", "$", "array<variant>")
    usable = (
        with_json(messages.where(F.col("channel") == "global"))
        .select("feed", "msg_id", "received_at", arr.alias("_arr"))
        .where(F.col("_arr").isNotNull())
        .select("feed", "received_at", "msg_id", (F.size("_arr") == 0).alias("is_empty"))
    )
    alerts = idle_alerts(usable, ["feed"], ["received_at", "msg_id"], "is_empty", limit, chunk_us)
    return alerts.select("feed", "alert_no", "msg_id", "received_at")
