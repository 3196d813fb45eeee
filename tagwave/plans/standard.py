"""Named queries over a folder of the service's tables, with default parameters.

Each function takes ``(spark, root)``, where ``root`` is the folder holding
``feed_posts.parquet`` and the other tables, and returns a DataFrame.
Defaults follow the live service: 60 s windows sliding every 5 s, boards of
10, arrival time as the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions.time import (
    HOUR_US,
    duration_us,
    expand_ticks,
    first_window_end_us,
    instant_us,
    last_window_end_us,
    micros,
)
from tagwave.operators import boards as B
from tagwave.operators import counts as C
from tagwave.operators import graph as G
from tagwave.operators import langid as LID
from tagwave.operators import messages as M
from tagwave.operators import monitor as MON
from tagwave.operators import payloads as P
from tagwave.operators import quality as Q
from tagwave.operators import ranking as R
from tagwave.operators import series as S
from tagwave.operators import sketches as SK
from tagwave.plans import batch as BJ
from tagwave.plans import pages as PG
from tagwave.session import new_work_dir
from tagwave.streaming import boards as SB
from tagwave.streaming import messages as SMSG
from tagwave.streaming import monitor as SM
from tagwave.operators import tokens as TK
from tagwave.sources.posts import to_posts
from tagwave.sources.tables import exists, read_named, table_path

SIZE = C.DEFAULT_SIZE
SLIDE = C.DEFAULT_SLIDE
K = R.DEFAULT_K


def feed_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "feed_posts")


def posts(spark: SparkSession, root: str, time: str = "arrival") -> DataFrame:
    return to_posts(feed_posts(spark, root), time)


def tags(spark: SparkSession, root: str, keep=("ts", "lang")) -> DataFrame:
    return TK.tag_occurrences(posts(spark, root), keep)


def language_changes(spark: SparkSession, root: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """The counts of ``language_tag_counts`` as changes from tick to tick, for ranking."""
    return C.language_tag_counts(tags(spark, root), size, slide, changes=True)


def top_tags(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Global top-k board per tick."""
    return R.top_tags(C.tag_counts(tags(spark, root, ("ts",)), size, slide, changes=True), k, slide)


def top_tags_by_language(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Top-k board per tick and post language (the flagship)."""
    return R.top_tags_by_language(language_changes(spark, root, size, slide), k, slide)


def scoped_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Global and language boards together, tagged by scope."""
    return R.scoped_boards(language_changes(spark, root, size, slide), k, slide)


# ----------------------------------------------------------------------------
# Shared pieces
# ----------------------------------------------------------------------------

def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "lang_catalog")


def lang_list(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    lists = read_named(spark, root, "lang_lists")
    return lists.where(F.col("list_name") == list_name).select("lang", "position").distinct()


def window_bounds(frame: DataFrame, size=SIZE, slide=SLIDE, ts: str = "ts") -> DataFrame:
    """One row ``(_first, _last)``: microseconds of the first and last window end holding any row."""
    slide_us, size_us = duration_us(slide), duration_us(size)
    return frame.agg(
        first_window_end_us(F.min(micros(ts)), slide_us).alias("_first"),
        last_window_end_us(F.max(micros(ts)), size_us, slide_us).alias("_last"),
    )


def scalar_bounds(frame: DataFrame) -> tuple[int, int]:
    """Bring the two scalars of a ``window_bounds``-like row to the driver; an empty range if there were no rows."""
    row = frame.first()
    if row is None or row[0] is None:
        return 0, -1
    return int(row[0]), int(row[1])


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table of its own below the shared folder, a new one each run, and read it back."""
    path = f"{new_work_dir(frame.sparkSession, name)}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def ticks(spark: SparkSession, root: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Every tick from the first to the last window holding any post, tagless or not."""
    return expand_ticks(window_bounds(posts(spark, root), size, slide), "_first", "_last", duration_us(slide))


def global_boards(spark, root, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    return top_tags(spark, root, size, slide, k)


def lang_boards(spark, root, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    return top_tags_by_language(spark, root, size, slide, k)


# ----------------------------------------------------------------------------
# Tokens, tags and counts
# ----------------------------------------------------------------------------

def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty token of every post, with the post's id, arrival time and language."""
    return TK.tokenize_posts(feed_posts(spark, root), ("post_id", "ingested_at", "lang"))


def extract_tags(spark: SparkSession, root: str, prefix: str = "#") -> DataFrame:
    """Every hashtag occurrence, unchanged, with its token position."""
    return TK.extract_tags(feed_posts(spark, root), prefix, ("post_id", "ingested_at", "lang"))


def tag_counts(spark: SparkSession, root: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Occurrences per tag and sliding window over all languages."""
    return C.tag_counts(tags(spark, root, ("ts",)), size, slide)


def language_tag_counts(spark: SparkSession, root: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Occurrences per tag, language and sliding window."""
    return C.language_tag_counts(tags(spark, root), size, slide)


def hourly_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct posts per tag, language and UTC hour."""
    return C.hourly_tag_counts(tags(spark, root, ("post_id", "ts", "lang")))


# ----------------------------------------------------------------------------
# Boards in other shapes
# ----------------------------------------------------------------------------

def daily_language_boards(spark: SparkSession, root: str, k=K) -> DataFrame:
    """Top tags per language and UTC day."""
    daily = C.daily_counts(tags(spark, root), ("lang",))
    return R.rank_boards(daily, ["day", "lang"], k).select("day", "lang", "rnk", "tag", "cnt")


def feed_trend_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Top tags per receiving feed and sliding window."""
    per_feed = C.window_changes(TK.tag_occurrences(posts_with(spark, root, ("feed",)), ("ts", "feed")), ("feed",), size, slide)
    return R.rank_ticks(per_feed, ["feed"], slide, k).select("feed", "window_end", "rnk", "tag", "cnt")


def posts_with(spark: SparkSession, root: str, keep: tuple[str, ...]) -> DataFrame:
    return to_posts(feed_posts(spark, root), "arrival", keep)


def top_tags_at(spark: SparkSession, root: str, at=None, size=SIZE, lang: str | None = None, k=K) -> DataFrame:
    """Top tags of the ``size`` before instant ``at`` (default: just after the latest arrival)."""
    frame = posts(spark, root)
    if at is None:
        latest = frame.agg(F.max(micros("ts"))).first()[0]
        at_us = int(latest) + 1 if latest is not None else 0
    else:
        at_us = instant_us(at)
    return R.top_tags_at(frame, at_us, duration_us(size), lang, k)


# ----------------------------------------------------------------------------
# Board derivatives
# ----------------------------------------------------------------------------

def nest_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Each global and language board as one ordered list of tag and count."""
    return B.nest_boards(scoped_boards(spark, root, size, slide, k), ("scope", "lang"))


def global_payload(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """The global JSON message of every tick, ``[]`` when the window has no tags."""
    return P.global_payload(global_boards(spark, root, size, slide, k), ticks(spark, root, size, slide))


def language_payload(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """The per-language JSON message of every tick that has a language board."""
    return P.language_payload(lang_boards(spark, root, size, slide, k))


def board_report(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """The console report of every language board."""
    return P.board_report(lang_boards(spark, root, size, slide, k))


def full_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Entries of global and language boards that have exactly k entries."""
    return B.full_boards(scoped_boards(spark, root, size, slide, k), ("scope", "lang"), k)


def exclude_languages(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Language boards minus the languages on the 'excluded' list."""
    return B.exclude_languages(lang_boards(spark, root, size, slide, k), lang_list(spark, root, "excluded"))


def label_languages(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Language boards of catalogued languages with their catalog name and status."""
    labelled = B.label_languages(lang_boards(spark, root, size, slide, k), catalog(spark, root))
    return labelled.select("window_end", "lang", "rnk", "tag", "cnt", "name", "status")


def featured_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Global board as panel 'all' beside the featured languages' boards."""
    boards = stored(scoped_boards(spark, root, size, slide, k), "boards")
    glob, by_lang = (boards.where(F.col("scope") == scope) for scope in ("global", "lang"))
    return B.featured_boards(glob.drop("scope", "lang"), by_lang.drop("scope"), lang_list(spark, root, "featured"))


def pad_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, start=None, end=None) -> DataFrame:
    """k slots per tick for the global board and every catalog language, blank where empty."""
    first_us, last_us = scalar_bounds(window_bounds(posts(spark, root), size, slide))
    if start is not None:
        first_us = instant_us(start)
    if end is not None:
        last_us = instant_us(end)
    boards = scoped_boards(spark, root, size, slide, k).select(
        "window_end",
        F.when(F.col("scope") == "global", F.lit("global")).otherwise(F.col("lang")).alias("panel"),
        "rnk",
        "tag",
        "cnt",
    ).where(F.col("panel").isNotNull())
    panels = catalog(spark, root).select(F.col("lang").alias("panel")).unionByName(
        spark.range(1).select(F.lit("global").alias("panel"))
    )
    return B.pad_boards(boards, panels, first_us, last_us, duration_us(slide), k)


def board_changes(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Tags entering, staying on and leaving each board against the previous board of its scope."""
    return B.board_changes(stored(scoped_boards(spark, root, size, slide, k), "boards"), ("scope", "lang"))


def scale_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, floor: int = 5) -> DataFrame:
    """Board entries scaled against the board's top count (at least ``floor``) with display labels."""
    return B.scale_boards(scoped_boards(spark, root, size, slide, k), ("scope", "lang"), floor)


def board_totals(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Sum and number of entries of every global and language board."""
    return B.board_totals(scoped_boards(spark, root, size, slide, k), ("scope", "lang"))


def latest_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, start=None, end=None) -> DataFrame:
    """Each language's most recent board held at every tick."""
    boards = stored(lang_boards(spark, root, size, slide, k), "boards")
    first_us, last_us = scalar_bounds(window_bounds(tags(spark, root, ("ts",)), size, slide))
    if start is not None:
        first_us = instant_us(start)
    if end is not None:
        last_us = instant_us(end)
    return B.latest_boards(boards, first_us, last_us, duration_us(slide))


def current_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Each language's newest board over the whole input."""
    return B.current_boards(tags(spark, root), duration_us(size), duration_us(slide), k)


def board_streaks(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Unbroken runs of ticks each tag spends on each language's board."""
    return B.board_streaks(lang_boards(spark, root, size, slide, k), duration_us(slide))


def new_trending_tags(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """When each tag first reached each language's board."""
    return B.new_trending_tags(lang_boards(spark, root, size, slide, k))


def tag_languages(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Language breakdown of each tag on the global board."""
    return B.tag_languages(language_changes(spark, root, size, slide), slide, k)


def unknown_language_codes(spark: SparkSession, root: str) -> DataFrame:
    """Post language codes that match no catalog entry, with volume and time span."""
    return Q.unknown_language_codes(feed_posts(spark, root), catalog(spark, root))


# ----------------------------------------------------------------------------
# Data quality over raw posts
# ----------------------------------------------------------------------------

def load_posts(spark: SparkSession, root: str, time: str = "arrival") -> DataFrame:
    """Raw post records in the post schema, one row per input row."""
    return posts(spark, root, time)


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id, its first delivery, with the number of deliveries."""
    return stored(Q.dedupe_posts(feed_posts(spark, root)), "posts")


def feed_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: volume, repeats, missing fields, late and future times, tags."""
    return Q.feed_quality_daily(feed_posts(spark, root))


def language_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day and language: rows, posts, tagged posts, tags, distinct tags, authors."""
    return Q.language_activity(feed_posts(spark, root))


def feed_rate_series(spark: SparkSession, root: str, step="1 second") -> DataFrame:
    """Posts per feed and second, zero-filled over the whole input span."""
    raw = feed_posts(spark, root)
    step_us = duration_us(step)
    span = raw.agg(
        (F.floor(F.min(micros("ingested_at")) / step_us) * step_us).alias("a"),
        (F.floor(F.max(micros("ingested_at")) / step_us) * step_us).alias("b"),
    )
    first_us, last_us = scalar_bounds(span)
    return Q.feed_rate_series(raw, first_us, last_us, step_us)


# ----------------------------------------------------------------------------
# Relay message log
# ----------------------------------------------------------------------------

def board_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "board_messages")


def dedupe_board_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged message id, its earliest copy, with the number of copies."""
    return M.dedupe_board_messages(board_messages(spark, root))


def relay_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Entries of every valid logged message, one row per board entry."""
    return stored(M.relay_message_ingest(board_messages(spark, root))[0], "relay_entries")


def relay_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Logged messages that fail validation, with the reason."""
    return stored(M.relay_message_ingest(board_messages(spark, root))[1], "relay_quarantine")


def parsed_boards(spark: SparkSession, root: str) -> DataFrame:
    deduped = M.dedupe_board_messages(board_messages(spark, root)).drop("copies")
    return M.parse_messages(deduped)[0]


def message_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Expected ticks missing from the relay log, per feed and channel."""
    return M.message_gaps(board_messages(spark, root))


def message_latest_boards(spark: SparkSession, root: str) -> DataFrame:
    """Language boards the pages hold after replaying every by-language message."""
    return M.message_latest_boards(parsed_boards(spark, root))


def message_board_changes(spark: SparkSession, root: str, k=K) -> DataFrame:
    """Tag changes between consecutive full global messages per feed."""
    return M.message_board_changes(parsed_boards(spark, root), k)


def message_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag of logged messages per feed, channel and hour."""
    return M.message_delivery_lag(board_messages(spark, root))


def relay_idle_watchdog(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """Where the relay's idle rule would have stopped each feed's job."""
    return stored(MON.relay_idle_watchdog(board_messages(spark, root), limit), "relay_alerts")


# ----------------------------------------------------------------------------
# Ticks, alerts and series
# ----------------------------------------------------------------------------

def tick_status(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Every tick of each feed's global board with its number of entries."""
    frame = posts_with(spark, root, ("feed",))
    feed_tags = TK.tag_occurrences(frame, ("feed", "ts"))
    return MON.tick_status(frame.select("feed", "ts"), feed_tags, duration_us(size), duration_us(slide), k)


def idle_alerts(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, limit: int = 3) -> DataFrame:
    """Ticks at which the idle rule would stop each feed's job."""
    status = tick_status(spark, root, size, slide, k)
    return MON.idle_alerts(status, ["feed"], ["window_end"], "is_empty", limit, HOUR_US).select(
        "feed", "alert_no", "window_end"
    )


def hold_series(spark: SparkSession, root: str, step="1 second", start=None, end=None, last_n=None) -> DataFrame:
    """Metric samples resampled onto a regular grid, holding each key's last value."""
    samples = read_named(spark, root, "series_points")
    step_us = duration_us(step)
    if start is None or end is None:
        span = samples.agg(
            (F.floor(F.min(micros("observed_at")) / step_us) * step_us).alias("a"),
            (F.floor(F.max(micros("observed_at")) / step_us) * step_us).alias("b"),
        )
        lo, hi = scalar_bounds(span)
    first_us = instant_us(start) if start is not None else lo
    last_us = instant_us(end) if end is not None else hi
    return S.hold_series(samples, first_us, last_us, step_us, last_n)


# ----------------------------------------------------------------------------
# Pages
# ----------------------------------------------------------------------------

def table_page_boards(spark: SparkSession, root: str, at=None, size=SIZE, slide=SLIDE) -> DataFrame:
    """The table page at tick ``at`` (default: the last tick holding any post, or the epoch if there is none)."""
    if at is None:
        at_us = scalar_bounds(window_bounds(posts(spark, root), size, slide).select("_last", "_last"))[0]
    else:
        at_us = instant_us(at)
    at_col = F.timestamp_micros(F.lit(at_us))
    found, since = tags(spark, root), F.timestamp_micros(F.lit(at_us - duration_us(size)))
    shown_now = found.where((F.col("ts") >= since) & (F.col("ts") < at_col))
    glob = R.top_tags(shown_now.groupBy(at_col.alias("window_end"), "tag").agg(F.count(F.lit(1)).alias("cnt")), 10)
    by_lang = B.current_boards(found, duration_us(size), duration_us(slide), 10, at_us)
    excluded = lang_list(spark, root, "excluded")
    shown = catalog(spark, root).join(excluded.select("lang"), "lang", "left_anti")
    return PG.table_page_boards(glob, by_lang, shown.select(F.col("lang").alias("panel"), "name"), at_col, 10)


def chart_page_panels(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, floor: int = 5) -> DataFrame:
    """Chart series: full global and featured-language boards with changes and bar scale."""
    boards = stored(scoped_boards(spark, root, size, slide, 10), "boards")
    glob = boards.where("scope = 'global'").select("window_end", "rnk", "tag", "cnt")
    by_lang = boards.where("scope = 'lang'").select("window_end", "lang", "rnk", "tag", "cnt")
    return PG.chart_page_panels(glob, by_lang, lang_list(spark, root, "featured"), 10, floor)


# ----------------------------------------------------------------------------
# Sketches
# ----------------------------------------------------------------------------

def approx_top_tags(spark: SparkSession, root: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Each day's heavy-hitter tags with estimated counts, from bounded-memory summaries."""
    return SK.approx_top_tags(tags(spark, root, ("ts",)), phi, eps)


def approx_distinct_authors_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per tag and day."""
    occurrences = TK.tag_occurrences(posts_with(spark, root, ("author_id",)), ("ts", "author_id"))
    return SK.approx_distinct_authors_per_tag(occurrences)


def approx_distinct_tags_per_window(spark: SparkSession, root: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Estimated distinct tags per language and sliding window."""
    return SK.approx_distinct_tags_per_window(tags(spark, root), duration_us(size), duration_us(slide))


# ----------------------------------------------------------------------------
# Boards of any post frame
# ----------------------------------------------------------------------------

def language_boards(posts_frame: DataFrame, size=SIZE, slide=SLIDE, k=K, prefix: str = "#") -> DataFrame:
    """Per-language boards of a post frame ``(post_id, ts, lang, text)``.

    With ``prefix=''`` every token counts as a tag, which ranks words.
    """
    occurrences = TK.tag_occurrences(posts_frame, ("ts", "lang"), prefix)
    return R.top_tags_by_language(C.language_tag_counts(occurrences, size, slide, changes=True), k, slide)


# ----------------------------------------------------------------------------
# Table-writing jobs, run into a fresh folder under the shared folder
# ----------------------------------------------------------------------------

def written_boards(spark: SparkSession, target: str) -> DataFrame:
    """The board table below ``target``, also if the job had no posts and so wrote no rows."""
    none, path = spark.createDataFrame([], SB.TABLES["boards"]), f"{target}/boards"
    return spark.read.schema(none.schema).parquet(path) if exists(spark, path) else none


def batch_trend_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Run the range recompute over all windows and read back the board table."""
    target = new_work_dir(spark, "batch-trend-boards")
    BJ.batch_trend_boards(spark, table_path(root, "feed_posts"), target, None, None, size, slide, k)
    return written_boards(spark, target).select(*BJ.BOARD_COLUMNS)


def incremental_board_refresh(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K) -> DataFrame:
    """Run the day-by-day refresh over all days and read back the board table."""
    target = new_work_dir(spark, "incremental-refresh")
    BJ.incremental_board_refresh(spark, table_path(root, "feed_posts"), target, size, slide, k)
    return written_boards(spark, target).select("window_end", "lang", "rnk", "tag", "cnt")


# ----------------------------------------------------------------------------
# Streaming jobs, replayed once over the stored table
# ----------------------------------------------------------------------------

LATENESS = "10 minutes"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_counts(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, lateness=LATENESS) -> DataFrame:
    """Closed-window language counts of the post stream."""
    work = new_work_dir(spark, "stream-counts")
    _run(SB.stream_counts(spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", size, slide, lateness))
    return spark.read.parquet(f"{work}/out").select("window_end", "lang", "tag", "cnt")


def live_trend_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, lateness=LATENESS) -> DataFrame:
    """Board rows the streaming job publishes, global and per language."""
    work = new_work_dir(spark, "live-boards")
    _run(SB.live_trend_boards(spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", size, slide, k, lateness))
    return SB.read_board_table(spark, f"{work}/out").select("window_end", "scope", "lang", "tag", "cnt", "rnk")


def event_time_stream_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, lateness=LATENESS) -> DataFrame:
    """Language boards on the stream by creation time, late rows dropped by the watermark."""
    work = new_work_dir(spark, "event-time-boards")
    _run(SB.live_trend_boards(
        spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", size, slide, k, lateness, time="event"
    ))
    boards = SB.read_board_table(spark, f"{work}/out")
    return boards.where(F.col("scope") == "lang").select("window_end", "lang", "rnk", "tag", "cnt")


def arrival_clock_boards(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, max_files: int | None = None) -> DataFrame:
    """Boards on the processing clock: a stream stamps each post with the time of the micro-batch that reads it.

    Posts already there are read at once, or ``max_files`` files at a time.
    """
    work = new_work_dir(spark, "arrivals")
    _run(SB.stamp_arrivals(spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", max_files))
    stamped = spark.read.schema("post_id long, ts timestamp, lang string, text string").parquet(f"{work}/out")
    changes = C.language_tag_counts(TK.tag_occurrences(stamped), size, slide, changes=True)
    return R.scoped_boards(changes, k, slide).select("window_end", "scope", "lang", "tag", "cnt", "rnk")


def stream_idle_alerts(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, lateness=LATENESS, limit: int = 3) -> DataFrame:
    """Idle alerts raised by the streaming watch."""
    work = new_work_dir(spark, "stream-idle")
    _run(SM.stream_idle_alerts(
        spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", size, slide, k, lateness, limit
    ))
    return SB.read_board_table(spark, f"{work}/out", "alerts").select("feed", "alert_no", "window_end")


def stream_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Entries of valid relay messages parsed by the streaming job."""
    work = new_work_dir(spark, "stream-messages")
    _run(SMSG.stream_message_ingest(spark, table_path(root, "board_messages"), f"{work}/out", f"{work}/ckpt"))
    return SB.read_board_table(spark, f"{work}/out", "entries").select(
        "msg_id", "board_no", "rnk", "feed", "channel", "sent_at", "lang", "tag", "cnt"
    )


# ----------------------------------------------------------------------------
# Topic clusters and language guessing
# ----------------------------------------------------------------------------

def tag_cooccurrence_components(spark: SparkSession, root: str, min_posts: int = 3) -> DataFrame:
    """Connected components of tags linked by at least ``min_posts`` shared posts."""
    post_tags = TK.tag_occurrences(feed_posts(spark, root), ("post_id",))
    return G.tag_clusters(G.cooccurrence_edges(post_tags, min_posts))


def language_training_posts(spark: SparkSession, root: str) -> DataFrame:
    """``(post_id, lang, text)`` of posts whose language is a production catalog code."""
    return production_posts(Q.dedupe_posts(feed_posts(spark, root)), catalog(spark, root))


def production_posts(posts_once: DataFrame, languages: DataFrame) -> DataFrame:
    production = languages.where(F.col("status") == "production").select("lang")
    return posts_once.join(F.broadcast(production), "lang", "left_semi").select("post_id", "lang", "text").where(
        F.col("text").isNotNull()
    )


def guess_post_language(spark: SparkSession, root: str) -> DataFrame:
    """A production language and confidence for posts whose language is missing, 'und' or unknown."""
    posts_once = stored(Q.dedupe_posts(feed_posts(spark, root)).select("post_id", "lang", "text"), "posts")
    labelled = production_posts(posts_once, catalog(spark, root))
    counts = stored(LID.gram_counts(labelled), "gram_counts")
    weights, langs = (stored(x, "language_model") for x in LID.train(labelled, counts))
    known = catalog(spark, root).select("lang")
    unknown = posts_once.join(F.broadcast(known), "lang", "left_anti")
    targets = unknown.unionByName(posts_once.where(F.col("lang") == "und")).select("post_id", "text").where(
        F.col("text").rlike("[^ \\t\\n\\x0B\\f\\r]")
    ).distinct()
    return LID.guess(targets, weights, langs)


def stream_heartbeat_ticks(spark: SparkSession, root: str, size=SIZE, slide=SLIDE, k=K, extra_ticks: int = 3) -> DataFrame:
    """Ticks of the live job on the processing clock with heartbeat rows, empty ticks included.

    The stored posts are read once and stamped with the read instant; the
    ``rate`` source then adds a tagless row every second, which keeps the
    watermark moving, so every window closes on time and reaches the tick
    table even when no post arrives.  The job stops once ``extra_ticks``
    empty ticks have closed, and raises if they don't in a generous time.
    """
    work = new_work_dir(spark, "heartbeat-ticks")
    query = SB.live_trend_boards(
        spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", size, slide, k, "0 seconds",
        time="processing", heartbeat=True, available_now=False,
    )
    slide_s = duration_us(slide) / 1_000_000
    budget = 3 * (duration_us(size) / 1_000_000 + (extra_ticks + 1) * slide_s) + 60
    waited = 0.0
    try:
        while waited < budget:
            query.awaitTermination(slide_s)
            waited += slide_s
            if query.exception() is not None:
                raise query.exception()
            if SB.written_batches(spark, f"{work}/out", "ticks") and (
                SB.read_board_table(spark, f"{work}/out", "ticks").where(F.col("is_empty")).count() >= extra_ticks
            ):
                break
        else:
            raise TimeoutError(f"fewer than {extra_ticks} empty ticks closed in {budget:.0f} s")
    finally:
        query.stop()
    return SB.read_board_table(spark, f"{work}/out", "ticks").select("window_end", "n_entries", "is_empty")
