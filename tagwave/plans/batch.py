"""Batch jobs that write board tables.

Board tables are Parquet, partitioned by the UTC day of ``window_end``.
Replacing a range of windows rewrites only the day partitions it touches:
rows of those days outside the range are carried over through a staging
copy, then the days are swapped in with dynamic partition overwrite.  A
rerun with the same input writes the same tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions.time import duration_us, micros, utc_day
from tagwave.operators import counts as C
from tagwave.operators import payloads as P
from tagwave.operators import ranking as R
from tagwave.operators import tokens as TK
from tagwave.sources.posts import to_posts
from tagwave.sources.tables import FEED_POSTS, exists, fs_path, read_table

BOARD_COLUMNS = ("window_end", "scope", "lang", "tag", "cnt", "rnk")


def _run_staging(target: str) -> str:
    """A staging folder under ``target`` that belongs to this run only."""
    return os.path.join(target, "_staging", uuid.uuid4().hex)


def _drop_run_staging(spark: SparkSession, staging: str) -> None:
    """Delete the staging folder this run created (and nothing else)."""
    fs, hadoop_path = fs_path(spark, staging)
    fs.delete(hadoop_path, True)


def replace_windows(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    staging: str,
    from_us: int,
    to_us: int,
) -> None:
    """Make ``table`` hold ``rows`` for windows in ``[from_us, to_us)``, other windows unchanged.

    ``rows`` must carry ``window_end``; the table is partitioned by ``day``.
    """
    fresh = rows.withColumn("day", utc_day("window_end"))
    before = set()
    if exists(spark, table):
        first, last = (utc_day(F.timestamp_micros(F.lit(us))) for us in (from_us, to_us - 1))
        touched = spark.read.schema(fresh.schema).parquet(table).where(F.col("day").between(first, last))
        kept = touched.where((micros("window_end") < from_us) | (micros("window_end") >= to_us))
        fresh = fresh.unionByName(kept.select(*fresh.columns))
        before = {r.day for r in touched.select("day").distinct().collect()}
    fresh.write.mode("overwrite").partitionBy("day").parquet(staging)
    staged = spark.read.schema(fresh.schema).parquet(staging)
    for day in before - {r.day for r in staged.select("day").distinct().collect()}:
        staged.drop("day").limit(0).write.mode("overwrite").parquet(f"{table}/day={day}")
    (
        staged
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def range_changes(posts: DataFrame, from_us: int | None, to_us: int | None, size, slide) -> DataFrame:
    """Language counts, as changes, that cover the windows ending in ``[from_us, to_us)``.

    Only posts that can fall in those windows are read: the time filter is a
    literal on the scan column, so Parquet skips the rest.
    """
    chosen = posts
    if from_us is not None:
        chosen = chosen.where(F.col("ts") >= F.timestamp_micros(F.lit(from_us - duration_us(size))))
    if to_us is not None:
        chosen = chosen.where(F.col("ts") < F.timestamp_micros(F.lit(to_us)))
    return C.language_tag_counts(TK.tag_occurrences(chosen), size, slide, changes=True)


def in_range(boards: DataFrame, from_us: int | None, to_us: int | None) -> DataFrame:
    """The boards of the windows ending in ``[from_us, to_us)``."""
    if from_us is not None:
        boards = boards.where(micros("window_end") >= from_us)
    if to_us is not None:
        boards = boards.where(micros("window_end") < to_us)
    return boards


def board_messages(boards: DataFrame) -> DataFrame:
    """``(window_end, channel, payload)``: the global and per-language JSON message of every board tick."""
    glob = boards.where(F.col("scope") == "global").select("window_end", "rnk", "tag", "cnt")
    by_lang = boards.where(F.col("scope") == "lang").select("window_end", "lang", "rnk", "tag", "cnt")
    ticks = boards.select("window_end").distinct()
    return P.global_payload(glob, ticks).select("window_end", F.lit("global").alias("channel"), "payload").unionByName(
        P.language_payload(by_lang).select("window_end", F.lit("by_lang").alias("channel"), "payload")
    )


def batch_trend_boards(
    spark: SparkSession,
    source: str,
    target: str,
    start=None,
    end=None,
    size="60 seconds",
    slide="5 seconds",
    k: int = 10,
) -> None:
    """Recompute the boards of windows ending in ``[start, end)`` and write them under ``target``.

    Writes ``target/boards`` (board rows) and ``target/messages`` (one
    global and one per-language JSON message per window), both partitioned
    by UTC day, replacing only the windows in the range.  The boards are
    written once to a staging table under ``target``, so the posts are
    scanned, counted and ranked once for both tables, and a lost executor
    re-reads that table instead of recounting.
    """
    from tagwave.functions.time import instant_us

    from_us = instant_us(start) if start is not None else None
    to_us = instant_us(end) if end is not None else None
    posts = to_posts(read_table(spark, source, FEED_POSTS, "feed_posts"))
    staging = _run_staging(target)
    ranked_path = os.path.join(staging, "ranked")
    ranked = R.scoped_boards(range_changes(posts, from_us, to_us, size, slide), k, slide).select(*BOARD_COLUMNS)
    in_range(ranked, from_us, to_us).write.mode("overwrite").parquet(ranked_path)
    boards = spark.read.parquet(ranked_path)
    lo = from_us if from_us is not None else -(2**62)
    hi = to_us if to_us is not None else 2**62
    replace_windows(spark, boards, os.path.join(target, "boards"), os.path.join(staging, "boards"), lo, hi)
    replace_windows(
        spark, board_messages(boards), os.path.join(target, "messages"), os.path.join(staging, "messages"), lo, hi
    )
    _drop_run_staging(spark, staging)


def incremental_board_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    size="60 seconds",
    slide="5 seconds",
    k: int = 10,
) -> list[str]:
    """Keep ``target/boards`` (language boards) current, one UTC day of posts at a time.

    Days are taken oldest first.  After each day, every window that day's
    rows touch is recomputed from all rows read so far and replaced whole.
    ``target/committed`` records finished days, so a restart resumes after
    the last one and rerunning a day changes nothing.  Returns the days
    processed by this call.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    posts = to_posts(read_table(spark, source, FEED_POSTS, "feed_posts")).withColumn("_day", utc_day("ts"))
    log = os.path.join(target, "committed")
    done = set()
    if exists(spark, log):
        done = {r[0] for r in spark.read.parquet(log).select(F.col("day").cast("string")).collect()}
    spans = (
        posts.groupBy("_day")
        .agg(F.min(micros("ts")).alias("lo"), F.max(micros("ts")).alias("hi"))
        .orderBy("_day")
        .collect()
    )
    processed = []
    staging = _run_staging(target)
    for day, lo, hi in spans:
        if day is None or str(day) in done:
            continue
        from_us = (lo // slide_us + 1) * slide_us
        to_us = ((hi + size_us) // slide_us) * slide_us + 1
        read_so_far = posts.where(F.col("_day") <= F.lit(day)).drop("_day")
        boards = R.top_tags_by_language(range_changes(read_so_far, from_us, to_us, size, slide), k, slide)
        rows = in_range(boards, from_us, to_us)
        replace_windows(spark, rows, os.path.join(target, "boards"), os.path.join(staging, str(day)), from_us, to_us)
        spark.createDataFrame([(str(day),)], "day string").write.mode("append").parquet(log)
        processed.append(str(day))
    if exists(spark, staging):
        _drop_run_staging(spark, staging)
    return processed
