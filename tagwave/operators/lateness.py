"""Posts that come late: what a watermark on creation time would lose, and what feeds held back during outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.text import tag_count
from tagwave.functions.time import duration_us, micros

DELAYS = (0, 10, 60, 600, 3600)


def newest_before(arrivals: DataFrame, bucket_us: int) -> DataFrame:
    """``(at, seen)``: the greatest ``made`` of all rows with an earlier ``at``, null for the first.

    The running maximum is taken over the distinct instants of each time bucket and over the buckets' own maxima, so
    no task orders the whole log; the one ordered list has a row per bucket of time, however many rows arrive.
    """
    instants = arrivals.groupBy("at").agg(F.max("made").alias("made")).withColumn("_bucket", F.floor(F.col("at") / bucket_us))
    earlier = lambda window: F.max("made").over(window.rowsBetween(Window.unboundedPreceding, -1))
    buckets = instants.groupBy("_bucket").agg(F.max("made").alias("made")).select(
        "_bucket", earlier(Window.orderBy("_bucket")).alias("_before"))
    inside = instants.withColumn("_inside", earlier(Window.partitionBy("_bucket").orderBy("at")))
    return inside.join(buckets, "_bucket").select("at", F.greatest("_inside", "_before").alias("seen"))


def watermark_losses(posts: DataFrame, delays: Sequence[int] = DELAYS, bucket="10 seconds") -> DataFrame:
    """``(feed, delay_s, rows, late_rows, late_tags)`` for every feed and delay in seconds.

    A row is late if its creation time is more than the delay behind the newest one that arrived earlier, on any
    feed; rows that arrive at the same instant do not affect each other.  Rows without a creation time take no part.
    """
    arrivals = posts.where("created_at is not null").groupBy(
        "feed", micros("ingested_at").alias("at"), micros("created_at").alias("made")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.sum(tag_count("text")).alias("_tags")).checkpoint()
    behind = F.col("seen") - F.col("made")
    late = lambda delay, what: F.sum(F.when(behind > delay * 1_000_000, F.col(what)).otherwise(0))
    by_feed = arrivals.join(newest_before(arrivals, duration_us(bucket)), "at").groupBy("feed").agg(
        F.sum("_rows").alias("rows"),
        *(late(delay, what).alias(f"{what}_{delay}") for delay in delays for what in ("_rows", "_tags")))
    each = F.explode(F.array(*(F.struct(
        F.lit(delay).cast("long").alias("delay_s"), F.col(f"_rows_{delay}").alias("late_rows"), F.col(f"_tags_{delay}").alias("late_tags")
    ) for delay in delays)))
    return by_feed.select("feed", "rows", each.alias("_d")).select("feed", "_d.delay_s", "rows", "_d.late_rows", "_d.late_tags")


def outages(feed_posts: DataFrame, gap_us: int) -> DataFrame:
    """``(feed, _from, _to)`` in microseconds: stretches of more than ``gap_us`` without a row between two of a feed.

    Rows in one bucket of that length are closer together, so only each bucket's first and last row are compared, and
    a feed's ordered list has a row per bucket of time, however many rows arrive.
    """
    at = micros("ingested_at")
    buckets = feed_posts.groupBy("feed", F.floor(at / gap_us).alias("_bucket")).agg(F.min(at).alias("_to"), F.max(at).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("feed").orderBy("_bucket"))
    return buckets.select("feed", before.alias("_from"), "_to").where(F.col("_to") - F.col("_from") > gap_us)


def feed_outages(feed_posts: DataFrame, gap="10 minutes") -> DataFrame:
    """Every outage of a feed with the rows, posts and tags that it held back, and when the last of them arrived.

    Held rows were created during the outage and arrived at its end or later.  They find it by feed and by the
    bucket of their creation time; a bucket of length ``gap`` touches two outages at most.
    """
    gap_us = duration_us(gap)
    found = outages(feed_posts, gap_us).checkpoint()
    bucket = lambda time: F.floor(time / gap_us)
    covered = found.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_from")), bucket(F.col("_to")))))
    late = feed_posts.where("created_at < ingested_at").select(
        "feed", "post_id", "text", micros("created_at").alias("_made"), micros("ingested_at").alias("_at")
    ).withColumn("_bucket", bucket(F.col("_made")))
    held = late.join(covered, ["feed", "_bucket"]).where("_from < _made and _made < _to and _at >= _to").groupBy("feed", "_from").agg(
        F.count(F.lit(1)).alias("held_rows"), F.countDistinct("post_id").alias("held_posts"),
        F.sum(tag_count("text")).alias("held_tags"), F.max("_at").alias("_caught_up"))
    return found.join(held, ["feed", "_from"], "left").select(
        "feed", F.timestamp_micros("_from").alias("started_at"), F.timestamp_micros("_to").alias("ended_at"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("held_rows", "held_posts", "held_tags")),
        F.timestamp_micros("_caught_up").alias("caught_up_at"))
