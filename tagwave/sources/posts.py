"""The post schema every counting job uses, and readers that produce it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.sources.tables import FEED_POSTS, read_table

# The counting jobs need only these columns; ``ts`` is the clock the windows use.
POST_COLUMNS = ("post_id", "ts", "lang", "text")

CLOCKS = ("arrival", "event")


def to_posts(feed_posts: DataFrame, time: str = "arrival", keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw post records into ``(post_id, ts, lang, text, *keep)``.

    ``time='arrival'`` takes ``ingested_at`` as ``ts`` (the receiver's clock),
    ``time='event'`` takes ``created_at``.  Rows are copied unchanged: no row is
    dropped, repeated records stay, text is not trimmed or case-folded.
    """
    if time not in CLOCKS:
        raise ValueError(f"time must be one of {CLOCKS}, got {time!r}")
    ts_col = "ingested_at" if time == "arrival" else "created_at"
    return feed_posts.select(
        "post_id", F.col(ts_col).alias("ts"), "lang", "text", *keep
    )


def load_posts(spark: SparkSession, path: str, time: str = "arrival") -> DataFrame:
    """Read raw post records with the declared schema into the post schema."""
    return to_posts(read_table(spark, path, FEED_POSTS, "feed_posts"), time)
