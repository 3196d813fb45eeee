"""Tokenizing post text and extracting hashtag occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions.text import TAG_PREFIX, positioned_tags, tag_tokens, tokens


def tokenize_posts(posts: DataFrame, keep: Sequence[str] = ("post_id", "ts", "lang"), text: str = "text") -> DataFrame:
    """One row per non-empty token: ``(*keep, pos, token)``, ``pos`` 1-based.

    Null, empty and all-white-space texts give no rows.  Copies of an input
    row give identical output rows.
    """
    return posts.select(*keep, F.posexplode(tokens(text)).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("long").alias("pos"), "token"
    )


def extract_tags(
    posts: DataFrame,
    prefix: str = TAG_PREFIX,
    keep: Sequence[str] = ("post_id", "ts", "lang"),
    text: str = "text",
) -> DataFrame:
    """One row per tag occurrence: ``(*keep, pos, tag)``, ``pos`` as in tokenize_posts."""
    return posts.select(*keep, F.explode(positioned_tags(text, prefix)).alias("_t")).select(
        *keep, F.col("_t.pos").alias("pos"), F.col("_t.tag").alias("tag")
    )


def tag_occurrences(
    posts: DataFrame,
    keep: Sequence[str] = ("ts", "lang"),
    prefix: str = TAG_PREFIX,
    text: str = "text",
) -> DataFrame:
    """``(*keep, tag)``, one row per tag occurrence, without positions.

    The counting jobs use this form: tokens that are not tags are dropped
    inside the array before it is exploded, so only tag rows are generated.
    """
    return posts.select(*keep, F.explode(tag_tokens(text, prefix)).alias("tag"))
