"""Tags that share posts: related tags, and topic clusters as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.operators.ranking import DEFAULT_K


def shared_posts(post_tags: DataFrame, min_posts: int = 3) -> DataFrame:
    """``(a, b, both, either)`` with ``a < b``: tag pairs held together by at least ``min_posts`` distinct posts.

    ``both`` counts the posts that hold the two tags, ``either`` those that hold at least one of them.

    ``post_tags`` holds ``(post_id, tag)``.  Repeats are removed first, and
    tags found in fewer than ``min_posts`` posts are dropped before pairing,
    since no pair can beat the rarer of its two tags.
    """
    distinct = post_tags.select("post_id", "tag").distinct()
    frequent = distinct.groupBy("tag").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_posts)
    kept = distinct.join(frequent, "tag")
    left, right = kept.alias("l"), kept.alias("r")
    pairs = left.join(right, (F.col("l.post_id") == F.col("r.post_id")) & (F.col("l.tag") < F.col("r.tag")))
    return (
        pairs.groupBy(F.col("l.tag").alias("a"), F.col("r.tag").alias("b"))
        .agg(F.count(F.lit(1)).alias("both"), F.max(F.col("l._n") + F.col("r._n")).alias("_sum"))
        .where(F.col("both") >= min_posts)
        .select("a", "b", "both", (F.col("_sum") - F.col("both")).alias("either"))
    )


def cooccurrence_edges(post_tags: DataFrame, min_posts: int = 3) -> DataFrame:
    """``(a, b)`` with ``a < b``: tag pairs held together by at least ``min_posts`` distinct posts."""
    return shared_posts(post_tags, min_posts).select("a", "b")


def related_tags(post_tags: DataFrame, min_posts: int = 3, k: int = DEFAULT_K) -> DataFrame:
    """The k tags most similar to each tag: ``(tag, rnk, related, both, similarity)``.

    ``similarity`` is the share of posts with both tags among those with either; of equal ones the pair with more
    common posts comes first, then the lesser tag.  Tags without ``min_posts`` posts in common are not related.
    """
    pairs = shared_posts(post_tags, min_posts).withColumn("similarity", F.col("both") / F.col("either"))
    sides = F.inline(F.array(
        F.struct(F.col("a").alias("tag"), F.col("b").alias("related")), F.struct(F.col("b").alias("tag"), F.col("a").alias("related"))))
    order = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("both"), "related")
    return pairs.select("both", "similarity", sides).withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k).select(
        "tag", F.col("rnk").cast("long").alias("rnk"), "related", "both", "similarity")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(a, b)``: the least node that it can reach.

    Each round points every node's larger neighbours, then its smaller ones, at the least node
    around it.  This turns any component into a star, also a long chain, in a number of rounds
    that grows with the logarithm of its size; it ends when a round changes nothing.  Each round's
    edges are checkpointed to the shared folder, so the input is read once and a lost executor
    costs one round.  The driver reads one count and one checksum a round.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    before, now = None, _checksum(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        edges = _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("_least"))
        kept = edges.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        edges = _down(kept.union(least)).checkpoint()
        before, now = now, _checksum(edges)
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _down(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def tag_clusters(edges: DataFrame) -> DataFrame:
    """``(tag, component, size)``: component = least tag of its connected component."""
    labels = connected_components(edges).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")
