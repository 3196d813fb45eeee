"""Repost cascades: chains of reposts followed to the post that started them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions.text import tag_count
from tagwave.operators.graph import connected_components


def _follow(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, root, steps)`` of chains that end, and the same columns for nodes that lead into a loop.

    Every round, each unfinished node jumps to where the node it points at has got, so its steps double and
    the number of rounds grows with the logarithm of the longest chain.  Each round ends some chains; once the
    number of unfinished nodes stays the same, only loops are left.
    """
    linked = links.select(F.col("node").alias("root"), F.lit(False).alias("_ended"))
    reached = links.select("node", F.col("next").alias("root"), F.lit(1).cast("long").alias("steps")).join(linked, "root", "left").select(
        "node", "root", "steps", F.coalesce("_ended", F.lit(True)).alias("ended")).checkpoint()
    before, left = None, reached.where("not ended").count()
    while left and left != before:
        ahead = reached.select(
            F.col("node").alias("root"), F.col("root").alias("_root"), F.col("steps").alias("_steps"), F.col("ended").alias("_ended"))
        moved = reached.where("not ended").join(ahead, "root").select(
            "node", F.col("_root").alias("root"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_ended").alias("ended"))
        reached = reached.where("ended").union(moved).checkpoint()
        before, left = left, reached.where("not ended").count()
    return reached.where("ended").drop("ended"), reached.where("not ended").drop("ended")


def _loops(stuck: DataFrame) -> DataFrame:
    """The nodes on loops: what all others still point at after any number of further jumps."""
    before, now = None, stuck.select("root").distinct().count()
    while now != before:
        ahead = stuck.select(F.col("node").alias("root"), F.col("root").alias("_root"))
        stuck = stuck.join(ahead, "root").select("node", F.col("_root").alias("root")).checkpoint()
        before, now = now, stuck.select("root").distinct().count()
    return stuck.select(F.col("root").alias("node")).distinct()


def chain_roots(links: DataFrame) -> DataFrame:
    """``(node, root, steps)``: where following ``next`` from each ``node`` ends, and the steps to first get there.

    ``links`` has one row per ``node``.  A chain ends at the first id that has no row.  Where it enters a loop, the
    least id on the loop is the root; a root itself gets no row.
    """
    ended, stuck = _follow(links)
    if stuck.isEmpty():
        return ended
    circling = links.join(stuck, "node", "left_semi")
    on_loop = circling.join(_loops(stuck), "node", "left_semi")
    roots = connected_components(on_loop.select(F.col("node").alias("a"), F.col("next").alias("b"))).select("component").distinct()
    return ended.union(_follow(circling.join(roots.withColumnRenamed("component", "node"), "node", "left_anti"))[0])


def repost_cascades(posts: DataFrame) -> DataFrame:
    """How far each post spread: one row per post, or missing post, that others lead back to.

    ``posts`` has one row per post_id.  ``depth`` is the most reposts of reposts to get from any of them to the
    root; ``in_table`` tells whether ``posts`` holds the root.
    """
    brief = posts.select("post_id", "repost_of", "author_id", "ingested_at", tag_count("text").alias("_tags")).checkpoint()
    roots = chain_roots(brief.where("repost_of is not null").select(F.col("post_id").alias("node"), F.col("repost_of").alias("next")))
    spread = brief.join(roots.withColumnRenamed("node", "post_id"), "post_id").groupBy(F.col("root").alias("root_id")).agg(
        F.count(F.lit(1)).alias("reposts"), F.max("steps").alias("depth"), F.countDistinct("author_id").alias("authors"),
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"), F.sum("_tags").alias("tag_occurrences"))
    present = brief.select(F.col("post_id").alias("root_id"), F.lit(True).alias("_present"))
    return spread.join(present, "root_id", "left").select(
        "root_id", F.coalesce("_present", F.lit(False)).alias("in_table"), "reposts", "depth", "authors", "first_at", "last_at",
        "tag_occurrences")
