"""Authors ranked by who reposts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Rounds between two checkpoints.
ROUNDS = 5


def repost_weights(posts: DataFrame) -> DataFrame:
    """``(a, b, w)``: how many posts of author ``a`` repost one of author ``b``, for two different authors.

    ``posts`` has one row per post_id.  An author's reposts of one post are counted before they meet its author.
    """
    reposts = posts.where("repost_of is not null").groupBy("repost_of", F.col("author_id").alias("a")).agg(F.count(F.lit(1)).alias("_n"))
    originals = posts.select(F.col("post_id").alias("repost_of"), F.col("author_id").alias("b"))
    return reposts.join(originals, "repost_of").where("a <> b").groupBy("a", "b").agg(F.sum("_n").alias("w"))


def standings(weights: DataFrame, damping: float = DAMPING, error: float = 1e-4) -> DataFrame:
    """``(author_id, standing)`` of every author who is reposted; all others have standing 1.

    An author's standing is 1 plus, from each author who reposts them, the damped part of that one's standing that
    goes to them.  Standings are proportional to PageRank scores: authors who repost nobody spread theirs evenly, which
    raises all alike.

    Standings start at 1 and only grow.  What each round adds in total is at most ``damping`` times what the one before
    added, so the rounds end once all that is still to come is below ``error``.  Their number grows with the logarithm
    of the number of authors.
    """
    given = weights.groupBy("a").agg(F.sum("w").alias("_all"))
    reposted = weights.select(F.col("b").alias("a"), F.lit(True).alias("_reposted")).distinct()
    parts = weights.join(given, "a").join(reposted, "a", "left").select(
        "a", "b", (damping * F.col("w") / F.col("_all")).alias("part"), "_reposted").checkpoint()
    base = parts.groupBy(F.col("b").alias("author_id")).agg(
        (F.sum(F.when(F.col("_reposted").isNull(), F.col("part")).otherwise(0.0)) + 1).alias("standing")).checkpoint()
    links = parts.where("_reposted").select(F.col("a").alias("author_id"), "b", "part")
    total = lambda frame: frame.agg(F.sum("standing")).first()[0] or 0.0
    now, before, after = base, 0.0, total(base)
    later = damping**ROUNDS / (1 - damping**ROUNDS)
    while (after - before) * later > error:
        for _ in range(ROUNDS):
            passed = now.join(links, "author_id").select(F.col("b").alias("author_id"), (F.col("standing") * F.col("part")).alias("standing"))
            now = base.union(passed).groupBy("author_id").agg(F.sum("standing").alias("standing"))
        now = now.checkpoint()
        before, after = after, total(now)
    return now


def author_influence(posts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(author_id, score, reposts)`` for every author: PageRank over who reposts whom, and reposts by others.

    ``posts`` has one row per post_id.  Scores sum to 1.  Reposts of own posts and of posts that are missing don't count.
    """
    brief = posts.select("post_id", "author_id", "repost_of").checkpoint()
    weights = repost_weights(brief).checkpoint()
    found = standings(weights, damping)
    reposts = weights.groupBy(F.col("b").alias("author_id")).agg(F.sum("w").alias("reposts"))
    authors = brief.select("author_id").distinct().join(found, "author_id", "left").join(reposts, "author_id", "left").select(
        "author_id", F.coalesce("standing", F.lit(1.0)).alias("standing"), F.coalesce("reposts", F.lit(0)).cast("long").alias("reposts")).checkpoint()
    whole = authors.agg(F.sum("standing")).first()[0] or 1.0
    return authors.select("author_id", (F.col("standing") / whole).alias("score"), "reposts")
