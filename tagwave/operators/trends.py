"""Tags that stand out: surges, floods by one author, spellings of one tag, and what stands behind a day's trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import HOUR_US, micros, utc_day, utc_hour
from tagwave.operators.boards import join_on
from tagwave.operators.ranking import DEFAULT_K, rank_boards
from tagwave.operators.tokens import tag_occurrences

HOURS = 24


def trend_bursts(hourly: DataFrame, first_hour_us: int, k: int = DEFAULT_K) -> DataFrame:
    """The k tags per hour and language that most exceed their mean of the 24 hours before.

    ``hourly`` holds ``(hour_start, lang, tag, cnt)``, with rows only for hours in which the tag occurs: the hours
    before are added up by a range of time, so silent hours need no rows.  Hours less than a day after
    ``first_hour_us`` are left out.
    """
    hour = (micros("hour_start") / HOUR_US).cast("long")
    day_before = Window.partitionBy("lang", "tag").orderBy(hour).rangeBetween(-HOURS, -1)
    scored = hourly.withColumn("prev_cnt", F.coalesce(F.sum("cnt").over(day_before), F.lit(0))).where(
        micros("hour_start") >= first_hour_us + HOURS * HOUR_US
    ).withColumn("score", F.col("cnt") * HOURS / (F.col("prev_cnt") + HOURS))
    order = Window.partitionBy("hour_start", "lang").orderBy(F.desc("score"), F.desc("cnt"), "tag")
    return scored.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k).select(
        "hour_start", "lang", F.col("rnk").cast("long").alias("rnk"), "tag", "cnt", "prev_cnt", "score")


def tag_floods(counts: DataFrame, min_cnt: int = 10) -> DataFrame:
    """``(day, tag, author_id, occurrences)``: authors with more than half of a tag's occurrences of a day.

    ``counts`` holds ``(day, lang, tag, author_id, n)``.  Only a tag's total and its largest author's count meet; the
    author is then the only one with that count.
    """
    authors = counts.groupBy("day", "tag", "author_id").agg(F.sum("n").alias("occurrences"))
    flooded = authors.groupBy("day", "tag").agg(F.sum("occurrences").alias("_all"), F.max("occurrences").alias("occurrences")).where(
        (2 * F.col("occurrences") > F.col("_all")) & (F.col("occurrences") >= min_cnt)).drop("_all")
    return authors.join(flooded, ["day", "tag", "occurrences"]).select("day", "tag", "author_id", "occurrences")


def flood_free_boards(counts: DataFrame, floods: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily language boards without the occurrences of ``floods``; ``removed`` tells how many a tag lost."""
    marked = counts.join(floods.select("day", "tag", "author_id", F.lit(True).alias("_flood")), ["day", "tag", "author_id"], "left")
    total = lambda flood: F.sum(F.when(F.col("_flood").isNotNull() == flood, F.col("n")).otherwise(0))
    kept = marked.groupBy("day", "lang", "tag").agg(total(False).alias("cnt"), total(True).alias("removed")).where("cnt > 0")
    return rank_boards(kept, ["day", "lang"], k).select("day", "lang", "rnk", "tag", "cnt", "removed")


def spelling_key(tag: Column) -> Column:
    """``tag`` in lower case and without signs at its end; the first character always stays.

    Letters, marks, numbers and the underscore are no signs.  The end is looked up in the reversed tag, where one
    match from the start finds it.
    """
    signs = F.length(F.regexp_extract(F.reverse(tag), r"^[^\p{L}\p{M}\p{N}_]*", 0))
    return F.lower(F.substring(tag, F.lit(1), F.greatest(F.length(tag) - signs, F.lit(1))))


def tag_spellings(tag_totals: DataFrame) -> DataFrame:
    """The main spelling of each tag's group, for ``(tag, cnt)`` with one row per tag.

    Tags are in one group if they differ only in case or in signs at the end; the most frequent one is the main
    spelling, the least by code point on ties.
    """
    keyed = tag_totals.select("tag", "cnt", spelling_key(F.col("tag")).alias("_key"))
    groups = keyed.groupBy("_key").agg(
        F.min(F.struct((-F.col("cnt")).alias("_less"), "tag")).alias("_main"), F.count(F.lit(1)).alias("spellings"), F.sum("cnt").alias("group_cnt"))
    return keyed.join(groups, "_key").select("tag", F.col("_main.tag").alias("main_tag"), "cnt", "spellings", "group_cnt")


def board_rank_moves(changes: DataFrame) -> DataFrame:
    """Each tag's largest rise between consecutive boards of a language, the earliest if several are equal.

    ``changes`` are those of ``boards.board_changes`` by language.
    """
    rises = changes.where("change = 'update' and prev_rnk > rnk").withColumn("rise", F.col("prev_rnk") - F.col("rnk"))
    order = Window.partitionBy("lang", "tag").orderBy(F.desc("rise"), "window_end")
    return rises.withColumn("_no", F.row_number().over(order)).where("_no = 1").select("lang", "tag", "rise", "window_end", "prev_rnk", "rnk")


def repost_counts(feed_posts: DataFrame) -> DataFrame:
    """``(post_id, reposts)``: how many other posts repost each post, repeated rows once."""
    links = feed_posts.where("repost_of <> post_id").select(F.col("repost_of").alias("post_id"), F.col("post_id").alias("_by"))
    return links.distinct().groupBy("post_id").agg(F.count(F.lit(1)).alias("reposts"))


def board_posts(boards: DataFrame, feed_posts: DataFrame) -> DataFrame:
    """``(day, lang, tag, hour, post_id, author_id, n, first_at)``: the posts behind each entry of daily language boards.

    ``n`` counts the tag's occurrences in a post's rows of that hour.
    """
    used = tag_occurrences(feed_posts, ("ingested_at", "lang", "post_id", "author_id")).withColumn("day", utc_day("ingested_at"))
    return join_on(used, boards.select("day", "lang", "tag"), ["day", "lang", "tag"]).groupBy(
        "day", "lang", "tag", utc_hour("ingested_at").alias("hour"), "post_id", "author_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first_at"))


def daily_trend_report(boards: DataFrame, posts: DataFrame, reposts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each entry of ``boards`` with its authors, busiest hour, first post and most reposted post.

    ``posts`` are those of ``board_posts``, ``reposts`` those of ``repost_counts``.  Of equal hours the earliest counts,
    of equal posts the one with the least id.
    """
    entry = ["day", "lang", "tag"]
    hours = posts.groupBy(*entry, "hour").agg(F.sum("n").alias("n")).groupBy(entry).agg(
        F.min(F.struct((-F.col("n")).alias("less"), "hour")).alias("_peak"))
    spread = posts.join(reposts, "post_id", "left").groupBy(entry).agg(
        F.countDistinct("author_id").alias("authors"), F.min(F.struct("first_at", "post_id")).alias("_first"),
        F.min(F.struct((-F.coalesce("reposts", F.lit(0))).alias("less"), "post_id")).alias("_top"))
    found = join_on(join_on(boards, hours, entry), spread, entry).join(catalog.select("lang", "name"), "lang", "left")
    return found.select(
        "day", "lang", "rnk", "tag", "cnt", "name", "authors", F.col("_peak.hour").alias("peak_hour"), (-F.col("_peak.less")).alias("peak_cnt"),
        F.col("_first.post_id").alias("first_post"), F.col("_top.post_id").alias("top_post"), (-F.col("_top.less")).cast("long").alias("top_reposts"))
