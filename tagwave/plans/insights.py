"""Named queries behind decisions on the service: what spreads, surges, floods or comes too late.

Like those in ``standard``, each takes ``(spark, root)``, the folder of the service's tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions.time import HOUR_US, floor_to, micros, utc_day
from tagwave.operators import boards as B
from tagwave.operators import flows, graph, influence, lateness, messages, quality, reposts, trends
from tagwave.operators import tokens as TK
from tagwave.plans import standard as S
from tagwave.session import new_work_dir
from tagwave.sources.tables import table_path
from tagwave.streaming import reposts as early
from tagwave.streaming.boards import read_board_table


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    """How far each reposted post spread: reposts, longest chain, authors, time span and hashtags."""
    return reposts.repost_cascades(quality.dedupe_posts(S.feed_posts(spark, root)))


def watermark_losses(spark: SparkSession, root: str) -> DataFrame:
    """Posts and hashtags per feed that boards by creation time would miss, for five watermark delays."""
    return lateness.watermark_losses(S.feed_posts(spark, root))


def trend_bursts(spark: SparkSession, root: str, k=S.K) -> DataFrame:
    """Hashtags per hour and language that stand out most from their level of the day before."""
    first = S.posts(spark, root).agg(F.min(micros("ts"))).first()[0] or 0
    hourly = S.tags(spark, root).groupBy(floor_to("ts", HOUR_US).alias("hour_start"), "lang", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return trends.trend_bursts(hourly, first // HOUR_US * HOUR_US, k)


def author_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(day, lang, tag, author_id, n)``, stored."""
    used = TK.tag_occurrences(S.posts_with(spark, root, ("author_id",)), ("ts", "lang", "author_id"))
    return S.stored(used.groupBy(utc_day("ts").alias("day"), "lang", "tag", "author_id").agg(F.count(F.lit(1)).alias("n")), "author_tags")


def flood_free_boards(spark: SparkSession, root: str, min_cnt: int = 10, k=S.K) -> DataFrame:
    """Daily language boards without floods, after writing the floods found as a table of their own."""
    counts = author_tag_counts(spark, root)
    return trends.flood_free_boards(counts, S.stored(trends.tag_floods(counts, min_cnt), "floods"), k)


def merge_feed_boards(spark: SparkSession, root: str, k=S.K) -> DataFrame:
    """One board per tick from all feeds' published boards, with the range of each true count."""
    return messages.merge_feed_boards(S.parsed_boards(spark, root), k)


def tag_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag with the main spelling of those that differ only in case or signs at the end."""
    return trends.tag_spellings(S.tags(spark, root, ()).groupBy("tag").agg(F.count(F.lit(1)).alias("cnt")))


def board_rank_moves(spark: SparkSession, root: str, size=S.SIZE, slide=S.SLIDE, k=S.K) -> DataFrame:
    """Each hashtag's largest rise in rank between consecutive boards of a language."""
    boards = S.stored(S.lang_boards(spark, root, size, slide, k), "boards")
    return trends.board_rank_moves(B.board_changes(boards, ("lang",)))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Authors scored by who reposts them: a repost by a much reposted author weighs more."""
    return influence.author_influence(quality.dedupe_posts(S.feed_posts(spark, root)))


def related_tags(spark: SparkSession, root: str, min_posts: int = 3, k=S.K) -> DataFrame:
    """For each hashtag the ones that most often share its posts."""
    return graph.related_tags(TK.tag_occurrences(S.feed_posts(spark, root), ("post_id",)), min_posts, k)


def language_trend_flow(spark: SparkSession, root: str) -> DataFrame:
    """How many hashtags travel from one language to another, and their median delay."""
    return flows.language_trend_flow(S.tags(spark, root))


def feed_outages(spark: SparkSession, root: str, gap="10 minutes") -> DataFrame:
    """Stretches in which a feed delivered nothing, with the posts and hashtags that came only afterwards."""
    return lateness.feed_outages(S.feed_posts(spark, root), gap)


def daily_trend_report(spark: SparkSession, root: str, k=S.K) -> DataFrame:
    """Each day's trending hashtags per language with their authors, busiest hour, first and most reposted post."""
    rows = S.feed_posts(spark, root)
    boards = S.stored(S.daily_language_boards(spark, root, k), "daily_boards")
    posts = S.stored(trends.board_posts(boards, rows), "board_posts")
    return trends.daily_trend_report(boards, posts, trends.repost_counts(rows), S.catalog(spark, root))


def repair_message_log(spark: SparkSession, root: str) -> DataFrame:
    """The relay's log with one valid message per tick, lost and broken ones rebuilt from the stored posts."""
    return S.stored(messages.repair_message_log(S.board_messages(spark, root), S.feed_posts(spark, root)), "message_log")


def stream_early_reposts(spark: SparkSession, root: str, within="6 hours", lateness=S.LATENESS) -> DataFrame:
    """Posts that take off: how often each was reposted in its first hours, reported by the streaming job."""
    work = new_work_dir(spark, "early-reposts")
    S._run(early.stream_early_reposts(spark, table_path(root, "feed_posts"), f"{work}/out", f"{work}/ckpt", within, lateness))
    return read_board_table(spark, f"{work}/out", "early_reposts")
