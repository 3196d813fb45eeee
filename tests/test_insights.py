"""Cascades, losses, bursts, floods, merged boards, spellings and rank moves against plain-Python versions."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tagwave.operators import lateness, messages, reposts, trends
from tagwave.plans import insights, standard

from .frames import assert_same_rows, spark_rows
from .test_replays import replay_log

EPOCH = datetime(1970, 1, 1)
POSTS = ("post_id long, feed string, ingested_at timestamp, created_at timestamp, author_id long, lang string, text string, repost_of long")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def tags_of(text):
    return [t for t in re.split("[ \t\n\x0b\f\r]+", text or "") if t.startswith("#")]


def us(moment):
    return (moment.astimezone(timezone.utc).replace(tzinfo=None) - EPOCH) // timedelta(microseconds=1)


def ordered(rows):
    return sorted(rows, key=lambda row: [(x is None, str(x)) for x in row])


def same(frame, expected):
    assert_same_rows(ordered(spark_rows(frame)), ordered(expected))


def walked_cascades(posts):
    """Every chain followed step by step."""
    table, spread = {p.post_id: p for p in posts}, defaultdict(list)
    for post in posts:
        seen, at = [post.post_id], post.post_id
        while at in table and table[at].repost_of is not None and table[at].repost_of not in seen:
            at = table[at].repost_of
            seen.append(at)
        if at in table and table[at].repost_of is not None:
            at = min(seen[seen.index(table[at].repost_of):])
        if at != post.post_id:
            spread[at].append((seen.index(at), post))
    return [(
        root, root in table, len(them), max(steps for steps, _ in them), len({p.author_id for _, p in them}),
        min(p.ingested_at for _, p in them).isoformat(), max(p.ingested_at for _, p in them).isoformat(), sum(len(tags_of(p.text)) for _, p in them),
    ) for root, them in spread.items()]


def test_cascades_of_the_stored_posts(spark, folder):
    posts = standard.dedupe_posts(spark, folder)
    found = insights.repost_cascades(spark, folder)
    same(found, walked_cascades(posts.collect()))


def test_long_chains_self_reposts_and_loops(spark):
    at = datetime(2026, 3, 2)
    links = {i: i - 1 for i in range(1, 400)} | {1000: 1000, 1001: 1000, 1002: 1001}
    links |= {2000 + i: 2000 + (i + 1) % 7 for i in range(7)} | {2100: 2003, 2101: 2100} | {3000: 3001, 3001: 3000} | {4000: None, 4001: 9999, 4002: 4002}
    links |= {5000 + i: 5000 + i - 1 for i in range(1, 90)} | {5000: 5004}
    posts = spark.createDataFrame([
        (i, "f", at + timedelta(seconds=i % 50), None, i % 5, None, "#a #b x" if i % 3 else None, to) for i, to in links.items()], POSTS)
    same(reposts.repost_cascades(posts), walked_cascades(posts.collect()))
    assert reposts.repost_cascades(posts.where("false")).count() == 0


def sequential_losses(posts):
    rows, newest, found = sorted((p for p in posts if p.created_at), key=lambda p: p.ingested_at), None, defaultdict(Counter)
    waiting, last = [], None
    for p in rows:
        if p.ingested_at != last:
            newest, waiting, last = max([x for x in [newest, *waiting] if x is not None], default=None), [], p.ingested_at
        waiting.append(p.created_at)
        for delay in lateness.DELAYS:
            late = newest is not None and newest - p.created_at > timedelta(seconds=delay)
            found[p.feed, delay].update(rows=1, late=late, tags=late * len(tags_of(p.text)))
    return [(feed, delay, n["rows"], n["late"], n["tags"]) for (feed, delay), n in found.items()]


def test_losses_of_the_stored_posts(spark, folder):
    same(insights.watermark_losses(spark, folder), sequential_losses(standard.feed_posts(spark, folder).collect()))


def test_losses_with_equal_arrival_times(spark):
    pick, start = random.Random(4), datetime(2026, 3, 2)
    rows = [(i, pick.choice("ab"), start + timedelta(seconds=pick.randrange(60)), start + timedelta(seconds=pick.randrange(-4000, 80)), 1, None, "#x", None)
            for i in range(400)] + [(1, "c", start, None, 1, None, "#x", None)]
    posts = spark.createDataFrame(rows, POSTS)
    same(lateness.watermark_losses(posts, bucket="7 seconds"), sequential_losses(posts.collect()))


def test_bursts(spark, folder):
    posts = standard.feed_posts(spark, folder).select("ingested_at", "lang", "text").collect()
    hours = Counter((us(p.ingested_at) // 3_600_000_000, p.lang, tag) for p in posts for tag in tags_of(p.text))
    first, boards = min(us(p.ingested_at) for p in posts) // 3_600_000_000, defaultdict(list)
    for (hour, lang, tag), cnt in hours.items():
        if hour >= first + 24:
            before = sum(hours.get((hour - i, lang, tag), 0) for i in range(1, 25))
            boards[hour, lang].append((-24 * cnt / (before + 24), -cnt, tag, before))
    expected = [((EPOCH + timedelta(hours=hour)).isoformat(), lang, rnk, tag, -cnt, before, round(-score, 9))
                for (hour, lang), them in boards.items() for rnk, (score, cnt, tag, before) in enumerate(sorted(them)[:10], 1)]
    same(insights.trend_bursts(spark, folder), expected)


def floods_of(counts, least):
    totals, authors = Counter(), Counter()
    for (day, _, tag, author), n in counts.items():
        totals[day, tag] += n
        authors[day, tag, author] += n
    return {key: n for key, n in authors.items() if 2 * n > totals[key[:2]] and n >= least}


def test_floods_are_left_out(spark, folder):
    posts = standard.feed_posts(spark, folder).select("ingested_at", "lang", "text", "author_id").collect()
    counts = Counter(((EPOCH + timedelta(microseconds=us(p.ingested_at))).date().isoformat(), p.lang, tag, p.author_id) for p in posts for tag in tags_of(p.text))
    floods, tags, boards = floods_of(counts, 10), defaultdict(lambda: [0, 0]), defaultdict(list)
    assert floods
    for (day, lang, tag, author), n in counts.items():
        tags[day, lang, tag][(day, tag, author) in floods] += n
    for (day, lang, tag), (kept, removed) in tags.items():
        if kept:
            boards[day, lang].append((-kept, tag, removed))
    same(insights.flood_free_boards(spark, folder), [
        (day, lang, rnk, tag, -kept, removed) for (day, lang), them in boards.items() for rnk, (kept, tag, removed) in enumerate(sorted(them)[:10], 1)])
    stored = insights.author_tag_counts(spark, folder)
    same(trends.tag_floods(stored), [(*key, n) for key, n in floods.items()])


def merged(boards):
    """``boards``: message id, feed, tick and entries."""
    ticks, found = defaultdict(dict), []
    for msg_id, feed, tick, entries in sorted(boards, key=lambda x: x[0]):
        ticks[tick].setdefault(feed, entries)
    for tick, feeds in ticks.items():
        lists = [(dict(reversed(entries)), min((n for _, n in entries), default=0) if len(entries) >= 10 else 0) for entries in feeds.values()]
        sums = {tag: (sum(own.get(tag, 0) for own, _ in lists), sum(own.get(tag, hidden) for own, hidden in lists)) for own, _ in lists for tag in own}
        board = sorted(sums.items(), key=lambda x: (-x[1][0], x[0]))[:10]
        found += [(tick, rnk, tag, low, high, len(feeds)) for rnk, (tag, (low, high)) in enumerate(board, 1)]
    return found


def test_merged_boards_of_the_log(spark, folder):
    boards = [x for x in replay_log(standard.board_messages(spark, folder).collect())[0] if x[0].channel == "global"]
    expected = merged([(r.msg_id, r.feed, r.sent_at.isoformat(), entries) for r, _, _, entries in boards])
    same(insights.merge_feed_boards(spark, folder), expected)


def test_merged_boards_with_repeats_short_and_empty_ones(spark):
    tick, pick = datetime(2026, 3, 2), random.Random(6)
    rows = [(i, f"f{i % 5}", "global", tick + timedelta(minutes=i // 9), [(f"#{pick.randrange(14)}", pick.randrange(3, 40)) for _ in range(size)])
            for i, size in enumerate([0, 10, 3, 10, 12, 10, 9, 10, 0] * 4)]
    boards = spark.createDataFrame(rows, "msg_id long, feed string, channel string, sent_at timestamp, entries array<struct<tag: string, cnt: long>>")
    same(messages.merge_feed_boards(boards), merged([(i, feed, at.isoformat(), entries) for i, feed, _, at, entries in rows]))


def spelled(totals):
    groups = defaultdict(list)
    for tag, cnt in totals.items():
        end = len(tag)
        while end > 1 and tag[end - 1] != "_" and unicodedata.category(tag[end - 1])[0] not in "LMN":
            end -= 1
        groups[tag[:end].lower()].append((-cnt, tag))
    return [(tag, min(them)[1], -cnt, len(them), -sum(n for n, _ in them)) for them in groups.values() for cnt, tag in them]


def test_spellings(spark, folder):
    totals = Counter(tag for p in standard.feed_posts(spark, folder).select("text").collect() for tag in tags_of(p.text))
    same(insights.tag_spellings(spark, folder), spelled(totals))


def test_spellings_of_marks_signs_and_special_letters(spark):
    tags = ["#", "#,", "##", "##ab", "#Ab", "#AB", "#ab,", "#ab…", "#ab_", "#ab ", "#Straße", "#STRASSE", "#İstanbul", "#istanbul", "#ΟΔΟΣ", "#οδος",
            "#ΟΔΟΣ!", "#é", "#É.", "#é", "#ａｂ", "#ab", "#1२", "#x🙂", "#X", "#" + "!" * 20_000 + "a!", "#नि", "#𐐀", "#𐐨"]
    totals = {tag: 1 + i % 3 for i, tag in enumerate(tags)}
    same(trends.tag_spellings(spark.createDataFrame(list(totals.items()), "tag string, cnt long")), spelled(totals))


def test_rank_moves(spark, folder):
    boards, best = defaultdict(dict), {}
    for r in standard.top_tags_by_language(spark, folder).collect():
        boards[r.lang, r.window_end][r.tag] = r.rnk
    last = {}
    for (lang, tick), board in sorted(boards.items(), key=lambda x: x[0][1]):
        for tag, rnk in board.items():
            rise = last.get(lang, {}).get(tag, 0) - rnk
            if rise > best.get((lang, tag), (0,))[0]:
                best[lang, tag] = (rise, tick.isoformat(), rise + rnk, rnk)
        last[lang] = board
    assert best
    same(insights.board_rank_moves(spark, folder), [(*key, *move) for key, move in best.items()])


def test_no_rows(spark):
    none = spark.createDataFrame([], POSTS)
    assert lateness.watermark_losses(none).count() == 0
    assert trends.tag_spellings(none.select(F.col("text").alias("tag"), F.lit(1).alias("cnt"))).count() == 0
