"""Author influence, related tags, language flow, outages, trend reports and the repaired log against plain-Python versions."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest

from tagwave.operators import flows, graph, influence, lateness
from tagwave.plans import insights, standard

from .test_insights import POSTS, folder, same, tags_of, us


def exact_scores(posts, damping=0.85):
    """PageRank by solving the whole system of equations."""
    authors = sorted({p.author_id for p in posts})
    place, by_id = {a: i for i, a in enumerate(authors)}, {p.post_id: p.author_id for p in posts}
    w = np.zeros((len(authors), len(authors)))
    for p in posts:
        if p.repost_of in by_id and by_id[p.repost_of] != p.author_id:
            w[place[p.author_id], place[by_id[p.repost_of]]] += 1
    given, n = w.sum(axis=1, keepdims=True), len(authors)
    flow = np.where(given > 0, w / np.maximum(given, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - damping * flow.T, np.full(n, (1 - damping) / n))
    return {a: (scores[i], int(w[:, i].sum())) for a, i in place.items()}


def check_scores(found, posts):
    rows, expected = {r.author_id: (r.score, r.reposts) for r in found.collect()}, exact_scores(posts)
    assert rows.keys() == expected.keys() and abs(sum(s for s, _ in rows.values()) - 1) < 1e-3
    for author, (score, reposts) in expected.items():
        assert rows[author][1] == reposts and abs(rows[author][0] - score) <= 1e-3 * score


def test_influence_of_the_stored_authors(spark, folder):
    check_scores(insights.author_influence(spark, folder), standard.dedupe_posts(spark, folder).collect())


def test_influence_in_rings_own_reposts_and_missing_posts(spark):
    links = {i: (i % 4, None) for i in range(8)} | {10: (0, 1), 11: (1, 2), 12: (2, 0), 13: (3, 3), 14: (9, 99), 15: (1, 0), 16: (7, 10), 17: (8, 17)}
    posts = spark.createDataFrame([(i, "f", None, None, author, None, None, to) for i, (author, to) in links.items()], POSTS)
    check_scores(influence.author_influence(posts), posts.collect())
    alone = influence.author_influence(posts.where("repost_of is null"))
    assert {round(r.score, 9) for r in alone.collect()} == {0.25}
    assert influence.author_influence(posts.where("false")).count() == 0


def paired_tags(rows, min_posts, k):
    held = defaultdict(set)
    for post, tag in rows:
        held[tag].add(post)
    for tag, posts in held.items():
        others = [(len(posts & p) / len(posts | p), len(posts & p), other) for other, p in held.items() if other != tag and len(posts & p) >= min_posts]
        for i, (share, both, other) in enumerate(sorted(others, key=lambda x: (-x[0], -x[1], x[2]))[:k], 1):
            yield tag, i, other, both, round(share, 9)


def test_related_tags(spark, folder):
    rows = [(p.post_id, t) for p in standard.feed_posts(spark, folder).collect() for t in tags_of(p.text)]
    same(insights.related_tags(spark, folder), list(paired_tags(rows, 3, 10)))
    few = [(i, t) for i in range(6) for t in "abcd"[: i % 4 + 1]] + [(0, "a")] * 5
    same(graph.related_tags(spark.createDataFrame(few, "post_id long, tag string"), 1, 2), list(paired_tags(few, 1, 2)))


def walked_flow(rows):
    reached, lags = {}, defaultdict(list)
    for at, lang, tag in rows:
        langs = reached.setdefault(tag, {})
        langs[lang] = min(langs.get(lang, at), at)
    for langs in reached.values():
        home = min(langs, key=lambda x: (langs[x], x is None, x or ""))
        for lang in langs.keys() - {home}:
            lags[home, lang].append(langs[lang] - langs[home])
    return [(*pair, len(them), round(median(them) / 1e6, 9)) for pair, them in lags.items()]


def test_language_trend_flow(spark, folder):
    rows = [(us(p.ingested_at), p.lang, t) for p in standard.feed_posts(spark, folder).collect() for t in tags_of(p.text)]
    same(insights.language_trend_flow(spark, folder), walked_flow(rows))


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_medians_of_few_many_and_equal_values(spark, width):
    groups = {"one": [7], "two": [1, 10], "equal": [4] * 9, "split": [0, 0, 0, 9, 9, 9], None: list(range(100)), "late": [5, 1, 2, 900, 3]}
    values = spark.createDataFrame([(g, v) for g, them in groups.items() for v in them], "g string, v long")
    same(flows.medians(values, ["g"], "v", width), [(g, len(them), float(median(them))) for g, them in groups.items()])


def watched_outages(posts, gap):
    feeds = defaultdict(list)
    for p in posts:
        feeds[p.feed].append(p)
    for feed, rows in feeds.items():
        times = sorted({p.ingested_at for p in rows})
        for start, end in zip(times, times[1:]):
            if end - start > gap:
                held = [p for p in rows if p.created_at and start < p.created_at < end <= p.ingested_at]
                yield (feed, start.isoformat(), end.isoformat(), len(held), len({p.post_id for p in held}), sum(len(tags_of(p.text)) for p in held),
                       max((p.ingested_at.isoformat() for p in held), default=None))


def test_feed_outages(spark, folder):
    posts = standard.feed_posts(spark, folder).collect()
    expected = list(watched_outages(posts, timedelta(minutes=10)))
    assert any(row[3] for row in expected)
    same(insights.feed_outages(spark, folder), expected)


def test_outages_of_exactly_the_gap_and_rows_held_for_long(spark):
    start, minute = datetime(2026, 3, 2), timedelta(minutes=1)
    times = [(0, 0), (10, 9), (21, 15), (21, 10), (21, 21), (22, 22), (60, 40), (61, 12), (200, 50), (200, None), (201, 300)]
    posts = spark.createDataFrame(
        [(i // 2, "f", start + minute * at, None if made is None else start + minute * made, 1, None, "#a #b", None) for i, (at, made) in enumerate(times)], POSTS)
    same(lateness.feed_outages(posts), list(watched_outages(posts.collect(), 10 * minute)))


def explained_trends(boards, posts, names):
    reposts = defaultdict(set)
    for p in posts:
        if p.repost_of is not None and p.repost_of != p.post_id:
            reposts[p.repost_of].add(p.post_id)
    behind = defaultdict(list)
    for p in posts:
        for tag in tags_of(p.text):
            behind[p.ingested_at.date(), p.lang, tag].append(p)
    for b in boards:
        rows = behind[b.day, b.lang, b.tag]
        hours = Counter(p.ingested_at.replace(minute=0, second=0, microsecond=0) for p in rows)
        peak = min(hours, key=lambda h: (-hours[h], h))
        top = min((-len(reposts[p.post_id]), p.post_id) for p in rows)
        yield (b.day.isoformat(), b.lang, b.rnk, b.tag, b.cnt, names.get(b.lang), len({p.author_id for p in rows}), peak.isoformat(), hours[peak],
               min((p.ingested_at, p.post_id) for p in rows)[1], top[1], -top[0])


def test_daily_trend_report(spark, folder):
    names = {r.lang: r.name for r in standard.catalog(spark, folder).collect()}
    boards = standard.daily_language_boards(spark, folder).collect()
    same(insights.daily_trend_report(spark, folder), list(explained_trends(boards, standard.feed_posts(spark, folder).collect(), names)))


def ranked(tags):
    return [{"tag": t, "count": n} for t, n in sorted(Counter(tags).items(), key=lambda x: (-x[1], x[0]))[:10]]


def sent_payload(posts, channel):
    if channel == "global":
        return ranked(t for p in posts for t in tags_of(p.text))
    boards = [{"lang": lang, "topTags": ranked(t for p in posts if p.lang == lang for t in tags_of(p.text))} for lang in {p.lang for p in posts}]
    return sorted((b for b in boards if b["topTags"]), key=lambda b: (b["lang"] is None, b["lang"] or ""))


def test_repaired_log(spark, folder):
    tick = lambda r: (r.feed, r.channel, r.sent_at)
    log = standard.dedupe_board_messages(spark, folder).collect()
    invalid = {r.msg_id for r in standard.relay_message_quarantine(spark, folder).collect()}
    lost = {(r.feed, r.channel, r.missing_at) for r in standard.message_gaps(spark, folder).collect()}
    valid = {}
    for r in sorted((r for r in log if r.msg_id not in invalid), key=lambda r: r.msg_id):
        valid.setdefault(tick(r), r)
    posts = standard.feed_posts(spark, folder).collect()
    repaired = insights.repair_message_log(spark, folder).collect()
    assert sorted(map(tick, repaired)) == sorted({tick(r) for r in standard.board_messages(spark, folder).collect()} | lost)
    for r in repaired:
        kept = valid.get(tick(r))
        assert r.rebuilt == (kept is None) and r.msg_id == (kept.msg_id if kept else None)
        window = [p for p in posts if p.feed == r.feed and r.sent_at - timedelta(minutes=1) <= p.ingested_at < r.sent_at] if r.rebuilt else []
        assert json.loads(r.payload) == (json.loads(kept.payload) if kept else sent_payload(window, r.channel))
    assert any(r.rebuilt for r in repaired)


def counted_early(posts, newest, within, lateness):
    for p in posts:
        them = [r for r in posts if r.repost_of == p.post_id != r.post_id and p.ingested_at <= r.ingested_at < p.ingested_at + within]
        if them and p.ingested_at + within <= newest - lateness:
            yield p.post_id, p.ingested_at.isoformat(), len(them), len({r.author_id for r in them}), max(r.ingested_at for r in them).isoformat()


def test_early_reposts_of_the_stored_posts(spark, folder):
    posts, reposted = standard.dedupe_posts(spark, folder).collect(), defaultdict(list)
    for p in posts:
        reposted[p.repost_of].append(p)
    newest = max(p.ingested_at for p in standard.feed_posts(spark, folder).collect())
    hours, late = timedelta(hours=6), timedelta(minutes=10)
    expected = [row for p in posts for row in counted_early([p, *(r for r in reposted[p.post_id] if r != p)], newest, hours, late) if row[0] == p.post_id]
    assert expected
    same(insights.stream_early_reposts(spark, folder), expected)
