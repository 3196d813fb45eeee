"""Streaming and table-writing jobs against the batch queries, plus estimate quality."""

import os
import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tagwave.operators import graph as G
from tagwave.operators.boards import join_on
from tagwave.plans import batch as BJ
from tagwave.plans import standard


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def cut_off(spark, root):
    latest = standard.feed_posts(spark, root).agg(F.max("ingested_at")).first()[0]
    return latest - timedelta(minutes=10)


def feed_in(frame, scratch, name):
    """Add the rows of ``frame`` to the stream source below ``scratch`` as new files."""
    part, source = os.path.join(scratch, name), os.path.join(scratch, "in")
    frame.write.parquet(part)
    os.makedirs(source, exist_ok=True)
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(part, f), os.path.join(source, f"{name}-{f}"))
    return source


def test_batch_recompute_replaces_only_its_range_and_reruns_identically(spark, small, scratch):
    source = os.path.join(small, "feed_posts.parquet")
    BJ.batch_trend_boards(spark, source, scratch)
    full = spark.read.parquet(os.path.join(scratch, "boards")).select(*BJ.BOARD_COLUMNS).persist()
    mid = full.agg(F.expr("percentile_approx(window_end, 0.5)")).first()[0]
    BJ.batch_trend_boards(spark, source, scratch, start=mid, end=mid + timedelta(hours=3))
    again = spark.read.parquet(os.path.join(scratch, "boards")).select(*BJ.BOARD_COLUMNS)
    assert again.count() == full.count()
    assert again.exceptAll(full).count() == 0


def test_incremental_refresh_ends_equal_to_batch(spark, small, scratch):
    source = os.path.join(small, "feed_posts.parquet")
    days = BJ.incremental_board_refresh(spark, source, scratch)
    assert days
    assert BJ.incremental_board_refresh(spark, source, scratch) == []
    got = spark.read.parquet(os.path.join(scratch, "boards")).select("window_end", "lang", "rnk", "tag", "cnt")
    expected = standard.top_tags_by_language(spark, small)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_distinct_estimates_stay_within_bounds(spark, sf001):
    est = standard.approx_distinct_tags_per_window(spark, sf001)
    exact = standard.language_tag_counts(spark, sf001).groupBy("window_end", "lang").agg(F.count(F.lit(1)).alias("n"))
    joined = join_on(est, exact, ["window_end", "lang"], "full_outer").collect()
    assert all(r.n is not None and r.est_tags is not None for r in joined)
    assert all(abs(r.est_tags - r.n) <= 0.10 * r.n for r in joined)
    occ = standard.posts_with(spark, sf001, ("author_id",))
    tags = occ.select(F.to_date("ts").alias("day"), "author_id", F.explode(F.split("text", "[ \\t\\n\\x0B\\f\\r]+")).alias("tag"))
    exact_a = tags.where(F.col("tag").startswith("#")).groupBy("day", "tag").agg(F.countDistinct("author_id").alias("n"))
    est_a = standard.approx_distinct_authors_per_tag(spark, sf001)
    rows = est_a.join(exact_a, ["day", "tag"]).collect()
    assert len(rows) == exact_a.count()
    assert all(abs(r.est_authors - r.n) <= (1 if r.n <= 100 else 0.10 * r.n) for r in rows)


def test_components_match_brute_force(spark):
    rows = [(p, t) for p, ts in enumerate([["#a", "#b"], ["#a", "#b"], ["#b", "#c"], ["#x", "#y"], ["#x", "#y"], ["#q"]]) for t in ts]
    post_tags = spark.createDataFrame(rows, "post_id long, tag string")
    got = {(r.tag, r.component, r.size) for r in G.tag_clusters(G.cooccurrence_edges(post_tags, 2)).collect()}
    assert got == {("#a", "#a", 2), ("#b", "#a", 2), ("#x", "#x", 2), ("#y", "#x", 2)}


def exact_daily(spark, root):
    occ = standard.tags(spark, root, ("ts",)).select(F.to_date("ts").alias("day"), "tag")
    counts = {(r.day, r.tag): r.n for r in occ.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.day: r.n for r in occ.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    return counts, totals


@pytest.mark.parametrize("eps", [0.0001, 0.01])
def test_heavy_hitters_keep_their_bounds(spark, sf001, eps):
    phi = 0.02
    counts, totals = exact_daily(spark, sf001)
    got = {(r.day, r.tag): r.est_cnt for r in standard.approx_top_tags(spark, sf001, phi, eps).collect()}
    for (day, tag), true in counts.items():
        n = totals[day]
        if true >= phi * n:
            assert (day, tag) in got
        if true < (phi - eps) * n:
            assert (day, tag) not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= eps * totals[key[0]]


def test_heartbeat_keeps_ticks_coming_on_a_quiet_stream(spark, small):
    ticks = standard.stream_heartbeat_ticks(spark, small, size="10 seconds", slide="2 seconds").orderBy("window_end").collect()
    assert len(ticks) >= 4
    gaps = {(b.window_end - a.window_end).total_seconds() for a, b in zip(ticks, ticks[1:])}
    assert gaps == {2.0}
    assert all(t.is_empty == (t.n_entries == 0) for t in ticks)
    last_data = max(i for i, t in enumerate(ticks) if not t.is_empty)
    assert len(ticks) - 1 - last_data >= 3
    assert all(t.is_empty for t in ticks[last_data + 1:])
