"""Jobs finish what they begin: whole components, emptied days, whole JSON payloads, one scan for both boards."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from tagwave.operators import graph as G
from tagwave.operators.boards import board_changes
from tagwave.operators.messages import parse_messages, whole_json
from tagwave.plans import batch as BJ
from tagwave.plans import standard


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("b"), (F.col("id") + 1).alias("a"))
    apart = edges.union(spark.createDataFrame([(1001, 1000), (1000, 1001), (2000, 2000)], "b long, a long"))
    got = {r.node: r.component for r in G.connected_components(apart).collect()}
    assert got == {n: 0 for n in range(301)} | {1000: 1000, 1001: 1000, 2000: 2000}
    assert G.connected_components(edges.where("false")).count() == 0


def test_a_recompute_clears_days_that_lost_their_rows(spark, scratch):
    table, day = os.path.join(scratch, "boards"), 86_400_000_000
    rows = spark.createDataFrame([(datetime(1970, 1, d, 12), d) for d in (2, 3, 4)], "window_end timestamp, cnt long")
    BJ.replace_windows(spark, rows, table, os.path.join(scratch, "s1"), 0, 9 * day)
    BJ.replace_windows(spark, rows.where("false"), table, os.path.join(scratch, "s2"), 2 * day, 3 * day)
    assert sorted(r.cnt for r in spark.read.parquet(table).collect()) == [2, 4]


def test_text_behind_a_json_value_makes_it_malformed(spark):
    good = ["[]", ' [{"tag": "#a", "count": 1}] ', "{}", "3"]
    bad = ["[] trailing", "1,2", "[1]], [2", '{"a":1}}', "[1", "", None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "t string").select("t", whole_json(F.col("t")).isNotNull().alias("ok"))
    assert {r.t for r in rows.where("ok").collect()} == set(good)


def test_a_repeated_extra_field_is_ignored(spark):
    payload = '[{"tag": "#a", "count": 2, "x": 1, "x": 2}]'
    row = (1, "f", "global", datetime(2026, 1, 1), datetime(2026, 1, 1), payload)
    log = spark.createDataFrame([row], "msg_id long, feed string, channel string, sent_at timestamp, received_at timestamp, payload string")
    boards, quarantine = parse_messages(log)
    assert (boards.count(), quarantine.count()) == (1, 0)


def test_boards_meet_their_neighbours_across_hours(spark):
    days = [(None, 1, "#a"), (None, 3, "#a"), (None, 4, "#b"), ("en", 1, "#c"), ("en", 2, "#c")]
    rows = [(datetime(2026, 1, d), lang, tag, 1, 5) for lang, d, tag in days]
    boards = spark.createDataFrame(rows, "window_end timestamp, lang string, tag string, rnk long, cnt long")
    got = {(r.lang, r.window_end.day, r.tag, r.change) for r in board_changes(boards, ("lang",)).collect()}
    assert got == {
        (None, 1, "#a", "enter"), (None, 3, "#a", "update"), (None, 4, "#b", "enter"), (None, 4, "#a", "exit"),
        ("en", 1, "#c", "enter"), ("en", 2, "#c", "update"),
    }


def test_posts_read_in_separate_batches_land_in_separate_windows(spark, data_root, scratch):
    posts = standard.feed_posts(spark, os.path.join(data_root, "sf0.001"))
    posts.repartition(2).write.parquet(os.path.join(scratch, "feed_posts.parquet"))
    boards = standard.arrival_clock_boards(spark, scratch, "1 millisecond", "1 millisecond", max_files=1)
    assert boards.select("window_end").distinct().count() == 2


def test_both_boards_come_from_one_scan(spark, data_root):
    boards = standard.scoped_boards(spark, os.path.join(data_root, "sf0.001"))
    plan = boards._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
