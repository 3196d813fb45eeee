"""Edge cases of tokens, windows, ties, nulls and the idle rule, on rows built here."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tagwave.operators import boards as B
from tagwave.operators import counts as C
from tagwave.operators import messages as M
from tagwave.operators import monitor as MON
from tagwave.operators import ranking as R
from tagwave.operators import series as S
from tagwave.operators import tokens as TK

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
POSTS = "post_id long, ts timestamp, lang string, text string"


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def edge_posts(spark):
    rows = [
        (1, at(0), "en", "#a #a #b"),
        (2, at(4.999), "en", " #A\t#a, x#b"),
        (3, at(5), "ja", "#a　#b #"),
        (4, at(30), "und", "＃a no tags"),
        (5, at(59), None, "#b"),
        (6, at(60), "en", "#b\n#c"),
        (7, at(61), "en", None),
        (8, at(200), "th", "#z"),
    ]
    return spark.createDataFrame(rows, POSTS)


def board(spark, df, end_s):
    rows = df.where(F.col("window_end") == F.lit(at(end_s))).orderBy("rnk").collect()
    return [(r.tag, r.cnt) for r in rows]


def test_global_boards_follow_token_and_window_rules(spark):
    tags = TK.tag_occurrences(edge_posts(spark), ("ts", "lang"))
    boards = R.top_tags(C.tag_counts(tags), 10).persist()
    assert board(spark, boards, 5) == [("#a", 2), ("#A", 1), ("#a,", 1), ("#b", 1)]
    assert board(spark, boards, 60) == [("#a", 2), ("#b", 2), ("#", 1), ("#A", 1), ("#a,", 1), ("#a　#b", 1)]
    assert board(spark, boards, 65) == [("#b", 2), ("#", 1), ("#a　#b", 1), ("#c", 1)]
    for end in range(125, 201, 5):
        assert board(spark, boards, end) == []
    for end in range(205, 261, 5):
        assert board(spark, boards, end) == [("#z", 1)]


def test_language_counts_sum_to_global_counts(spark):
    tags = TK.tag_occurrences(edge_posts(spark), ("ts", "lang"))
    by_lang = C.global_from_language_counts(C.language_tag_counts(tags))
    direct = C.tag_counts(tags)
    assert sorted(by_lang.collect()) == sorted(direct.collect())


def test_each_occurrence_lies_in_size_over_slide_windows(spark):
    tags = TK.tag_occurrences(edge_posts(spark), ("ts", "lang"))
    total = C.tag_counts(tags).agg(F.sum("cnt")).first()[0]
    assert total == tags.count() * 12


def test_tokens_positions_and_null_text(spark):
    toks = TK.tokenize_posts(edge_posts(spark)).where(F.col("post_id") == 2).orderBy("pos").collect()
    assert [(r.pos, r.token) for r in toks] == [(1, "#A"), (2, "#a,"), (3, "x#b")]
    assert TK.tokenize_posts(edge_posts(spark)).where(F.col("post_id") == 7).count() == 0
    tags = TK.extract_tags(edge_posts(spark)).where(F.col("post_id") == 3).collect()
    assert [(r.pos, r.tag) for r in tags] == [(1, "#a　#b"), (2, "#")]


def test_ties_break_by_code_point_and_null_language_is_a_group(spark):
    rows = [(i, at(1), None, t) for i, t in enumerate(["#b", "#a", "#é", "#B"])]
    boards = R.top_tags_by_language(
        C.language_tag_counts(TK.tag_occurrences(spark.createDataFrame(rows, POSTS))), 3
    )
    first = boards.where(F.col("window_end") == F.lit(at(5))).orderBy("rnk").collect()
    assert [(r.lang, r.tag, r.rnk) for r in first] == [(None, "#B", 1), (None, "#a", 2), (None, "#b", 3)]


def idle_ticks(spark, pattern):
    rows = [("f", at(5 * (i + 1)), ch == "E") for i, ch in enumerate(pattern)]
    return spark.createDataFrame(rows, "feed string, window_end timestamp, is_empty boolean")


def brute_idle(pattern, limit=3):
    n, out = 0, []
    for i, ch in enumerate(pattern, 1):
        if n > limit:
            out.append(i)
            n = 0
        elif ch == "E":
            n += 1
    return out


def test_idle_rule_examples_and_chunked_fold(spark):
    cases = {"EEEE": [], "EEEEN": [5], "ENENENEN": [8], "EEEEEEEEEE": [5, 10]}
    long_case = "".join("E" if (i * 7) % 5 else "N" for i in range(400))
    cases[long_case] = brute_idle(long_case)
    for pattern, expected in cases.items():
        for chunk in (10_000_000, 86_400_000_000):
            alerts = MON.idle_alerts(idle_ticks(spark, pattern), ["feed"], ["window_end"], chunk_us=chunk)
            got = [r.window_end for r in alerts.orderBy("alert_no").collect()]
            assert got == [at(5 * i).replace(tzinfo=None) for i in expected], (pattern, chunk)


def test_board_changes_and_latest_boards(spark):
    rows = [
        (at(5), "en", 1, "#a", 3), (at(5), "en", 2, "#b", 1),
        (at(15), "en", 1, "#b", 4), (at(15), "en", 2, "#c", 2),
        (at(10), None, 1, "#x", 1),
    ]
    boards = spark.createDataFrame(rows, "window_end timestamp, lang string, rnk long, tag string, cnt long")
    changes = {(r.window_end.second, r.lang, r.tag): r.change for r in B.board_changes(boards, ("lang",)).collect()}
    assert changes == {
        (5, "en", "#a"): "enter", (5, "en", "#b"): "enter",
        (15, "en", "#b"): "update", (15, "en", "#c"): "enter", (15, "en", "#a"): "exit",
        (10, None, "#x"): "enter",
    }
    first_us = int(at(5).timestamp() * 1e6)
    held = B.latest_boards(boards, first_us, first_us + 15_000_000, 5_000_000).collect()
    at_20 = sorted((r.lang or "", r.tag, r.as_of.second) for r in held if r.window_end.second == 20)
    assert at_20 == [("", "#x", 10), ("en", "#b", 15), ("en", "#c", 15)]
    at_10 = sorted((r.lang or "", r.tag) for r in held if r.window_end.second == 10)
    assert at_10 == [("", "#x"), ("en", "#a"), ("en", "#b")]


def test_hold_series_matches_brute_force(spark):
    rows = [("k", at(0.5), 1), ("k", at(0.5), 4), ("k", at(3), None), ("k", at(3.2), 7), ("j", at(2), 9), ("j", at(2), 9)]
    samples = spark.createDataFrame(rows, "series_key string, observed_at timestamp, value long")
    first_us = int(at(0).timestamp() * 1e6)
    got = sorted((r.series_key, r.ts.second, r.value) for r in S.hold_series(samples, first_us, first_us + 5_000_000, 1_000_000).collect())
    assert got == [("j", 2, 9), ("j", 3, 9), ("j", 4, 9), ("j", 5, 9),
                   ("k", 1, 4), ("k", 2, 4), ("k", 3, 4), ("k", 4, 7), ("k", 5, 7)]
    last2 = S.hold_series(samples, first_us, first_us + 5_000_000, 1_000_000, last_n=2).where("series_key = 'k'")
    assert sorted(r.ts.second for r in last2.collect()) == [4, 5]


def test_message_validation(spark):
    # Made-up relay log rows: valid, string count, null tag, truncated, null, by-language.
    rows = [
        (1, "f", "global", at(5), at(5.1), '[{"tag":"#a","count":3},{"tag":"#b","count":2,"x":1}]'),
        (2, "f", "global", at(10), at(10.1), '[{"tag":"#a","count":"3"}]'),
        (3, "f", "global", at(15), at(15.1), '[{"tag":null,"count":1}]'),
        (4, "f", "global", at(20), at(20.1), '[{"tag":"#a","cou'),
        (5, "f", "global", at(25), at(25.1), None),
        (6, "f", "by_lang", at(25), at(25.2), '[{"lang":"en","topTags":[{"tag":"#a","count":1}]},{"lang":null,"topTags":[]}]'),
        (6, "f", "by_lang", at(25), at(26.0), '[]'),
    ]
    log = spark.createDataFrame(rows, "msg_id long, feed string, channel string, sent_at timestamp, received_at timestamp, payload string")
    entries, quarantine = M.relay_message_ingest(log)
    assert sorted((r.msg_id, r.board_no, r.rnk, r.lang, r.tag, r.cnt) for r in entries.collect()) == [
        (1, 1, 1, None, "#a", 3), (1, 1, 2, None, "#b", 2), (6, 1, 1, "en", "#a", 1)
    ]
    assert sorted(r.msg_id for r in quarantine.collect()) == [2, 3, 4, 5]


def test_idle_fold_continues_from_a_carried_state(spark):
    pattern = "".join("E" if (i * 7) % 5 else "N" for i in range(300))
    whole = brute_idle(pattern)
    ticks = idle_ticks(spark, pattern)
    cut = at(5 * 150)
    first = ticks.where(F.col("window_end") <= F.lit(cut))
    rest = ticks.where(F.col("window_end") > F.lit(cut))
    state = MON.idle_state_after(first, ["feed"], ["window_end"], chunk_us=60_000_000)
    a = MON.idle_alerts(first, ["feed"], ["window_end"], chunk_us=60_000_000).collect()
    b = MON.idle_alerts(rest, ["feed"], ["window_end"], chunk_us=60_000_000, start=state).collect()
    got = sorted(r.window_end for r in a + b)
    assert got == [at(5 * i).replace(tzinfo=None) for i in whole]
