"""Queries checked against plain-Python replays of the same tables."""

import json
from collections import defaultdict
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tagwave.plans import standard


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_payloads_render_the_boards(spark, folder):
    sf001 = folder
    glob = defaultdict(list)
    for r in standard.top_tags(spark, sf001).collect():
        glob[r.window_end].append((r.rnk, r.tag, r.cnt))
    payloads = {r.window_end: json.loads(r.payload) for r in standard.global_payload(spark, sf001).collect()}
    assert set(glob) <= set(payloads)
    for tick, body in payloads.items():
        expected = [{"tag": t, "count": c} for _, t, c in sorted(glob.get(tick, []))]
        assert body == expected
    ends = sorted(payloads)
    assert all((b - a).total_seconds() == 5 for a, b in zip(ends, ends[1:]))
    by_lang = defaultdict(lambda: defaultdict(list))
    for r in standard.top_tags_by_language(spark, sf001).collect():
        by_lang[r.window_end][r.lang].append((r.rnk, r.tag, r.cnt))
    messages = {r.window_end: json.loads(r.payload) for r in standard.language_payload(spark, sf001).collect()}
    assert set(messages) == set(by_lang)
    for tick, body in messages.items():
        langs = sorted(by_lang[tick], key=lambda x: (x is None, x or ""))
        expected = [
            {"lang": lang, "topTags": [{"tag": t, "count": c} for _, t, c in sorted(by_lang[tick][lang])]}
            for lang in langs
        ]
        assert body == expected


def valid_entry(e):
    return (
        isinstance(e, dict)
        and isinstance(e.get("tag"), str)
        and type(e.get("count")) is int
        and e["count"] >= 0
    )


def replay_log(rows):
    """Earliest copy per msg_id, validated and parsed as plain Python."""
    first = {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.payload is not None, r.payload or "")):
        first.setdefault(r.msg_id, r)
    boards, bad = [], set()
    for mid, r in first.items():
        try:
            body = json.loads(r.payload) if r.payload is not None else None
        except ValueError:
            body = None
        ok = isinstance(body, list)
        if ok and r.channel == "global":
            ok = all(valid_entry(e) for e in body)
            parsed = [(1, None, body)] if ok else []
        elif ok and r.channel == "by_lang":
            ok = all(
                isinstance(b, dict) and "lang" in b and (b["lang"] is None or isinstance(b["lang"], str))
                and isinstance(b.get("topTags"), list) and all(valid_entry(e) for e in b["topTags"])
                for b in body
            )
            parsed = [(i + 1, b["lang"], b["topTags"]) for i, b in enumerate(body)] if ok else []
        else:
            ok = False
        if not ok:
            bad.add(mid)
            continue
        for board_no, lang, entries in parsed:
            boards.append((r, board_no, lang, [(e["tag"], e["count"]) for e in entries]))
    return boards, bad


def test_relay_log_replays(spark, folder):
    sf001 = folder
    rows = standard.board_messages(spark, sf001).collect()
    boards, bad = replay_log(rows)
    entries = sorted(
        (r.msg_id, b, i + 1, r.feed, r.channel, lang, t, c)
        for r, b, lang, es in boards for i, (t, c) in enumerate(es)
    )
    got = sorted(
        (r.msg_id, r.board_no, r.rnk, r.feed, r.channel, r.lang, r.tag, r.cnt)
        for r in standard.relay_message_ingest(spark, sf001).collect()
    )
    assert got == entries
    assert {r.msg_id for r in standard.relay_message_quarantine(spark, sf001).collect()} == bad

    held = {}
    for r, b, lang, es in sorted(
        (x for x in boards if x[0].channel == "by_lang"), key=lambda x: (x[0].received_at, x[0].msg_id, x[1])
    ):
        held[(r.feed, lang)] = (r.msg_id, es)
    expected = sorted(
        (feed, lang or "", i + 1, t, c, mid) for (feed, lang), (mid, es) in held.items() for i, (t, c) in enumerate(es)
    )
    got = sorted(
        (r.feed, r.lang or "", r.rnk, r.tag, r.cnt, r.msg_id) for r in standard.message_latest_boards(spark, sf001).collect()
    )
    assert got == expected

    changes = []
    prev = {}
    for r, _, _, es in sorted(
        (x for x in boards if x[0].channel == "global" and len(x[3]) == 10), key=lambda x: (x[0].received_at, x[0].msg_id)
    ):
        cur = {}
        for i, (t, c) in enumerate(es):
            cur.setdefault(t, (i + 1, c))
        before = prev.get(r.feed)
        for t, (k, c) in cur.items():
            p = before.get(t) if before else None
            changes.append((r.feed, r.msg_id, t, "update" if p else "enter", k, c, p[0] if p else None, p[1] if p else None))
        if before:
            changes += [(r.feed, r.msg_id, t, "exit", None, None, k, c) for t, (k, c) in before.items() if t not in cur]
        prev[r.feed] = cur
    got = [tuple(r) for r in standard.message_board_changes(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(changes, key=str)


def fold(flags, limit=3):
    n, out = 0, []
    for i, empty in enumerate(flags):
        if n > limit:
            out.append(i)
            n = 0
        elif empty:
            n += 1
    return out


def test_idle_rules_match_a_sequential_fold(spark, folder):
    sf001 = folder
    ticks = defaultdict(list)
    for r in standard.tick_status(spark, sf001).collect():
        ticks[r.feed].append((r.window_end, r.is_empty))
    expected = set()
    for feed, seq in ticks.items():
        seq.sort()
        for no, i in enumerate(fold([e for _, e in seq]), 1):
            expected.add((feed, no, seq[i][0]))
    got = {(r.feed, r.alert_no, r.window_end) for r in standard.idle_alerts(spark, sf001).collect()}
    assert got == expected

    msgs = defaultdict(list)
    for r in standard.board_messages(spark, sf001).where(F.col("channel") == "global").collect():
        try:
            body = json.loads(r.payload) if r.payload is not None else None
        except ValueError:
            body = None
        if isinstance(body, list):
            msgs[r.feed].append((r.received_at, r.msg_id, len(body) == 0))
    expected = set()
    for feed, seq in msgs.items():
        seq.sort()
        for no, i in enumerate(fold([e for _, _, e in seq]), 1):
            expected.add((feed, no, seq[i][1], seq[i][0]))
    got = {(r.feed, r.alert_no, r.msg_id, r.received_at) for r in standard.relay_idle_watchdog(spark, sf001).collect()}
    assert got == expected


def test_table_page_replay(spark, sf001):
    page = standard.table_page_boards(spark, sf001).collect()
    at = max(r.as_of for r in page if r.panel == "global")
    glob = {r.rnk: (r.tag, r.cnt) for r in standard.top_tags(spark, sf001).collect() if r.window_end == at}
    lang_rows = [r for r in standard.top_tags_by_language(spark, sf001).collect() if r.window_end <= at]
    newest = {}
    for r in lang_rows:
        newest[r.lang] = max(newest.get(r.lang, r.window_end), r.window_end)
    entries = {(r.lang, r.window_end, r.rnk): (r.tag, r.cnt) for r in lang_rows}
    excluded = {r.lang for r in standard.lang_list(spark, sf001, "excluded").collect()}
    shown = {r.lang: r.name for r in standard.catalog(spark, sf001).collect() if r.lang not in excluded}
    expected = set()
    for slot in range(1, 11):
        tag, cnt = glob.get(slot, (None, None))
        expected.add(("global", slot, None, tag, cnt, at))
        for lang, name in shown.items():
            as_of = newest.get(lang)
            entry = entries.get((lang, as_of, slot), (None, None))
            expected.add((lang, slot, name, entry[0], entry[1], as_of))
    got = {(r.panel, r.slot, r.name, r.tag, r.cnt, r.as_of) for r in page}
    assert len(page) == 10 * (len(shown) + 1)
    assert got == expected


def test_chart_page_replay(spark, sf001):
    featured = {r.lang: r.position for r in standard.lang_list(spark, sf001, "featured").collect()}
    panels = defaultdict(lambda: defaultdict(dict))
    for r in standard.top_tags(spark, sf001).collect():
        panels["all"][r.window_end][r.tag] = (r.rnk, r.cnt)
    for r in standard.top_tags_by_language(spark, sf001).collect():
        if r.lang in featured:
            panels[r.lang][r.window_end][r.tag] = (r.rnk, r.cnt)
    expected = set()
    for panel, boards in panels.items():
        position = 0 if panel == "all" else featured[panel]
        prev = None
        for end in sorted(boards):
            cur = boards[end]
            if len(cur) != 10:
                continue
            scale = max(5, max(c for _, c in cur.values()))
            for tag, (k, c) in cur.items():
                p = prev.get(tag) if prev else None
                expected.add((end, panel, tag, position, "update" if p else "enter", c, k,
                              p[1] if p else None, p[0] if p else None, scale, round(c / scale, 9)))
            for tag, (k, c) in (prev or {}).items():
                if tag not in cur:
                    expected.add((end, panel, tag, position, "exit", None, None, c, k, scale, None))
            prev = cur
    got = {
        (r.window_end, r.panel, r.tag, r.position, r.change, r.cnt, r.rnk, r.prev_cnt, r.prev_rnk, r.scale_max,
         round(r.ratio, 9) if r.ratio is not None else None)
        for r in standard.chart_page_panels(spark, sf001).collect()
    }
    assert got == expected


def test_cooccurrence_components_replay(spark, sf001):
    post_tags = defaultdict(set)
    for r in standard.extract_tags(spark, sf001).collect():
        post_tags[r.post_id].add(r.tag)
    pair_posts = defaultdict(int)
    for tags in post_tags.values():
        ordered = sorted(tags)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                pair_posts[(a, b)] += 1
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in pair_posts.items():
        if n >= 3:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    expected = {(t, min(ms), len(ms)) for ms in members.values() for t in ms}
    got = {(r.tag, r.component, r.size) for r in standard.tag_cooccurrence_components(spark, sf001).collect()}
    assert got == expected


def test_padding_and_held_boards_over_a_range(spark, sf001):
    boards = standard.top_tags_by_language(spark, sf001).collect()
    glob = standard.top_tags(spark, sf001).collect()
    ends = sorted({r.window_end for r in boards})
    start = ends[len(ends) // 2]
    stop = start + timedelta(minutes=30)
    ticks = [start + timedelta(seconds=5 * i) for i in range(int((stop - start).total_seconds() // 5) + 1)]
    by_key = {(r.window_end, r.lang, r.rnk): (r.tag, r.cnt) for r in boards}
    by_key.update({(r.window_end, "global", r.rnk): (r.tag, r.cnt) for r in glob})
    panels = [r.lang for r in standard.catalog(spark, sf001).collect()] + ["global"]
    expected = {
        (t, p, s) + by_key.get((t, p, s), (None, None)) for t in ticks for p in panels for s in range(1, 11)
    }
    got = {
        (r.window_end, r.panel, r.slot, r.tag, r.cnt)
        for r in standard.pad_boards(spark, sf001, start=start.replace(tzinfo=timezone.utc), end=stop.replace(tzinfo=timezone.utc)).collect()
    }
    assert got == expected

    history = defaultdict(dict)
    for r in boards:
        history[r.lang].setdefault(r.window_end, []).append((r.rnk, r.tag, r.cnt))
    expected = set()
    for lang, per_tick in history.items():
        known = sorted(per_tick)
        for t in ticks:
            past = [e for e in known if e <= t]
            if past:
                for rnk, tag, cnt in per_tick[past[-1]]:
                    expected.add((t, lang, rnk, past[-1], tag, cnt))
    got = {
        (r.window_end, r.lang, r.rnk, r.as_of, r.tag, r.cnt)
        for r in standard.latest_boards(spark, sf001, start=start.replace(tzinfo=timezone.utc), end=stop.replace(tzinfo=timezone.utc)).collect()
    }
    assert got == expected


def test_held_series_replay(spark, sf001):
    samples = defaultdict(dict)
    for r in standard.read_named(spark, sf001, "series_points").collect():
        if r.value is not None:
            prev = samples[r.series_key].get(r.observed_at)
            samples[r.series_key][r.observed_at] = r.value if prev is None else max(prev, r.value)
    first = min(t for s in samples.values() for t in s)
    start = first.replace(microsecond=0) + timedelta(hours=20)
    stop = start + timedelta(hours=2)
    step = timedelta(seconds=10)
    grid = [start + step * i for i in range(int((stop - start) / step) + 1)]
    expected = set()
    for key, points in samples.items():
        times = sorted(points)
        for g in grid:
            past = [t for t in times if t <= g]
            if past:
                expected.add((key, g, points[past[-1]]))
    got = {
        (r.series_key, r.ts, r.value)
        for r in standard.hold_series(
            spark, sf001, step="10 seconds", start=start.replace(tzinfo=timezone.utc), end=stop.replace(tzinfo=timezone.utc)
        ).collect()
    }
    assert got == expected
    last = standard.hold_series(
        spark, sf001, step="10 seconds", start=start.replace(tzinfo=timezone.utc),
        end=stop.replace(tzinfo=timezone.utc), last_n=5,
    ).collect()
    assert {r.ts for r in last} <= set(grid[-5:])
    assert len(last) == len({(k, g) for k, g, _ in expected if g in grid[-5:]})
