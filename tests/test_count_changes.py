"""Boards ranked from changes of counts equal those ranked from the counts themselves."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagwave.operators import boards as B
from tagwave.operators import counts as C
from tagwave.operators import payloads as P
from tagwave.operators import ranking as R
from tests.frames import assert_same_rows, spark_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def occurrences(spark):
    """Bursts and single tags over 20 minutes, with a gap, rows without a language and one without a time."""
    rng = random.Random(7)
    rows = [
        (START + dt.timedelta(seconds=rng.choice([rng.uniform(0, 400), rng.uniform(900, 1200)])), lang, f"#t{int(rng.expovariate(0.2))}")
        for lang in ("en", "ja", None)
        for _ in range(400)
    ]
    return spark.createDataFrame([*rows, (None, "en", "#t0")], "ts timestamp, lang string, tag string")


@pytest.mark.parametrize("size,slide", [("60 seconds", "5 seconds"), ("50 seconds", "20 seconds"), ("30 seconds", "30 seconds")])
def test_boards_from_changes_equal_boards_from_counts(spark, size, slide):
    tags = occurrences(spark)
    counts = C.language_tag_counts(tags, size, slide)
    changes = C.language_tag_counts(tags, size, slide, changes=True)
    assert_same_rows(spark_rows(R.scoped_boards(changes, 3, slide)), spark_rows(R.scoped_boards(counts, 3)))
    assert_same_rows(spark_rows(R.top_tags_by_language(changes, 3, slide)), spark_rows(R.top_tags_by_language(counts, 3)))
    overall = C.tag_counts(tags, size, slide, changes=True)
    assert_same_rows(spark_rows(R.top_tags(overall, 3, slide)), spark_rows(R.top_tags(C.tag_counts(tags, size, slide), 3)))


@pytest.mark.parametrize("size,slide,cells", [("60 seconds", "5 seconds", 50), ("12 minutes", "3 minutes", 2_000_000), ("2 hours", "1 hour", 1)])
def test_boards_do_not_depend_on_blocks_and_parts(spark, monkeypatch, size, slide, cells):
    """Few counts held at a time, and spans so long that their tags are dealt out, give the same boards."""
    monkeypatch.setattr(R, "CELLS", cells)
    tags = occurrences(spark)
    counts = C.language_tag_counts(tags, size, slide)
    changes = C.language_tag_counts(tags, size, slide, changes=True)
    assert ("part" in changes.columns) == (size == "2 hours")
    assert_same_rows(spark_rows(R.scoped_boards(changes, 3, slide)), spark_rows(R.scoped_boards(counts, 3)))
    parts = B.tag_languages(changes, slide, 3).groupBy("window_end", "tag").agg(F.sum("cnt").alias("cnt"))
    shown = R.top_tags(C.tag_counts(tags, size, slide), 3).select("window_end", "tag", "cnt")
    assert_same_rows(spark_rows(parts), spark_rows(shown))


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_ranking_sorts_no_row_per_tag_and_tick(spark):
    changes = C.language_tag_counts(occurrences(spark), changes=True)
    assert "Window" not in plan_of(R.scoped_boards(changes, 3, "5 seconds"))


def test_tag_languages_count_changes_once(spark):
    changes = C.language_tag_counts(occurrences(spark), changes=True)
    assert "Join" not in plan_of(B.tag_languages(changes, "5 seconds", 3))


def test_language_messages_move_boards_once(spark):
    boards = spark.createDataFrame([(START, "en", 1, "#a", 2)], "window_end timestamp, lang string, rnk long, tag string, cnt long")
    assert plan_of(P.language_payload(boards)).count("Exchange") == 1


def test_language_parts_of_shown_tags_sum_to_their_global_count(spark):
    tags = occurrences(spark)
    parts = B.tag_languages(C.language_tag_counts(tags, changes=True), "5 seconds", 3)
    total = parts.groupBy("window_end", "tag").agg(F.sum("cnt").alias("cnt"))
    shown = R.top_tags(C.tag_counts(tags), 3).select("window_end", "tag", "cnt")
    assert_same_rows(spark_rows(total), spark_rows(shown))


def test_changes_do_not_grow_with_the_number_of_windows(spark):
    one = spark.createDataFrame([(START + dt.timedelta(seconds=131), "en", "#a")], "ts timestamp, lang string, tag string")
    assert C.language_tag_counts(one).count() == 12
    assert C.language_tag_counts(one, changes=True).count() == 2
