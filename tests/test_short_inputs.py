"""Every named query on tables without rows, and the streaming jobs on a log shorter than the lateness."""

import inspect
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagwave.plans import insights, standard
from tagwave.sources.tables import SCHEMAS, SchemaMismatch

HELPERS = {"feed_posts", "posts", "tags", "language_counts", "catalog", "ticks", "global_boards", "lang_boards", "board_messages", "parsed_boards",
           "language_training_posts", "author_tag_counts"}
#: These wait for the clock.
CLOCK = {"stream_heartbeat_ticks"}
QUERIES = {
    name: query for module in (standard, insights) for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name not in HELPERS | CLOCK
    and [p for p, x in inspect.signature(query).parameters.items() if x.default is x.empty] == ["spark", "root"]
}


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("nothing"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_tables_without_rows(spark, nothing, name):
    rows = QUERIES[name](spark, nothing).collect()
    assert all(getattr(row, "tag", None) is None for row in rows)


@pytest.fixture
def eight_minutes(spark, tmp_path):
    start = datetime(2026, 3, 2)
    posts = [(i, "f", start + timedelta(seconds=i), start + timedelta(seconds=i), 1, "en", "#a #b", None) for i in range(0, 480, 7)]
    columns = "post_id long, feed string, ingested_at timestamp, created_at timestamp, author_id long, lang string, text string, repost_of long"
    spark.createDataFrame(posts, columns).select(SCHEMAS["feed_posts"].fieldNames()).coalesce(1).write.parquet(str(tmp_path / "feed_posts.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name", ["stream_counts", "live_trend_boards", "event_time_stream_boards", "stream_idle_alerts"])
def test_logs_shorter_than_the_lateness_close_no_window(spark, eight_minutes, name):
    assert QUERIES[name](spark, eight_minutes).count() == 0


def test_missing_and_retyped_columns_are_refused(spark, data_root, tmp_path):
    posts = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_posts.parquet"))
    for name, frame in [("missing", posts.drop("lang")), ("retyped", posts.withColumn("author_id", F.col("author_id").cast("string")))]:
        frame.write.parquet(str(tmp_path / name / "feed_posts.parquet"))
        with pytest.raises(SchemaMismatch):
            standard.load_posts(spark, str(tmp_path / name))
