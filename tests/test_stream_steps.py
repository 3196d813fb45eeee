"""Streaming jobs count per step and add closed steps up to windows."""

import datetime as dt

import pytest
from tagwave.sources.tables import FEED_POSTS
from tagwave.streaming import monitor as SM

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job", [SM.stream_idle_alerts])
def test_stream_state_holds_a_tag_once_per_slide(spark, scratch, job):
    at = START + dt.timedelta(seconds=31)
    post = (1, "rx00-a", at, at, 1, "en", "#a", None)
    spark.createDataFrame([post], FEED_POSTS).write.parquet(f"{scratch}/posts")
    query = job(spark, f"{scratch}/posts", f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    held = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress]
    assert max(held) == 1
