"""The idle-feed watch as a streaming job.

Per-feed counts close in append mode, step by step.  Beside them each micro-batch sees when its new rows arrived, so it
knows which feeds go on: a tick without rows is written as soon as the watermark passes it, if its feed has a
later row.  Every batch continues each feed's idle counter from the state that the batch before it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave.functions.time import HOUR_US, duration_us, expand_ticks, first_window_end_us, interval, last_window_end_us, micros
from tagwave.operators.counts import changes_of
from tagwave.operators.monitor import idle_alerts, idle_state_after
from tagwave.operators.ranking import rank_ticks
from tagwave.streaming.boards import (
    _write,
    closed_steps,
    hand_on_steps,
    heartbeat_posts,
    previous_batch,
    step_tag_counts,
    stream_posts,
)

#: Per feed: first and latest row, last tick written, idle counter and alerts raised so far.
STATE = "feed string, first_us long, latest_us long, last_us long, n int, alerts long"


def publish_idle_alerts(sink: str, k: int, size_us: int, slide_us: int, lateness_us: int, limit: int, chunk_us: int = HOUR_US):
    """``foreachBatch`` handler writing ``ticks``, ``alerts``, ``steps`` and ``state`` under ``sink``.

    A batch holds counts of closed steps ``(at, feed, tag, n)`` and new rows ``(feed, row_us)``.  A feed's
    ticks run from its first row's first window to its latest row's last one.  Rows without a feed move the
    watermark only.
    """

    size, slide = (f"{us} microseconds" for us in (size_us, slide_us))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        before = previous_batch(spark, sink, "state", batch_id, STATE)
        seen = batch.where("row_us is not null").groupBy("feed").agg(
            F.min("row_us").alias("first_us"), F.max("row_us").alias("latest_us")
        )
        rows = seen.select(
            "feed", "first_us", "latest_us", F.lit(None).cast("long").alias("last_us"), F.lit(0).alias("n"),
            F.lit(0).cast("long").alias("alerts"),
        )
        feeds = before.unionByName(rows).groupBy("feed").agg(
            F.min("first_us").alias("first_us"), *[F.max(c).alias(c) for c in ("latest_us", "last_us", "n", "alerts")]
        ).persist()
        kept = [batch, feeds]
        try:
            latest = before.agg(F.max("latest_us")).first()[0]
            steps = closed_steps(batch, sink, batch_id, "feed")
            if latest is None:
                hand_on_steps(steps, None, size_us, slide_us, sink, batch_id)
                _write(feeds, sink, "state", batch_id)
                return
            closed = latest // 1000 * 1000 - lateness_us
            bounds = feeds.where("feed is not null").select(
                "feed",
                F.coalesce(F.col("last_us") + slide_us, first_window_end_us(F.col("first_us"), slide_us)).alias("_first"),
                F.least(
                    F.lit(closed // slide_us * slide_us), last_window_end_us(F.col("latest_us"), size_us, slide_us)
                ).alias("_last"),
            ).where("_first <= _last")
            boards = rank_ticks(changes_of(steps, ("feed",), size, slide), ["feed"], slide, k)
            sizes = boards.groupBy("feed", "window_end").agg(F.count(F.lit(1)).alias("_n"))
            ticks = expand_ticks(bounds, "_first", "_last", slide_us).join(sizes, ["feed", "window_end"], "left").select(
                "feed",
                "window_end",
                F.coalesce("_n", F.lit(0)).cast("long").alias("n_entries"),
                (F.coalesce("_n", F.lit(0)) == 0).alias("is_empty"),
            ).persist()
            start = feeds.select("feed", "n")
            raised = idle_alerts(ticks, ["feed"], ["window_end"], "is_empty", limit, chunk_us, start=start)
            alerts = raised.join(feeds.select("feed", "alerts"), "feed").select(
                "feed", (F.col("alert_no") + F.col("alerts")).alias("alert_no"), "window_end"
            ).persist()
            kept += [ticks, alerts]
            after = idle_state_after(ticks, ["feed"], ["window_end"], "is_empty", limit, chunk_us, start=start)
            state = (
                feeds.join(after.withColumnRenamed("n", "_n"), "feed", "left")
                .join(alerts.groupBy("feed").agg(F.max("alert_no").alias("_alerts")), "feed", "left")
                .join(bounds.select("feed", "_last"), "feed", "left")
                .select(
                    "feed", "first_us", "latest_us", F.coalesce("_last", "last_us").alias("last_us"),
                    F.coalesce("_n", "n").alias("n"), F.coalesce("_alerts", "alerts").alias("alerts"),
                )
            )
            _write(ticks, sink, "ticks", batch_id)
            _write(alerts, sink, "alerts", batch_id)
            hand_on_steps(steps, closed // slide_us * slide_us, size_us, slide_us, sink, batch_id)
            _write(state, sink, "state", batch_id)
        finally:
            for frame in kept:
                frame.unpersist()

    return handle


def stream_idle_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    size="60 seconds",
    slide="5 seconds",
    k: int = 10,
    lateness="10 minutes",
    limit: int = 3,
    available_now: bool = True,
    max_files: int | None = None,
    heartbeat_feeds: Sequence[str] = (),
) -> StreamingQuery:
    """Watch every feed's ticks on the post stream and raise idle alerts, each once.

    With ``heartbeat_feeds`` the watch runs on the processing clock and these feeds get a tagless row every
    ``slide``, so that one that has gone silent still raises alerts.
    """
    posts = stream_posts(spark, source, "processing" if heartbeat_feeds else "arrival", ("feed",), max_files)
    if heartbeat_feeds:
        beats = heartbeat_posts(spark, slide).withColumn("feed", F.explode(F.array(*map(F.lit, heartbeat_feeds))))
        posts = posts.unionByName(beats)
    counts = step_tag_counts(posts, "feed", size, slide, lateness)
    rows = posts.select("feed", micros("ts").alias("row_us"))
    both = counts.unionByName(rows, allowMissingColumns=True)
    writer = both.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        publish_idle_alerts(sink, k, duration_us(size), duration_us(slide), duration_us(lateness), limit)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval(slide))
    return writer.start()
