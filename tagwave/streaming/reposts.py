"""Posts that take off: reposts in the first hours after a post's arrival, counted on the post stream.

A post's count is final only hours later, so micro-batches need not be frequent.  Each one takes over the posts that
still wait from the batch before it, counts for those whose hours are over, and writes the others for the next batch.
What waits spans the hours of one post, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave.functions.time import duration_us, interval, micros
from tagwave.sources.tables import FEED_POSTS, fs_path, read_stream
from tagwave.streaming.boards import _write, batch_folder, previous_batch

WAITING = "post_id long, at long, author_id long, repost_of long"
LATEST = "latest long"


def early_reposts(posts: DataFrame, within_us: int) -> DataFrame:
    """``(post_id, arrived_at, reposts, authors, last_at)`` of posts reposted less than ``within_us`` after their arrival.

    ``posts`` holds ``(post_id, at, author_id, repost_of)``, one row per post_id; only those with ``due`` are reported.
    """
    originals = posts.where("due").select("post_id", F.col("at").alias("_arrived"))
    reposts = posts.where("repost_of <> post_id").select(F.col("repost_of").alias("post_id"), "at", "author_id")
    early = reposts.join(originals, "post_id").where((F.col("at") >= F.col("_arrived")) & (F.col("at") - F.col("_arrived") < within_us))
    return early.groupBy("post_id", F.timestamp_micros("_arrived").alias("arrived_at")).agg(
        F.count(F.lit(1)).alias("reposts"), F.countDistinct("author_id").alias("authors"), F.timestamp_micros(F.max("at")).alias("last_at"))


def publish_early_reposts(sink: str, within_us: int, lateness_us: int, redelivery_us: int):
    """``foreachBatch`` handler writing ``early_reposts``, ``waiting`` and ``latest`` under ``sink``.

    A batch that runs again after a failure replaces its own rows.  What waited two batches ago is deleted if this run
    wrote it.
    """
    written: set[int] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("post_id", micros("ingested_at").alias("at"), "author_id", "repost_of")
        first = F.min(F.struct("at", "author_id", "repost_of")).alias("_f")
        posts = previous_batch(spark, sink, "waiting", batch_id, WAITING).union(new).groupBy("post_id").agg(first).select("post_id", "_f.*").persist()
        try:
            before = previous_batch(spark, sink, "latest", batch_id, LATEST).first()
            latest = max((x for x in (before and before[0], new.agg(F.max("at")).first()[0]) if x is not None), default=None)
            over = lambda moment: F.lit(None if moment is None else moment - lateness_us - within_us).cast("long")
            done, now = F.coalesce(over(before and before[0]), F.lit(-(2**63))), over(latest)
            due = posts.withColumn("due", (F.col("at") > done) & (F.col("at") <= now))
            _write(early_reposts(due, within_us), sink, "early_reposts", batch_id)
            _write(posts.where(F.col("at") > now - redelivery_us), sink, "waiting", batch_id)
            _write(spark.createDataFrame([(latest,)], LATEST).coalesce(1), sink, "latest", batch_id)
        finally:
            posts.unpersist()
        written.add(batch_id)
        if batch_id - 2 in written:
            written.remove(batch_id - 2)
            fs, folder = fs_path(spark, batch_folder(sink, "waiting", batch_id - 2))
            fs.delete(folder, True)

    return handle


def stream_early_reposts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    within="6 hours",
    lateness="10 minutes",
    redelivery="1 hour",
    every="1 hour",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Report each post once, ``within`` and ``lateness`` after its arrival, if it was reposted in that time.

    Of a post that is delivered again the first delivery counts, as long as the copies arrive less than ``redelivery``
    apart or in one micro-batch.  A restart from the checkpoint must keep ``within`` and ``lateness``.
    """
    writer = read_stream(spark, source, FEED_POSTS, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        publish_early_reposts(sink, duration_us(within), duration_us(lateness), duration_us(redelivery)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval(every))
    return writer.start()
