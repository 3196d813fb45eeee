"""Relay-message parsing and validation as a streaming job.

The first micro-batch that reads a message id keeps its earliest copy; later copies are dropped.  What is
needed for that lives in the stream's state store, so a batch reads its own messages only.  Each batch writes
its entries and its quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave.operators.messages import board_entries, parse_messages
from tagwave.sources.tables import BOARD_MESSAGES, read_stream
from tagwave.streaming.boards import _write


def earliest_copies(messages: DataFrame) -> DataFrame:
    """Per message id its earliest-received copy ``_f`` and the times of reading ``_first`` and ``_last`` of all.

    All rows of a batch share one time of reading, so an id whose two times differ has been handled before.
    """
    stamped = messages.withColumn("_read", F.current_timestamp())
    return stamped.groupBy("msg_id").agg(
        F.min(F.struct("received_at", "payload", "feed", "channel", "sent_at")).alias("_f"),
        F.min("_read").alias("_first"), F.max("_read").alias("_last"),
    )


def publish_messages(sink: str):
    """``foreachBatch`` handler writing ``entries`` and ``quarantine`` under ``sink``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("_first = _last").select("msg_id", "_f.*").persist()
        try:
            boards, quarantine = parse_messages(fresh)
            _write(board_entries(boards), sink, "entries", batch_id)
            _write(quarantine, sink, "quarantine", batch_id)
        finally:
            fresh.unpersist()

    return handle


def stream_message_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Parse and validate the growing relay log, one copy per message id across restarts."""
    messages = earliest_copies(read_stream(spark, source, BOARD_MESSAGES, max_files))
    writer = messages.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish_messages(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
