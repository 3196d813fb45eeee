"""Checks over the relay's log of published board messages.

Payloads are parsed into Spark's VARIANT type, which keeps JSON types, so a
count sent as a string or a null tag is told apart from a valid entry
without any Python code.  Validation runs with array higher-order
functions per message; only valid messages are exploded into entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import HOUR_US, duration_us, expand_ticks, floor_to, micros
from tagwave.operators.boards import nest_boards
from tagwave.operators.payloads import JSON_OPTIONS, language_payload
from tagwave.operators.ranking import rank_boards
from tagwave.operators.tokens import tag_occurrences

CHANNELS = ("global", "by_lang")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def dedupe_board_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: the earliest-received copy, plus ``copies``.

    Ties on ``received_at`` go to the smallest payload, null first.
    """
    first = F.min(F.struct("received_at", "payload", "feed", "channel", "sent_at"))
    return messages.groupBy("msg_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "msg_id",
        F.col("_f.feed").alias("feed"),
        F.col("_f.channel").alias("channel"),
        F.col("_f.sent_at").alias("sent_at"),
        F.col("_f.received_at").alias("received_at"),
        F.col("_f.payload").alias("payload"),
        "copies",
    )


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _valid_entry(e: Column) -> Column:
    """An object with a string ``tag`` and a whole, non-negative ``count``."""
    count_type = _type(e, "$.count")
    whole = count_type.isin(*INTEGER_TYPES) | count_type.rlike(r"^DECIMAL\(\d+,0\)$")
    return (
        F.schema_of_variant(e).startswith("OBJECT")
        & F.coalesce(_type(e, "$.tag") == "STRING", F.lit(False))
        & F.coalesce(whole, F.lit(False))
        & F.coalesce(F.try_variant_get(e, "$.count", "long") >= 0, F.lit(False))
    )


def _tags_of(board: Column) -> Column:
    return F.try_variant_get(board, "$.topTags", "array<variant>")


def _valid_board(board: Column) -> Column:
    """An object with ``lang`` (string or JSON null) and ``topTags``, an array of valid entries."""
    return (
        F.schema_of_variant(board).startswith("OBJECT")
        & F.coalesce(_type(board, "$.lang").isin("STRING", "VOID"), F.lit(False))
        & F.coalesce(F.forall(_tags_of(board), _valid_entry), F.lit(False))
    )


def _entries(arr: Column) -> Column:
    """``array<struct<tag, cnt>>`` of a validated entry array."""
    return F.transform(
        arr,
        lambda e: F.struct(
            F.try_variant_get(e, "$.tag", "string").alias("tag"),
            F.try_variant_get(e, "$.count", "long").alias("cnt"),
        ),
    )


def whole_json(text: Column) -> Column:
    """``text`` as a variant; null unless all of it is one JSON value.

    The parser stops after the first value, so text behind it shows only when the value is parsed inside
    an array and inside an object.
    """
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    as_field = F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit("}")))
    return F.when((F.size(inside) == 1) & as_field.isNotNull(), F.try_parse_json(text))


def with_json(messages: DataFrame) -> DataFrame:
    """``messages`` with ``_v``, the payload as a variant.  Of a field that an object repeats the last one counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return messages.withColumn("_v", whole_json(F.col("payload")))


def checked_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``_arr``, the payload as an array, and ``reason``, which is null for valid messages."""
    arr = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    by_lang_ok = F.forall("_arr", _valid_board)
    reason = (
        F.when(F.col("payload").isNull(), "null payload")
        .when(F.col("_v").isNull(), "malformed json")
        .when(F.col("_arr").isNull(), "not an array")
        .when(~F.col("channel").isin(*CHANNELS), "unknown channel")
        .when((F.col("channel") == "global") & ~F.forall("_arr", _valid_entry), "invalid entry")
        .when((F.col("channel") == "by_lang") & ~by_lang_ok, "invalid board")
    )
    return with_json(messages).withColumn("_arr", arr).withColumn("reason", reason)


def parse_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate messages and split them into boards and a quarantine.

    Returns ``(boards, quarantine)``.  ``boards`` has one row per board
    element of a valid message: ``msg_id, feed, channel, sent_at,
    received_at, board_no, lang, entries`` (``entries`` may be empty).
    ``quarantine`` has ``msg_id, feed, channel, sent_at, received_at,
    payload, reason`` for every invalid message.
    """
    checked = checked_messages(messages)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "msg_id", "feed", "channel", "sent_at", "received_at", "payload", "reason"
    )
    valid = checked.where(F.col("reason").isNull())
    base = ["msg_id", "feed", "channel", "sent_at", "received_at"]
    glob = valid.where(F.col("channel") == "global").select(
        *base,
        F.lit(1).cast("long").alias("board_no"),
        F.lit(None).cast("string").alias("lang"),
        _entries(F.col("_arr")).alias("entries"),
    )
    by_lang = valid.where(F.col("channel") == "by_lang").select(*base, F.posexplode("_arr").alias("_p", "_b")).select(
        *base,
        (F.col("_p") + 1).cast("long").alias("board_no"),
        F.try_variant_get(F.col("_b"), "$.lang", "string").alias("lang"),
        _entries(_tags_of(F.col("_b"))).alias("entries"),
    )
    return glob.unionByName(by_lang), quarantine


def board_entries(boards: DataFrame) -> DataFrame:
    """One row per entry of parsed boards, ``rnk`` = 1-based position as sent."""
    return boards.select(
        "msg_id", "board_no", "feed", "channel", "sent_at", "lang", F.posexplode("entries").alias("_p", "_e")
    ).select(
        "msg_id",
        "board_no",
        (F.col("_p") + 1).cast("long").alias("rnk"),
        "feed",
        "channel",
        "sent_at",
        "lang",
        F.col("_e.tag").alias("tag"),
        F.col("_e.cnt").alias("cnt"),
    )


def relay_message_ingest(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(entries, quarantine)`` of the log, one copy per ``msg_id``."""
    boards, quarantine = parse_messages(dedupe_board_messages(messages).drop("copies"))
    return board_entries(boards), quarantine


def message_gaps(messages: DataFrame) -> DataFrame:
    """Expected ticks with no logged message, per feed and channel.

    A feed's step is the least positive gap between its distinct send times
    (both channels); each (feed, channel) expects a message every step from
    its first to its last send time.
    """
    sends = messages.select("feed", micros("sent_at").alias("_t")).distinct()
    gap = F.col("_t") - F.lag("_t").over(Window.partitionBy("feed").orderBy("_t"))
    steps = sends.withColumn("_gap", gap).where(F.col("_gap") > 0).groupBy("feed").agg(F.min("_gap").alias("_step"))
    spans = messages.groupBy("feed", "channel").agg(
        F.min(micros("sent_at")).alias("_first"), F.max(micros("sent_at")).alias("_last")
    )
    expected = expand_ticks(spans.join(steps, "feed", "inner"), "_first", "_last", "_step", out="missing_at")
    present = messages.select("feed", "channel", F.col("sent_at").alias("missing_at")).distinct()
    return expected.join(present, ["feed", "channel", "missing_at"], "left_anti").select(
        "feed", "channel", "missing_at"
    )


def message_latest_boards(boards: DataFrame) -> DataFrame:
    """Boards held per feed and language after replaying every valid by-language message.

    A message replaces only the languages it names; the latest naming wins
    (by received time, then msg_id, then position in the message).  This is
    a per-key maximum, so no feed's history is replayed in one task.
    """
    latest = F.max(F.struct("received_at", "msg_id", "board_no", "sent_at", "entries"))
    held = boards.where(F.col("channel") == "by_lang").groupBy("feed", "lang").agg(latest.alias("_m"))
    return held.select(
        "feed", "lang", F.col("_m.msg_id").alias("msg_id"), F.col("_m.sent_at").alias("sent_at"),
        F.posexplode("_m.entries").alias("_p", "_e"),
    ).select(
        "feed",
        "lang",
        (F.col("_p") + 1).cast("long").alias("rnk"),
        F.col("_e.tag").alias("tag"),
        F.col("_e.cnt").alias("cnt"),
        "msg_id",
        "sent_at",
    )


def message_board_changes(boards: DataFrame, k: int = 10) -> DataFrame:
    """Tags entering, staying and leaving between consecutive full global messages per feed.

    Only messages with exactly ``k`` entries count; a tag repeated within a
    message keeps its first position.
    """
    full = boards.where((F.col("channel") == "global") & (F.size("entries") == k))
    order = Window.partitionBy("feed").orderBy("received_at", "msg_id")
    index = full.select("feed", "msg_id", "received_at").withColumn("_next", F.lead("msg_id").over(order))
    entries = (
        full.select("feed", "msg_id", F.posexplode("entries").alias("_p", "_e"))
        .groupBy("feed", "msg_id", F.col("_e.tag").alias("tag"))
        .agg(F.min(F.struct((F.col("_p") + 1).cast("long").alias("rnk"), F.col("_e.cnt").alias("cnt"))).alias("_f"))
        .select("feed", "msg_id", "tag", F.col("_f.rnk").alias("rnk"), F.col("_f.cnt").alias("cnt"))
    )
    prev = entries.join(index.where(F.col("_next").isNotNull()), ["feed", "msg_id"], "inner").select(
        "feed", F.col("_next").alias("msg_id"), "tag", F.col("rnk").alias("prev_rnk"), F.col("cnt").alias("prev_cnt")
    )
    joined = entries.join(prev, ["feed", "msg_id", "tag"], "full_outer")
    change = F.when(F.col("prev_rnk").isNull(), "enter").when(F.col("rnk").isNull(), "exit").otherwise("update")
    return joined.select("feed", "msg_id", "tag", change.alias("change"), "rnk", "cnt", "prev_rnk", "prev_cnt")


def message_delivery_lag(messages: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Per feed, channel and UTC hour of sending: rows, messages and delivery lag in ms."""
    lag_ms = (micros("received_at") - micros("sent_at")) / F.lit(1000.0)
    return (
        messages.withColumn("_lag", lag_ms)
        .groupBy("feed", "channel", floor_to("sent_at", HOUR_US).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("msg_id").alias("messages"),
            F.floor(F.min("_lag")).cast("long").alias("min_lag_ms"),
            F.floor(F.max("_lag")).cast("long").alias("max_lag_ms"),
            F.avg("_lag").alias("avg_lag_ms"),
            F.sum(F.when(F.col("_lag") > late_after_ms, 1).otherwise(0)).cast("long").alias("late_rows"),
        )
    )


def merge_feed_boards(boards: DataFrame, k: int = 10, full: int = 10) -> DataFrame:
    """One service-wide board per tick from the global boards that feeds published, with bounds of each true count.

    ``boards`` are parsed ones.  A board of ``full`` or more entries may hide tags, each with at most its smallest
    count, so a tag's upper bound adds that count for every such board that lacks it.  Of a feed's boards for one
    tick the one with the least msg_id counts, and of a tag repeated on a board the first.
    """
    order = Window.partitionBy("feed", "sent_at").orderBy("msg_id")
    once = boards.where("channel = 'global'").withColumn("_no", F.row_number().over(order)).where("_no = 1")
    hidden = F.when(F.size("entries") >= full, F.array_min(F.col("entries.cnt"))).otherwise(0).alias("_hidden")
    first = F.filter("entries", lambda e, i: F.array_position(F.col("entries.tag"), e["tag"]) == i + 1)
    sent = once.select("sent_at", hidden, first.alias("_entries"))
    ticks = sent.groupBy("sent_at").agg(F.sum("_hidden").alias("_all_hidden"), F.count(F.lit(1)).alias("feeds"))
    tags = sent.select("sent_at", "_hidden", F.inline("_entries")).groupBy("sent_at", "tag").agg(
        F.sum("cnt").alias("cnt"), F.sum("_hidden").alias("_shown"))
    return rank_boards(tags, ["sent_at"], k).join(ticks, "sent_at").select(
        "sent_at", "rnk", "tag", F.col("cnt").alias("cnt_min"), (F.col("cnt") + F.col("_all_hidden") - F.col("_shown")).alias("cnt_max"), "feeds")


def payloads_at(ticks: DataFrame, feed_posts: DataFrame, size="60 seconds", k: int = 10) -> DataFrame:
    """``(feed, channel, sent_at, payload)``: what each feed's job would have sent at ``ticks``, from its stored posts.

    ``ticks`` holds ``(feed, sent_at)``.  A tick's window touches two stretches of ``size``, by which posts find it.
    Windows without tags give no row.
    """
    size_us = duration_us(size)
    end, at = micros("sent_at"), micros("ingested_at")
    stretches = F.explode(F.array_distinct(F.array(F.floor((end - size_us) / size_us), F.floor((end - 1) / size_us))))
    windows = ticks.select("feed", "sent_at", stretches.alias("_stretch"))
    sent = feed_posts.select("feed", "ingested_at", "lang", "text", F.floor(at / size_us).alias("_stretch")).join(
        windows, ["feed", "_stretch"]).where((at >= end - size_us) & (at < end))
    counts = tag_occurrences(sent, ("feed", F.col("sent_at").alias("window_end"), "lang")).groupBy(
        "feed", "window_end", "lang", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.groupBy("feed", "window_end", "tag").agg(F.sum("cnt").alias("cnt"))
    glob = nest_boards(rank_boards(total, ["feed", "window_end"], k), ("feed",)).select(
        "window_end", "feed", F.to_json("topTags", JSON_OPTIONS).alias("payload"))
    by_lang = language_payload(rank_boards(counts, ["feed", "window_end", "lang"], k), ("feed",))
    return glob.withColumn("channel", F.lit("global")).unionByName(by_lang.withColumn("channel", F.lit("by_lang"))).select(
        "feed", "channel", F.col("window_end").alias("sent_at"), "payload")


def repair_message_log(messages: DataFrame, feed_posts: DataFrame, size="60 seconds", k: int = 10) -> DataFrame:
    """One valid message per feed, channel and tick: ``(feed, channel, sent_at, msg_id, payload, rebuilt)``.

    A tick keeps its valid message with the least msg_id.  Ticks that were lost, or whose messages are all invalid,
    get a payload rebuilt from the feed's stored posts, ``[]`` if these hold no tags, and no msg_id.
    """
    tick = ["feed", "channel", "sent_at"]
    logged = messages.where(F.col("channel").isin(*CHANNELS))
    lost = message_gaps(messages).where(F.col("channel").isin(*CHANNELS)).withColumnRenamed("missing_at", "sent_at")
    valid = checked_messages(dedupe_board_messages(logged)).where("reason is null").groupBy(tick).agg(
        F.min(F.struct("msg_id", "payload")).alias("_m"))
    found = logged.select(tick).union(lost.select(tick)).distinct().join(valid, tick, "left").select(*tick, "_m.*").checkpoint()
    broken = found.where("msg_id is null").drop("payload")
    rebuilt = broken.join(payloads_at(broken.select("feed", "sent_at").distinct(), feed_posts, size, k), tick, "left")
    return found.where("msg_id is not null").withColumn("rebuilt", F.lit(False)).unionByName(
        rebuilt.withColumns({"payload": F.coalesce("payload", F.lit("[]")), "rebuilt": F.lit(True)}))
