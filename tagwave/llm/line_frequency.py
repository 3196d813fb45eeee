"""Quality rules: drop documents whose lines are mostly those that many documents of a host share.

Everything runs as DataFrame expressions.  Lines are compared by a 64-bit hash of their normalised
form: lower case, any number as 0, any white space as one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.session import new_work_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _pairs(hashes: Column, step: int) -> Column:
    """Hashes of twice as many words: each one joined with the one ``step`` places on."""
    rest = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(F.slice(hashes, 1, F.size(rest)), rest, lambda a, b: F.xxhash64(a, b))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words counts words in
    8-word windows that the text holds twice or more, the first one included.  A null text has zeros.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.withColumns({"_words": words(F.col(text)), "_lines": F.transform(lines, lambda x: F.xxhash64(x))})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_w1": F.transform("_words", lambda x: F.xxhash64(x)),
    })
    for step in (1, 2, 4):
        rows = rows.withColumn(f"_w{2 * step}", _pairs(F.col(f"_w{step}"), step))
    places = F.transform("_w8", lambda x, i: F.struct(x.alias("h"), i.alias("at")))
    repeats = F.size("_w8") > F.size(F.array_distinct("_w8"))
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(places)))
    same = lambda x, i, j: F.coalesce(x["h"] == F.get("_sorted", j)["h"], F.lit(False))
    twice = F.filter("_sorted", lambda x, i: same(x, i, i - 1) | same(x, i, i + 1))
    rows = rows.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.transform("_at", lambda x, i: F.least(F.lit(8), F.coalesce(F.get("_at", i + 1) - x, F.lit(8))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    rows = rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
    return rows.drop("_words", "_lines", "_w1", "_w2", "_w4", "_w8", "_sorted", "_at")


def depleted_documents(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    key: str = "doc_id",
    least_documents: int = 10,
    least_share: float = 0.05,
    enough_documents: int = 1000,
    least_left: float = 0.5,
) -> DataFrame:
    """``(key, line_chars, kept_chars, depleted)`` for every document with a line.

    A line is above the limit when at least ``least_documents`` different texts of one host hold it
    and they are at least ``least_share`` of the host's texts, or ``enough_documents``, so that a frame
    counts on a host of any size.  Such lines are removed; a document is depleted when less than ``least_left`` of its characters stay.  Exact copies count as one text,
    as being copied doesn't make a line part of a page's frame.  Repeats inside a document count
    once.  A null host is a host of its own.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")
    line = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    line = F.transform(F.filter(line, lambda x: x != ""), lambda x: F.struct(F.xxhash64(x).alias("h"), F.length(x).alias("n")))
    texts = documents.select(
        F.col(key).alias("_key"), F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("\0"))).alias("_host"),
        F.xxhash64(text).alias("_text"), F.array_distinct(line).alias("_lines"),
    ).where(F.size("_lines") > 0)
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "lines")
    texts.write.parquet(path)
    texts = spark.read.parquet(path)

    after = lambda i: F.get("_lines", i + 1)
    single = F.transform("_lines", lambda x: F.struct(x["h"].alias("h"), F.lit(False).alias("pair"), F.array(x).alias("of")))
    pairs = F.transform(F.slice("_lines", 1, F.size("_lines") - 1), lambda x, i: F.struct(
        F.xxhash64(x["h"], after(i)["h"]).alias("h"), F.lit(True).alias("pair"), F.array(x, after(i)).alias("of")))
    parts = texts.select("_key", "_host", "_text", F.inline(F.concat(single, pairs)))
    shared = (
        parts.groupBy("_host", "h", "pair", "_text").agg(F.lit(1).alias("_one"))
        .groupBy("_host", "h", "pair").agg(F.count("_one").alias("_texts"))
        .where(F.col("_texts") >= F.when(F.col("pair"), enough_documents).otherwise(least_documents))
    )
    hosts = texts.select("_host", "_text").distinct().groupBy("_host").agg(F.count("_text").alias("_all"))
    above = shared.join(hosts, "_host").where(F.col("pair") | (F.col("_texts") >= least_share * F.col("_all")))

    row = ["_key", "_host", "_text"]
    removed = parts.join(above.select("_host", "h", "pair"), ["_host", "h", "pair"]).groupBy(*row).agg(
        F.array_distinct(F.flatten(F.collect_set("of"))).alias("_removed"))
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["n"])
    counted = texts.select(*row, chars("_lines").alias("line_chars")).join(removed, row, "left")
    sums = counted.groupBy("_key").agg(
        F.sum("line_chars").alias("line_chars"), F.sum(F.col("line_chars") - F.coalesce(chars("_removed"), F.lit(0))).alias("kept_chars"))
    return sums.select(
        F.col("_key").alias(key), "line_chars", "kept_chars",
        (F.col("kept_chars") < least_left * F.col("line_chars")).alias("depleted"),
    )


def quality_verdicts(documents: DataFrame, **limits) -> DataFrame:
    """One row per document: its statistics, base_failed, depleted and kept.

    ``documents`` has doc_id, text and source; other columns are left out.  A document fails the base
    rules with fewer than 20 words or with more than 30 % of them in repeated windows.  Documents
    without an id are judged by the base rules alone; rows that share an id are judged together.
    """
    narrow = documents.select("doc_id", "text", "source")
    base = text_statistics(narrow).drop("text", "source").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    depleted = depleted_documents(narrow, **limits).select("doc_id", "depleted")
    return base.join(depleted, "doc_id", "left").withColumn(
        "depleted", F.coalesce("depleted", F.lit(False))
    ).withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
