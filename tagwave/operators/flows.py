"""How tags travel from one language to others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import SECOND_US, micros
from tagwave.operators.boards import join_on


def medians(values: DataFrame, keys: Sequence[str], value: str, width: int = SECOND_US) -> DataFrame:
    """``(*keys, n, median)``: the number of whole-number values of each key and their exact median.

    Equal values are counted first.  Running totals over buckets of ``width`` tell which ones hold the middle, and only
    the values in these are put in order.  So a task orders a key's buckets, or one bucket's distinct values, never all.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", F.floor(F.col(value) / width))
    key = Window.partitionBy(*keys)
    sizes = counted.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_size"))
    placed = sizes.withColumn("_end", F.sum("_size").over(key.orderBy("_bucket"))).withColumn("n", F.sum("_size").over(key))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = placed.select(*keys, "_bucket", "n", (F.col("_end") - F.col("_size")).alias("_before"), low.alias("_low"), high.alias("_high")).where(
        (F.col("_before") < F.col("_high")) & (F.col("_end") >= F.col("_low")))
    inside = join_on(counted, middle, [*keys, "_bucket"]).withColumn(
        "_last", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy(value)))
    at = lambda place: F.max(F.when((F.col("_last") - F.col("_n") < F.col(place)) & (F.col(place) <= F.col("_last")), F.col(value)))
    return inside.groupBy(*keys).agg(F.max("n").alias("n"), ((at("_low") + at("_high")) / 2).alias("median"))


def language_trend_flow(tags: DataFrame) -> DataFrame:
    """``(from_lang, to_lang, tags, median_lag_s)``: how many tags reach one language after another, and how much later.

    ``tags`` holds ``(ts, lang, tag)``.  A tag starts in the language that it reaches first, the least one if several
    are equal; posts without a language count as one more language, which comes last.
    """
    reached = tags.groupBy("tag", "lang").agg(F.min(micros("ts")).alias("_at"))
    first = F.min(F.struct("_at", F.col("lang").isNull().alias("_none"), "lang")).alias("_home")
    homes = reached.groupBy("tag").agg(first, F.count(F.lit(1)).alias("_langs")).where("_langs > 1")
    moves = reached.join(homes, "tag").where("not (lang <=> _home.lang)").select(
        F.col("_home.lang").alias("from_lang"), F.col("lang").alias("to_lang"), (F.col("_at") - F.col("_home._at")).alias("_lag"))
    return medians(moves, ["from_lang", "to_lang"], "_lag").select(
        "from_lang", "to_lang", F.col("n").alias("tags"), (F.col("median") / SECOND_US).alias("median_lag_s"))
