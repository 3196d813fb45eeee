"""Heavy hitters and distinct-count estimates.

Heavy hitters use mergeable Misra-Gries summaries built inside each task
with pandas, so the shuffle carries at most k counters per task and day.

Distinct counts use Spark's HLL sketches.  Sketches merge, so the sliding
window estimate sketches each slide bucket once and unions the buckets of
every window, instead of copying each occurrence into every window it
belongs to.  A sketch stays small for small groups, which keeps many small
groups cheap.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import floor_to, micros, utc_day

# log2 of the number of HLL buckets: relative standard error about 1.6%.
HLL_LG_K = 12


def _summary_reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _partition_summaries(k: int):
    """``mapInPandas`` body: per UTC day, a Misra-Gries summary of at most k counters.

    Counts are added batch by batch and reduced whenever a day holds more
    than 2k counters, so memory stays bounded whatever the vocabulary.  The
    day's exact number of occurrences is emitted under a null tag.
    """

    def summarize(batches):
        held: dict = {}
        totals: dict = {}
        for batch in batches:
            for day, part in batch.groupby("day", sort=False):
                counts = part["tag"].value_counts()
                totals[day] = totals.get(day, 0) + int(len(part))
                merged = held[day].add(counts, fill_value=0) if day in held else counts
                held[day] = _summary_reduce(merged, 2 * k) if len(merged) > 2 * k else merged
        for day, counts in held.items():
            counts = _summary_reduce(counts, k)
            out = pd.DataFrame({"day": day, "tag": counts.index.astype(object), "c": counts.values.astype("int64")})
            total = pd.DataFrame({"day": [day], "tag": [None], "c": [totals[day]]})
            yield pd.concat([out, total], ignore_index=True)

    return summarize


def approx_top_tags(tags: DataFrame, phi: float = 0.001, eps: float = 0.0001, ts: str = "ts") -> DataFrame:
    """Heavy-hitter tags per UTC day with estimated counts: ``(day, tag, est_cnt)``.

    Mergeable Misra-Gries summaries (Agarwal et al., 2012) with
    ``k = ceil(1 / eps)`` counters: every task summarizes its own rows, so at
    most k rows per task and day are shuffled; the summaries are summed per
    (day, tag) and reduced once more by the day's (k+1)-th largest sum.  An
    estimate never exceeds the true count and falls short by at most
    ``eps * N``, so reporting tags with ``est >= (phi - eps) * N`` keeps every
    tag at or above ``phi * N`` and none below ``(phi - eps) * N``.
    """
    k = int(math.ceil(1.0 / eps))
    rows = tags.select(utc_day(ts).alias("day"), "tag")
    summaries = rows.mapInPandas(_partition_summaries(k), "day date, tag string, c long")
    summed = summaries.groupBy("day", "tag").agg(F.sum("c").alias("c"))
    totals = summed.where(F.col("tag").isNull()).select("day", F.col("c").alias("_n"))
    counters = summed.where(F.col("tag").isNotNull())
    # Equal sums are counted first, so that a day's ordered list has a row per distinct sum, not per tag.
    at_least = F.sum("_tags").over(Window.partitionBy("day").orderBy(F.col("c").desc()))
    cut = (
        counters.groupBy("day", "c").agg(F.count(F.lit(1)).alias("_tags"))
        .withColumn("_at_least", at_least)
        .where(F.col("_at_least") > k)
        .groupBy("day").agg(F.max("c").alias("_cut"))
    )
    est = counters.join(cut, "day", "left").select(
        "day", "tag", (F.col("c") - F.coalesce(F.col("_cut"), F.lit(0))).alias("est_cnt")
    )
    return (
        est.join(totals, "day", "inner")
        .where((F.col("est_cnt") > 0) & (F.col("est_cnt") >= F.lit(phi - eps) * F.col("_n")))
        .select("day", "tag", F.col("est_cnt").cast("long").alias("est_cnt"))
    )


def approx_distinct_authors_per_tag(tags: DataFrame, ts: str = "ts", lg_k: int = HLL_LG_K) -> DataFrame:
    """``(day, tag, est_authors)``: estimated distinct authors per tag and UTC day."""
    return tags.groupBy(utc_day(ts).alias("day"), "tag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).alias("est_authors")
    )


def approx_distinct_tags_per_window(
    tags: DataFrame, size_us: int, slide_us: int, ts: str = "ts", lg_k: int = HLL_LG_K
) -> DataFrame:
    """``(window_end, lang, est_tags)``: estimated distinct tags per language and sliding window.

    One sketch per slide bucket and language, then the union of the
    sketches of the buckets inside each window.  Needs ``size`` to be a
    multiple of ``slide``.
    """
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per_bucket = tags.groupBy(floor_to(ts, slide_us).alias("_b"), "lang").agg(
        F.hll_sketch_agg("tag", lg_k).alias("_s")
    )
    n = size_us // slide_us
    ends = F.sequence(micros("_b") + F.lit(slide_us), micros("_b") + F.lit(n * slide_us), F.lit(slide_us))
    return (
        per_bucket.select(F.explode(ends).alias("_e"), "lang", "_s")
        .groupBy(F.timestamp_micros("_e").alias("window_end"), "lang")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).alias("est_tags"))
    )
