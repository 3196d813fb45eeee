"""Resampling irregular metric samples onto a regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import HOUR_US, expand_ticks, micros


def next_in_key(frame: DataFrame, key: str, order_us: str, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``_next``: the next larger ``order_us`` value of the same ``key`` (null for the last).

    Two levels, so one key with most of the rows is never ordered in a
    single task: ``lead`` within each (key, time bucket), then, for the last
    row of each bucket, the first value of the key's next non-empty bucket,
    found with ``lead`` over the much smaller per-bucket summary.
    """
    bucketed = frame.withColumn("_bucket", F.floor(F.col(order_us) / F.lit(bucket_us)))
    within = Window.partitionBy(key, "_bucket").orderBy(order_us)
    inner = bucketed.withColumn("_next", F.lead(order_us).over(within))
    summary = bucketed.groupBy(key, "_bucket").agg(F.min(order_us).alias("_first"))
    across = Window.partitionBy(key).orderBy("_bucket")
    following = summary.select(key, "_bucket", F.lead("_first").over(across).alias("_after"))
    return (
        inner.join(following, [key, "_bucket"], "left")
        .withColumn("_next", F.coalesce("_next", "_after"))
        .drop("_bucket", "_after")
    )


def hold_series(
    samples: DataFrame,
    first_us: int,
    last_us: int,
    step_us: int,
    last_n: int | None = None,
) -> DataFrame:
    """``(series_key, ts, value)`` on the grid ``first + i * step <= last``, holding the last value.

    Null values are ignored; among samples of a key at one instant the
    greatest value wins.  A key starts at its first usable sample.  Each
    sample fills the grid points up to its key's next sample, so the grid is
    generated per sample, in parallel, never per whole key; the next sample
    is found per time bucket first (see ``next_in_key``).  ``last_n``
    keeps each key's last ``last_n`` grid points.
    """
    usable = (
        samples.where(F.col("value").isNotNull())
        .groupBy("series_key", "observed_at")
        .agg(F.max("value").alias("value"))
    )
    grid_end = first_us + ((last_us - first_us) // step_us) * step_us
    obs = F.col("_obs")
    from_g = F.greatest(
        F.lit(first_us) + F.ceil((obs - F.lit(first_us)) / F.lit(step_us)) * F.lit(step_us), F.lit(first_us)
    )
    to_g = F.least(
        F.coalesce(
            F.lit(first_us) + F.floor((F.col("_next") - F.lit(1 + first_us)) / F.lit(step_us)) * F.lit(step_us),
            F.lit(grid_end),
        ),
        F.lit(grid_end),
    )
    if last_n is not None:
        from_g = F.greatest(from_g, F.lit(grid_end - (last_n - 1) * step_us))
    covered = next_in_key(usable.withColumn("_obs", micros("observed_at")), "series_key", "_obs").select(
        "series_key", "value", from_g.cast("long").alias("_from"), to_g.cast("long").alias("_to")
    )
    return expand_ticks(covered, "_from", "_to", step_us, out="ts").select("series_key", "ts", "value")
