"""SimHash near-duplicates: fingerprints that differ in few bits, found by ball hashing.

Two 64-bit fingerprints within ``radius`` bits have a value in common among all values that lie within
half of it around each.  So each distinct fingerprint emits those values, the values are shuffled, and
fingerprints that meet are linked.  A value can bring together only the fingerprints within half the
radius around it, so no group grows with the data; equal fingerprints were merged before.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.llm import words as W
from tagwave.operators.graph import connected_components

BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    size = min(shingle, len(parts))
    count, ones = len(parts) - size + 1, np.zeros(64, dtype=np.int64)
    grams = map(b" ".join, zip(*(parts[i:] for i in range(size)), strict=False))
    hashes = map(lambda gram: xxhash.xxh64_intdigest(gram, 42), grams)
    for first in range(0, count, BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(BLOCK, count - first))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a bigint with the same bits."""

    def of_batch(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(x.as_py(), shingle) for x in texts), dtype=np.uint64, count=len(texts))
        return pa.array(W.signed(found))

    return F.arrow_udf(of_batch, "long")(text)


def ball(radius: int) -> list[int]:
    """Every signed 64-bit mask with at most ``radius`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``(a, b)``: links between distinct values of ``fingerprint`` at most ``distance`` bits apart.

    All fingerprints that meet at a value are linked to the least of them where the distance allows,
    else to one another, so that the links connect the same fingerprints as all pairs would.
    """
    half, rest = distance // 2, distance - distance // 2
    distinct = prints.select("fingerprint").distinct()
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in ball(rest)]))
    at = distinct.select("fingerprint", masks.alias("_mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_mask")).alias("_value")
    )
    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    if half == rest:
        least = F.min("fingerprint").over(Window.partitionBy("_value"))
        pairs = at.select(F.col("fingerprint").alias("b"), least.alias("a"))
    else:
        other = at.select(F.col("fingerprint").alias("a"), "_value")
        pairs = at.withColumnRenamed("fingerprint", "b").join(other, "_value")
    return pairs.where(F.col("a") < F.col("b")).where(close("a", "b")).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents`` (doc_id and text).

    component_id is the least doc_id that links reach.  Texts without words have fingerprint 0 and are
    linked like any other.  Rows without an id take the component of their fingerprint.
    """
    prints = documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_least"), F.count(F.lit(1)).alias("_n"))
    labels = connected_components(linked_fingerprints(prints, distance))
    linked = groups.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_least", "_n", "component"
    )
    least = linked.where("component is not null").groupBy("component").agg(F.min("_least").alias("_reached"))
    merged = linked.join(least, "component", "left").where("_n > 1 or component is not null").select(
        "fingerprint", F.coalesce("_reached", "_least").alias("_class")
    )
    return prints.join(merged, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("_class", "doc_id").alias("component_id")
    )
