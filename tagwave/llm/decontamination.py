"""Benchmark decontamination by winnowing.

Each stretch of ``window`` words is represented by the least hash among its ``gram``-word sequences, so
two texts that share such a stretch share that hash.  Document and benchmark hashes are joined; a hit is
then extended through the hashes of the whole windows that it stands for, which travel with it, so the
texts are read once.  Benchmark items shorter than a window are looked up whole, at their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.llm import words as W

WINDOWS = "id {id}, length int, print long, start long, windows array<long>"


def window_prints(table: DataFrame, key: str, text: str, lengths: list[int], window: int, gram: int) -> DataFrame:
    """``(id, length, print, start, windows)``: winnowed hashes with the windows from ``start`` on that they stand for."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in W.blocks(batch.column(1)):
                data = W.lower(data)
                starts, ends, rows = W.find(data, offsets, W.LETTER_OR_DIGIT)
                hashes = W.hashes(data, starts, ends)
                for length in lengths:
                    at, counts, prints, windows = W.winnowed(hashes, rows, length, gram if length == window else length)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(first + rows[at])),
                        pa.array(np.full(len(at), length, dtype=np.int32)),
                        pa.array(W.signed(prints)),
                        pa.array(at - np.searchsorted(rows, rows[at])),
                        W.lists(counts, W.signed(windows)),
                    ], names=["id", "length", "print", "start", "windows"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, text).where(F.col(text).isNotNull()).mapInArrow(scan, WINDOWS.format(id=kind))


def word_counts(text: Column) -> Column:
    """The number of words of each text, in any case; 0 for a null text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), dtype=np.int64)
        for first, data, offsets in W.blocks(texts):
            rows = W.find(W.lower(data), offsets, W.LETTER_OR_DIGIT)[2]
            counts[first:first + len(offsets) - 1] = np.bincount(rows, minlength=len(offsets) - 1)
        return pa.array(counts)

    return F.arrow_udf(of_batch, "long")(text)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6) -> DataFrame:
    """``(doc_id, start, length, item_id)``: every window of a document that a benchmark item holds too.

    ``start`` counts words.  Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case.  Null texts have no words.  Items without an id are found too, with a null item_id.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    own = F.least(word_counts(F.col("text")), F.lit(window)).alias("_own")
    lengths = sorted(r[0] for r in items.select(own).distinct().collect() if r[0])
    if not lengths:
        lengths = [window]
    named = items.select(F.struct("item_id", own).alias("_item"), "text")
    known = window_prints(named, "_item", "text", lengths, window, gram).where("length = id._own").select(
        "id.item_id", "length", "print", F.explode("windows").alias("window")
    ).distinct()
    prints = window_prints(documents, "doc_id", "text", lengths, window, gram)
    met = prints.join(known.select("length", "print").distinct(), ["length", "print"], "left_semi")
    windows = met.select(F.col("id").alias("doc_id"), "length", "print", "start", F.posexplode("windows").alias("_i", "window"))
    return windows.join(known, ["length", "print", "window"]).select(
        "doc_id", (F.col("start") + F.col("_i")).alias("start"), "length", "item_id"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated)`` for every row of ``documents``.

    n_hit counts the words that lie in any shared window; item_ids are the items, sorted as strings.
    Rows without an id have no hits; rows that share an id share their hits.
    """
    reach = lambda state, x: F.greatest(state["reach"], x["start"] + x["length"])
    fresh = lambda state, x: reach(state, x) - F.greatest(x["start"], state["reach"])
    zero = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n"))
    union = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "length"))), zero,
        lambda state, x: F.struct(
            reach(state, x).alias("reach"), (state["n"] + F.greatest(fresh(state, x), F.lit(0).cast("long"))).alias("n")
        ),
        lambda state: state["n"],
    )
    hits = benchmark_hits(documents, benchmark, window, gram).groupBy("doc_id").agg(
        union.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    counts = documents.select("doc_id", word_counts(F.col("text")).alias("n_words"))
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
