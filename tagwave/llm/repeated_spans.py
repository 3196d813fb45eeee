"""Removal of long passages that stand earlier in the corpus, by a compacted De Bruijn graph.

Every ``length`` consecutive words are an edge of the graph.  Edges are cut into pieces where the least
short hash among their words changes, so equal passages are cut at the same places, and only pieces whose
hash occurs again are looked at further.  Equal pieces are stretches without a branch: they become one path,
with the coordinates of its first source.  Every other copy of a path is removed as a whole; single edges are
compared only between different paths, at the borders of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tagwave.llm import words as W
from tagwave.session import new_work_dir

GRAM = 8


def _twice(counts: np.ndarray, edges: np.ndarray, length: int) -> np.ndarray:
    """Whether each piece may hold an edge twice; ``edges`` are those of all pieces in order."""
    places = length - GRAM + 1
    # A piece longer than any one place of its hash allows holds that hash twice.
    found, ends = counts > places, np.cumsum(counts)
    for step in range(1, places):
        at = np.flatnonzero(edges[step:] == edges[:-step])
        piece = np.searchsorted(ends, at, side="right")
        found[piece[at + step < ends[piece]]] = True
    return found


def _pieces(documents: DataFrame, length: int) -> DataFrame:
    """The hash of each piece of the texts in ``documents`` (doc_id, text), or, with a third column _prints, the
    whole pieces that have one of these hashes; the texts are packed then."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    chosen = "_prints" in documents.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(unpacked(batch.column(1)), pa.binary()) if chosen else batch.column(1)
            for first, data, offsets in W.blocks(texts):
                starts, ends, rows = W.find(data, offsets, W.NOT_SPACE)
                at, counts, prints, edges = W.winnowed(W.hashes(data, starts, ends), rows, length, GRAM)
                ids = batch.column(0).take(pa.array(first + rows[at]))
                if not chosen:
                    # Given out twice, a hash counts as one that occurs again.
                    twice = pa.array(np.repeat(np.arange(len(at)), 1 + _twice(counts, edges, length)))
                    yield pa.RecordBatch.from_arrays([ids.take(twice), pa.array(W.signed(prints)).take(twice)], names=["doc_id", "print"])
                    continue
                wanted = batch.column(2).slice(first, len(offsets) - 1).flatten().to_numpy(zero_copy_only=False)
                keep = np.isin(W.signed(prints), wanted)
                yield pa.RecordBatch.from_arrays([
                    ids.filter(pa.array(keep)),
                    pa.array(W.signed(prints)[keep]),
                    pa.array((at - np.searchsorted(rows, rows[at]))[keep]),
                    W.lists(counts[keep], W.signed(edges)[np.repeat(keep, counts)]),
                ], names=["doc_id", "print", "start", "edges"])

    schema = f"doc_id {kind}, print long" + ", start long, edges array<long>" * chosen
    return documents.mapInArrow(scan, schema)


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, as whole texts are shuffled twice."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(x.as_py().encode()) if x.is_valid else None for x in texts], pa.binary())


def unpacked(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 texts again; a null one is empty."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(x.as_py()) if x.is_valid else b"" for x in texts)


def repeated_words(documents: DataFrame, length: int = 20) -> DataFrame:
    """``(doc_id, spans)``: sorted word ranges that windows of ``length`` words cover which also start earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one.  Documents without such
    words have no row, nor have those without an id.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    prints = _pieces(texts, length)
    again = prints.groupBy("print").count().where("count > 1").select("print")
    marked = prints.join(again, "print", "left_semi").groupBy("doc_id").agg(F.collect_set("print").alias("_prints"))
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "repeated-spans")
    found = _pieces(texts.withColumn("text", packed("text")).join(marked, "doc_id"), length)
    found.withColumn("path", F.xxhash64("print", "edges")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    first = pieces.groupBy("path").agg(F.min(F.struct("doc_id", "start", "print", "edges")).alias("source"), F.count(F.lit(1)).alias("copies"))
    first.select("path", "copies", "source.*").write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    sources = paths.where("copies > 1").select("path", F.col("doc_id").alias("_doc"), F.col("start").alias("_start"))
    copies = pieces.select("path", "doc_id", "start", F.size("edges").alias("_edges")).join(sources, "path").where(
        "doc_id <> _doc or start <> _start"
    ).select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("_edges") - 1 + length).alias("end"))

    # Where all pieces with a hash are one path there is no branch, unless an edge comes twice in that path.
    loops = F.size(F.array_distinct("edges")) < F.size("edges")
    meeting = paths.groupBy("print").agg(F.count(F.lit(1)).alias("_n"), F.max(loops).alias("_loops"))
    meeting = meeting.where("_n > 1 or _loops").select("print")
    edges = paths.join(meeting, "print", "left_semi").select("print", "doc_id", "start", F.posexplode("edges").alias("_i", "edge")).select(
        "print", "edge", "doc_id", (F.col("start") + F.col("_i")).alias("first")
    )
    earliest = edges.groupBy("print", "edge").agg(
        F.min(F.struct("doc_id", "first")).alias("_source"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1")
    branches = edges.join(earliest, ["print", "edge"]).where(
        "doc_id <> _source.doc_id or first <> _source.first"
    ).select("doc_id", "first", (F.col("first") + length).alias("end"))
    return copies.union(branches).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"))


def without_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: every document's words that are left, joined by one space.

    Words are runs of characters other than ASCII white space; a null text has none.  Rows that share an id
    count as copies of one document and don't remove one another.
    """
    spans = repeated_words(documents, length)

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, removed, left = [], [], []
        for text, cuts in zip(unpacked(texts), spans):
            own = text.split()
            words.append(len(own))
            if cuts.is_valid:
                stay = np.ones(len(own), dtype=bool)
                for first, end in zip(cuts.values.field(0).to_numpy(), cuts.values.field(1).to_numpy()):
                    stay[first:end] = False
                own = [own[i] for i in np.flatnonzero(stay)]
            removed.append(words[-1] - len(own))
            left.append(b" ".join(own).decode())
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())], names=["n_words", "n_removed", "text"])

    cleaned = F.arrow_udf(keep, "struct<n_words: long, n_removed: long, text: string>")
    return documents.select("doc_id", packed("text").alias("text")).join(spans, "doc_id", "left").select(
        "doc_id", cleaned("text", "spans").alias("_kept")
    ).select("doc_id", "_kept.*")
