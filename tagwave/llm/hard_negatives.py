"""Hard negatives for training embeddings: for each anchor's nearest vectors of its own label, the nearest of other
labels that score somewhat less.

Every vector stores the mean and deviation of its segments.  The product of two segments' means, plus or minus the
product of their deviations, bounds the segments' part of the score.  Rows that no anchor can need by the bounds of
long segments go; the bounds of shorter ones are taken for the rest, and only what is left is scored exactly.

Anchors and rows meet in cells of bounded size: each block of anchors with each bucket of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components in a segment, from coarse to fine.
SEGMENTS = (16, 4)
ANCHORS_AT_ONCE = 64
#: Share of two vectors' lengths by which rounding may shift a bound.
ROUNDING = 1e-5
FOUND = "anchor_id long, positive_id long, positive_score long"


def matrix(lists: pa.Array, unit: int = 1, dtype=np.float64) -> np.ndarray:
    """Lists as rows of one matrix, continued with zeros to a multiple of ``unit`` columns."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(lists), -(-max([1, *lengths]) // unit) * unit), dtype=dtype)
    found[np.arange(found.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return found


def summarised(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, label, vector) with the mean and deviation of each vector's segments, level by level."""
    names = [f"{part}_{size}" for size in SEGMENTS for part in ("means", "deviations")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for size in SEGMENTS if batch.num_rows else ():
                cut = matrix(batch.column(2), size).reshape(batch.num_rows, -1, size)
                parts += [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in (cut.mean(axis=2), cut.std(axis=2))]
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, *parts], ["vec_id", "label", "vector", *names])

    columns = ", ".join(f"{name} array<float>" for name in names)
    return vectors.mapInArrow(measure, f"vec_id long, label long, vector array<int>, {columns}")


class Side:
    """The anchors or the rows of a cell, by ascending id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id")
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.levels = matrix(table["vector"]), []
        self.length = np.linalg.norm(self.vectors, axis=1)
        for size in SEGMENTS:
            means, deviations = (matrix(table[f"{x}_{size}"]) * size ** 0.5 for x in ("means", "deviations"))
            self.levels.append((means, np.c_[self.length * ROUNDING ** 0.5, deviations]))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; the shorter vectors count as continued with zeros."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def bounds(anchors: Side, some: np.ndarray, rows: Side, near: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each of ``some`` anchors can have with each of the rows ``near``."""
    (means, deviations), (other_means, other_deviations) = anchors.levels[level], rows.levels[level]
    middle, away = product(means[some], other_means[near]), product(deviations[some], other_deviations[near])
    return middle - away, middle + away


def scores(anchors: Side, some: np.ndarray, rows: Side, near: np.ndarray) -> np.ndarray:
    """Exact scores; floating-point products are exact while they stay below 2^53."""
    most = anchors.length[some].max(initial=0) * rows.length[near].max(initial=0)
    exact = np.float64 if most < 2 ** 52 else np.int64
    return product(anchors.vectors[some].astype(exact), rows.vectors[near].astype(exact)).astype(np.int64)


def tiles(at: np.ndarray) -> Iterator[np.ndarray]:
    return (at[i:i + ANCHORS_AT_ONCE] for i in range(0, len(at), ANCHORS_AT_ONCE))


def nearest_alike(anchors: Side, rows: Side, count: int) -> list[tuple]:
    """For each anchor its ``count`` best other rows of the same label: anchor, row, score."""
    found = []
    for label in np.unique(anchors.labels):
        alike = np.flatnonzero(rows.labels == label)
        for some in tiles(np.flatnonzero(anchors.labels == label)):
            near = alike
            for level in range(len(SEGMENTS)):
                if len(near) > count + 1:
                    low, high = bounds(anchors, some, rows, near, level)
                    low[anchors.ids[some, None] == rows.ids[near]] = -np.inf
                    needed = np.partition(low, -count, axis=1)[:, -count, None]
                    near = near[(high >= needed).any(axis=0)]
            for anchor, row in zip(anchors.ids[some].tolist(), scores(anchors, some, rows, near), strict=True):
                at = np.flatnonzero(rows.ids[near] != anchor)
                if len(at) > count:
                    at = at[row[at] >= np.partition(row[at], -count)[-count]]
                best = at[np.argsort(-row[at], kind="stable")][:count]
                found += zip([anchor] * count, rows.ids[near[best]].tolist(), row[best].tolist())
    return found


def nearest_unlike(anchors: Side, positives: dict[int, list], rows: Side, count: int, least: int, most: int) -> list[tuple]:
    """For each anchor and positive the ``count`` best rows of other labels that score ``least`` to ``most`` hundredths of it."""
    found = []
    limits = {a: [(-(-least * score // 100), most * score // 100, positive, score) for positive, score in them] for a, them in positives.items()}
    with_positives = np.flatnonzero(np.isin(anchors.ids, list(limits)))
    for some in tiles(with_positives[np.argsort(anchors.labels[with_positives], kind="stable")]):
        wanted = [limits[a] for a in anchors.ids[some].tolist()]
        lowest = np.array([min(x[0] for x in them) for them in wanted])[:, None]
        highest = np.array([max(x[1] for x in them) for them in wanted])[:, None]
        near = np.flatnonzero(~np.isin(rows.labels, anchors.labels[some])) if len(set(anchors.labels[some].tolist())) == 1 else np.arange(len(rows.ids))
        for level in range(len(SEGMENTS)):
            low, high = bounds(anchors, some, rows, near, level)
            near = near[((high >= lowest) & (low <= highest)).any(axis=0)]
        exact = scores(anchors, some, rows, near)
        fits = (exact >= lowest) & (exact <= highest) & (anchors.labels[some, None] != rows.labels[near])
        for anchor, them, row, fit in zip(anchors.ids[some].tolist(), wanted, exact, fits, strict=True):
            at = np.flatnonzero(fit)
            at = at[np.argsort(-row[at], kind="stable")]
            ordered = -row[at]
            for low, high, positive, score in them:
                first = int(np.searchsorted(ordered, -high))
                best = at[first:min(first + count, int(np.searchsorted(ordered, -low, side="right")))]
                found += [(anchor, positive, score, rows.ids[near[i]].item(), row[i].item()) for i in best]
    return found


def in_cells(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], search: Callable[[pa.Table, pa.Table], list[tuple]], schema: str) -> DataFrame:
    """``search`` over each block of anchors with each bucket of rows; ``grid`` has the number of blocks and buckets."""
    bucket = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    renamed = [F.col(name).alias(name) for name in anchors.columns]  # anchors may be some of the rows
    left = anchors.select(*renamed, bucket(grid[0], 1).alias("_block"), every(grid[1]).alias("_bucket"))
    right = rows.select("*", every(grid[0]).alias("_block"), bucket(grid[1], 2).alias("_bucket"))
    names = [part.split()[0] for part in schema.split(", ")]

    def cell(some: pa.Table, others: pa.Table) -> pa.Table:
        found = search(some, others) if some.num_rows and others.num_rows else []
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * len(names))], names=names)

    return left.groupBy("_block", "_bucket").cogroup(right.groupBy("_block", "_bucket")).applyInArrow(cell, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
    block: int = 1 << 14, bucket: int = 1 << 16,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` over vec_id, label and embedding.

    Scores are inner products of components rounded down to 1 / ``scale``, as whole numbers.  An anchor's positives are
    its ``positives`` best other rows of the same label; the negatives of each are the ``negatives`` best rows of other
    labels with ``least`` to ``most`` hundredths of its score.  The smaller vec_id wins ties.

    Rows take no part if their id, label, vector or a component is null, if a component is not finite, or if the vector is
    so long that scores could leave the range of a bigint.  Of rows that share an id, the one with the least label and
    vector counts.  Shorter vectors count as continued with zeros.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) ** 2)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")
    usable = vectors.where((squares < 2.0 ** 61) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    single = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole).alias("_row"))
    single = single.groupBy("vec_id").agg(F.min("_row").alias("_row")).select("vec_id", "_row.label", "_row.vector")
    rows = summarised(single).checkpoint()
    anchors = rows.where(is_anchor)
    count, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    grid = -(-n_anchors // block) or 1, max(-(-count // bucket), vectors.sparkSession.sparkContext.defaultParallelism)

    alike = in_cells(anchors, rows, grid, lambda some, others: nearest_alike(Side(some), Side(others), positives), FOUND)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    alike = alike.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives)
    known = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def unlike(some: pa.Table, others: pa.Table) -> list[tuple]:
        pairs = {a: [tuple(x.values()) for x in them] for a, them in zip(some["vec_id"].to_pylist(), some["positives"].to_pylist(), strict=True)}
        return nearest_unlike(Side(some), pairs, Side(others), negatives, least, most)

    found = in_cells(anchors.join(known, "vec_id"), rows, grid, unlike, f"{FOUND}, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
