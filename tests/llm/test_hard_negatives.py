"""Hard negatives against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tagwave.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, vector string, _block int"


def expected(rows: list[tuple]) -> list[tuple]:
    vectors = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            vectors[vec_id] = min(vectors.get(vec_id, row), row)
    found = []
    for anchor in (x for x in vectors if x % 3 == 0):
        label, vector = vectors[anchor]
        score = {i: sum(a * b for a, b in zip(vector, other, strict=False)) for i, (_, other) in vectors.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if vectors[i][0] == label][:5]:
            fits = [i for i in order if vectors[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(found)


def mined(spark, rows, **limits):
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    return sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 3 == 0, **limits).collect()))


@pytest.mark.parametrize("clustered", [False, True])
def test_all_pairs(spark, clustered):
    pick = random.Random(8)
    centres = [[pick.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    near = lambda label: [(centres[label // 2][i] if clustered else 0) + pick.gauss(0, 0.3) for i in range(40)]
    rows = [(i, label, near(label), "x", 1) for i in range(240) for label in [pick.randrange(4)]]
    assert mined(spark, rows, block=30, bucket=50) == expected(rows) != []


def test_nulls_ties_repeats_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, i % 2, [1.0, 0.5, i % 4 / 4], "x", 1) for i in range(24)] * 2
    rows += [(30, None, [1.0], "x", 1), (None, 1, [1.0], "x", 1), (33, 1, None, "x", 1), (36, 1, [1.0, None], "x", 1)]
    rows += [(39, 1, [nan, 1.0], "x", 1), (42, 1, [inf], "x", 1), (45, 1, [3e38], "x", 1), (48, 1, [], "x", 1), (51, 0, [0.7], "x", 1)]
    rows += [(54, 0, [-1.0, 0.0, 0.0], "x", 1), (57, 1, [0.9] * 70, None, None), (57, 0, [0.2] * 70, "x", 1), (60, 1, [50000.0, 0.1], "x", 1)]
    assert mined(spark, rows) == expected(rows) != []


def test_no_vectors(spark):
    assert mined(spark, []) == []
