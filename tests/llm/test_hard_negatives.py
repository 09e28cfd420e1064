"""Hard negatives against plain Python, on vectors drawn here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesight.llm.hard_negatives import LONG, inner_products, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("size", [1, 100, 10_000_000, 2 ** 31, 2 ** 40])
def test_packed_products_are_exact(size):
    draw = np.random.default_rng(size)
    a, b = (draw.integers(-size, size + 1, (n, 7)).astype(float) for n in (3, 50))
    exact = [[max(LONG.min, min(LONG.max, sum(int(x) * int(y) for x, y in zip(r, s)))) for s in b] for r in a]
    assert inner_products(a, b).tolist() == exact


def expected(rows):
    """(anchor, positive, rank, negative, scores), by sorting all rows for each anchor."""
    whole = [(i, label, [int(np.floor(256 * float(x))) for x in vector]) for i, label, vector in rows]
    out = []
    for anchor, own, vector in whole:
        if anchor is None or anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i is None, i or 0, label) for i, label, v in whole)
        scored = [(-s, None if none else i, label) for s, none, i, label in ranked]
        for score, positive, _ in [r for r in scored if r[2] == own and r[1] != anchor][:5]:
            negatives = [r for r in scored if r[2] != own and 30 * score <= 100 * r[0] <= 90 * score][:10]
            out += [(anchor, positive, rank, n[1], score, n[0]) for rank, n in enumerate(negatives, 1)]
    return out


def order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_negatives_match_a_full_sort(spark):
    draw = np.random.default_rng(1)
    # Few distinct values, so that many scores are equal.
    rows = [(i, int(draw.integers(3)), (draw.integers(-1, 4, 4) / 4).tolist()) for i in range(150)]
    rows += [(None, 1, [1.0, 1.0, 0.5, 0.25]), (151, 1, [1.0]), *rows[1:4]]
    odd = [(152, None, [9.0] * 4), (153, 1, None), (154, 1, [9.0, None, 9.0, 9.0]), (160, 2, [float("nan")] * 4),
           (170, 0, [float("inf")] * 4)]
    given = spark.createDataFrame(rows + odd, SCHEMA).withColumn("positives", F.lit(1)).withColumn("rank", F.lit(2))
    assert order(mine_hard_negatives(given, F.col("vec_id") % 10 == 0).collect()) == order(expected(rows))


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
