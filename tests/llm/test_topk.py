"""Exact top-k search against sorting all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import topk


def _brute(rows, k, scale=1024):
    best = {}
    for i, v in rows:
        if i is None or v is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        w = [int(np.floor(scale * float(x))) for x in v]
        best[i] = min(best.get(i, w), w)
    out = []
    for q in sorted(i for i in best if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(best[q], w)), i) for i, w in best.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("k,size", [(10, 1.0), (3, 2e5), (400, 1.0)])
def test_matches_brute_force(spark, k, size):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * size]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]  # one vector many times: ties
    rows += [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 8), (2030, [float("inf")] * 8), (2040, []), (2050, [0.0] * 8),
             (None, [1.0] * 8), (2060, [1.0, 2.0]), (20, rows[3][1]), (20, rows[3][1])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int").repartition(7)
    got = topk.top_k(topk.integer_vectors(frame), F.col("id") % 10 == 0, k=k, block=16)
    assert sorted(tuple(r) for r in got.collect()) == _brute(rows, k)


def test_scores_beyond_64_bits(spark):
    frame = spark.createDataFrame([(i, [3e6] * 2) for i in range(20)], "vec_id long, embedding array<float>")
    with pytest.raises(ArithmeticError):
        topk.top_k(topk.integer_vectors(frame), F.col("id") % 10 == 0)


def test_empty(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(topk.integer_vectors(frame), F.col("id") % 10 == 0).count() == 0
