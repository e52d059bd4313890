"""Top inner products against all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import norm_pruned_search
from cohortwise.llm.norm_pruned_search import top_products


@pytest.mark.parametrize("candidates, factor", [(16_384, 1.0), (100, 1.0), (100, 1e6)])
def test_top_products_equal_all_pairs(spark, monkeypatch, candidates, factor):
    monkeypatch.setattr(norm_pruned_search, "CANDIDATES", candidates)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 12)) * rng.lognormal(size=(700, 1)) * factor
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (750, [1.0, None]), (800, [math.nan] * 12), (None, [1.0] * 12), (900, [math.inf] * 12), (950, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i is not None and i < 700}
    whole[950] = np.zeros(12, int)
    want = {}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(df, F.col("vec_id") % 50 == 0).collect()} == want


@pytest.mark.parametrize("candidates", [16_384, 2])
def test_repeated_ids_count_once(spark, monkeypatch, candidates):
    """Query 0 and candidate 1 are repeated; id 2 has two vectors, of which the smaller one counts."""
    monkeypatch.setattr(norm_pruned_search, "CANDIDATES", candidates)
    rows = [(0, [1.0, 1.0]), (0, [1.0, 1.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [1.0, 9.0]), (2, [1.0, 1.0]), (3, [0.5, 0.0])]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=3, scale=2.0)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 1, 12), (0, 2, 2, 8), (0, 3, 3, 2)]


def test_no_vectors(spark):
    assert not top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect()
