"""Exact search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizregister.llm.jobs import in_64ths
from bizregister.llm.nearest import top_k


@pytest.mark.parametrize("shard,scale", [(10_000, 5), (150, 5), (150, 500_000_000)])
def test_equals_brute_force(spark, shard, scale):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-scale, scale + 1, (900, 6))
    vectors[300:600] = vectors[0]  # ties
    ids = rng.permutation(5000)[:900] - 100
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)]
    odd = [(10_000, None, "x"), (10_020, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (10_040, [float("nan")] * 6, "x"),
           (10_060, [float("inf")] * 6, "x"), (None, [1.0] * 6, "x"), rows[3]]
    frame = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], s) for i, v, s in rows + odd],
                                  "vec_id long, embedding array<double>, shard string")
    got = {}
    for r in top_k(frame, F.col("vec_id") % 20 == 0, k=7, shard=shard, asked=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = {}
    for i, v in zip(ids.tolist(), vectors):
        if i % 20 == 0:
            scores = [(-int(s), j) for s, j in zip(vectors @ v, ids.tolist()) if j != i]
            want[i] = [(j, -s) for s, j in sorted(scores)[:7]]
    assert got == want


def test_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<double>")
    assert top_k(one, F.lit(True)).count() == 0
    assert top_k(one.limit(0), F.lit(True)).count() == 0


def test_components_that_are_not_finite_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.01]), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, [-inf, 1.0]), (4, [None, 1.0]), (5, None), (6, [0.999, 0.0])]
    frame = in_64ths(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert frame.first().embedding == [32.0, -1.0]
    assert [tuple(r) for r in top_k(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 6, 32 * 63)]
