import math

import numpy as np
import pytest

from dialsense.llm import topk as T


def expected(rows):
    usable = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in {x for x in usable if x[0] % 100 == 0}:
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:10]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


@pytest.mark.parametrize("block", [64, 1000])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(T, "BLOCK_ROWS", block)
    r = np.random.default_rng(7)
    rows = [(i, [float(np.float32(x)) for x in r.normal(size=16) * 0.3]) for i in range(420)]
    rows += [(i + 1000, rows[5][1]) for i in range(15)]  # ties across the boundary
    rows += [(500, None), (600, []), (601, [0.5, None]), (602, [float("nan")] * 16), (603, [float("inf")] * 16),
             (None, rows[0][1]), rows[0], rows[7], (700, [0.25] * 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(x) for x in T.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()]
    assert set(got) == expected(rows)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in T.nearest(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, -1024 * 1024)]
    assert T.nearest(few.limit(0), few.limit(0)).count() == 0
