"""Top-k search against a full comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from salesflow.llm.topk import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def brute(rows, k):
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in whole.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i)
                            for i, b in whole.items() if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


@pytest.mark.parametrize("spread", [0.05, 40.0])
def test_equals_a_full_comparison(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + spread * draw.normal(size=12)).tolist()) for i in range(700)]
    rows += [(700 + i, rows[40][1]) for i in range(60)]
    rows += [(None, rows[0][1]), (900, None), (901, []), (902, [1.0, None]), (903, [math.nan] * 12),
             (904, [math.inf] * 12), (920, [0.5, -0.25]), (940, [0.0] * 12)]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    got = top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20, pivots=8, rings=4, block_rows=20,
                part_blocks=2)
    assert {tuple(r) for r in got.collect()} == brute(rows, 20)


def test_all_of_the_best_in_one_block(spark):
    rows = [(i, [0.6, 0.8]) for i in range(1, 31)] + [(40 + i, [0.8, -0.6]) for i in range(3)]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    got = top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    assert {tuple(r) for r in got.collect()} == brute(rows, 20)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(20, [1.0], 1, 2)], SCHEMA)
    assert top_k(one, one).count() == 0
    assert top_k(one.where("false"), one.where("false")).count() == 0
