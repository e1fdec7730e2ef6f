"""Whitening against exact arithmetic on whole matrices."""

import math
import random

import numpy as np
import pytest

from ledgerline.llm import vector_whitening


def plain_whitening(vectors):
    """Whole-number vectors, their distinct ones, and covariance by Python's integers."""
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    distinct = [list(v) for v in {tuple(v) for v in x}]
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in distinct])
    return x, n, sums, deviations, centred.T @ centred / n


def test_whitened_vectors_match_plain_arithmetic(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 1 + d) for d in range(5)] for _ in range(300)]
    vectors += [vectors[0]] * 200
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(None, vectors[1], None)]
    odd = [(900, None, "x"), (901, [1.0, None, 2.0, 3.0, 4.0], "x"), (902, [float("nan")] * 5, "x"), (903, [float("inf"), 0.0, 0.0, 0.0, 0.0], "x"), (904, [1.0], "x"), (905, [], "x"), (906, [3e38] * 5, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(5)
    found = vector_whitening.whiten(df, components=3).collect()
    x, n, sums, deviations, covariance = plain_whitening(vectors)
    variance, axes = np.linalg.eigh(covariance)
    assert len(found) == 3 * len(rows) and {r.vec_id for r in found} == {i for i, _, _ in rows}
    signs = {}
    for r in found:
        i, c = (1 if r.vec_id is None else r.vec_id), r.component
        assert r.n == n == 300 and r.deviation == deviations[i]
        assert r.explained == pytest.approx(variance[-c] / covariance.trace(), rel=1e-12)
        want = sum((v - s / n) * a for v, s, a in zip(x[i], sums, axes[:, -c])) / math.sqrt(variance[-c])
        sign = signs.setdefault(c, math.copysign(1, want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.identity_error < 1e-9


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(2)
    for low, high, rows in [(-3, 4, 1), (0, 1, 5), (-50, 70, 200), (-(1 << 61), 1 << 61, 70)]:
        x = rng.integers(low, high, (rows, 4))
        whole = np.column_stack([np.ones(rows, np.int64), x]).astype(object)
        assert (vector_whitening.cross_products(x) == whole.T @ whole).all()


def test_vectors_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = {(r.vec_id, r.component): r for r in vector_whitening.whiten(df).collect()}
    assert len(found) == 6 and found[1, 2].whitened is None and abs(found[1, 1].whitened) == pytest.approx(1)
    same = vector_whitening.whiten(df.where("vec_id != 2")).collect()
    assert all(r.whitened is None and r.explained is None and r.identity_error is None and r.deviation == 0 for r in same)
    assert vector_whitening.whiten(df.where("false")).count() == 0
