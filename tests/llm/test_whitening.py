"""Whitened embeddings against plain formulas on whole tables."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tessera.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, n int, part string"


def _residual(matrix, values, vectors):
    exact = matrix.astype(np.longdouble)
    return float(np.abs(exact @ vectors - vectors * values).max() / np.abs(exact).max())


def test_eigenvectors_are_precise():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        turn = turn @ (3 * np.eye(40) - turn.T @ turn) / 2
    for values in (np.linspace(5, 1, 40), np.r_[3 + np.arange(6)[::-1] * 1e-9, np.linspace(2, 0.1, 34)], np.r_[[2.0] * 5, np.linspace(1, 0, 35)]):
        matrix = (turn * values.astype(np.longdouble)) @ turn.T
        got, vectors = whitening.eigenvectors(matrix)
        assert np.abs(got - values).max() < 1e-15 * 10
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15 * 5
        assert _residual(matrix, got, vectors) < 1e-15 * 5
        if np.diff(values).max() < 0:  # distinct values have one vector each, here found to the last digits
            gap = np.abs(np.diff(values)).min()
            off = 1 - np.abs((turn * vectors).sum(axis=0))
            assert np.abs(off).max() < 1e-15 and np.abs(np.abs(turn) - np.abs(vectors)).max() < max(5e-16, 1e-19 / gap * 40)


def _rows():
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 6)) * [0.5, 0.4, 0.3, 0.2, 0.1, 0.1] + 0.3).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None] + [0.0] * 4, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [0.0] * 6, [-0.0] * 6]
    return [(i, v, "clash", 1, "clash") for i, v in enumerate(vectors + vectors[:120] + odd)] + [(None, vectors[0], None, None, None)]


def test_whitened_rows_match_plain_formulas(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).collect()
    sound = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    assert len(got) == 4 * len(sound)
    points = {i: [math.floor(256 * c) for c in v] for i, v in sound}
    fitted = sorted({tuple(x) for x in points.values()})
    n, sums = len(fitted), [sum(column) for column in zip(*fitted, strict=True)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(x, sums, strict=True)] for x in fitted]
    covariance = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    signs = {}
    for row in sorted(got, key=lambda r: (r.component, r.vec_id or 0)):
        k, x = row.component - 1, points[row.vec_id]
        assert row.n == n and row.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True))
        assert abs(row.explained - values[k] / values.sum()) < 1e-12 and row.identity_error < 1e-12
        wanted = (np.array(x) - np.array(sums) / n) @ vectors[:, k] / math.sqrt(values[k])
        assert abs(abs(row.whitened) - abs(wanted)) < 1e-9
        if abs(wanted) > 1e-6:
            assert signs.setdefault(k, row.whitened * wanted > 0) == (row.whitened * wanted > 0)


def test_vectors_without_spread(spark):
    for rows in ([], [(1, [0.5, 0.5], "", 1, "")] * 3, [(1, None, "", 1, ""), (2, [], "", 1, "")]):
        got, found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
        assert got.columns == ["vec_id", "deviation", "whitened"] and got.count() == 0 and found is None
    flat = [(i, [float(i), 1.0, 2.0 * i], "", 1, "") for i in range(9)]
    got, found = whitening.whiten(spark.createDataFrame(flat, SCHEMA))
    assert len(found.variances) == 1 and got.count() == 9  # all on one line
