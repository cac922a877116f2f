"""Model properties: closed forms, exact fits, convergence and planted structure."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tripcast.models.kmeans import kmeans_from_distances, kmeans_rows


def _boost_rows(spark, X, y, missing=None):
    rows = []
    for i, (x, lab) in enumerate(zip(X, y)):
        idx, val = [], []
        for j, v in enumerate(x):
            if missing is not None and missing[i][j]:
                continue
            idx.append(j)
            val.append(float(v))
        rows.append((i, int(lab), idx, val))
    return spark.createDataFrame(rows, "key long, y int, idx array<int>, val array<double>")


def _stump_probs(X, y, K, lam=1.0, eta=1.0):
    """Best single split by exhaustive search; softmax of eta * leaf weights."""
    n, d = X.shape
    p = np.full(K, 1.0 / K)
    g = np.tile(p, (n, 1)) - np.eye(K)[y]
    h = np.tile(p * (1 - p), (n, 1))
    out = np.zeros((n, K))
    for k in range(K):
        G, H = g[:, k].sum(), h[:, k].sum()
        best = (-np.inf, None)
        for j in range(d):
            for t in np.unique(X[:, j])[:-1]:
                left = X[:, j] <= t
                GL, HL = g[left, k].sum(), h[left, k].sum()
                GR, HR = G - GL, H - HL
                if HL < 1 or HR < 1:
                    continue
                gain = 0.5 * (GL**2 / (HL + lam) + GR**2 / (HR + lam) - G**2 / (H + lam))
                if gain > best[0]:
                    best = (gain, left, GL, HL, GR, HR)
        if best[1] is None or best[0] <= 1e-6:
            out[:, k] = -G / (H + lam) * eta
        else:
            _, left, GL, HL, GR, HR = best
            out[:, k] = np.where(left, -GL / (HL + lam), -GR / (HR + lam)) * eta
    e = np.exp(out - out.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def test_kmeans_rows_recovers_planted_clusters(spark):
    rng = np.random.default_rng(9)
    centers = np.array([[0, 0], [10, 10], [-10, 10]])
    pts = [(f"p{i}", *(centers[i % 3] + rng.normal(0, 0.5, 2)).tolist(), i % 3) for i in range(90)]
    df = spark.createDataFrame(pts, "id string, a double, b double, truth int")
    out = {r["id"]: r["cluster"] for r in kmeans_rows(df, ["a", "b"], k=3).collect()}
    mapping = {}
    for pid, _, _, t in pts:
        mapping.setdefault(t, set()).add(out[pid])
    assert all(len(v) == 1 for v in mapping.values()) and len({next(iter(v)) for v in mapping.values()}) == 3


def test_kmeans_from_distances_recovers_planted_columns():
    rng = np.random.default_rng(1)
    base = [rng.normal(size=50) * 10 + s for s in (0, 100, -100)]
    cols = {f"c{i}": base[i % 3] + rng.normal(0, 0.1, 50) for i in range(9)}
    names = list(cols)
    dist = {(a, b): float(((cols[a] - cols[b]) ** 2).sum()) for i, a in enumerate(names) for b in names[i + 1:]}
    assign = kmeans_from_distances(names, dist, k=3, seed=3)
    groups = {}
    for i, n in enumerate(names):
        groups.setdefault(i % 3, set()).add(assign[n])
    assert all(len(g) == 1 for g in groups.values()) and len({next(iter(g)) for g in groups.values()}) == 3
