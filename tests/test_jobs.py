"""Laws of the jobs on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripcast.plans import classify, clustering, features, sessions, users
from tripcast.sources.tables import read_sessions, read_test_users, read_train_users


def _check_ranked(spark, tiny_dir, ranked):
    test_ids = {r[0] for r in read_test_users(spark, tiny_dir).select("id").collect()}
    labels = {r[0] for r in read_train_users(spark, tiny_dir).select("country_destination").distinct().collect()}
    k = min(5, len(labels))
    rows = ranked.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append((r["rank"], r["country"]))
    assert set(by_id) == test_ids
    for v in by_id.values():
        v.sort()
        assert [x for x, _ in v] == list(range(1, k + 1))
        assert len({c for _, c in v}) == k and {c for _, c in v} <= labels


@pytest.mark.parametrize("job", [classify.naive_bayes_top5, classify.decision_tree_top5, classify.logistic_top5, classify.language_prior_top5])
def test_ranked_shape(spark, tiny_dir, job):
    _check_ranked(spark, tiny_dir, job(spark, tiny_dir))


def test_tree_label_is_rank_one(spark, tiny_dir):
    top = {r["id"]: r["country"] for r in classify.decision_tree_top5(spark, tiny_dir).where("rank = 1").collect()}
    lab = {r["id"]: r["country"] for r in classify.decision_tree_labels(spark, tiny_dir).collect()}
    assert top == lab
    probs = classify.decision_tree_probabilities(spark, tiny_dir)
    assert all(abs(r[1] - 1) < 1e-9 for r in probs.groupBy("id").agg(F.sum("probability")).collect())


def test_naive_bayes_holdout_sizes(spark, tiny_dir):
    r = classify.naive_bayes_holdout_accuracy(spark, tiny_dir).first()
    u = read_train_users(spark, tiny_dir).count()
    assert r["n_fit"] == math.floor(0.8 * u) and r["n_fit"] + r["n_holdout"] == u
    assert 0 <= r["accuracy"] <= r["hit5"] <= 1


def test_session_feature_maps_match_long_counts(spark, tiny_dir):
    feats = {r["user_id"]: r for r in sessions.session_features(spark, tiny_dir).collect()}
    for r in sessions.session_category_counts(spark, tiny_dir).collect():
        col = {"action": "action_counts", "action_type": "action_type_counts", "action_detail": "action_detail_counts"}[r["source_column"]]
        assert feats[r["user_id"]][col][r["value"]] == r["n"]


def test_user_features_keep_nulls_for_users_without_log(spark, tiny_dir):
    uf = features.user_features(spark, tiny_dir)
    logged = {r[0] for r in read_sessions(spark, tiny_dir).select("user_id").distinct().collect()}
    for r in uf.collect():
        if r["id"] not in logged:
            assert r["action_counts"] is None and r["secs_sum"] is None and r["session_length"] is None


def test_one_hot_vectors_use_vocabulary_positions(spark, tiny_dir):
    vocab = {r["position"]: (r["column_name"], r["value"]) for r in features.one_hot_vocabulary(spark, tiny_dir).collect()}
    assert sorted(vocab) == list(range(len(vocab)))
    for r in features.one_hot_user_vectors(spark, tiny_dir).collect():
        cols = [vocab[p][0] for p in r["active"]]
        assert r["active"] == sorted(r["active"]) and len(cols) == len(set(cols)) <= 13


def test_column_pair_distances_match_numpy(spark, tiny_dir):
    m = clustering._matrix(spark, tiny_dir).toPandas()
    got = {(r[0], r[1]): r[2] for r in clustering.column_pair_distances(spark, tiny_dir).collect()}
    cols = clustering.CLUSTER_FEATURES
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            want = float(((m[a] - m[b]) ** 2).sum())
            assert abs(got[(a, b)] - want) <= 1e-9 * max(1.0, want)


def test_heatmap_tiles_match_pandas(spark, tiny_dir):
    m = clustering._matrix(spark, tiny_dir).toPandas().sort_values("row_id").reset_index(drop=True)
    n, B = len(m), 100
    m["row_bin"] = (np.arange(n) * B) // n
    got = {(r["row_bin"], r["feature"]): (r["mean_value"], r["n_rows"]) for r in clustering.heatmap_tiles(spark, tiny_dir).collect()}
    for (b, grp) in m.groupby("row_bin"):
        for f in clustering.CLUSTER_FEATURES:
            mv, nr = got[(b, f)]
            assert nr == len(grp) and abs(mv - grp[f].mean()) <= 1e-9 * max(1.0, abs(mv))


def test_kmeans_users_are_nearest_their_cluster_mean(spark, tiny_dir):
    m = clustering._matrix(spark, tiny_dir).toPandas()
    cl = {r["id"]: r["cluster"] for r in clustering.kmeans_user_heatmap(spark, tiny_dir).collect()}
    X = m[clustering.CLUSTER_FEATURES].to_numpy()
    c = np.array([cl[i] for i in m["id"]])
    means = {k: X[c == k].mean(axis=0) for k in set(c)}
    for x, k in zip(X, c):
        d_own = ((x - means[k]) ** 2).sum()
        assert all(d_own <= ((x - mu) ** 2).sum() * (1 + 1e-9) + 1e-6 for mu in means.values())


def test_approximate_sketches_within_tolerance(spark, tiny_dir):
    log = read_sessions(spark, tiny_dir).toPandas()
    log = log[log.user_id.notna()]
    exact = log.groupby("user_id").action.nunique()
    nrows = log.groupby("user_id").action.count()
    approx = {r[0]: r[1] for r in sessions.approx_distinct_actions_per_user(spark, tiny_dir).collect()}
    within = np.mean([abs(approx[u] - exact[u]) <= 0.1 * exact[u] for u in exact.index])
    assert within >= 0.95 and all(approx[u] <= nrows[u] for u in exact.index)
    q = {r["user_id"]: r for r in sessions.approx_duration_quantiles(spark, tiny_dir).collect()}
    for u, grp in log.groupby("user_id"):
        v = np.sort(grp.secs_elapsed.dropna().to_numpy())
        if len(v) == 0:
            assert q[u]["p50"] is None
            continue
        for name, qq in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            pos = math.ceil(qq * len(v)) - 1
            lo, hi = max(0, math.floor(pos - 0.01 * len(v))), min(len(v) - 1, math.ceil(pos + 0.01 * len(v)))
            assert v[lo] <= q[u][name] <= v[hi]


def test_label_index_decodes(spark, tiny_dir):
    li = users.label_index(spark, tiny_dir).orderBy("label_index").collect()
    labels = [r["country"] for r in li]
    assert labels == sorted(labels, key=lambda s: s.encode()) and [r["label_index"] for r in li] == list(range(len(li)))
