"""More job-level checks against brute force on the smallest tables."""

from __future__ import annotations

import math

import numpy as np

from tripcast.operators import transforms
from tripcast.plans import classify, clustering, features, sessions
from tripcast.plans.features import tree_nb_feature_rows
from tripcast.settings import scratch_path
from tripcast.sources import loaders
from tripcast.sources.tables import read_sessions, read_test_users, read_train_users


def test_language_prior_matches_pandas(spark, tiny_dir):
    tr = read_train_users(spark, tiny_dir).toPandas()
    te = read_test_users(spark, tiny_dir).toPandas()
    labels = sorted(tr.country_destination.unique())
    g = tr.country_destination.value_counts().to_dict()
    got = {}
    for r in classify.language_prior_top5(spark, tiny_dir).collect():
        got.setdefault(r.id, {})[r.rank] = r.country
    for _, u in te.iterrows():
        same = tr[tr.language == u.language].country_destination.value_counts().to_dict()
        order = sorted(labels, key=lambda c: (-same.get(c, 0), -g[c], [-b for b in c.encode()] + [0]))
        want = order[: min(5, len(labels))]
        assert [got[u.id][i] for i in range(1, len(want) + 1)] == want


def test_naive_bayes_scores_match_dense_numpy(spark, tiny_dir):
    rows = tree_nb_feature_rows(spark, tiny_dir).toPandas()
    feats = sorted(rows.feature.unique())
    ids = sorted(rows.id.unique())
    X = np.zeros((len(ids), len(feats)))
    pos = {f: i for i, f in enumerate(feats)}
    row = {u: i for i, u in enumerate(ids)}
    for r in rows.itertuples():
        X[row[r.id], pos[r.feature]] = r.value
    tr = read_train_users(spark, tiny_dir).toPandas().set_index("id")
    train_ids = [u for u in ids if u in tr.index]
    Xt = X[[row[u] for u in train_ids]]
    y = tr.loc[train_ids, "country_destination"].to_numpy()
    eps = 1e-9 * Xt.var(axis=0).max()
    scores = {(r.id, r.country): r.log_score for r in classify.naive_bayes_class_scores(spark, tiny_dir).collect()}
    test_ids = [r[0] for r in read_test_users(spark, tiny_dir).select("id").collect()]
    for c in sorted(set(y)):
        Xc = Xt[y == c]
        mu, var = Xc.mean(axis=0), Xc.var(axis=0) + eps
        prior = len(Xc) / len(Xt)
        for u in test_ids:
            x = X[row[u]]
            want = math.log(prior) + np.sum(-0.5 * np.log(2 * np.pi * var) - (x - mu) ** 2 / (2 * var))
            assert abs(scores[(u, c)] - want) <= 1e-9 * max(1.0, abs(want))


def test_sketches_of_the_log(spark, tiny_dir):
    log = read_sessions(spark, tiny_dir).toPandas()
    acts = log.action.dropna()
    N = len(acts)
    counts = acts.value_counts()
    got = {r.action: r.n_approx for r in sessions.approx_frequent_actions(spark, tiny_dir).collect()}
    for a, c in counts.items():
        if c >= 0.01 * N:
            assert a in got and abs(got[a] - c) <= 0.001 * N
        if c < 0.009 * N:
            assert a not in got
    users = log.dropna(subset=["device_type", "user_id"]).groupby("device_type").user_id.nunique()
    dev = {r.device_type: r.n_users_approx for r in sessions.approx_users_per_device(spark, tiny_dir).collect()}
    for d, n in users.items():
        assert abs(dev[d] - n) <= (0.05 * n if n >= 1000 else 10)


def test_loaders_quarantine_and_keep_text(spark, tiny_dir):
    typed = loaders.load_train_users(spark, tiny_dir)
    raw = read_train_users(spark, tiny_dir)
    assert typed.schema["date_account_created"].dataType.simpleString() == "date"
    assert typed.schema["timestamp_first_active"].dataType.simpleString() == "timestamp_ntz"
    assert 0.95 * raw.count() <= typed.count() <= raw.count()
    assert sorted(r.first_browser for r in typed.select("first_browser").collect()) == sorted(
        r.first_browser for r in raw.join(typed.select("id"), "id").select("first_browser").collect()
    )
    assert loaders.load_sessions(spark, tiny_dir).count() == read_sessions(spark, tiny_dir).count()
    assert loaders.load_buckets(spark, tiny_dir).count() == 420


def test_wide_session_table_matches_maps(spark, tiny_dir):
    table = sessions.session_features_wide(spark, tiny_dir)
    name = {(f.metadata["column"], f.metadata["value"]): f.name for f in table.schema if f.metadata.get("column")}
    wide = {r["user_id"]: r.asDict() for r in table.collect()}
    for r in sessions.session_features(spark, tiny_dir).collect():
        w = wide[r.user_id]
        for k, v in r.action_counts.items():
            assert w[name["action", k]] == v
        for k, v in r.device_secs.items():
            assert w[name["device_type", k]] == v


def test_wide_tables_can_be_written(spark, sf_dir):
    """Values that differ in case alone must not give equal column names."""
    for job in (sessions.session_features_wide, features.one_hot_wide_features):
        path = scratch_path(spark, "wide-test")
        table = job(spark, sf_dir)
        table.write.parquet(path)
        assert spark.read.parquet(path).count() == table.count() > 0


def test_flags_of_values_that_differ_in_case(spark):
    train = spark.createDataFrame([("en",), ("EN",), (None,)], "lang string")
    test = spark.createDataFrame([("En",), ("en",)], "lang string")
    a, b = transforms.one_hot_strings(train, test, ["lang"], [])
    assert len(a.columns) == 3 and a.columns == b.columns
    assert [sum(r) for r in a.collect()] == [1, 1, 0] and [sum(r) for r in b.collect()] == [1, 1]


def test_submission_files_hold_id_and_country_in_rank_order(spark):
    ranked = spark.createDataFrame([("b", "US", 1), ("a", "FR", 2), ("a", "US", 1)], "id string, country string, rank int")
    lines = [r["value"] for r in spark.read.text(classify.write_ranked_csv(ranked, "ranked-test")).collect()]
    assert [x for x in lines if x != "id,country"] == ["a,US", "a,FR", "b,US"] and "id,country" in lines


def test_feature_column_clusters_are_nearest_their_mean(spark, tiny_dir):
    m = clustering._matrix(spark, tiny_dir).toPandas()
    cl = {r.feature: r.cluster for r in clustering.kmeans_feature_clusters(spark, tiny_dir).collect()}
    cols = clustering.CLUSTER_FEATURES
    P = m[cols].to_numpy().T
    lab = np.array([cl[c] for c in cols])
    means = {k: P[lab == k].mean(axis=0) for k in set(lab)}
    assert len(means) == 3
    for p, k in zip(P, lab):
        own = ((p - means[k]) ** 2).sum()
        assert all(own <= ((p - mu) ** 2).sum() * (1 + 1e-9) for mu in means.values())


def test_scaled_clusters_are_nearest_their_mean(spark, tiny_dir):
    m = clustering._matrix(spark, tiny_dir).toPandas().set_index("id")
    feats = [c for c in clustering.CLUSTER_FEATURES if c != "country_destination"]
    X = m[feats].to_numpy()
    sd = X.std(axis=0, ddof=1)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    cl = {r.id: r.cluster for r in clustering.kmeans_scaled_user_clusters(spark, tiny_dir).collect()}
    lab = np.array([cl[i] for i in m.index])
    means = {k: Z[lab == k].mean(axis=0) for k in set(lab)}
    for z, k in zip(Z, lab):
        own = ((z - means[k]) ** 2).sum()
        assert all(own <= ((z - mu) ** 2).sum() + 1e-9 for mu in means.values())
