"""Prediction jobs: naive Bayes, decision tree, logistic regression, boosted trees.

Each job fits on training users and writes every test user's min(5, K)
likeliest destinations, best first; equal scores put the later label (in
code-point order) first.  Ranked results are materialised once in the shared
folder, written as a headed CSV in rank order, and returned from there, so a
fitted model is never re-run to read its output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.models.decision_tree import tree_probabilities
from tripcast.models.evaluate import ranking_metrics
from tripcast.models.naive_bayes import fit_gaussian_nb, log_scores
from tripcast.operators.encode import collect_labels
from tripcast.operators.order import split_ordered
from tripcast.operators.rank import ranked_rows, top_k_classes
from tripcast.plans.features import tree_nb_rows
from tripcast.plans.users import stacked
from tripcast.settings import bounded_collect, broadcast_if_small, scratch_path
from tripcast.sources.csv import csv_sink

NB_TIE_TOLERANCE = 1e-9


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_ranked_csv(ranked: DataFrame, name: str) -> str:
    """The submission file: id and country, k rows per user in rank order."""
    path = scratch_path(ranked.sparkSession, name + "-csv")
    csv_sink(ranked, path, ["id", "rank"], columns=["id", "country"])
    return path


def score_arrays(scores: DataFrame, class_names: list[str], value: str, out: str = "scores") -> DataFrame:
    """(id, array of `value` in class order) from long (id, country, value) rows."""
    idx = F.create_map(*[x for i, c in enumerate(class_names) for x in (F.lit(c), F.lit(i))])
    g = scores.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.element_at(idx, F.col("country")).alias("i"), F.col(value).alias("v")))).alias("_a")
    )
    return g.select("id", F.transform("_a", lambda e: e["v"]).alias(out))


def ranked_from_scores(scores: DataFrame, class_names: list[str], value: str, rel_tol: float = 0.0, k: int = 5) -> DataFrame:
    arr = score_arrays(scores, class_names, value)
    return ranked_rows(top_k_classes(arr, "scores", class_names, k, rel_tol=rel_tol), "id")


# ---------------------------------------------------------------- naive Bayes


def _nb_inputs(users: DataFrame, fit_flag: str = "is_train"):
    # The sparse rows (about a dozen per user) feed several small jobs; keep them.
    rows = tree_nb_rows(users, fit_flag).persist(StorageLevel.MEMORY_AND_DISK)
    fit_users = users.where(F.col(fit_flag))
    labels = fit_users.select("id", F.col("country_destination").alias("country"))
    class_names = collect_labels(fit_users)
    features = rows.select("feature").distinct()
    return rows, labels, features, class_names


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-form Gaussian naive Bayes fit: priors, means and smoothed variances."""
    users = stacked(spark, tables_dir)
    rows, labels, features, classes = _nb_inputs(users)
    return fit_gaussian_nb(rows.where("is_train").select("id", "feature", "value"), labels, features, classes)


def _nb_scores(users: DataFrame, fit_flag: str, score_flag_col: F.Column):
    rows, labels, features, classes = _nb_inputs(users, fit_flag)
    params = fit_gaussian_nb(rows.where(F.col(fit_flag)).select("id", "feature", "value"), labels, features, classes)
    params = params.cache()
    score_ids = users.where(score_flag_col).select("id")
    score_rows = rows.join(score_ids, "id").select("id", "feature", "value")
    return log_scores(params, score_rows, score_ids), classes


def naive_bayes_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test user's Gaussian naive Bayes log score for every destination."""
    users = stacked(spark, tables_dir)
    scores, _ = _nb_scores(users, "is_train", ~F.col("is_train"))
    return scores


def naive_bayes_score_arrays(users: DataFrame, fit_flag: str, score_flag_col) -> tuple[DataFrame, list[str]]:
    """(id, scores) with log scores in the order of the returned labels."""
    scores, classes = _nb_scores(users, fit_flag, score_flag_col)
    return score_arrays(scores, classes, "log_score"), classes


def naive_bayes_ranking(users: DataFrame, fit_flag: str, score_flag_col) -> DataFrame:
    scores, classes = _nb_scores(users, fit_flag, score_flag_col)
    return ranked_from_scores(scores, classes, "log_score", rel_tol=NB_TIE_TOLERANCE)


def naive_bayes_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the flag features; each test user's five likeliest destinations."""
    ranked = materialise(naive_bayes_ranking(stacked(spark, tables_dir), "is_train", ~F.col("is_train")), "naive-bayes-top5")
    write_ranked_csv(ranked, "naive-bayes-top5")
    return ranked


def holdout_users(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Training users only, `is_fit` for the first `fraction` by row order."""
    users = stacked(spark, tables_dir).where("is_train")
    return split_ordered(users, ["row_id"], fraction, "is_fit")


def naive_bayes_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and top-5 hit rate of naive Bayes fitted on the first four fifths by row order."""
    users = holdout_users(spark, tables_dir).cache()
    ranked = naive_bayes_ranking(users, "is_fit", ~F.col("is_fit"))
    truth = users.where(~F.col("is_fit")).select("id", F.col("country_destination").alias("country"))
    m = ranking_metrics(ranked, truth)
    n_fit = users.where("is_fit").count()
    return m.select(
        F.lit(n_fit).cast("bigint").alias("n_fit"), F.col("n").alias("n_holdout"), "accuracy", F.col("hit_rate").alias("hit5")
    )


# ---------------------------------------------------------- language prior


def language_prior_ranking(train: DataFrame, score: DataFrame, k: int = 5) -> DataFrame:
    """Rank labels per user by same-language training count, then overall count, then later text."""
    overall = train.groupBy(F.col("country_destination").alias("country")).agg(F.count(F.lit(1)).alias("g"))
    g_rows = bounded_collect(overall, 10_000, "label counts")
    classes = sorted((r[0] for r in g_rows), key=lambda s: s.encode())
    g_of = {r[0]: r[1] for r in g_rows}
    by_lang = train.groupBy("language", F.col("country_destination").alias("country")).agg(F.count(F.lit(1)).alias("c"))
    g_map = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(g_of[c]))])
    cand = by_lang.groupBy("language").agg(F.map_from_entries(F.collect_list(F.struct("country", "c"))).alias("m"))
    lab = F.array(*[F.lit(c) for c in classes])

    def key_of(m):
        return F.transform(lab, lambda l: F.struct(
            F.coalesce(F.element_at(m, l), F.lit(0)).alias("c"), F.element_at(g_map, l).alias("g"), l.alias("l")))

    def cmp(a, b):
        return (F.when(a["c"] > b["c"], -1).when(a["c"] < b["c"], 1)
                .when(a["g"] > b["g"], -1).when(a["g"] < b["g"], 1)
                .when(a["l"] > b["l"], -1).when(a["l"] < b["l"], 1).otherwise(0))

    kk = min(k, len(classes))
    per_lang = cand.select("language", F.slice(F.transform(F.array_sort(key_of(F.col("m")), cmp), lambda e: e["l"]), 1, kk).alias("top"))
    empty = F.create_map().cast("map<string,bigint>")
    default_top = F.slice(F.transform(F.array_sort(key_of(empty), cmp), lambda e: e["l"]), 1, kk)
    j = score.select("id", "language").join(broadcast_if_small(per_lang), "language", "left")
    return ranked_rows(j.select("id", F.coalesce("top", default_top).alias("top")), "id")


def language_prior_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-free baseline: the destinations most common among same-language training users."""
    users = stacked(spark, tables_dir)
    return language_prior_ranking(users.where("is_train"), users.where(~F.col("is_train")))


# ----------------------------------------------------------- shared fits

def probs_long(probs: DataFrame, class_names: list[str]) -> DataFrame:
    from tripcast.operators.rank import probabilities_long

    return probabilities_long(probs, "id", "probs", class_names)


def rank_probability_arrays(probs: DataFrame, class_names: list[str], k: int = 5) -> DataFrame:
    return ranked_rows(top_k_classes(probs, "probs", class_names, k), "id")


# --------------------------------------------------------- decision tree


def decision_tree_probability_table(users: DataFrame, fit_flag: str, score_flag_col, name: str) -> tuple[DataFrame, list[str]]:
    classes = collect_labels(users.where(F.col(fit_flag)))
    labels = users.select("id", F.when(F.col(fit_flag), F.col("country_destination")).alias("label"))
    probs = tree_probabilities(tree_nb_rows(users, fit_flag), labels, classes)
    scored = users.where(score_flag_col).select("id")
    return materialise(probs.join(scored, "id", "left_semi").select("id", "probs"), name), classes


def _dt_test_probs(spark: SparkSession, tables_dir: str):
    return decision_tree_probability_table(stacked(spark, tables_dir), "is_train", ~F.col("is_train"), "decision-tree-probs")


def decision_tree_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test user's leaf class shares under the fully grown classification tree."""
    probs, classes = _dt_test_probs(spark, tables_dir)
    return probs_long(probs, classes)


def decision_tree_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully grown Gini tree on the flag features; each test user's five likeliest destinations."""
    probs, classes = _dt_test_probs(spark, tables_dir)
    ranked = rank_probability_arrays(probs, classes)
    write_ranked_csv(ranked, "decision-tree-top5")
    return ranked


def decision_tree_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test user's most likely destination under the tree (ties to the later label)."""
    probs, classes = _dt_test_probs(spark, tables_dir)
    return rank_probability_arrays(probs, classes, 1).select("id", "country")


# --------------------------------------------------- logistic regression

LOGISTIC_COLUMNS = [
    "gender", "signup_method", "language", "affiliate_channel", "affiliate_provider",
    "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser",
]


def logistic_rows(users: DataFrame) -> DataFrame:
    """Sparse one-hot rows (id, feature, 1.0) of the nine logistic-job columns."""
    from tripcast.operators.aggregate import unpivot_values

    long = unpivot_values(users, ["id"], LOGISTIC_COLUMNS, "column_name", "value").where(F.col("value").isNotNull())
    return long.select("id", F.concat(F.col("column_name"), F.lit("="), F.col("value")).alias("feature"), F.lit(1.0).alias("value"))


def logistic_probability_table(fit_users: DataFrame, score_users: DataFrame, name: str, max_iter: int = 3000):
    from tripcast.models.spark_models import feature_list, fit_logistic, probability_arrays, vectors
    from tripcast.operators.encode import label_encode
    from tripcast.operators.filters import drop_sentinel_rows

    kept = drop_sentinel_rows(fit_users)
    rows_fit = logistic_rows(kept).persist(StorageLevel.MEMORY_AND_DISK)
    rows_score = logistic_rows(score_users).persist(StorageLevel.MEMORY_AND_DISK)
    names = feature_list(rows_fit.unionByName(rows_score))
    classes = collect_labels(kept)
    train = label_encode(vectors(rows_fit, kept.select("id", "country_destination"), names), "country_destination", classes).cache()
    n = train.count()
    model = fit_logistic(train, n, max_iter=max_iter)
    score = vectors(rows_score, score_users.select("id"), names)
    probs = materialise(probability_arrays(model, score, ["id"]), name)
    return probs, classes


def _lr_test_probs(spark: SparkSession, tables_dir: str):
    def build():
        users = stacked(spark, tables_dir)
        train = users.where("is_train").drop("is_train")
        test = users.where(~F.col("is_train")).drop("is_train", "country_destination")
        return logistic_probability_table(train, test, "logistic-probs")

    return build()


def logistic_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test user's class probabilities under the converged L2 multinomial logistic model."""
    probs, classes = _lr_test_probs(spark, tables_dir)
    return probs_long(probs, classes)


def logistic_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on one-hot categories of sentinel-free training users; top five per test user."""
    probs, classes = _lr_test_probs(spark, tables_dir)
    ranked = rank_probability_arrays(probs, classes)
    write_ranked_csv(ranked, "logistic-top5")
    return ranked


def _naive_bayes_parameters_sql() -> str:
    from tripcast.plans.features import TREE_NB_FEATURE_ROWS_SQL

    return "WITH r AS (" + TREE_NB_FEATURE_ROWS_SQL + """),
tr AS (SELECT id, country_destination AS country FROM train_users),
n AS (SELECT count(*) AS n FROM tr),
nc AS (SELECT country, count(*) AS n_c FROM tr GROUP BY 1),
f AS (SELECT DISTINCT feature FROM r),
s AS (SELECT tr.country, r.feature, sum(r.value) AS s1, sum(r.value * r.value) AS s2 FROM r JOIN tr USING (id) GROUP BY 1, 2),
t AS (SELECT r.feature, sum(r.value) AS t1, sum(r.value * r.value) AS t2 FROM r JOIN tr USING (id) GROUP BY 1),
e AS (SELECT 1e-9 * max(greatest(0, (t2 - t1 * t1 / n) / n)) AS eps FROM t, n)
SELECT nc.country, f.feature, nc.n_c / n.n AS prior, coalesce(s.s1, 0) / nc.n_c AS mean,
  greatest(0, (coalesce(s.s2, 0) - coalesce(s.s1, 0) * coalesce(s.s1, 0) / nc.n_c) / nc.n_c) + e.eps AS variance
FROM nc CROSS JOIN f CROSS JOIN n CROSS JOIN e LEFT JOIN s ON s.country = nc.country AND s.feature = f.feature
"""


NAIVE_BAYES_PARAMETERS_SQL = _naive_bayes_parameters_sql()


def _naive_bayes_class_scores_sql() -> str:
    from tripcast.plans.features import TREE_NB_FEATURE_ROWS_SQL

    return "WITH p AS (" + NAIVE_BAYES_PARAMETERS_SQL + "), x AS (" + TREE_NB_FEATURE_ROWS_SQL + """),
te AS (SELECT id FROM test_users),
g AS (SELECT te.id, p.country, p.prior, p.mean, p.variance, coalesce(x.value, 0) AS v
      FROM te CROSS JOIN p LEFT JOIN x ON x.id = te.id AND x.feature = p.feature)
SELECT id, country, ln(max(prior)) + sum(-0.5 * ln(2 * pi() * variance) - (v - mean) * (v - mean) / (2 * variance)) AS log_score
FROM g GROUP BY id, country
"""


NAIVE_BAYES_CLASS_SCORES_SQL = _naive_bayes_class_scores_sql()


LANGUAGE_PRIOR_TOP5_SQL = """
WITH g AS (SELECT country_destination AS c, count(*) AS gc FROM train_users GROUP BY 1),
l AS (SELECT language, country_destination AS c, count(*) AS lc FROM train_users GROUP BY 1, 2),
te AS (SELECT id, language FROM test_users),
s AS (SELECT te.id, g.c, coalesce(l.lc, 0) AS lc, g.gc FROM te CROSS JOIN g LEFT JOIN l ON l.language = te.language AND l.c = g.c),
r AS (SELECT id, c, row_number() OVER (PARTITION BY id ORDER BY lc DESC, gc DESC, c DESC) AS rk FROM s)
SELECT id, CAST(rk AS BIGINT) AS rank, c AS country FROM r WHERE rk <= least(5, (SELECT count(*) FROM g))
"""
