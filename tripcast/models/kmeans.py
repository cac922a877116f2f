"""k-means on rows (Spark ML) and on columns from a pairwise distance table.

Clustering columns treats each feature column as one point with a coordinate
per row.  All that k-means needs then is the d x d table of squared distances,
which one distributed aggregate computes; the iterations run on that bounded
table using the kernel form of the distance to a cluster mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_rows(df: DataFrame, feature_cols: list[str], k: int = 3, seed: int = 42, scale: bool = False,
                keep: list[str] = ("id",), max_iter: int = 300) -> DataFrame:
    """Euclidean k-means (Lloyd iterations run to a fixed point); (keep..., cluster)."""
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="_raw").transform(df.select(*keep, *feature_cols))
    col = "_raw"
    if scale:
        scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True).fit(vec)
        vec = scaler.transform(vec)
        col = "_scaled"
    vec = vec.cache()
    km = KMeans(featuresCol=col, k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||", predictionCol="_c")
    model = km.fit(vec)
    return model.transform(vec).select(*keep, F.col("_c").cast("bigint").alias("cluster"))


def pair_distance_aggregates(cols: list[str]) -> tuple[list, list[tuple[str, str]]]:
    """One sum((a - b)^2) aggregate per unordered column pair, in source order."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = [F.sum((F.col(a).cast("double") - F.col(b).cast("double")) ** 2).alias(f"_d{i}") for i, (a, b) in enumerate(pairs)]
    return aggs, pairs


def pair_distances(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, sq_distance) for every pair of distinct columns."""
    aggs, pairs = pair_distance_aggregates(cols)
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.coalesce(F.col(f"_d{i}"), F.lit(0.0)).alias("sq_distance"))
        for i, (a, b) in enumerate(pairs)
    ])
    return one.select(F.inline(entries))


def kmeans_from_distances(names: list[str], dist: dict, k: int = 3, seed: int = 42, max_iter: int = 1000) -> dict:
    """k-means of points known only by squared distances (kernel form of Lloyd).

    The squared distance of point i to the mean of cluster C is
    mean_j D[i, j] - 0.5 * mean_{j,l} D[j, l] over j, l in C.
    """
    d = len(names)
    D = np.zeros((d, d))
    for (a, b), v in dist.items():
        i, j = names.index(a), names.index(b)
        D[i, j] = D[j, i] = v
    rng = np.random.default_rng(seed)
    k = min(k, d)
    centers = [int(rng.integers(d))]
    while len(centers) < k:
        near = D[:, centers].min(axis=1)
        if near.sum() <= 0:
            rest = [i for i in range(d) if i not in centers]
            centers.append(rest[0])
            continue
        centers.append(int(rng.choice(d, p=near / near.sum())))
    assign = np.argmin(D[:, centers], axis=1)
    for _ in range(max_iter):
        cost = np.full((d, k), np.inf)
        for c in range(k):
            m = np.where(assign == c)[0]
            if len(m) == 0:
                continue
            cost[:, c] = D[:, m].mean(axis=1) - 0.5 * D[np.ix_(m, m)].mean()
        new = np.argmin(cost, axis=1)
        for c in range(k):
            if not np.any(new == c):
                far = int(np.argmax(cost[np.arange(d), new]))
                new[far] = c
        if np.array_equal(new, assign):
            break
        assign = new
    return {n: int(assign[i]) for i, n in enumerate(names)}
