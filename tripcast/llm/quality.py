"""Quality rules on whole texts, with isolation forests over the rule statistics.

Two plain rules reject a text outright: too few words, or mostly repeated
three-word windows.  The rest is judged by isolation forests: random splits
separate unusual statistics after few steps, so a short mean path means an
unusual document.  Unusual is not always bad (a poem repeats its lines), so
related statistics have a forest of their own, and the score above which each
forest rejects a document comes from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.words import Words, mix, text_pieces

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
# Which of the features each forest sees.
VIEWS = {"symbols": [1], "word_length": [0], "repetition": [2, 3]}


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of `values` between consecutive edges; empty stretches give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def _repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Per word, whether a window of `n` words around it occurs twice or more in its text."""
    covered = np.zeros(len(words.hash), dtype=bool)
    at, key = words.windows(n)
    key = mix(key + words.text[at].astype(np.uint64))
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = at[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
        for k in range(n):
            covered[at + k] = True
    return covered


def _line_counts(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(text: Column) -> Column:
    """A struct of the counts in `COUNTS` over the whole text; null and empty texts give zeros."""
    symbols = np.zeros(256, dtype=bool)
    symbols[list(SYMBOLS)] = True

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in COUNTS]
            for begin, end, raw, offsets in text_pieces(batch):
                words = Words(raw, offsets)
                lines = np.array([_line_counts(x.as_py()) for x in batch[begin:end]], dtype=np.int64)
                characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                found = (
                    words.count,
                    _sums(characters[words.end] - characters[words.start], words.first),
                    _sums(symbols[raw], offsets),
                    lines[:, 0],
                    lines[:, 1],
                    _sums(_repeated_words(words), words.first),
                )
                for column, values in zip(columns, found):
                    column.append(values)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], list(COUNTS))

    return measure(text)


def base_failed() -> Column:
    """The two outright rules, on columns named as in `COUNTS`."""
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _features() -> list[Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [
        F.col("word_chars") / words,
        F.least(F.col("n_symbols") / words, F.lit(2.0)),
        F.col("n_dup_lines") / lines,
        F.col("n_repeat_words") / words,
    ]


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays of one row per tree; leaves point to themselves and carry their path length."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    path: np.ndarray
    usual: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1; about 0.5 and less is usual."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, left, path in zip(self.feature, self.split, self.left, self.path):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                inner = left[node] > 0
                node = np.where(inner, left[node] + (rows[each, feature[node]] >= split[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _mean_path(n: int) -> float:
    """Mean depth at which a random tree over `n` values isolates one of them."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
    """Grow each tree on `sample` rows of its own, with random features and random split points."""
    random = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    grown = []
    for _ in range(trees):
        feature, split, left, path = [0], [0.0], [0], [0.0]
        rest = [(0, rows[random.choice(len(rows), sample, replace=False)], 0)]
        while rest:
            node, part, level = rest.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            usable = np.flatnonzero(high > low)
            if level == depth or not len(usable):
                path[node] = level + _mean_path(len(part))
                continue
            feature[node] = int(random.choice(usable))
            split[node] = random.uniform(low[feature[node]], high[feature[node]])
            above = part[:, feature[node]] >= split[node]
            if above.all() or not above.any():
                path[node] = level + _mean_path(len(part))
                continue
            left[node] = len(feature)
            for values in (feature, split, left, path):
                values += [0, 0]
            rest += [(left[node], part[~above], level + 1), (left[node] + 1, part[above], level + 1)]
        grown.append((feature, split, left, path))
    size = max(len(t[0]) for t in grown)
    stacked = [np.array([list(t[k]) + [0] * (size - len(t[k])) for t in grown]) for k in range(4)]
    return IsolationForest(stacked[0].astype(np.int64), stacked[1].astype(float), stacked[2].astype(np.int64),
                           stacked[3].astype(float), max(_mean_path(sample), 1e-9), depth)


@dataclass(frozen=True)
class QualityModel:
    """For each view its forest and the score from which a document is rejected; without forests only the plain rules hold."""

    forests: dict[str, tuple[IsolationForest, float]]

    def score(self, view: str) -> Column:
        """Anomaly score of a row that holds the columns of `COUNTS`."""
        forest = self.forests[view][0]

        @F.arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(forest.score(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])))

        return score(*[_features()[k] for k in VIEWS[view]])


def fit_quality_model(stats: DataFrame, labels: DataFrame, trees: int = 100, sample: int = 256, max_lost: float = 0.001) -> QualityModel:
    """Grow the forests and choose their thresholds.

    `stats` has doc_id and the columns of `COUNTS`.  The forests see at most
    trees * sample documents that pass the plain rules, chosen by a hash of
    doc_id.  A threshold is the one that rejects most rows labelled quality 0
    beyond those it rejects of quality 1, while losing at most the share
    `max_lost` of the latter; all labelled rows count.  A forest that can't do so
    rejects nothing, and so does one without documents or labels.
    """
    passed = stats.filter(~base_failed())
    chosen = passed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trees * sample)
    rows = np.array([tuple(r) for r in chosen.select(*_features()).collect()], dtype=float)
    if not len(rows):
        return QualityModel({})
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rest = passed.join(known, "doc_id")
    model, steps = QualityModel({}), 1000
    for view, use in VIEWS.items():
        model.forests[view] = (grow_forest(rows[:, use], trees, sample), np.inf)
        scored = rest.withColumn("_score", model.score(view))
        counted = scored.groupBy(F.floor(F.col("_score") * steps).alias("bin")).agg(F.sum("quality").alias("good"), F.count(F.lit(1)).alias("n"))
        counted = counted.orderBy(F.desc("bin")).collect()
        allowed = max_lost * sum(r["good"] for r in counted)
        good = bad = best = 0
        for r in counted:
            good, bad = good + r["good"], bad + r["n"] - r["good"]
            if good <= allowed and bad - good > best:
                best = bad - good
                model.forests[view] = (model.forests[view][0], r["bin"] / steps)
        # The next forest has to earn its threshold on what this one lets through.
        rest = scored.filter(F.col("_score") < model.forests[view][1]).drop("_score")
    return model


def judge(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Adds base_failed, each forest's score (anomaly_symbols and so on) and kept."""
    scores = {f"anomaly_{v}": model.score(v) for v in model.forests}
    kept = ~F.col("base_failed")
    for view, (_, threshold) in model.forests.items():
        kept = kept & (F.col(f"anomaly_{view}") < F.lit(float(threshold)))
    return stats.withColumn("base_failed", base_failed()).withColumns(scores).withColumn("kept", kept)


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the columns of `COUNTS`, one row per document."""
    return docs.select("doc_id", text_statistics(F.col("text")).alias("_s")).select("doc_id", "_s.*")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `docs` that the model keeps, with their columns unchanged."""
    packed = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    stats = docs.select(packed, text_statistics(F.col("text")).alias("_s")).select("_row", "_s.*")
    return judge(stats, model).filter("kept").select("_row.*")
