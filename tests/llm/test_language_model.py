"""The base score against plain counts, and the model against that score on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import words_of
from tripcast.llm import language_model as lm


def test_base_score_equals_plain_counts(docs, texts, no_docs):
    held_out = F.col("doc_id") % 5 == 1
    tokens = {k: [*words_of(t, lower=True), None] for k, t in texts.items()}
    counts = Counter(w for k, own in tokens.items() if k % 5 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in lm.score_documents(docs, ~held_out, rounds=1).collect():
        own = tokens[r["doc_id"]]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(want)
        assert -math.inf < r["score"] < 0
    assert lm.score_documents(no_docs, F.lit(True)).count() == 0


def test_model_learns_word_order(spark):
    """Each word decides the next but one choice, which word counts can't show."""
    rng, rows = random.Random(3), []
    for k in range(600):
        word, text = rng.randrange(50), []
        for _ in range(200):
            word = (word * 7 + rng.randrange(2)) % 50
            text.append(f"w{word}")
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    held = lm.score_documents(docs, F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]


def test_probabilities_add_up():
    """Over all words and one unknown word, in any context."""
    n = 3000
    hashes = np.sort(np.random.default_rng(1).integers(1, 1 << 62, n).astype(np.uint64))
    counts = np.arange(1, n + 1)
    numbers = np.minimum(n - 1 - np.arange(n), lm.CLASSES * lm.CLASS_SIZE)
    vocabulary = lm.Vocabulary(int(counts.sum()), n, hashes, counts, numbers)
    weights = np.random.default_rng(2).normal(size=len(lm.MaxEnt(vocabulary).weights)).astype(np.float32)
    model = lm.MaxEnt(vocabulary, weights)
    features = [np.full(n + 1, f, dtype=np.uint64) for f in (11, 222222222, 3 << 40)]
    known = np.append(numbers, lm.CLASSES * lm.CLASS_SIZE)
    chance = 10 ** model.log10(features, known)
    chance *= np.where(known == lm.CLASSES * lm.CLASS_SIZE, (np.append(counts, 0) + 0.5) / vocabulary.others(), 1)
    assert chance.sum() == pytest.approx(1, abs=1e-3)


def test_context_tells_less_frequent_words_apart(spark):
    """Each of 6,000 equally frequent words is always followed by the same one."""
    rng, rows = random.Random(4), []
    for k in range(1500):
        at = rng.randrange(6000)
        rows.append((k, " ".join(f"w{(at + j) % 6000}" for j in range(200))))
    counts = lm.count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string").select("text"))
    vocabulary = lm.read_vocabulary(counts)
    assert len(vocabulary.groups) == 1024
    assert vocabulary.others() == pytest.approx(vocabulary.everything() + 0.5 * 1023 - sum(
        n + 0.5 for n, k in zip(vocabulary.counts, vocabulary.numbers) if k < lm.CLASSES * lm.CLASS_SIZE))
    model = lm.MaxEnt(vocabulary)
    text, found = zip(*(lm.tokens(lm.Words(raw, offsets, lower=True)) for _, _, raw, offsets in lm.text_pieces(pa.array([t for _, t in rows]))))
    text, found = np.concatenate(text), np.concatenate(found)
    number, features = vocabulary.find(found)[2], model.features(text, found)
    outside = number >= lm.CLASSES * lm.CLASS_SIZE
    before = model.log10(features, number)[outside].mean()
    for at in range(0, len(found), lm.STEP_TOKENS):
        model.step([f[at : at + lm.STEP_TOKENS] for f in features], number[at : at + lm.STEP_TOKENS])
    assert model.log10(features, number)[outside].mean() > 0.7 * before


def test_probabilities_add_up_over_groups():
    """Over all words of the model and all groups of other words, in any context."""
    n = lm.CLASSES * lm.CLASS_SIZE
    groups = np.random.default_rng(1).uniform(1, 90, 1 << 12)
    vocabulary = lm.Vocabulary(9 * n, n, np.arange(n, dtype=np.uint64), np.full(n, 9), np.arange(n), groups)
    weights = np.random.default_rng(2).normal(size=len(lm.MaxEnt(vocabulary).weights)).astype(np.float32)
    number = np.arange(n + len(groups))
    features = [np.full(len(number), f, dtype=np.uint64) for f in (11, 222222222, 3 << 40)]
    assert (10 ** lm.MaxEnt(vocabulary, weights).log10(features, number)).sum() == pytest.approx(1, abs=1e-3)
