"""Similarity joins, importance resampling and spelling variants against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_text_operators import ASCII_LOWER, shingle_set
from tripcast.llm import jaccard_join, near_dedup, resampling, spelling, substring_dedup

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def linked_groups(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {k: shingle_set(t, n) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b]) if a < b and group[a] != group[b] else 0
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_join_equals_all_pairs(docs, texts, n, percent):
    found = {r["doc_id"]: r for r in jaccard_join.join_similar(docs, n, percent).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == linked_groups(texts, n, percent)
    assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(shingle_set(t, n)) for k, t in texts.items()}


def test_join_of_a_large_group_of_near_copies(spark, monkeypatch):
    """Copies with more and more changes, in blocks of a few texts: most pairs are too far apart, and chains join the rest."""
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 100_000)
    base, rng = [f"w{k}" for k in range(150)], random.Random(2)
    rows = {0: " ".join(base)}
    for k in range(1, 300):
        changed = set(rng.sample(range(150), k % 9))
        rows[k] = " ".join(f"{w}-{rng.randrange(3)}" if i in changed else w for i, w in enumerate(base))
    found = jaccard_join.join_similar(spark.createDataFrame(list(rows.items()), "doc_id bigint, text string"), 3, 90)
    want = linked_groups(rows, 3, 90)
    assert 5 < len(set(want.values())) < 290
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want


def test_similar_sets_name_a_common_cell():
    rng = np.random.default_rng(3)
    for percent in (80, 90, 95):
        for size in [*range(2, 60), 200, 1000]:
            a = rng.integers(0, 2**64, size, dtype=np.uint64)
            gone = rng.integers(0, size * (100 - percent) // 100 + 1)
            b = np.concatenate([a[gone:], rng.integers(0, 2**64, rng.integers(0, gone + 1), dtype=np.uint64)])
            a, b = np.unique(a), np.unique(b)
            common = len(np.intersect1d(a, b))
            if 100 * common >= percent * (len(a) + len(b) - common) and (a.shape != b.shape or (a != b).any()):
                classes = jaccard_join.size_classes(percent, size + 10)
                assert len(np.intersect1d(jaccard_join.cells_of(a, classes, percent), jaccard_join.cells_of(b, classes, percent)))


def test_tree_search_equals_a_scan():
    rng = np.random.default_rng(4)
    points = rng.poisson(3, (300, 64))
    points[150:] = points[:150] + rng.integers(0, 2, (150, 64)) * (rng.random((150, 1)) < 0.5)
    tree, sizes = jaccard_join.CountTree(points), points.sum(axis=1)
    for k in range(0, 300, 7):
        most = np.minimum(points, points[k]).sum(axis=1)
        want = np.flatnonzero(100 * most >= 90 * (sizes + sizes[k] - most))
        assert sorted(tree.search(points[k], 90)) == list(want)


def test_join_of_odd_tables(spark, no_docs):
    assert jaccard_join.join_similar(no_docs).collect() == []
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(5, long, "x"), (5, "quite another text", "x"), (7, long + " more", "x"), (3, "quite another text", "x"), (None, long, "x"), (5, long, "x")]
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id bigint, text string, id string"), 3, 90)
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == sorted([(5, 58, 5), (5, 58, 5), (5, 1, 3), (7, 59, 5), (3, 1, 3), (None, 58, None)], key=str)


def plain_resample(rows: list[tuple], target: list[str | None], percent: int) -> list[tuple]:
    def features(text: str | None) -> tuple[list[int], int]:
        words = PLAIN_WORD.findall((text or "").translate(ASCII_LOWER))
        runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)

    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(features(text)[0])
    for text in target:
        t.update(features(text)[0])
    all_s, all_t, out = s.total(), t.total(), []
    for doc_id, text in rows:
        found, n_words = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    fit = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in out)


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_resampling_equals_a_plain_version(spark, docs, texts, percent):
    target = [texts[3], texts[8], "paper 中文 Café9", None, ""]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(tuple(r) for r in found.collect()) == plain_resample(list(texts.items()), target, percent)


def test_resampling_of_odd_tables(spark, docs, no_docs):
    assert resampling.resample(no_docs, docs).collect() == []
    text = "green river " * 15
    rows = [(4, text), (4, text), (4, text), (None, text), (None, text), (9, None)]
    found = resampling.resample(spark.createDataFrame(rows, "doc_id bigint, text string"), no_docs, 60).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def test_value_at_rank(spark):
    values = [random.Random(6).randrange(-(10**12), 10**12) for _ in range(300)] + [5] * 50
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for rank in (1, 17, 200, 350):
        value, below = resampling.value_at_rank(rows, "v", rank)
        assert value == sorted(values)[rank - 1] and below == sum(v < value for v in values)


def plain_spellings(rows: list[tuple], typo_every: int | None) -> dict[str, tuple]:
    def one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            word = word.translate(ASCII_LOWER)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if typo_every and h % typo_every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += len(word) >= 5
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [20_000, 3])
def test_spellings_equal_a_plain_version(spark, monkeypatch, block):
    """Made-up words with made-up typing errors, in whole blocks and in cut ones."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng, letters = random.Random(8), "agé÷"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 8))) for _ in range(150)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "W" * 3000, "w" * 3001, "Éclair", "éclair", "ECLAIR"]
    rows = [(k, " ".join(rng.choice(words[: 2 + k]) for _ in range(100)) + rng.choice([",", "\u0100", "中"]) + words[-1 - k % 8]) for k in range(150)]
    rows += [(None, None), (200, ""), (201, "aaaaa1aaaaa_aaaaa-bbbbb"), (201, "aaaaa1aaaaa_aaaaa-bbbbb")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for every in (None, 7):
        want = plain_spellings(rows, every)
        assert sum(v[0] is not None for v in want.values()) > 3
        assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_spellings(docs, typo_every=every).collect()} == want


def test_spellings_of_an_empty_table(no_docs):
    assert spelling.group_spellings(no_docs).collect() == []


def test_roots_follow_long_chains(spark):
    chain = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(20)] + [("x", "w3")], "word string, form string")
    assert {tuple(r) for r in spelling.follow_forms(chain).collect()} == {(f"w{k}", "w20") for k in range(20)} | {("x", "w20")}


def test_copies_are_removed_from_tables_with_any_column(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, 5), (2, text + " more", 1), (3, "else", 2)], "doc_id bigint, text string, _dropped bigint")
    kept = substring_dedup.remove_repeated_passages(docs.withColumnRenamed("_dropped", "copied")).collect()
    assert {(r["doc_id"], r["copied"], r["n_removed"]) for r in kept} == {(1, 5, 0), (2, 1, 60), (3, 2, 0)}
    assert {tuple(r) for r in near_dedup.drop_near_duplicates(docs).select("doc_id", "_dropped").collect()} == {(1, 5), (3, 2)}
