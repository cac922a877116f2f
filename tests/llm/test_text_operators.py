"""Operators on documents against plain versions that look at every document or pair."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripcast.llm import decontaminate, jobs, mixing, near_dedup, quality, secret_scan, sharding, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {k: k + 32 for k in range(65, 91)}


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER) if lower else text or "")


def shingle_set(text: str | None, n: int) -> set[tuple]:
    words = words_of(text, lower=True)
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def groups_of(texts: dict[int, str | None], n: int) -> dict[int, int]:
    sets = {k: shingle_set(t, n) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(docs, texts):
    for n in (4, 5):
        found = {r["doc_id"]: r for r in near_dedup.find_near_duplicates(docs, n).collect()}
        want = groups_of(texts, n)
        assert {k: r["component_id"] for k, r in found.items()} == want
        assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(shingle_set(t, n)) for k, t in texts.items()}
        assert all(r["kept"] == (k == want[k]) for k, r in found.items())


def test_near_copies_of_one_text_form_one_group(spark, texts):
    """Copies with more and more changes: most pairs are far apart, and only chains join them."""
    base = [f"w{k}" for k in range(150)]
    rows = {0: " ".join(base)}
    for k in range(1, 400):
        changed = base[: (k * 7) % 11 + 1]
        rows[k] = " ".join(f"{w}-{k}" if i < len(changed) else w for i, w in enumerate(base))
    found = near_dedup.find_near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id bigint, text string"), 5)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == groups_of(rows, 5)


def test_near_duplicates_of_odd_tables(spark, no_docs, docs):
    assert near_dedup.find_near_duplicates(no_docs).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "A b c d e f")]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_dedup.find_near_duplicates(odd).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_dedup.drop_near_duplicates(odd).count() == 4
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns


# Credentials made up for the test.
CREDENTIALS = [
    'password = "hunter2hunter2"', "TOKEN:abc", "token=token:abcdef123", "Api_Key='A/b+c=='", "apikey:  ==abcdef", "secret==x",
    "AKIA" + "A1B2C3D4E5F6G7H8", "AKIAAKIAAKIASHORT", "xAKIA" + "Z" * 40, "0123456789abcdef01234567", "deadbeef" * 2,
    "passwd=" + "0123456789abcdef" * 3, "é😀 secret:ünsafe", "é😀 secret: safe_value.1", "password='short' password='long_enough'",
    "-----BEGIN RSA PRIVATE KEY-----", "f" * 5000,
]
BASE = {
    "assign": (re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def base_spans(text: str | None) -> str:
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(BASE.items()):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def test_secret_spans_equal_regular_expressions(spark, texts):
    rows = list(enumerate([*CREDENTIALS, " ".join(CREDENTIALS), "".join(CREDENTIALS), *texts.values()]))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    base = F.filter("s", lambda x: x["rule"] < len(secret_scan.BASE_RULES))
    found = frame.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).select(
        "doc_id", secret_scan.joined_spans(base).alias("base"), secret_scan.joined_spans(F.col("s")).alias("all"))
    found = {r["doc_id"]: r for r in found.collect()}
    for k, text in rows:
        assert found[k]["base"] == base_spans(text), text
    assert "private_key:0:31" in found[15]["all"]


def test_redaction_covers_every_span(spark):
    frame = spark.createDataFrame([("é token=abcdef1 and " + "0" * 30 + "!",), (None,), ("plain",), ("password=" + "a1" * 20,)], "text string")
    assert [r["text"] for r in secret_scan.redact(frame).collect()] == ["é [secret] and [secret]!", None, "plain", "[secret]"]


def test_quality_statistics_equal_plain_counts(docs, texts):
    for r in quality.with_statistics(docs).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = words_of(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in quality.COUNTS) == want, r["doc_id"]


def test_forest_rejects_symbols_and_keeps_prose(spark, docs, no_docs):
    prose = [(k, " ".join(f"word{(k * j) % 997}" for j in range(1, 60 + k))) for k in range(2, 400)]
    junk = [(k, " ".join(f"w{(k * j) % 997}***#" for j in range(1, 60 + k % 50))) for k in range(1000, 1040)]
    frame = spark.createDataFrame(prose + junk, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 1000)) for k, _ in prose[::2] + junk[::2]] + [(5, None)], "doc_id bigint, quality int")
    model = quality.fit_quality_model(quality.with_statistics(frame), labels)
    kept = {r["doc_id"] for r in quality.keep_good(frame, model).collect()}
    assert kept == set(range(2, 400))
    assert quality.keep_good(docs, model).columns == docs.columns
    plain = quality.fit_quality_model(quality.with_statistics(no_docs), labels)
    assert quality.keep_good(frame, plain).count() == 438


def test_benchmark_passages_equal_plain_search(spark, texts, docs, no_docs):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"9": texts[80].split("\n")[0], "10": "A, b; C!", "11": None, "12": "...", "13": " ".join(texts[3].split()[:13]) + " tail", "14": texts[93]}
    frame = spark.createDataFrame([(int(k), t, "x") for k, t in items.items()], "item_id bigint, text string, hash string")
    want = {}
    for k, text in texts.items():
        words, hit, found = split.findall((text or "").translate(ASCII_LOWER)), set(), []
        for item, other in items.items():
            own = split.findall((other or "").translate(ASCII_LOWER))
            n = min(13, len(own))
            windows = {tuple(own[a : a + n]) for a in range(len(own) - n + 1)} if n else set()
            places = [a for a in range(len(words) - n + 1) if n and tuple(words[a : a + n]) in windows]
            hit |= {a + d for a in places for d in range(n)}
            found += [item] * bool(places)
        want[k] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    found = decontaminate.find_contamination(docs, frame)
    assert {r["doc"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()} == want
    clean = decontaminate.drop_contaminated(docs, frame)
    assert clean.columns == docs.columns and clean.count() == sum(not w[3] for w in want.values())
    assert decontaminate.find_contamination(docs, frame.limit(0)).filter("contaminated").count() == 0
    assert decontaminate.find_contamination(no_docs, frame).count() == 0


def test_mix_meets_targets(docs, texts, no_docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plans = mixing.plan_sources(sized)
    assert [p.source for p in plans] == ["src0", "src1", "src2", None]
    assert sum(p.target for p in plans) == pytest.approx(1.5 * sum(p.total for p in plans))
    assert all(p.target <= 2 * p.total + 1e-6 for p in plans)
    rows = mixing.schedule(sized, plans).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len(words_of(t)) for k, t in texts.items()}
    for p in plans:
        own = [r for r in rows if r["source"] == p.source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - p.target) <= max(r["size"] for r in own) / 2 + 1
        assert all(r["copies"] <= 2 and len(r["moments"]) == r["copies"] and all(0 <= m <= 1 for m in r["moments"]) for r in own)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mixing.mix(no_docs).count() == 0


def test_targets_reshare_what_a_source_cannot_take():
    assert mixing.targets([10, 100, 0], [5, 1, 2], 165) == [20, 145, 0]
    assert mixing.targets([], [], 0) == []


def test_weights_change_over_training(spark):
    """A source whose weight falls from 1.5 to 0.5 spends 62.5 % of its words in the first half."""
    sized = spark.range(4000).selectExpr("id AS doc_id", "'a' AS source", "10L AS size")
    plan = mixing.Plan("a", 40000, 40000.0, 1.5, 0.5)
    early = mixing.schedule(sized, [plan]).filter("moments[0] < 0.5").count()
    assert early / 4000 == pytest.approx(0.625, abs=0.002)


def test_shards_keep_the_training_order(spark, tmp_path):
    """From the first slot of the first shard to the last of the last, copies included."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', int(id % 40) + 1) AS text", "concat('s', id % 3) AS source")
    mixed = mixing.mix(docs)
    mixed.write.option("maxRecordsPerFile", 400).parquet(str(tmp_path / "mixed"))
    placed = corpus_pipeline.cut_shards(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    rows = placed.orderBy("shard", "slot").collect()
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in mixed.collect()]
    assert {r["shard"] for r in rows} == set(range(8))


def test_shards_hold_equal_bytes_and_gapless_slots(spark, no_docs):
    rows = spark.range(20000).selectExpr("id AS doc_id", "repeat('é', int(id % 50)) AS text", "'x' AS shard")
    placed = sharding.shard_documents(rows, 8).collect()
    assert len(placed) == 20000
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += len(r["text"].encode()) + 1
        slots[r["shard"]].append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) < 0.005 * max(sizes.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values()) and sorted(slots) == list(range(8))
    assert sharding.shard_documents(no_docs).count() == 0
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id bigint, text string")
    assert sharding.shard_documents(odd, 2).count() == 3


def test_repeated_passages_equal_plain_search(spark, texts, docs, no_docs):
    first: dict[tuple, int] = {}
    for k in sorted(texts):
        words = words_of(texts[k])
        for a in range(len(words) - 12):
            first.setdefault(tuple(words[a : a + 13]), k)
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for k, text in texts.items():
        words = words_of(text)
        gone = {a + d for a in range(len(words) - 12) if first[tuple(words[a : a + 13])] < k for d in range(13)}
        kept = " ".join(w for a, w in enumerate(words) if a not in gone)
        assert (found[k]["n_words"], found[k]["n_removed"], found[k]["text"]) == (len(words), len(gone), kept), k
    assert found[1]["component_id"] == "extra"
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0
    long = " ".join(map(str, range(60)))
    odd = spark.createDataFrame([(None, long), (3, long), (3, long), (4, "x " + long)], "doc_id bigint, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in substring_dedup.remove_repeated_passages(odd).collect()) == [(0, 0), (3, 0), (3, 0), (4, 60)]
    assert sorted(r["n_removed"] for r in substring_dedup.remove_repeated_passages(odd, 50).collect()) == [0, 0, 0, 60]


def test_jobs_over_tables(spark, tiny_dir):
    """Digests of the document jobs against the same plain versions."""
    rows = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    for r in jobs.secrets_in_documents(spark, tiny_dir).collect():
        assert r["base_sha256"] == hashlib.sha256(base_spans(rows[r["doc_id"]]).encode()).hexdigest()
    assert {r["doc_id"]: r["component_id"] for r in jobs.near_duplicate_groups(spark, tiny_dir).collect()} == groups_of(rows, 4)


def test_stored_order_leaves_clashing_columns_alone(spark, tmp_path):
    rows = [(k, f"text {k}", "a", k, "b") for k in range(20)]
    spark.createDataFrame(rows, "doc_id bigint, text string, _path string, _row bigint, _order string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.cut_shards(spark, docs, "")
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert sorted(tuple(r)[:5] for r in found.collect()) == rows
