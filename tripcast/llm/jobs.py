"""The operators applied to the tables of a folder: each job is a function (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import (
    chat,
    decontaminate,
    jaccard_join,
    language_model,
    mixing,
    near_dedup,
    quality,
    resampling,
    secret_scan,
    sharding,
    spelling,
    substring_dedup,
    warc,
)
from tripcast.settings import ensure_checkpoint_dir, scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same, by shingles of four words."""
    return near_dedup.find_near_duplicates(_table(spark, tables_dir, "documents"), n=4)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))

    def number(kind: str) -> Column:
        return F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("s", lambda x: x["rule"] < len(secret_scan.BASE_RULES))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    digest = F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, kinds), digest, secret_scan.joined_spans(F.col("s")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), items, "contaminated")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is fit for training."""
    ensure_checkpoint_dir(spark)
    stats = quality.with_statistics(_table(spark, tables_dir, "documents")).checkpoint()
    model = quality.fit_quality_model(stats, _table(spark, tables_dir, "labels"))
    return quality.judge(stats, model).drop("n_lines")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document, and when it first does (0 to 1)."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.schedule(sized, mixing.plan_sources(sized))
    taken = (F.col("copies") * F.col("size")).cast("bigint").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, F.array_min("moments").alias("position"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with each large payload stored once, and list the records as read back."""
    path = scratch_path(spark, "page-archive")
    warc.write_archive(warc.resolve_payloads(_table(spark, tables_dir, "pages")), path)
    records = warc.follow_revisits(warc.read_archive(spark, path))
    numbers = [F.col(c).cast("bigint").alias(c) for c in ("page_id", "refers_to")]
    return records.select(numbers[0], "payload_bytes", "payload_digest", "record_type", numbers[1])


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations as training text, without those that a longer one begins with."""
    return chat.format_conversations(_table(spark, tables_dir, "conversations"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document under a model trained on four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = language_model.score_documents(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of each document, with shards of near-equal bytes."""
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", sharding.byte_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), sharding.order_key().alias("key")
    )
    rows = rows.checkpoint()
    placed = sharding.assign_shards(rows, sharding.find_splitters(rows, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of what is left."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words, planted typing errors among them, with the form and root that each is a variant of."""
    found = spelling.group_spellings(_table(spark, tables_dir, "documents"), typo_every=97)
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.join_similar(_table(spark, tables_dir, "documents"), n=3, percent=90)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents that is drawn for reading like the benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=5)
