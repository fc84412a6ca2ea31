"""The operators applied to the tables of a folder: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm import (bpe_reuse, exact_dedup, exact_topk, importance, inputs, licenses, line_dedup, neighbours, packing, quality,
                       sharding, simhash, toxicity)

# Shards that the corpus is taken to be stored in, by checksum of the text.
OLD_SHARDS = 6


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return bpe_reuse.encode_documents(inputs.read_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two of three folds."""
    docs = inputs.read_documents(spark, tables_dir)
    held_out = inputs.fold(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(docs, inputs.read_labels(spark, tables_dir).where(~held_out))
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return neighbours.nearest_neighbours(inputs.read_embeddings(spark, tables_dir), "id % 20 = 0", k=20)


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best integer inner products for every hundredth vector."""
    return exact_topk.exact_top_k(inputs.read_embeddings(spark, tables_dir), "id % 100 = 0", k=10)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases alone; ``labels`` also counts quoted passages. ``score`` is the
    largest share of a phrase's or passage's words found in one block.
    """
    found = licenses.scan_licenses(inputs.read_documents(spark, tables_dir))
    phrases = F.filter("matches", lambda m: m["phrase"])
    places = F.transform(phrases, lambda m: m["word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus moved from six shards to eight of equal bytes."""
    text = F.coalesce("text", F.lit(""))
    moved = sharding.reshard(inputs.read_documents(spark, tables_dir), F.crc32(text) % OLD_SHARDS, shards=8)
    return moved.select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                        "old_shard")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the tokenised documents with its place in the sequences."""
    return packing.pack_documents(inputs.read_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds."""
    docs = inputs.read_documents(spark, tables_dir)
    held_out = inputs.fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, inputs.read_labels(spark, tables_dir).where(~held_out))
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with repeated passages cut out, and how many lines went."""
    return line_dedup.remove_repeated_passages(inputs.read_documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(inputs.read_documents(spark, tables_dir))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    docs = inputs.read_documents(spark, tables_dir).select("doc_id", "text")
    return exact_dedup.exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document weighed by its likeness to the benchmark texts, and the twentieth drawn."""
    docs = inputs.read_documents(spark, tables_dir).select("doc_id", "text")
    drawn = importance.importance_sample(docs, inputs.read_benchmark(spark, tables_dir))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
