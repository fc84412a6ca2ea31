"""Readers of the text, label and vector tables, and small shared expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``labels``: doc_id, quality (1 good), toxic (1 toxic)."""
    return spark.read.parquet(table_path(tables_dir, "labels"))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``benchmark``: item_id, text."""
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``embeddings``: vec_id, embedding (array of float), label."""
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``key``, the same on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)
