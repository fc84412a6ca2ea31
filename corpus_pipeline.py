"""Raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``. All
but the last return the columns of ``documents``. Labels come from the tables
folder. A cluster names the shared folder for the results in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm import inputs, line_dedup, packing, quality, simhash, toxicity
from plaza.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than not."""
    model = quality.fit_quality(docs, inputs.read_labels(spark, tables_dir))
    return docs.select(*COLUMNS).where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    model = toxicity.fit_toxicity(docs, inputs.read_labels(spark, tables_dir))
    return docs.select(*COLUMNS).where(toxicity.toxicity_score(F.col("text"), model) < 0.3)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with repeated passages cut out of their texts."""
    return (line_dedup.remove_repeated_passages(docs.select(*COLUMNS))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Documents without an id stay, since no group can be named by them. Different
    texts that share an id stay as well; equal rows count once.
    """
    docs = docs.select(*COLUMNS)
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    one_each = (docs.join(kept, "doc_id", "left_semi").withColumn("text_hash", F.xxhash64("text"))
                .dropDuplicates(["doc_id", "text_hash"]).drop("text_hash"))
    return one_each.unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the tokenised documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = inputs.read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
