"""From raw documents to packed training sequences.

Stages take (spark, docs, tables_dir) and return a DataFrame. All but the last return the columns of
``documents``. Each result is written and read again, so a lost executor costs no more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from postpulse.llm.tokenizing import tokenizer_path
from postpulse.session import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), work_dir(spark, "rule-statistics"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates.find(docs, work_dir(spark, "signatures")).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    hidden = secret_scan.scan(docs, ratios).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return hidden.withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that no source dominates, and shuffles them."""
    return mixing.mix(docs, work_dir(spark, "repetition-rates")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2,048."""
    return packing.pack(docs, work_dir(spark, "pieces"), tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in tables_dir."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
