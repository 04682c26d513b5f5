"""Readers for the stored tables.

Each reader takes the folder that holds the tables and selects only the
columns the jobs use, so Parquet reads just those columns (nested fields of
``data`` included, through nested schema pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.schema import MESSAGES

ARCHIVE = "post_archive"
MESSAGE_TABLE = "post_messages"
STOP_WORDS = "stop_words"
FILTER_RULES = "filter_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts landed earlier with a typed ``data`` struct."""
    return spark.read.parquet(table_path(tables_dir, ARCHIVE)).select(
        "record_id", "arrived_at", "data", "matching_rules"
    )


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stream records, one per Kafka record (copies included)."""
    return spark.read.schema(MESSAGES).parquet(table_path(tables_dir, MESSAGE_TABLE))


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, STOP_WORDS)).select("lang", "word")


def read_filter_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, FILTER_RULES)).select(
        "rule_id", "tag", "rule_value", "created_at", "deleted_at"
    )
