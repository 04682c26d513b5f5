"""Stream sources with the raw-record columns of ``post_messages``.

Both sources give ``record_id, topic, kafka_partition, kafka_offset,
msg_key, value, arrived_at`` so every job downstream is the same whether
the records come from Kafka or from files landed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.schema import MESSAGES

# A record's identity packs its partition above a 40-bit offset.
OFFSET_BITS = 40

# What one micro-batch takes at most unless told otherwise, so that a backlog comes in several.
MAX_BYTES_PER_TRIGGER, MAX_RECORDS_PER_TRIGGER = 4 * 1024 ** 3, 5_000_000


def stream_path(path: str) -> str:
    """A file-source path: a folder as is; a single ``.parquet`` file as a one-name glob.

    The file source lists a folder or a glob pattern; ``{name}`` is a glob that
    matches just that name.
    """
    trimmed = path.rstrip("/")
    head, _, name = trimmed.rpartition("/")
    if name.endswith(".parquet") and not any(c in name for c in "*?[{"):
        return f"{head}/{{{name}}}"
    return trimmed


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Landed message files (Parquet) as a stream, with the explicit record schema.

    A micro-batch takes so many files, or files of so many bytes together; one larger file is taken alone.
    """
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(path))


def land_messages(messages: DataFrame, folder: str, rows_per_file: int) -> None:
    """Writes stored records, in the order they are stored, to a new folder of files with so many records at most.

    A stream takes whole files, so this is what lets it work off a large backlog in small steps.
    """
    messages.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: dict[str, str] | None = None, max_records_per_trigger: int = MAX_RECORDS_PER_TRIGGER) -> DataFrame:
    """A Kafka topic as a stream of raw records (needs the Spark Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("maxOffsetsPerTrigger", str(max_records_per_trigger))
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS).bitwiseOR(F.col("offset")).alias("record_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )
