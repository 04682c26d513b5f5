"""Structured Streaming jobs over the message stream.

A job parses each micro-batch once and keeps the rows that matter later
(attributed posts and corrupt bodies) in a staging table under its work
folder. It then recomputes every 10-second arrival window the micro-batch
touched from all staged rows of those windows and writes the results through
a ``WindowTableSink``. Because a window is always recomputed whole, records
that arrive late or out of order, copies of a record split over micro-batches,
replayed micro-batches and restarts from the checkpoint all leave each
window's rows exactly as a batch run over the whole table gives them.

Ranking (``row_number``) is not allowed on a streaming DataFrame, so all
analytics run on the static frames ``foreachBatch`` hands over.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from postpulse.functions import posts as P
from postpulse.operators import posts as ops
from postpulse.operators import counters, ranking
from postpulse.plans import analytics
from postpulse.schema import MATCHING_RULES, POST_DATA
from postpulse.streaming.files import remove, together
from postpulse.streaming.publishing import HOUR_KEY, PublishedTables
from postpulse.streaming.sinks import EPOCH, WINDOW_KEY, WindowTableSink

BATCH = ("batch_start",)

# How many client groups the console preview shows per window.
PREVIEW_ROWS = 10
PREVIEW_TABLE = "tweet_source_preview"
QUARANTINE_TABLE = "quarantine"

# An hour's staged files are merged when so many micro-batches have added to it, and once when the hour is over.
MERGE_AFTER = 24

Analytic = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Columns of a decoded record that the analytics read.
STAGED_INPUT = StructType([
    StructField("record_id", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("data", POST_DATA),
    StructField("matching_rules", MATCHING_RULES),
])

QUARANTINED = StructType([*STAGED_INPUT.fields[:2], StructField("value", StringType()), StructField("batch_start", TimestampType())])


def _window_keys(df: DataFrame) -> DataFrame:
    start = P.batch_start(F.col("arrived_at"))
    return (df.withColumn("batch_start", start)
            .withColumn(WINDOW_KEY, F.unix_seconds(start))
            .withColumn(HOUR_KEY, F.unix_seconds(P.hour_start(F.col("arrived_at")))))


def parsed_posts_table(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flat fields of every attributed post, with its window, for the ingested posts table."""
    return ops.parsed_post_fields(posts, by)


def client_preview(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    """Up to ten (rule, client) groups per window, each with its full count."""
    groups = counters.client_groups(posts, by)
    order = [F.desc("count"), F.asc("rule_id"), F.asc("client")]
    return ranking.top_k(groups, by, order, PREVIEW_ROWS).select(*by, "rule_id", "client", "count")


class WindowedStreamJob:
    """``foreachBatch`` handler computing per-window analytics of the stream."""

    def __init__(self, work_dir: str, stop_words: DataFrame,
                 tables: Mapping[str, Analytic] | None = None,
                 quarantine: bool = True, print_preview: bool = False,
                 sink: WindowTableSink | PublishedTables | None = None):
        self.work_dir = work_dir.rstrip("/")
        # A small lookup read in every micro-batch: kept in memory once.
        self.stop_words = stop_words.persist(StorageLevel.MEMORY_AND_DISK)
        self.tables = dict(tables if tables is not None else analytics.ANALYTICS)
        self.quarantine = quarantine
        self.print_preview = print_preview
        self.sink = sink or WindowTableSink(f"{self.work_dir}/out")
        self.schemas: dict[str, StructType] = {}
        # Staged folders that this run has written, by hour, and hours merged since they were over.
        self.staged: dict[int, list[str]] = {}
        self.over: set[int] = set()

    @property
    def staging_path(self) -> str:
        return f"{self.work_dir}/staging"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def _staged_rows(self, batch: DataFrame, epoch: int) -> DataFrame:
        """This epoch's attributed posts and corrupt bodies, keyed by window."""
        bad = F.col("corrupt")
        is_post = F.col("data").isNotNull() & P.first_rule_id().isNotNull()
        kept = ops.decode_messages(batch).where(bad | is_post).select(
            "record_id", "arrived_at", F.when(~bad, F.col("data")).alias("data"),
            F.when(~bad, F.col("matching_rules")).alias("matching_rules"), "corrupt", F.when(bad, F.col("value")).alias("value"))
        return _window_keys(kept).withColumn(EPOCH, F.lit(epoch).cast("bigint"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        staged = self._staged_rows(batch, epoch).persist(StorageLevel.MEMORY_AND_DISK)
        touched = staged.select(HOUR_KEY, WINDOW_KEY).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(HOUR_KEY, EPOCH).parquet(self.staging_path))
            hours = touched.groupBy(HOUR_KEY).agg(F.min(WINDOW_KEY), F.max(WINDOW_KEY)).collect()
            if hours:
                self._recompute(spark, touched, hours, epoch)
                self._merge_staged(spark, [hour for hour, _, _ in hours], epoch)
        finally:
            touched.unpersist()
            staged.unpersist()

    def _merge_staged(self, spark: SparkSession, hours: list[int], epoch: int) -> None:
        """Keep the number of staged files in proportion to the data, not to the micro-batches.

        The merged rows get a folder of their own before the merged ones go. If the job dies in between, or the epoch is
        delivered again, some records are staged twice, which changes no result. A late record adds to an hour
        that is over as to any other. Folders of earlier runs stay as they are.
        """
        for hour in hours:
            folder = f"{self.staging_path}/{HOUR_KEY}={hour}/{EPOCH}={epoch}"
            self.staged[hour] = [f for f in self.staged.get(hour, []) if f != folder] + [folder]
        newest = max(self.staged)
        for hour, folders in self.staged.items():
            ended = hour < newest and hour not in self.over and hour not in hours
            if len(folders) >= MERGE_AFTER or (ended and len(folders) > 1):
                merged = -epoch - 1
                (spark.read.option("basePath", self.staging_path).parquet(*folders).withColumn(EPOCH, F.lit(merged).cast("bigint"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HOUR_KEY, EPOCH).parquet(self.staging_path))
                for folder in folders:
                    remove(spark, folder)
                self.staged[hour] = [f"{self.staging_path}/{HOUR_KEY}={hour}/{EPOCH}={merged}"]
            if ended:
                self.over.add(hour)

    def _recompute(self, spark: SparkSession, touched: DataFrame, hours: list[Row], epoch: int) -> None:
        """Rewrite every touched window from all staged rows of those windows.

        hours: each touched hour with its first and last touched window. Only those hours' folders are
        listed, and files without a window in between are skipped by their statistics.
        """
        if isinstance(self.sink, PublishedTables):
            if not self.schemas:
                self.schemas = {name: result_schema(spark, analytic, self.stop_words) for name, analytic in self.tables.items()}
                if self.quarantine:
                    self.schemas[QUARANTINE_TABLE] = QUARANTINED
            if not self.sink.begin(self.schemas, touched, [hour for hour, _, _ in hours], epoch):
                return
        between = [(F.col(HOUR_KEY) == hour) & F.col(WINDOW_KEY).between(first, last) for hour, first, last in hours]
        folders = [f"{self.staging_path}/{HOUR_KEY}={hour}" for hour, _, _ in hours]
        rows = (spark.read.option("basePath", self.staging_path).parquet(*folders)
                .where(reduce(Column.__or__, between))
                .join(touched, [HOUR_KEY, WINDOW_KEY], "left_semi")
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            rows.count()
            posts = ops.attribute_posts(rows.where(~F.col("corrupt")))

            def write(table: str) -> None:
                result = self.tables[table](posts, self.stop_words, BATCH)
                result = result.withColumn(WINDOW_KEY, F.unix_seconds(F.col("batch_start")))
                self.sink.write_rows(table, result, epoch)
                if self.print_preview and table == PREVIEW_TABLE:
                    self._print(spark, self.sink.table_path(table), result.schema, epoch)

            def write_quarantine() -> None:
                corrupt = rows.where(F.col("corrupt")).select(
                    "record_id", "arrived_at", "value", "batch_start", WINDOW_KEY).distinct()
                self.sink.write_rows(QUARANTINE_TABLE, corrupt, epoch)

            # The tables are independent jobs over the cached rows.
            tasks = [lambda t=t: write(t) for t in self.tables]
            if self.quarantine:
                tasks.append(write_quarantine)
            together(spark, tasks)
            self.sink.commit_windows(touched, epoch)
        finally:
            rows.unpersist()

    @staticmethod
    def _print(spark: SparkSession, path: str, schema: StructType, epoch: int) -> None:
        """Print the preview rows this epoch wrote (at most ten per window), if any."""
        written = spark.read.schema(StructType([*schema.fields, StructField(EPOCH, LongType())])).parquet(path).where(F.col(EPOCH) == epoch).drop(WINDOW_KEY, EPOCH)
        print(f"-------- client preview, epoch {epoch} --------")
        for row in written.orderBy("batch_start", F.desc("count"), "rule_id", "client").toLocalIterator():
            print(f"{row.batch_start}  {row.rule_id}  {row.client}  {row['count']}")

    def start(self, messages: DataFrame, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the job on a streaming DataFrame of raw records."""
        writer = (messages.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint_path))
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
        return writer.start()

    def run_available(self, messages: DataFrame) -> None:
        """Process everything available now, in as many micro-batches as the source allows."""
        query = self.start(messages, {"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return self.sink.read(spark, table, schema)


def replay_epoch(job: WindowedStreamJob, batch: DataFrame, epoch: int) -> None:
    """Deliver a micro-batch again under its committed epoch, as a restarted query would."""
    job.process(batch, epoch)


def result_schema(spark: SparkSession, analytic: Analytic, stop_words: DataFrame) -> StructType:
    """Schema of an analytic's rows, from its plan over an empty input."""
    empty = spark.createDataFrame([], STAGED_INPUT)
    posts = ops.attribute_posts(_window_keys(empty))
    return analytic(posts, stop_words, BATCH).schema


__all__ = ["WindowedStreamJob", "client_preview", "parsed_posts_table", "replay_epoch", "result_schema"]
