"""Stream jobs over the message table read as a stream.

Each function starts a Structured Streaming query on the landed
``post_messages`` files with an ``availableNow`` trigger, in a new work
folder under the session's checkpoint root, waits for it to finish and
returns the table it wrote. The same jobs run continuously on Kafka with
``WindowedStreamJob.start(read_kafka(...))``.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.plans import analytics
from postpulse.schema import MESSAGES
from postpulse.session import work_dir
from postpulse.sources.streams import land_messages, read_message_files
from postpulse.sources.tables import ARCHIVE, MESSAGE_TABLE, read_messages, read_stop_words, table_path
from postpulse.functions import posts as P
from postpulse.streaming.archive import DAILY_REPORTS, DailyReports, PostArchive
from postpulse.streaming.publishing import PublishedTables, published_totals
from postpulse.streaming.jobs import (
    PREVIEW_TABLE,
    QUARANTINE_TABLE,
    Analytic,
    WindowedStreamJob,
    client_preview,
    parsed_posts_table,
    replay_epoch,
    result_schema,
)

# The restart scenario lands at least so many files, more where files would exceed so many rows.
MIN_LANDED_FILES, LANDED_FILE_ROWS = 4, 250_000


def run_job(spark: SparkSession, tables_dir: str, tables: Mapping[str, Analytic], name: str,
            print_preview: bool = False, max_files_per_trigger: int | None = None) -> WindowedStreamJob:
    """Run a windowed stream job over the landed message files until they are consumed."""
    job = WindowedStreamJob(work_dir(spark, name), read_stop_words(spark, tables_dir), tables,
                            print_preview=print_preview)
    source = read_message_files(spark, table_path(tables_dir, MESSAGE_TABLE), max_files_per_trigger)
    job.run_available(source)
    return job


def written_table(spark: SparkSession, job: WindowedStreamJob, table: str) -> DataFrame:
    """Current rows of one table a job wrote."""
    return job.read(spark, table, result_schema(spark, job.tables[table], job.stop_words))


def _single(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    job = run_job(spark, tables_dir, {table: analytics.ANALYTICS[table]}, table.replace("_", "-"))
    return written_table(spark, job, table)


def stream_tweet_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_types")


def stream_tweet_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_languages")


def stream_tweet_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client counts per window, printing the per-client preview each micro-batch."""
    tables = {"tweet_sources": analytics.tweet_sources, PREVIEW_TABLE: client_preview}
    job = run_job(spark, tables_dir, tables, "tweet-sources", print_preview=True)
    return written_table(spark, job, "tweet_sources")


def stream_tweet_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_metrics")


def stream_tweet_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_hashtags")


def stream_tweet_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_domains")


def stream_tweet_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_annotations")


def stream_tweet_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_words")


def stream_tweet_popularities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_popularities")


def stream_tweet_geolocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, "tweet_geolocations")


def stream_all_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ten analytics from one parse per micro-batch; returns rows and windows per table."""
    job = run_job(spark, tables_dir, analytics.ANALYTICS, "all-analytics")
    summaries = [
        written_table(spark, job, table).agg(
            F.lit(table).alias("table"),
            F.count_distinct("batch_start").alias("windows"),
            F.count("*").alias("rows"),
        )
        for table in analytics.ANALYTICS
    ]
    result = summaries[0]
    for summary in summaries[1:]:
        result = result.unionByName(summary)
    return result


def publish_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all ten result tables as plain files and return their rows and totals per window.

    The stored stream is worked off in several micro-batches. Records aren't stored by arrival time, so each of them touches
    most windows, which are then computed again from all their rows. So the micro-batches grow with the
    stream, not their number.
    """
    messages = read_messages(spark, tables_dir)
    folder = work_dir(spark, "published")
    land_messages(messages, f"{folder}/landing", min(LANDED_FILE_ROWS, -(-messages.count() // MIN_LANDED_FILES) or 1))
    job = WindowedStreamJob(f"{folder}/job", read_stop_words(spark, tables_dir), sink=PublishedTables(f"{folder}/tables", f"{folder}/journal"))
    files = len(spark.read.parquet(f"{folder}/landing").inputFiles())
    job.run_available(read_message_files(spark, f"{folder}/landing", -(-files // MIN_LANDED_FILES) or 1))
    return published_totals(spark, f"{folder}/tables", list(analytics.ANALYTICS))


def archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the post archive, add the stream's posts to it, and return a few fields of all its records."""
    archive = PostArchive(spark, work_dir(spark, "archive"))
    archive.create(spark.read.parquet(table_path(tables_dir, ARCHIVE)))
    archive.add(read_messages(spark, tables_dir))
    return archive.read().select(
        "record_id", "arrived_at", F.col("data.id").alias("tweet_id"), F.col("data.author_id").alias("author_id"),
        F.col("data.text").alias("text"), P.first_rule_id().alias("rule_id"))


def refresh_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily reports of the archive, add the stream's posts, update the days that got any, and sum up the tables."""
    folder = work_dir(spark, "daily")
    archive = PostArchive(spark, f"{folder}/archive")
    archive.create(spark.read.parquet(table_path(tables_dir, ARCHIVE)))
    reports = DailyReports(archive, read_stop_words(spark, tables_dir), f"{folder}/reports")
    reports.refresh()
    archive.add(read_messages(spark, tables_dir))
    reports.refresh()
    return published_totals(spark, reports.root, list(DAILY_REPORTS), "day", "day")


def stream_client_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten (rule, client, count) groups per window, printed each micro-batch."""
    job = run_job(spark, tables_dir, {PREVIEW_TABLE: client_preview}, "client-preview",
                  print_preview=True)
    return written_table(spark, job, PREVIEW_TABLE)


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed posts table written by the stream; corrupt bodies go to the quarantine table."""
    job = run_job(spark, tables_dir, {"posts": parsed_posts_table}, "ingest")
    return written_table(spark, job, "posts").drop("batch_start")


def quarantined(spark: SparkSession, job: WindowedStreamJob) -> DataFrame:
    """Corrupt message bodies a job set aside, unchanged."""
    schema = StructType([MESSAGES["record_id"], MESSAGES["arrived_at"], MESSAGES["value"]])
    return job.read(spark, QUARANTINE_TABLE, schema)


def stream_batch_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the type counts, then deliver the committed first micro-batch again.

    The landed table is one file, so the first micro-batch holds all of it.
    The replay replaces that batch's rows instead of adding to them.
    """
    job = run_job(spark, tables_dir, {"tweet_types": analytics.tweet_types}, "batch-rewrite")
    replay_epoch(job, read_messages(spark, tables_dir), 0)
    return written_table(spark, job, "tweet_types")


def stream_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the hashtag job once it has committed a micro-batch, and finish from its checkpoint.

    The message table may be one file, which a file stream reads in one micro-batch. So the records are
    first landed by arrival time in several files. The job takes one at a time until it is stopped, and then the backlog in
    micro-batches as large as the source allows.
    """
    messages = read_messages(spark, tables_dir)
    landing = work_dir(spark, "landing")
    files = max(MIN_LANDED_FILES, -(-messages.count() // LANDED_FILE_ROWS))
    messages.repartitionByRange(files, "arrived_at", "record_id").write.parquet(landing)
    source = read_message_files(spark, landing, max_files_per_trigger=1)
    job = WindowedStreamJob(work_dir(spark, "restart"), read_stop_words(spark, tables_dir), {"tweet_hashtags": analytics.tweet_hashtags})
    query = job.start(source, {"processingTime": "1 second"})
    while query.isActive and not any(p["numInputRows"] > 0 for p in query.recentProgress):
        time.sleep(0.5)
    if query.exception() is not None:
        raise query.exception()
    query.stop()
    job.run_available(read_message_files(spark, landing))
    return written_table(spark, job, "tweet_hashtags")
