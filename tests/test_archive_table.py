"""The growing archive and its daily reports: repeatable, complete, and no more written than needed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postpulse.operators.posts import decode_messages
from postpulse.plans import archive, stream_table_sql, streams
from postpulse.session import work_dir
from postpulse.sources.tables import read_messages
from postpulse.streaming.archive import DAILY_REPORTS, DailyReports, PostArchive
from postpulse.streaming.publishing import published_totals

from batches import messages, post, stop_words
from test_reference_sql import duck, same_rows
from test_streams import assert_same

DAY = 24 * 3600


def test_merged_archive_equals_sql(spark, duck):
    con, folder = duck
    same_rows(streams.archive_stream(spark, folder), con, stream_table_sql.ARCHIVE_STREAM)


def started(spark, tables_dir):
    made = PostArchive(spark, work_dir(spark, "archive"))
    made.create(spark.read.parquet(f"{tables_dir}/post_archive.parquet"))
    return made


def test_adding_again_changes_nothing(spark, tables_dir):
    made, stored = started(spark, tables_dir), read_messages(spark, tables_dir)
    assert made.read().drop("day").schema == spark.read.parquet(f"{tables_dir}/post_archive.parquet").schema
    made.add(stored.where("kafka_offset % 2 = 0"))
    made.add(stored)
    files = {f for _, _, names in os.walk(made.path) for f in names if f.endswith(".parquet")}
    corrupt = spark.read.parquet(made.corrupt_path).select("record_id").collect()
    made.add(stored)
    assert files == {f for _, _, names in os.walk(made.path) for f in names if f.endswith(".parquet")}
    assert len(corrupt) == len(set(corrupt)) > 0
    added = made.read().where(F.col("data.entities.hashtags.tag").isNotNull() & F.col("data.created_at").startswith("2026-03-02T11"))
    assert added.count() > 0


def test_an_archived_record_keeps_its_row(spark):
    made = PostArchive(spark, work_dir(spark, "archive"))
    made.create(archive_rows(spark, [post("1")], [7]))
    made.add(messages(spark, [post("2"), post("3", rules=()), '{"data": null}   ', "{ cut off"], seconds=[DAY] * 4, record_ids=[7, 8, 9, 10]))
    assert {(r.record_id, r.data.id, r.day.day) for r in made.read().collect()} == {(7, "1", 2), (8, "3", 3)}


def archive_rows(spark, bodies, record_ids, seconds=None):
    return decode_messages(messages(spark, bodies, seconds, record_ids)).select("record_id", "arrived_at", "data", "matching_rules")


def test_only_days_with_new_posts_are_written_again(spark):
    made = PostArchive(spark, work_dir(spark, "archive"))
    made.create(archive_rows(spark, [post("1"), post("2")], [1, 2], [0, DAY]))
    reports = DailyReports(made, stop_words(spark), work_dir(spark, "reports"))
    assert [d.day for d in reports.refresh()] == [2, 3]
    made.add(messages(spark, [post("3"), post("4"), post("1")], [DAY + 1, 2 * DAY, 0], [3, 4, 1]))
    assert [d.day for d in reports.refresh()] == [3, 4]
    assert reports.refresh() == []
    rows = spark.read.parquet(f"{reports.root}/daily_type_mix").orderBy("day").collect()
    assert [(r.day.day, r.tweet_count) for r in rows] == [(2, 1), (3, 2), (4, 1)]


def test_reports_equal_those_of_the_merged_archive(spark, tables_dir, tmp_path):
    made = started(spark, tables_dir)
    made.add(read_messages(spark, tables_dir))
    made.read().drop("day").write.parquet(f"{tmp_path}/post_archive.parquet")
    os.symlink(f"{tables_dir}/stop_words.parquet", f"{tmp_path}/stop_words.parquet")
    expected = None
    for name in DAILY_REPORTS:
        rows = getattr(archive, name)(spark, str(tmp_path))
        amounts = [F.col(c) for c in rows.columns if c.endswith("count") or c == "popularity"]
        total = F.sum(sum(amounts, F.lit(0))).cast("long") if amounts else F.lit(None).cast("long")
        part = rows.groupBy("day").agg(F.count("*").alias("row_count"), total.alias("total")).select(F.lit(name).alias("table_name"), "day", "row_count", "total")
        expected = part if expected is None else expected.union(part)
    assert_same(streams.refresh_daily_reports(spark, tables_dir), expected)


def test_totals_of_no_reports(spark, tmp_path):
    assert published_totals(spark, str(tmp_path), list(DAILY_REPORTS), "day", "day").count() == 0
