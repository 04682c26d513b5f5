"""Published result tables: plain files with final rows only, whatever happens to the stream."""

from __future__ import annotations

import os

import duckdb
import pytest

from postpulse.plans import analytics, stream_table, stream_table_sql, streams
from postpulse.session import work_dir
from postpulse.sources.streams import land_messages, read_message_files
from postpulse.sources.tables import read_messages, read_stop_words
from postpulse.streaming import jobs
from postpulse.streaming.publishing import HOUR_KEY, PublishedTables, published_totals

from batches import messages, post, stop_words
from test_reference_sql import same_rows
from test_streams import assert_same

TAG = {"hashtags": [{"tag": "Late"}]}


def publishing_job(spark, tables=None, folder=None):
    folder = folder or work_dir(spark, "publish")
    return jobs.WindowedStreamJob(f"{folder}/job", stop_words(spark), tables or {"tweet_hashtags": analytics.tweet_hashtags},
                                  sink=PublishedTables(f"{folder}/tables", f"{folder}/journal"))


def plain_rows(spark, job, table="tweet_hashtags"):
    rows = spark.read.parquet(job.sink.table_path(table)).collect()
    return sorted((r.batch_start.hour, r.batch_start.second, r.name, r["count"]) for r in rows)


def test_totals_equal_sql(spark, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("post_messages", "stop_words"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    # Points have no total; a number stands for null, because pandas would turn the column into floats.
    sql = f"SELECT table_name, batch_start, row_count, coalesce(total, -1) AS total FROM ({stream_table_sql.PUBLISH_RESULT_TABLES})"
    same_rows(streams.publish_result_tables(spark, tables_dir).fillna(-1, ["total"]), con, sql)


def test_all_tables_equal_batch_results_over_several_micro_batches(spark, tables_dir):
    stored = read_messages(spark, tables_dir)
    landing, folder = work_dir(spark, "landing"), work_dir(spark, "publish")
    land_messages(stored, landing, -(-stored.count() // 3))
    job = jobs.WindowedStreamJob(f"{folder}/job", read_stop_words(spark, tables_dir), sink=PublishedTables(f"{folder}/tables", f"{folder}/journal"))
    job.run_available(read_message_files(spark, landing, 1))
    assert len(os.listdir(f"{job.checkpoint_path}/commits")) // 2 == 3
    for table in analytics.ANALYTICS:
        rows = spark.read.parquet(job.sink.table_path(table)).drop(HOUR_KEY)
        assert_same(rows, stream_table.batch_analytic(table, spark, tables_dir).select(*rows.columns))


def test_late_records_replace_rows_and_leave_other_windows(spark):
    job = publishing_job(spark)
    job.process(messages(spark, [post("1", entities=TAG), post("2", entities=TAG)], seconds=[1, 12], record_ids=[1, 2]), 0)
    late = messages(spark, [post("3", entities=TAG), post("4", entities=TAG), "{ cut off here"], seconds=[2, 3605, 5], record_ids=[3, 4, 5])
    job.process(late, 1)
    expected = [(10, 0, "late", 2), (10, 10, "late", 1), (11, 0, "late", 1)]
    assert plain_rows(spark, job) == expected
    job.process(late, 1)
    again = publishing_job(spark, folder=job.work_dir.rsplit("/", 1)[0])
    again.process(late, 1)
    assert plain_rows(spark, again) == expected
    assert [r.record_id for r in spark.read.parquet(again.sink.table_path(jobs.QUARANTINE_TABLE)).collect()] == [5]


@pytest.mark.parametrize("stop_at", ["READY", "PUBLISHED"])
def test_a_job_that_dies_while_publishing_loses_nothing(spark, monkeypatch, stop_at):
    """The first time, the job stops before its journal is ready; the second, between swapping files and saying so."""
    job = publishing_job(spark)
    job.process(messages(spark, [post("1", entities=TAG), post("2", entities=TAG)], seconds=[1, 12], record_ids=[1, 2]), 0)
    late = messages(spark, [post("3", entities=TAG)], seconds=[2], record_ids=[3])
    mark = PublishedTables._mark

    def dies(self, spark, epoch, state):
        if state == stop_at.lower():
            raise RuntimeError("executor lost")
        mark(self, spark, epoch, state)

    with monkeypatch.context() as patched:
        patched.setattr(PublishedTables, "_mark", dies)
        with pytest.raises(RuntimeError):
            job.process(late, 1)
    again = publishing_job(spark, folder=job.work_dir.rsplit("/", 1)[0])
    again.process(late, 1)
    assert plain_rows(spark, again) == [(10, 0, "late", 2), (10, 10, "late", 1)]


def test_an_hour_left_without_rows_is_emptied(spark):
    def single_posts(posts, stop_words, by):
        return analytics.tweet_types(posts, stop_words, by).where("tweet_count = 1")

    job = publishing_job(spark, {"single": single_posts})
    job.process(messages(spark, [post("1"), post("2")], seconds=[1, 3601], record_ids=[1, 2]), 0)
    job.process(messages(spark, [post("3")], seconds=[2], record_ids=[3]), 1)
    assert [r.batch_start.hour for r in spark.read.parquet(job.sink.table_path("single")).collect()] == [11]


def test_staged_files_are_merged_and_still_take_late_records(spark, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_AFTER", 4)
    job = publishing_job(spark)
    for epoch in range(10):
        job.process(messages(spark, [post(str(epoch), entities=TAG)], seconds=[epoch], record_ids=[epoch]), epoch)
    hour = f"{job.staging_path}/{min(os.listdir(job.staging_path), key=lambda f: (not f.startswith(HOUR_KEY), f))}"
    assert len([f for f in os.listdir(hour) if f.startswith("epoch")]) < 4
    job.process(messages(spark, [post("20", entities=TAG)], seconds=[3601], record_ids=[20]), 10)
    assert len([f for f in os.listdir(hour) if f.startswith("epoch")]) == 1
    job.process(messages(spark, [post("21", entities=TAG)], seconds=[5], record_ids=[21]), 11)
    assert plain_rows(spark, job) == [(10, 0, "late", 11), (11, 0, "late", 1)]


def test_nothing_published(spark, tmp_path):
    assert published_totals(spark, str(tmp_path), list(analytics.ANALYTICS)).count() == 0
    job = publishing_job(spark)
    job.process(messages(spark, ["\r\n"]), 0)
    assert streams.written_table(spark, job, "tweet_hashtags").count() == 0
