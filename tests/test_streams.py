"""Stream jobs: same rows as a batch run, and replays or restarts add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.plans import analytics, stream_table, streams
from postpulse.session import work_dir
from postpulse.sources.streams import read_message_files, stream_path
from postpulse.sources.tables import read_messages, read_stop_words
from postpulse.streaming.jobs import WindowedStreamJob, client_preview, replay_epoch

from batches import messages, post, stop_words


def assert_same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_path_for_one_file():
    assert stream_path("/t/post_messages.parquet") == "/t/{post_messages.parquet}"
    assert stream_path("/t/landing/") == "/t/landing"


def test_stream_equals_batch(spark, tables_dir):
    assert_same(streams.stream_tweet_words(spark, tables_dir),
                stream_table.batch_analytic("tweet_words", spark, tables_dir))


def test_ingest_equals_parse(spark, tables_dir):
    assert_same(streams.ingest_messages(spark, tables_dir), stream_table.parse_posts(spark, tables_dir))


def test_replayed_batch_replaces_rows(spark, tables_dir):
    assert_same(streams.stream_batch_rewrite(spark, tables_dir),
                stream_table.batch_analytic("tweet_types", spark, tables_dir))


def test_windows_split_over_micro_batches(spark, tmp_path):
    """Late and out-of-order records, and copies in two micro-batches, give one result per window."""
    tag = {"hashtags": [{"tag": "Late"}]}
    first = messages(spark, [post("1", entities=tag), post("2", entities=tag)], seconds=[1.0, 12.0],
                     record_ids=[1, 2])
    second = messages(spark, [post("3", entities=tag), post("1", entities=tag)], seconds=[2.0, 1.0],
                      record_ids=[3, 1])
    job = WindowedStreamJob(work_dir(spark, "split"), stop_words(spark),
                            {"tweet_hashtags": analytics.tweet_hashtags})
    job.process(first, 0)
    job.process(second, 1)
    replay_epoch(job, second, 1)
    out = streams.written_table(spark, job, "tweet_hashtags")
    got = sorted((r.batch_start.second, r.name, r["count"]) for r in out.collect())
    assert got == [(0, "late", 2), (10, "late", 1)]


def test_preview_keeps_full_counts(spark, tables_dir):
    preview = streams.stream_client_preview(spark, tables_dir)
    groups = stream_table.client_preview_groups(spark, tables_dir)
    per_batch = groups.groupBy("batch_start").agg(F.least(F.count("*"), F.lit(10)).alias("n"))
    shown = preview.groupBy("batch_start").agg(F.count("*").alias("n"))
    assert_same(shown, per_batch)
    assert preview.join(groups, ["batch_start", "rule_id", "client", "count"], "left_anti").count() == 0


def test_restart_resumes_from_checkpoint(spark, tables_dir):
    landing = work_dir(spark, "landing")
    read_messages(spark, tables_dir).repartitionByRange(4, "arrived_at").write.parquet(landing)
    tables = {"tweet_hashtags": analytics.tweet_hashtags}
    job = WindowedStreamJob(work_dir(spark, "restart"), read_stop_words(spark, tables_dir), tables)
    query = job.start(read_message_files(spark, landing, 1), {"availableNow": True})
    query.awaitTermination()
    job.run_available(read_message_files(spark, landing, 1))
    again = WindowedStreamJob(job.work_dir, read_stop_words(spark, tables_dir), tables)
    again.run_available(read_message_files(spark, landing, 1))
    assert_same(streams.written_table(spark, again, "tweet_hashtags"),
                stream_table.batch_analytic("tweet_hashtags", spark, tables_dir))
    client = WindowedStreamJob(work_dir(spark, "preview"), stop_words(spark), {"p": client_preview})
    assert client.tables["p"] is client_preview


@pytest.mark.parametrize("query", [streams.stream_restart_resume, streams.publish_result_tables])
def test_a_longer_stream_takes_no_more_micro_batches(spark, tmp_path, monkeypatch, query):
    messages(spark, [post(str(i), entities={"hashtags": [{"tag": "Long"}]}) for i in range(60)]).write.parquet(f"{tmp_path}/post_messages.parquet")
    stop_words(spark).write.parquet(f"{tmp_path}/stop_words.parquet")
    monkeypatch.setattr(streams, "LANDED_FILE_ROWS", 2)
    process, epochs = WindowedStreamJob.process, set()
    monkeypatch.setattr(WindowedStreamJob, "process", lambda job, batch, epoch: (epochs.add(epoch), process(job, batch, epoch))[1])
    assert query(spark, str(tmp_path)).count() > 0
    assert 2 <= len(epochs) <= 10
