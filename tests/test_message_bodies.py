"""Which message bodies count as envelopes, and reports over them, on hand-made records."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postpulse.operators.posts import message_fate
from postpulse.plans import archive, stream_table, streams
from postpulse.schema import MESSAGES

GOOD = '{"data":{"id":"1","text":"x"},"matching_rules":[{"id":5}]}'


def with_data(member: str) -> str:
    return GOOD.replace('"text"', f'{member},"text"')


# Made-up bodies, deliberately corrupted.
BODIES = {
    GOOD: "post",
    " " * 12: "corrupt",
    GOOD.replace('"', "'"): "corrupt",
    GOOD + " more text": "corrupt",
    GOOD + "," + GOOD: "corrupt",
    GOOD.replace('"1"', "1"): "corrupt",
    GOOD.replace('"x"', '{"a":1}'): "corrupt",
    GOOD.replace('"x"', "null"): "post",
    GOOD.replace('"x"', r'"say \"text\": 5"'): "post",
    GOOD + "]}": "corrupt",
    GOOD + "]} more text": "corrupt",
    GOOD + '],"end":true} more text': "corrupt",
    with_data('"geo":{"coordinates":{"coordinates":[1.5, -2]}}'): "post",
    with_data('"geo":{"coordinates":{"coordinates":[NaN, 1]}}'): "corrupt",
    with_data('"geo":{"coordinates":{"coordinates":["NaN", 1]}}'): "corrupt",
    with_data('"geo":{"coordinates":{"coordinates":["Infinity", 1]}}'): "corrupt",
    with_data('"entities":{"hashtags":[{"tag":"a"},{"tag":5}]}'): "corrupt",
    with_data('"entities":{"hashtags":[{"tag":{"a":1}}]}'): "corrupt",
    with_data('"entities":{"hashtags":[{"tag":null},{}]}'): "post",
    with_data('"referenced_tweets":[{"type":7}]'): "corrupt",
    with_data('"context_annotations":[{"domain":{"name":3}}]'): "corrupt",
    with_data('"other":{"name":3}'): "post",
    GOOD.replace("5", '5,"tag":true'): "corrupt",
    GOOD.replace("5", '{"a":1}'): "corrupt",
    GOOD.replace("5", "true"): "corrupt",
    GOOD.replace("5", "1234567890123456789012"): "post",
    '{"data": null}  ': "no_data",
    "short": "short",
}


def test_fates_of_bodies(spark):
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "record_id long, value string")
    fates = message_fate(rows.withColumn("arrived_at", F.current_timestamp())).orderBy("record_id").collect()
    assert [r.fate for r in fates] == list(BODIES.values())


@pytest.mark.parametrize("query", [stream_table.parse_posts, stream_table.hourly_top_words, stream_table.distinct_top_posts,
                                   stream_table.post_deliveries, stream_table.rule_activity])
def test_bodies_are_parsed_once(spark, tables_dir, query):
    assert query(spark, tables_dir)._jdf.queryExecution().sparkPlan().toString().count("from_json") == 1


@pytest.mark.parametrize("query, leaf", [
    (archive.domain_counts, "data:struct<context_annotations:array<struct<domain:struct<name:string>>>>"),
    (archive.annotation_counts, "data:struct<entities:struct<annotations:array<struct<normalized_text:string>>>>"),
    (archive.hashtag_counts, "data:struct<entities:struct<hashtags:array<struct<tag:string>>>>"),
    (archive.daily_top_mentions, "data:struct<entities:struct<mentions:array<struct<username:string>>>>")])
def test_only_the_needed_leaf_is_read(spark, tables_dir, query, leaf):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    assert leaf in query(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()


def post(record, arrived, author="a", post_id="1", rules=("r1",), created="2026-03-02T10:00:00.000Z"):
    data = {"id": post_id, "text": "made up", "author_id": author, "created_at": created}
    body = json.dumps({"data": data, "matching_rules": [{"id": r} for r in rules]})
    return (record, "t", 0, record, None, body, datetime(2026, 3, 2, 10, 0, arrived))


@pytest.fixture(scope="module")
def posts_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("posts"))
    rows = [post(1, 1), post(1, 1), post(2, 2, rules=("r1", "r2", "r1")), post(3, 4, author="b", post_id="2", rules=("r2", "r3", "r1")),
            post(4, 12, author=None, post_id="3", created="not a time"), (5, "t", 0, 5, None, "x" * 20, datetime(2026, 3, 2, 10, 0, 13))]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{folder}/post_messages.parquet")
    spark.createDataFrame([("en", "the")], "lang string, word string").write.parquet(f"{folder}/stop_words.parquet")
    return folder


def test_author_activity(spark, posts_dir):
    at = lambda second: datetime(2026, 3, 2, 10, 0, second)
    rows = stream_table.author_activity(spark, posts_dir).orderBy("author_id").collect()
    assert [tuple(r) for r in rows] == [("a", 2, 1, at(1), at(2), 0.5), ("b", 1, 1, at(4), at(4), 0.25)]


def test_arrival_lag(spark, posts_dir):
    rows = stream_table.arrival_lag(spark, posts_dir).collect()
    assert [tuple(r) for r in rows] == [(datetime(2026, 3, 2, 10), 3, 2.0, 4.0, 4.0, 4.0)]


def test_rule_overlap(spark, posts_dir):
    rows = stream_table.rule_hashtag_overlap(spark, posts_dir).orderBy("rule_a", "rule_b").collect()
    assert [tuple(r) for r in rows] == [("r1", "r2", 2, 4, 2), ("r1", "r3", 1, 4, 1), ("r2", "r3", 1, 2, 1)]


@pytest.mark.parametrize("query", [streams.stream_client_preview, streams.stream_tweet_sources])
def test_a_batch_of_corrupt_bodies_alone_does_not_stop_the_job(spark, tmp_path, query):
    row = (1, "t", 0, 1, None, "{ this is cut off", datetime(2026, 3, 2, 10))
    spark.createDataFrame([row], MESSAGES).write.parquet(f"{tmp_path}/post_messages.parquet")
    spark.createDataFrame([("en", "the")], "lang string, word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    assert query(spark, str(tmp_path)).count() == 0


def test_restarted_job_equals_an_uninterrupted_run(spark, tables_dir):
    restarted = streams.stream_restart_resume(spark, tables_dir)
    expected = stream_table.batch_analytic("tweet_hashtags", spark, tables_dir)
    assert restarted.count() == expected.count() and restarted.exceptAll(expected).count() == 0
