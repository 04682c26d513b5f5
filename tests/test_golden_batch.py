"""One hand-written batch through all ten analytics, with rows worked out by hand."""

from __future__ import annotations

import pytest

from postpulse.operators import posts as ops
from postpulse.plans import analytics
from postpulse.streaming.jobs import BATCH, _window_keys

from batches import GOLDEN_BODIES, messages, stop_words


@pytest.fixture(scope="module")
def golden(spark):
    posts = ops.attribute_posts(_window_keys(ops.decode_messages(messages(spark, GOLDEN_BODIES)))
                                .where("NOT corrupt"))
    return posts, stop_words(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def run(golden, table):
    posts, stops = golden
    return analytics.ANALYTICS[table](posts, stops, BATCH)


def test_types(golden):
    assert rows(run(golden, "tweet_types"), "rule_id", "tweet_count", "retweet_count", "quote_count",
                "reply_count") == [("r1", 1, 1, 0, 1)]


def test_languages(golden):
    assert rows(run(golden, "tweet_languages"), "rule_id", "en_count", "in_count", "other_count") == [
        ("r1", 1, 1, 1)]


def test_sources(golden):
    assert rows(run(golden, "tweet_sources"), "rule_id", "web_count", "iphone_count", "android_count",
                "other_count") == [("r1", 1, 0, 1, 1)]


def test_metrics_by_name(golden):
    assert rows(run(golden, "tweet_metrics"), "rule_id", "retweet_count", "reply_count", "like_count",
                "quote_count") == [("r1", 5, 3, 11, 1)]


def test_hashtags_once_per_post(golden):
    assert rows(run(golden, "tweet_hashtags"), "name", "count", "rule_id") == [("data", 2, "r1")]


def test_domains_once_per_post(golden):
    assert rows(run(golden, "tweet_domains"), "name", "count", "rule_id") == [("brand", 1, "r1")]


def test_annotations_count_mentions(golden):
    assert rows(run(golden, "tweet_annotations"), "name", "count", "rule_id") == [("paris", 2, "r1")]


def test_words(golden):
    assert rows(run(golden, "tweet_words"), "name", "count") == [
        ("#data", 1), ("ok.", 1), ("spark", 2), ("the", 2)]


def test_popularities(golden):
    assert rows(run(golden, "tweet_popularities"), "tweet_id", "popularity", "rule_id") == [
        ("1", 16, "r1"), ("2", 4, "r1")]


def test_geolocations(golden):
    assert rows(run(golden, "tweet_geolocations"), "lat", "long", "rule_id") == [(-6.2, 106.8, "r1")]


def test_empty_batch_writes_nothing(spark):
    posts = ops.stream_posts(messages(spark, ["\r\n", None, ""]))
    stops = stop_words(spark)
    for table, analytic in analytics.ANALYTICS.items():
        assert analytic(_window_keys(posts), stops, BATCH).count() == 0, table
