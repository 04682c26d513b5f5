"""Small hand-built message batches for the tests.

The posts, users and rule ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from postpulse.schema import MESSAGES

BASE = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)

# One batch: five bodies plus a bare keep-alive newline.
GOLDEN_BODIES = [
    '{"data":{"id":"1","text":"RT @bob: Spark spark. the &amp; #Data","lang":"en","source":"Twitter Web App",'
    '"referenced_tweets":[{"type":"retweeted"}],"public_metrics":{"retweet_count":5,"reply_count":1,'
    '"like_count":10,"quote_count":0},"entities":{"hashtags":[{"tag":"Data"},{"tag":"DATA"}],'
    '"annotations":[{"normalized_text":"Paris"},{"normalized_text":"Paris"}]},'
    '"context_annotations":[{"domain":{"name":"Brand"}},{"domain":{"name":"brand"}}],'
    '"geo":{"coordinates":{"coordinates":[106.8,-6.2]}}},"matching_rules":[{"id":"r1"},{"id":"r2"}]}',
    '{"data":{"id":"2","text":"yang the spark, ok., a|b","lang":"in","source":"Twitter for Android",'
    '"referenced_tweets":[{"type":"replied_to"},{"type":"quoted"}],"public_metrics":{"retweet_count":0,'
    '"reply_count":2,"like_count":1,"quote_count":1},"entities":{"hashtags":[{"tag":"data"}]},'
    '"geo":{"place_id":"p"}},"matching_rules":[{"id":"r1"}]}',
    '{"data":{"id":"3","text":"the x","lang":"fr","source":"Bot"},"matching_rules":[{"id":"r1"}]}',
    '{"data":{"id":"4","text":"ignored","lang":"en"},"matching_rules":[]}',
    '{"errors":[{"title":"disconnect"}]}',
    "\r\n",
]

GOLDEN_STOP_WORDS = [("en", "the"), ("in", "yang")]


def messages(spark: SparkSession, bodies: list[str | None], seconds: list[float] | None = None,
             record_ids: list[int] | None = None) -> DataFrame:
    """Raw records for ``bodies``, arriving at BASE plus ``seconds``."""
    seconds = seconds if seconds is not None else [0.5] * len(bodies)
    record_ids = record_ids if record_ids is not None else list(range(1, len(bodies) + 1))
    rows = [
        (rid, "posts.filtered", 0, rid, None, body, BASE + dt.timedelta(seconds=s))
        for rid, body, s in zip(record_ids, bodies, seconds)
    ]
    return spark.createDataFrame(rows, MESSAGES)


def stop_words(spark: SparkSession, pairs=GOLDEN_STOP_WORDS) -> DataFrame:
    return spark.createDataFrame(pairs, "lang string, word string")


def post(pid: str, rules=("r1",), **data) -> str:
    """A JSON envelope with the given data members."""
    body = {"data": {"id": pid, **data}, "matching_rules": [{"id": r} for r in rules]}
    return json.dumps(body)
