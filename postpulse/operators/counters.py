"""Wide counters: one zero-filled row per (scope, rule).

Every counter is a conditional aggregate over de-duplicated post labels. Spark
plans it as a partial aggregate before the shuffle and a final one after, so
a rule that is first for a large share of posts only adds one partial row per
task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.operators import classify
from postpulse.schema import METRIC_NAMES

# Output column per post type.
TYPE_COLUMNS = (
    ("tweet", "tweet_count"),
    ("retweet", "retweet_count"),
    ("quote", "quote_count"),
    ("replied_to", "reply_count"),
)
LANGUAGE_COLUMNS = (("en", "en_count"), ("in", "in_count"), ("other", "other_count"))
CLIENT_COLUMNS = (
    ("web", "web_count"),
    ("iphone", "iphone_count"),
    ("android", "android_count"),
    ("other", "other_count"),
)


def _count_by(labels: DataFrame, label: str, columns, by: Sequence[str]) -> DataFrame:
    aggs = [F.count_if(F.col(label) == value).alias(name) for value, name in columns]
    return labels.groupBy(*by, "rule_id").agg(*aggs)


def type_mix(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_by(classify.post_types(posts, by), "post_type", TYPE_COLUMNS, by)


def language_mix(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_by(classify.language_buckets(posts, by), "lang_bucket", LANGUAGE_COLUMNS, by)


def client_mix(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_by(classify.client_buckets(posts, by), "client", CLIENT_COLUMNS, by)


def engagement(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of each engagement count, by name, over posts with metrics."""
    wide = classify.metric_columns(posts, by)
    return wide.groupBy(*by, "rule_id").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in METRIC_NAMES]
    )


def client_groups(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Posts per (scope, rule, client), the long form of the client mix."""
    return classify.client_buckets(posts, by).groupBy(*by, "rule_id", "client").count()


def rule_summary(posts: DataFrame) -> DataFrame:
    """Post count, distinct post ids, type, language and client mix and two totals per rule."""
    rows = posts.select(
        "record_id",
        "rule_id",
        F.col("data.id").alias("tweet_id"),
        P.post_type().alias("post_type"),
        F.col("data.lang").alias("lang"),
        F.col("data.source").alias("source"),
        P.metric("like_count").alias("likes"),
        P.metric("retweet_count").alias("retweets_n"),
    ).distinct()
    return rows.groupBy("rule_id").agg(
        F.count("*").alias("posts"),
        F.count_distinct("tweet_id").alias("distinct_posts"),
        F.count_if(F.col("post_type") == "retweet").alias("retweets"),
        F.count_if(F.col("post_type") == "quote").alias("quotes"),
        F.count_if(F.col("post_type") == "replied_to").alias("replies"),
        F.count_if(F.col("lang") == "en").alias("en"),
        F.count_if(F.col("lang") == "in").alias("in_lang"),
        F.count_if(F.col("source") == "Twitter Web App").alias("web"),
        F.count_if(F.col("source") == "Twitter for iPhone").alias("iphone"),
        F.count_if(F.col("source") == "Twitter for Android").alias("android"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("retweets_n").cast("bigint").alias("retweet_total"),
    )
