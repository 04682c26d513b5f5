"""Per-post labels and measures: one row per post (or four, for metrics).

Each function projects the columns it needs and then removes record copies
with ``distinct``, a hash aggregate keyed by the narrow row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.schema import METRIC_NAMES


def _scoped(by: Sequence[str], *cols) -> list:
    return [*by, "record_id", "rule_id", *cols]


def rule_attribution(posts: DataFrame) -> DataFrame:
    return posts.select(
        "record_id", F.col("data.id").alias("tweet_id"), "rule_id", "rule_count"
    ).distinct()


def post_types(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return posts.select(*_scoped(by, P.post_type().alias("post_type"))).distinct()


def language_buckets(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    bucket = P.language_bucket(F.col("data.lang"))
    return (
        posts.where(F.col("data.lang").isNotNull())
        .select(*_scoped(by, bucket.alias("lang_bucket")))
        .distinct()
    )


def client_buckets(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    bucket = P.client_bucket(F.col("data.source"))
    return (
        posts.where(F.col("data.source").isNotNull())
        .select(*_scoped(by, bucket.alias("client")))
        .distinct()
    )


def coordinates(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latitude and longitude of posts with a point; no range check."""
    return (
        posts.where(P.has_point())
        .select(*by, "record_id", "arrived_at", "rule_id",
                P.latitude().alias("lat"), P.longitude().alias("long"))
        .distinct()
    )


def popularity_scores(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted engagement sum of every post with an id; zeros included."""
    return (
        posts.where(F.col("data.id").isNotNull())
        .select(*by, "record_id", F.col("data.id").alias("tweet_id"), "rule_id",
                P.popularity().alias("popularity"))
        .distinct()
    )


def metric_columns(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four engagement counts of each post that has a metrics struct."""
    return (
        posts.where(F.col("data.public_metrics").isNotNull())
        .select(*_scoped(by, *[P.metric(m).alias(m) for m in METRIC_NAMES]))
        .distinct()
    )


def unpivot_metrics(posts: DataFrame) -> DataFrame:
    """Four (metric, value) rows per post with a metrics struct."""
    wide = metric_columns(posts)
    return wide.unpivot(["record_id", "rule_id"], list(METRIC_NAMES), "metric", "value")
