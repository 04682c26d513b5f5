"""Reports over the post archive.

Every function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected. Whole-archive reports have no
scope column, daily reports group by the UTC date of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.operators import classify, counters, ranking, sketches, terms
from postpulse.operators.posts import attribute_posts
from postpulse.plans import analytics
from postpulse.sources.tables import read_archive, read_stop_words

DAY = ("day",)


def archive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed archive posts with their UTC arrival ``day``."""
    posts = attribute_posts(read_archive(spark, tables_dir))
    return posts.withColumn("day", P.utc_day(F.col("arrived_at")))


# Per-post rows.

def attribute_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.rule_attribution(archive_posts(spark, tables_dir))


def classify_post_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.post_types(archive_posts(spark, tables_dir))


def bucket_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.language_buckets(archive_posts(spark, tables_dir))


def bucket_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.client_buckets(archive_posts(spark, tables_dir))


def extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = classify.coordinates(archive_posts(spark, tables_dir))
    return points.select("record_id", "rule_id", "lat", "long")


def popularity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.popularity_scores(archive_posts(spark, tables_dir))


def unpivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.unpivot_metrics(archive_posts(spark, tables_dir))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.hashtags(archive_posts(spark, tables_dir))


def explode_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.domains(archive_posts(spark, tables_dir))


def explode_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.annotations(archive_posts(spark, tables_dir))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = terms.words(archive_posts(spark, tables_dir))
    return words.select("record_id", "rule_id", "lang", F.col("name").alias("word"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = terms.counted_words(archive_posts(spark, tables_dir), read_stop_words(spark, tables_dir))
    return kept.select("record_id", "rule_id", F.col("name").alias("word"))


# Whole-archive counters, one row per rule.

def post_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.type_mix(archive_posts(spark, tables_dir))


def language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.language_mix(archive_posts(spark, tables_dir))


def client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.client_mix(archive_posts(spark, tables_dir))


def engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.engagement(archive_posts(spark, tables_dir))


def rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.rule_summary(archive_posts(spark, tables_dir))


# Whole-archive term counts, all groups.

def _term_counts(term_rows: DataFrame) -> DataFrame:
    return ranking.count_terms(term_rows).select("rule_id", "name", "count")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _term_counts(terms.hashtags(archive_posts(spark, tables_dir)))


def domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _term_counts(terms.domains(archive_posts(spark, tables_dir)))


def annotation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _term_counts(terms.annotations(archive_posts(spark, tables_dir)))


def annotation_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = archive_posts(spark, tables_dir)
    return _term_counts(terms.annotations(posts, distinct_per_post=True))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = archive_posts(spark, tables_dir)
    return _term_counts(terms.counted_words(posts, read_stop_words(spark, tables_dir)))


# Whole-archive rankings.

def _whole(analytic, spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytic(archive_posts(spark, tables_dir), read_stop_words(spark, tables_dir), ())


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole(analytics.tweet_hashtags, spark, tables_dir)


def top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole(analytics.tweet_domains, spark, tables_dir)


def top_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole(analytics.tweet_annotations, spark, tables_dir)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole(analytics.tweet_words, spark, tables_dir)


def top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole(analytics.tweet_popularities, spark, tables_dir)


def geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = ranking.first_points(classify.coordinates(archive_posts(spark, tables_dir)))
    return points.select("record_id", "lat", "long", "rule_id")


# Daily reports.

def _daily(analytic, spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytic(archive_posts(spark, tables_dir), read_stop_words(spark, tables_dir), DAY)


def daily_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_types, spark, tables_dir)


def daily_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_languages, spark, tables_dir)


def daily_client_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_sources, spark, tables_dir)


def daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_metrics, spark, tables_dir)


def daily_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_hashtags, spark, tables_dir)


def daily_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_domains, spark, tables_dir)


def daily_top_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_annotations, spark, tables_dir)


def daily_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_words, spark, tables_dir)


def daily_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(analytics.tweet_popularities, spark, tables_dir)


def daily_top_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the 100 most mentioned (username, first rule) pairs, once per post."""
    posts = archive_posts(spark, tables_dir)
    return ranking.top_terms(ranking.count_terms(terms.mentions(posts, DAY), DAY), DAY)


def daily_geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = ranking.first_points(classify.coordinates(archive_posts(spark, tables_dir), DAY), DAY)
    return points.select("day", "record_id", "lat", "long", "rule_id")


# Estimates.

def approx_distinct_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_hashtags(archive_posts(spark, tables_dir))


def approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_popularity_quantiles(archive_posts(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_hashtags(archive_posts(spark, tables_dir), DAY)
