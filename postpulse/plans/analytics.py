"""The ten per-scope analytics of the post stream.

Each analytic maps attributed posts (plus the stop-word table) to the rows
of one result table, grouped by the scope columns ``by``: ``batch_start``
for a live stream or a 10-second replay, ``window_start`` or ``day`` for
coarser replays, nothing for a whole table. The same functions serve stored
tables and Structured Streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from postpulse.operators import classify, counters, ranking, terms

Analytic = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def tweet_types(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return counters.type_mix(posts, by)


def tweet_languages(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return counters.language_mix(posts, by)


def tweet_sources(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return counters.client_mix(posts, by)


def tweet_metrics(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return counters.engagement(posts, by)


def tweet_hashtags(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking.top_terms(ranking.count_terms(terms.hashtags(posts, by), by), by)


def tweet_domains(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking.top_terms(ranking.count_terms(terms.domains(posts, by), by), by)


def tweet_annotations(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking.top_terms(ranking.count_terms(terms.annotations(posts, by), by), by)


def tweet_words(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    counted = terms.counted_words(posts, stop_words, by)
    return ranking.top_terms(ranking.count_terms(counted, by), by)


def tweet_popularities(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking.top_posts(classify.popularity_scores(posts, by), by)


def tweet_geolocations(posts: DataFrame, stop_words: DataFrame, by: Sequence[str]) -> DataFrame:
    points = ranking.first_points(classify.coordinates(posts, by), by)
    return points.select(*by, "lat", "long", "rule_id")


# Result table name -> analytic, in the order the stream writes them.
ANALYTICS: dict[str, Analytic] = {
    "tweet_types": tweet_types,
    "tweet_domains": tweet_domains,
    "tweet_annotations": tweet_annotations,
    "tweet_languages": tweet_languages,
    "tweet_geolocations": tweet_geolocations,
    "tweet_hashtags": tweet_hashtags,
    "tweet_metrics": tweet_metrics,
    "tweet_popularities": tweet_popularities,
    "tweet_words": tweet_words,
    "tweet_sources": tweet_sources,
}
