"""Terms of a post: hashtags, context domains, entity mentions and words.

Each generator returns ``(*by, record_id, rule_id, name)`` rows. Hashtags,
domains and words count once per post; entity mentions count once per
mention. Record copies are removed with one ``distinct`` on the exploded
rows, which also removes in-post repeats where those count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import posts as P

# Languages whose stop words are removed from word counts.
STOP_WORD_LANGUAGES = ("en", "in")


def _explode_once_per_post(posts: DataFrame, names: F.Column, by: Sequence[str]) -> DataFrame:
    return (
        posts.select(*by, "record_id", "rule_id", F.explode(names).alias("name"))
        .distinct()
    )


def hashtags(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _explode_once_per_post(posts, P.hashtag_names(), by)


def domains(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _explode_once_per_post(posts, P.domain_names(), by)


def mentions(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mentioned usernames, once per post."""
    return _explode_once_per_post(posts, P.mentioned_users(), by)


def annotations(posts: DataFrame, by: Sequence[str] = (), distinct_per_post: bool = False) -> DataFrame:
    """One row per entity mention, repeats within a post kept.

    With ``distinct_per_post`` each entity counts once per post instead.
    """
    if distinct_per_post:
        names = F.array_distinct(F.filter(P.annotation_names(), lambda v: v.isNotNull()))
        return _explode_once_per_post(posts, names, by)
    mentions = (
        posts.select(*by, "record_id", "rule_id",
                     F.posexplode(P.annotation_names()).alias("pos", "name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return mentions.drop("pos")


def words(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned words of posts with text and language, once per post.

    Returns ``(*by, record_id, rule_id, lang, name)``.
    """
    with_text = posts.where(F.col("data.text").isNotNull() & F.col("data.lang").isNotNull())
    return (
        with_text.select(*by, "record_id", "rule_id", F.col("data.lang").alias("lang"),
                         F.explode(P.post_words(F.col("data.text"))).alias("name"))
        .distinct()
    )


def stop_word_lookup(stop_words: DataFrame) -> DataFrame:
    """Distinct (lang, word) pairs for the languages that use them."""
    return (
        stop_words.where(F.col("lang").isin(*STOP_WORD_LANGUAGES))
        .select("lang", F.col("word").alias("name"))
        .distinct()
    )


def remove_stop_words(word_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop a word when the post's language has it as a stop word (exact match)."""
    return word_rows.join(stop_word_lookup(stop_words), ["lang", "name"], "left_anti")


def counted_words(posts: DataFrame, stop_words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Words that count: cleaned, filtered, stop words removed; no language column."""
    return remove_stop_words(words(posts, by), stop_words).drop("lang")
