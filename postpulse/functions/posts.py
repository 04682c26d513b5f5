"""Column expressions over one post.

Every function returns a Spark ``Column`` built from built-in expressions, so
the work stays inside the JVM and whole-stage code generation; nothing here
evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.schema import METRIC_NAMES

# Client app names that get their own bucket, as the stream reports them.
CLIENT_BUCKETS = (
    ("Twitter Web App", "web"),
    ("Twitter for iPhone", "iphone"),
    ("Twitter for Android", "android"),
)

# Languages that get their own bucket; every other non-null code is "other".
LANGUAGE_BUCKETS = ("en", "in")

# Type of the first referenced post and the post type it gives.
REFERENCE_TYPES = (
    ("retweeted", "retweet"),
    ("quoted", "quote"),
    ("replied_to", "replied_to"),
)

# Trailing punctuation removed from a word, in the order it is stripped:
# a run of '.', then of ',', then ';', then ':'. As one pattern anchored at
# the very end of the word (\z, so a final newline is not skipped over).
TRAILING_PUNCTUATION = r":*;*,*\.*\z"

# A cleaned word is dropped when it equals this retweet marker...
RETWEET_MARKER = "rt"
# ...is shorter than this many code points, or starts with one of these.
MIN_WORD_LENGTH = 2
DROPPED_WORD_PREFIXES = ("@", "&")


def first_rule_id(matching_rules: str = "matching_rules") -> Column:
    """Id of the first matching rule, null when the list is null or empty."""
    return F.get(F.col(matching_rules), 0).getField("id")


def rule_count(matching_rules: str = "matching_rules") -> Column:
    return F.coalesce(F.size(F.col(matching_rules)), F.lit(0)).cast("bigint")


def reference_type(data: str = "data") -> Column:
    """Type of the first referenced post, null when there is none."""
    return F.get(F.col(f"{data}.referenced_tweets"), 0).getField("type")


def post_type(data: str = "data") -> Column:
    """tweet, retweet, quote or replied_to, from the first referenced post."""
    ref = reference_type(data)
    expr = None
    for raw, kind in REFERENCE_TYPES:
        expr = F.when(ref == raw, kind) if expr is None else expr.when(ref == raw, kind)
    return expr.otherwise("tweet")


def language_bucket(lang: Column) -> Column:
    """en or in on an exact match, other for any other non-null code."""
    return F.when(lang.isNull(), None).when(lang.isin(*LANGUAGE_BUCKETS), lang).otherwise("other")


def client_bucket(source: Column) -> Column:
    """web, iphone or android on an exact name match, other for the rest."""
    expr = F.when(source.isNull(), None)
    for name, bucket in CLIENT_BUCKETS:
        expr = expr.when(source == name, bucket)
    return expr.otherwise("other")


def metric(name: str, data: str = "data") -> Column:
    """One engagement count, 0 when it or the whole metrics struct is null."""
    return F.coalesce(F.col(f"{data}.public_metrics.{name}"), F.lit(0)).cast("bigint")


def popularity(data: str = "data") -> Column:
    """Unweighted sum of the four engagement counts, nulls counting 0."""
    total = metric(METRIC_NAMES[0], data)
    for name in METRIC_NAMES[1:]:
        total = total + metric(name, data)
    return total


def point(data: str = "data") -> Column:
    return F.col(f"{data}.geo.coordinates.coordinates")


def has_point(data: str = "data") -> Column:
    """True when the post carries a [longitude, latitude, ...] point."""
    return F.coalesce(F.size(point(data)) >= 2, F.lit(False))


def longitude(data: str = "data") -> Column:
    return F.get(point(data), 0)


def latitude(data: str = "data") -> Column:
    return F.get(point(data), 1)


def _non_null(values: Column) -> Column:
    return F.filter(values, lambda v: v.isNotNull())


def hashtag_names(data: str = "data") -> Column:
    """Lower-cased hashtags of a post, each once."""
    tags = F.transform(F.col(f"{data}.entities.hashtags.tag"), F.lower)
    return F.array_distinct(_non_null(tags))


def domain_names(data: str = "data") -> Column:
    """Lower-cased context-annotation domain names of a post, each once."""
    names = F.transform(F.col(f"{data}.context_annotations.domain.name"), F.lower)
    return F.array_distinct(_non_null(names))


def mentioned_users(data: str = "data") -> Column:
    """Lower-cased @usernames a post mentions, each once (usernames ignore case)."""
    users = F.transform(F.col(f"{data}.entities.mentions.username"), F.lower)
    return F.array_distinct(_non_null(users))


def annotation_names(data: str = "data") -> Column:
    """Lower-cased entity texts of a post, one per mention (nulls kept in place).

    Positions are kept so that repeated mentions stay distinct rows when a
    post's mentions are exploded with ``posexplode``.
    """
    return F.transform(F.col(f"{data}.entities.annotations.normalized_text"), F.lower)


def clean_word(word: Column) -> Column:
    """Lower-case a token and strip its trailing punctuation."""
    return F.regexp_replace(F.lower(word), TRAILING_PUNCTUATION, "")


def keep_word(word: Column) -> Column:
    keep = (word != RETWEET_MARKER) & (F.length(word) >= MIN_WORD_LENGTH)
    for prefix in DROPPED_WORD_PREFIXES:
        keep = keep & ~word.startswith(prefix)
    return keep


def post_words(text: Column) -> Column:
    """Cleaned, filtered words of a text, each once, before stop-word removal.

    Only U+0020 separates words, so other white space stays inside a word.
    """
    tokens = F.transform(F.split(text, " "), clean_word)
    return F.array_distinct(F.filter(tokens, keep_word))


def floor_time(ts: Column, micros: int) -> Column:
    """Start of the fixed ``micros``-long UTC window holding ``ts``.

    Computed on the epoch, so it does not depend on the session time zone.
    """
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_day(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    us = F.unix_micros(ts)
    day_us = 86_400_000_000
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(day_us))) / day_us).cast("int"))


TEN_SECONDS = 10_000_000
ONE_HOUR = 3_600_000_000


def batch_start(ts: Column) -> Column:
    """Start of the 10-second arrival batch holding ``ts``."""
    return floor_time(ts, TEN_SECONDS)


def hour_start(ts: Column) -> Column:
    return floor_time(ts, ONE_HOUR)
