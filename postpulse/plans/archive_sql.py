"""DuckDB statements of what the archive reports return.

Each constant is one query over the tables registered as views under their
own names; the tests run it next to the Spark job of the same name and
compare the rows. The statements restate the rules independently of the
Spark code: copies of a record are removed with ``DISTINCT ON``, lists are
1-based, and lower-casing applies the two context rules of full Unicode
lower-casing that DuckDB's ``lower`` leaves out (final sigma and dotted
capital I).
"""

from __future__ import annotations

# Σ becomes ς after a cased letter (and any combining marks) when no cased
# letter follows past case-ignorable characters.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r".'':^`\p{Mn}\p{Me}\p{Lm}\p{Sk}\p{Cf}"
FINAL_SIGMA = rf"([{_CASED}][\p{{Mn}}\p{{Me}}]*)Σ([{_IGNORABLE}]*(?:[^{_CASED}{_IGNORABLE}]|$))"


def full_lower(expr: str) -> str:
    """SQL lower-casing an expression as full Unicode default case mapping does."""
    return rf"lower(replace(regexp_replace({expr}, '{FINAL_SIGMA}', '\1ς\2', 'g'), 'İ', 'i̇'))"


POSTS = """
WITH records AS (
    SELECT DISTINCT ON (record_id) record_id, arrived_at, data, matching_rules FROM post_archive
), posts AS (
    SELECT record_id, arrived_at, data, matching_rules[1].id AS rule_id,
           CAST(len(matching_rules) AS BIGINT) AS rule_count,
           CAST(timezone('UTC', arrived_at) AS DATE) AS day
    FROM records
    WHERE data IS NOT NULL AND matching_rules[1].id IS NOT NULL
)
"""

POST_TYPE = """CASE data.referenced_tweets[1].type WHEN 'retweeted' THEN 'retweet'
  WHEN 'quoted' THEN 'quote' WHEN 'replied_to' THEN 'replied_to' ELSE 'tweet' END"""
POPULARITY = """(coalesce(data.public_metrics.retweet_count, 0) + coalesce(data.public_metrics.reply_count, 0)
  + coalesce(data.public_metrics.like_count, 0) + coalesce(data.public_metrics.quote_count, 0))"""

def hashtags(scope: str = "day") -> str:
    """CTE ``hashtags``: distinct lower-cased hashtags per post."""
    return f"""
, hashtags AS (
    SELECT DISTINCT {scope}, record_id, rule_id, name FROM (
        SELECT {scope}, record_id, rule_id,
               unnest(list_transform(data.entities.hashtags, lambda h: {full_lower('h.tag')})) AS name
        FROM posts) WHERE name IS NOT NULL
)"""


def domains(scope: str = "day") -> str:
    """CTE ``domains``: distinct lower-cased context domain names per post."""
    return f"""
, domains AS (
    SELECT DISTINCT {scope}, record_id, rule_id, name FROM (
        SELECT {scope}, record_id, rule_id,
               unnest(list_transform(data.context_annotations, lambda c: {full_lower('c.domain.name')})) AS name
        FROM posts) WHERE name IS NOT NULL
)"""


def mentions(scope: str = "day") -> str:
    """CTE ``mentions``: lower-cased entity texts, one row per mention."""
    return f"""
, mentions AS (
    SELECT {scope}, record_id, rule_id, name FROM (
        SELECT {scope}, record_id, rule_id,
               unnest(list_transform(data.entities.annotations, lambda a: {full_lower('a.normalized_text')})) AS name
        FROM posts) WHERE name IS NOT NULL
)"""


def words(scope: str = "day") -> str:
    """CTEs ``tokens`` (cleaned words per post) and ``words`` (stop words removed)."""
    return f"""
, tokens AS (
    SELECT DISTINCT {scope}, record_id, rule_id, data.lang AS lang, word FROM (
        SELECT {scope}, record_id, rule_id, data,
               unnest(list_transform(string_split(data.text, ' '),
                      lambda w: regexp_replace({full_lower('w')}, ':*;*,*\\.*$', ''))) AS word
        FROM posts WHERE data.text IS NOT NULL AND data.lang IS NOT NULL)
    WHERE word <> 'rt' AND length(word) >= 2 AND NOT starts_with(word, '@') AND NOT starts_with(word, '&')
), words AS (
    SELECT {scope}, record_id, rule_id, lang, word AS name FROM tokens t
    WHERE NOT EXISTS (SELECT 1 FROM stop_words s
                      WHERE s.lang IN ('en', 'in') AND s.lang = t.lang AND s.word = t.word)
)"""


def mentioned_users(scope: str = "day") -> str:
    """CTE ``users``: distinct lower-cased mentioned usernames per post."""
    return f"""
, users AS (
    SELECT DISTINCT {scope}, record_id, rule_id, name FROM (
        SELECT {scope}, record_id, rule_id,
               unnest(list_transform(data.entities.mentions, lambda m: {full_lower('m.username')})) AS name
        FROM posts) WHERE name IS NOT NULL
)"""


_HASHTAGS = hashtags()
_DOMAINS = domains()
_MENTIONS = mentions()
_WORDS = words()


def top_terms(source: str, scope: str, k: int = 100) -> str:
    """Rank term counts per scope, keep k, then drop names holding '|'."""
    part = f"PARTITION BY {scope}" if scope else ""
    cols = f"{scope}, " if scope else ""
    return f"""
, counts AS (SELECT {cols}rule_id, name, count(*) AS count FROM {source} GROUP BY ALL)
SELECT {cols}name, CAST(count AS BIGINT) AS count, rule_id FROM (
    SELECT *, row_number() OVER ({part} ORDER BY count DESC, name, rule_id) AS rn FROM counts)
WHERE rn <= {k} AND NOT contains(name, '|')"""


def _counts(source: str) -> str:
    return f"SELECT rule_id, name, CAST(count(*) AS BIGINT) AS count FROM {source} GROUP BY rule_id, name"


def mix(scope: str, label: str, where: str, columns: list[tuple[str, str]], posts: str = POSTS) -> str:
    cols = f"{scope}, " if scope else ""
    aggs = ", ".join(f"CAST(count_if(label = '{v}') AS BIGINT) AS {n}" for v, n in columns)
    return f"""{posts}
SELECT {cols}rule_id, {aggs} FROM (SELECT {cols}rule_id, {label} AS label FROM posts WHERE {where})
GROUP BY ALL"""


_TYPES = [("tweet", "tweet_count"), ("retweet", "retweet_count"), ("quote", "quote_count"),
          ("replied_to", "reply_count")]
_LANGS = [("en", "en_count"), ("in", "in_count"), ("other", "other_count")]
_CLIENTS = [("web", "web_count"), ("iphone", "iphone_count"), ("android", "android_count"),
            ("other", "other_count")]
LANG_BUCKET = "CASE WHEN data.lang IN ('en', 'in') THEN data.lang ELSE 'other' END"
CLIENT_BUCKET = """CASE data.source WHEN 'Twitter Web App' THEN 'web' WHEN 'Twitter for iPhone' THEN 'iphone'
  WHEN 'Twitter for Android' THEN 'android' ELSE 'other' END"""


def engagement(scope: str, posts: str = POSTS) -> str:
    cols = f"{scope}, " if scope else ""
    sums = ", ".join(f"CAST(sum(coalesce(data.public_metrics.{m}, 0)) AS BIGINT) AS {m}"
                     for m in ("retweet_count", "reply_count", "like_count", "quote_count"))
    return f"""{posts}
SELECT {cols}rule_id, {sums} FROM posts WHERE data.public_metrics IS NOT NULL GROUP BY ALL"""


def top_posts(scope: str, posts: str = POSTS) -> str:
    part = f"PARTITION BY {scope}" if scope else ""
    cols = f"{scope}, " if scope else ""
    return f"""{posts}
SELECT {cols}tweet_id, popularity, rule_id FROM (
    SELECT *, row_number() OVER ({part} ORDER BY popularity DESC, tweet_id, rule_id) AS rn FROM (
        SELECT {cols}data.id AS tweet_id, CAST({POPULARITY} AS BIGINT) AS popularity, rule_id
        FROM posts WHERE data.id IS NOT NULL))
WHERE rn <= 3 AND tweet_id <> '' AND popularity <> 0"""


def points(scope: str, posts: str = POSTS) -> str:
    part = f"PARTITION BY {scope}" if scope else ""
    cols = f"{scope}, " if scope else ""
    return f"""{posts}
SELECT {cols}record_id, lat, long, rule_id FROM (
    SELECT *, row_number() OVER ({part} ORDER BY arrived_at, record_id) AS rn FROM (
        SELECT {cols}record_id, arrived_at, data.geo.coordinates.coordinates[2] AS lat,
               data.geo.coordinates.coordinates[1] AS long, rule_id
        FROM posts WHERE len(data.geo.coordinates.coordinates) >= 2))
WHERE rn <= 100"""


ATTRIBUTE_RULE = f"{POSTS} SELECT record_id, data.id AS tweet_id, rule_id, rule_count FROM posts"
CLASSIFY_POST_TYPE = f"{POSTS} SELECT record_id, rule_id, {POST_TYPE} AS post_type FROM posts"
BUCKET_LANGUAGE = f"""{POSTS} SELECT record_id, rule_id, {LANG_BUCKET} AS lang_bucket
FROM posts WHERE data.lang IS NOT NULL"""
BUCKET_CLIENT = f"""{POSTS} SELECT record_id, rule_id, {CLIENT_BUCKET} AS client
FROM posts WHERE data.source IS NOT NULL"""
EXTRACT_COORDINATES = f"""{POSTS}
SELECT record_id, rule_id, data.geo.coordinates.coordinates[2] AS lat, data.geo.coordinates.coordinates[1] AS long
FROM posts WHERE len(data.geo.coordinates.coordinates) >= 2"""
POPULARITY_SCORE = f"""{POSTS}
SELECT record_id, data.id AS tweet_id, rule_id, CAST({POPULARITY} AS BIGINT) AS popularity
FROM posts WHERE data.id IS NOT NULL"""
UNPIVOT_METRICS = f"""{POSTS}
SELECT record_id, rule_id, metric, CAST(value AS BIGINT) AS value FROM (
    SELECT record_id, rule_id,
           coalesce(data.public_metrics.retweet_count, 0) AS retweet_count,
           coalesce(data.public_metrics.reply_count, 0) AS reply_count,
           coalesce(data.public_metrics.like_count, 0) AS like_count,
           coalesce(data.public_metrics.quote_count, 0) AS quote_count
    FROM posts WHERE data.public_metrics IS NOT NULL)
UNPIVOT (value FOR metric IN (retweet_count, reply_count, like_count, quote_count))"""

EXPLODE_HASHTAGS = f"{POSTS}{_HASHTAGS} SELECT record_id, rule_id, name FROM hashtags"
EXPLODE_DOMAINS = f"{POSTS}{_DOMAINS} SELECT record_id, rule_id, name FROM domains"
EXPLODE_ANNOTATIONS = f"{POSTS}{_MENTIONS} SELECT record_id, rule_id, name FROM mentions"
TOKENIZE_WORDS = f"{POSTS}{_WORDS} SELECT record_id, rule_id, lang, word FROM tokens"
REMOVE_STOP_WORDS = f"{POSTS}{_WORDS} SELECT record_id, rule_id, name AS word FROM words"

POST_TYPE_COUNTS = mix("", POST_TYPE, "true", _TYPES)
LANGUAGE_COUNTS = mix("", LANG_BUCKET, "data.lang IS NOT NULL", _LANGS)
CLIENT_COUNTS = mix("", CLIENT_BUCKET, "data.source IS NOT NULL", _CLIENTS)
ENGAGEMENT_TOTALS = engagement("")
DAILY_TYPE_MIX = mix("day", POST_TYPE, "true", _TYPES)
DAILY_LANGUAGE_MIX = mix("day", LANG_BUCKET, "data.lang IS NOT NULL", _LANGS)
DAILY_CLIENT_MIX = mix("day", CLIENT_BUCKET, "data.source IS NOT NULL", _CLIENTS)
DAILY_ENGAGEMENT = engagement("day")

HASHTAG_COUNTS = f"{POSTS}{_HASHTAGS} {_counts('hashtags')}"
DOMAIN_COUNTS = f"{POSTS}{_DOMAINS} {_counts('domains')}"
ANNOTATION_COUNTS = f"{POSTS}{_MENTIONS} {_counts('mentions')}"
ANNOTATION_POST_COUNTS = f"{POSTS}{_MENTIONS} {_counts('(SELECT DISTINCT * FROM mentions)')}"
WORD_COUNTS = f"{POSTS}{_WORDS} {_counts('words')}"

TOP_HASHTAGS = f"{POSTS}{_HASHTAGS}{top_terms('hashtags', '')}"
TOP_DOMAINS = f"{POSTS}{_DOMAINS}{top_terms('domains', '')}"
TOP_ANNOTATIONS = f"{POSTS}{_MENTIONS}{top_terms('mentions', '')}"
TOP_WORDS = f"{POSTS}{_WORDS}{top_terms('words', '')}"
DAILY_TOP_HASHTAGS = f"{POSTS}{_HASHTAGS}{top_terms('hashtags', 'day')}"
DAILY_TOP_DOMAINS = f"{POSTS}{_DOMAINS}{top_terms('domains', 'day')}"
DAILY_TOP_ANNOTATIONS = f"{POSTS}{_MENTIONS}{top_terms('mentions', 'day')}"
DAILY_TOP_WORDS = f"{POSTS}{_WORDS}{top_terms('words', 'day')}"
DAILY_TOP_MENTIONS = f"{POSTS}{mentioned_users()}{top_terms('users', 'day')}"

APPROX_TOP_HASHTAGS = f"""{POSTS}{_HASHTAGS}
, counts AS (SELECT day, rule_id, name, count(*) AS count FROM hashtags GROUP BY ALL)
SELECT day, name, rule_id, CAST(count AS BIGINT) AS count FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, name, rule_id) AS rn FROM counts)
WHERE rn <= 100"""

TOP_POSTS = top_posts("")
DAILY_TOP_POSTS = top_posts("day")
GEO_POINTS = points("")
DAILY_GEO_POINTS = points("day")

RULE_SUMMARY = f"""{POSTS}
SELECT rule_id, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT data.id) AS BIGINT) AS distinct_posts,
       CAST(count_if(data.referenced_tweets[1].type = 'retweeted') AS BIGINT) AS retweets,
       CAST(count_if(data.referenced_tweets[1].type = 'quoted') AS BIGINT) AS quotes,
       CAST(count_if(data.referenced_tweets[1].type = 'replied_to') AS BIGINT) AS replies,
       CAST(count_if(data.lang = 'en') AS BIGINT) AS en,
       CAST(count_if(data.lang = 'in') AS BIGINT) AS in_lang,
       CAST(count_if(data.source = 'Twitter Web App') AS BIGINT) AS web,
       CAST(count_if(data.source = 'Twitter for iPhone') AS BIGINT) AS iphone,
       CAST(count_if(data.source = 'Twitter for Android') AS BIGINT) AS android,
       CAST(sum(coalesce(data.public_metrics.like_count, 0)) AS BIGINT) AS likes,
       CAST(sum(coalesce(data.public_metrics.retweet_count, 0)) AS BIGINT) AS retweet_total
FROM posts GROUP BY rule_id"""
