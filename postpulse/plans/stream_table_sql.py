"""DuckDB statements of what the message-table reports and stream jobs return.

A body is valid envelope JSON when it is a JSON object whose known members
have the JSON types the envelope schema declares: objects where structs are
declared, arrays where lists are, integers for counts and offsets, numbers for
coordinates and probabilities. The post's own string members must be
strings; a rule's id may be a number and is kept as its digits. JSON null or a missing
member is always allowed.
"""

from __future__ import annotations

from postpulse.plans import archive_sql as A


def _types(path: str, allowed: str) -> str:
    return f"coalesce(json_type(value, '{path}') IN ({allowed}), true)"


def _each(path: str, allowed: str) -> str:
    return (f"coalesce(list_bool_and(list_transform(json_extract(value, '{path}'), "
            f"lambda x: coalesce(json_type(x) IN ({allowed}), true))), true)")


_OBJECT = "'OBJECT', 'NULL'"
_ARRAY = "'ARRAY', 'NULL'"
_STRING = "'VARCHAR', 'NULL'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'"


def _integer(path: str, many: bool = False) -> str:
    """A 64-bit signed integer (or null) at ``path``; every element when ``many``."""
    def check(x: str) -> str:
        return (f"coalesce(json_type({x}) = 'BIGINT' OR json_type({x}) = 'NULL' OR "
                f"(json_type({x}) = 'UBIGINT' AND TRY_CAST(CAST({x} AS VARCHAR) AS BIGINT) IS NOT NULL), true)")
    if many:
        return (f"coalesce(list_bool_and(list_transform(json_extract(value, '{path}'), "
                f"lambda x: {check('x')})), true)")
    return check(f"json_extract(value, '{path}')")


_CHECKS = [
    "json_type(value) = 'OBJECT'",
    _types("$.data", _OBJECT),
    *[_types(f"$.data.{name}", _STRING) for name in ("id", "text", "author_id", "created_at", "lang", "source")],
    _types("$.matching_rules", _ARRAY),
    _each("$.matching_rules[*]", _OBJECT),
    _each("$.matching_rules[*].id", f"{_STRING}, {_NUMBER}"),
    _types("$.data.geo.place_id", _STRING),
    _types("$.data.geo.coordinates.type", _STRING),
    *[_each(f"$.{path}", _STRING) for path in (
        "matching_rules[*].tag", "data.referenced_tweets[*].type", "data.referenced_tweets[*].id", "data.entities.hashtags[*].tag", "data.entities.annotations[*].type",
        "data.entities.annotations[*].normalized_text", "data.entities.mentions[*].username",
        "data.context_annotations[*].domain.id", "data.context_annotations[*].domain.name",
        "data.context_annotations[*].domain.description", "data.context_annotations[*].entity.id", "data.context_annotations[*].entity.name")],
    _types("$.data.referenced_tweets", _ARRAY),
    _each("$.data.referenced_tweets[*]", _OBJECT),
    _types("$.data.public_metrics", _OBJECT),
    *[_integer(f"$.data.public_metrics.{m}") for m in
      ("retweet_count", "reply_count", "like_count", "quote_count")],
    _types("$.data.geo", _OBJECT),
    _types("$.data.geo.coordinates", _OBJECT),
    _types("$.data.geo.coordinates.coordinates", _ARRAY),
    _each("$.data.geo.coordinates.coordinates[*]", _NUMBER),
    _types("$.data.entities", _OBJECT),
    *[_types(f"$.data.entities.{e}", _ARRAY) for e in ("hashtags", "annotations", "mentions")],
    *[_each(f"$.data.entities.{e}[*]", _OBJECT) for e in ("hashtags", "annotations", "mentions")],
    *[_integer(f"$.data.entities.{e}[*].{f}", many=True)
      for e in ("hashtags", "annotations", "mentions") for f in ("start", "end")],
    _each("$.data.entities.annotations[*].probability", _NUMBER),
    _types("$.data.context_annotations", _ARRAY),
    _each("$.data.context_annotations[*]", _OBJECT),
    _each("$.data.context_annotations[*].domain", _OBJECT),
    _each("$.data.context_annotations[*].entity", _OBJECT),
]

# JSON functions raise on malformed text, so the checks run only on valid JSON.
VALID_ENVELOPE = "(CASE WHEN json_valid(value) THEN " + " AND ".join(_CHECKS) + " ELSE false END)"

_STRUCTURE = """{"data": {"id": "VARCHAR", "text": "VARCHAR", "author_id": "VARCHAR", "lang": "VARCHAR", "source": "VARCHAR",
 "referenced_tweets": [{"type": "VARCHAR"}],
 "public_metrics": {"retweet_count": "BIGINT", "reply_count": "BIGINT", "like_count": "BIGINT", "quote_count": "BIGINT"},
 "geo": {"coordinates": {"coordinates": ["DOUBLE"]}},
 "entities": {"hashtags": [{"tag": "VARCHAR"}], "annotations": [{"normalized_text": "VARCHAR"}]},
 "context_annotations": [{"domain": {"name": "VARCHAR"}}]},
 "matching_rules": [{"id": "VARCHAR"}]}"""

RECORDS = """
WITH records AS (
    SELECT DISTINCT ON (record_id) record_id, arrived_at, value FROM post_messages
)"""

ENVELOPES = f"""{RECORDS}, envelopes AS (
    SELECT record_id, arrived_at,
           CASE WHEN (CASE WHEN length(value) >= 11 THEN {VALID_ENVELOPE} ELSE false END)
                THEN json_transform(value, '{_STRUCTURE}') END AS e
    FROM records
)"""

POSTS = f"""{ENVELOPES}, posts AS (
    SELECT record_id, arrived_at, e.data AS data, e.matching_rules[1].id AS rule_id,
           time_bucket(INTERVAL 10 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start,
           date_trunc('hour', timezone('UTC', arrived_at)) AS window_start
    FROM envelopes WHERE e.data IS NOT NULL AND e.matching_rules[1].id IS NOT NULL
)
"""

_BATCH = "batch_start"

MESSAGE_PAYLOADS = f"{RECORDS} SELECT record_id, value FROM records WHERE length(value) >= 11"
CORRUPT_MESSAGES = f"""{RECORDS}
SELECT record_id, arrived_at, value FROM records
WHERE CASE WHEN length(value) >= 11 THEN NOT {VALID_ENVELOPE} ELSE false END"""
PARSE_POSTS = f"""{POSTS}
SELECT record_id, arrived_at, data.id AS tweet_id, rule_id, data.text AS text, data.lang AS lang,
       data.source AS source, data.referenced_tweets[1].type AS ref_type
FROM posts"""

MESSAGE_HEALTH = f"""{RECORDS}, fates AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start,
        CASE WHEN value IS NULL OR length(value) < 11 THEN 'short'
             WHEN NOT ({VALID_ENVELOPE}) THEN 'corrupt'
             WHEN json_type(value, '$.data') IS NULL OR json_type(value, '$.data') = 'NULL' THEN 'no_data'
             WHEN json_transform(value, '{_STRUCTURE}').matching_rules[1].id IS NULL THEN 'no_rule'
             ELSE 'post' END AS fate
    FROM records
)
SELECT batch_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(fate = 'short') AS BIGINT) AS short, CAST(count_if(fate = 'corrupt') AS BIGINT) AS corrupt,
       CAST(count_if(fate = 'no_data') AS BIGINT) AS no_data, CAST(count_if(fate = 'no_rule') AS BIGINT) AS no_rule,
       CAST(count_if(fate = 'post') AS BIGINT) AS posts
FROM fates GROUP BY batch_start"""

POST_DELIVERIES = f"""{POSTS}
SELECT data.id AS tweet_id, CAST(count(DISTINCT record_id) AS BIGINT) AS deliveries,
       arg_min(record_id, (arrived_at, record_id)) AS first_record_id,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM posts WHERE data.id IS NOT NULL GROUP BY data.id"""

RULE_ACTIVITY = f"""{POSTS}
SELECT r.rule_id, r.tag, CAST(count(p.record_id) AS BIGINT) AS posts,
       min(p.arrived_at) AS first_seen, max(p.arrived_at) AS last_seen,
       CAST(count_if(coalesce(p.arrived_at > r.deleted_at, false)) AS BIGINT) AS after_delete
FROM filter_rules r LEFT JOIN posts p ON p.rule_id = r.rule_id
GROUP BY r.rule_id, r.tag"""

DISTINCT_TOP_POSTS = f"""{POSTS}, scores AS (
    SELECT batch_start, data.id AS tweet_id, rule_id, CAST({A.POPULARITY} AS BIGINT) AS popularity
    FROM posts WHERE data.id IS NOT NULL AND data.id <> ''
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_start, tweet_id
                                                 ORDER BY popularity DESC, rule_id) AS rn FROM scores)
    WHERE rn = 1 AND popularity > 0
)
SELECT batch_start, tweet_id, popularity, rule_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY popularity DESC, tweet_id) AS k FROM best)
WHERE k <= 3"""

HOURLY_TOP_HASHTAGS = f"{POSTS}{A.hashtags('window_start')}{A.top_terms('hashtags', 'window_start')}"
HOURLY_TOP_WORDS = f"{POSTS}{A.words('window_start')}{A.top_terms('words', 'window_start')}"

STREAM_TWEET_TYPES = A.mix(_BATCH, A.POST_TYPE, "true", A._TYPES, POSTS)
STREAM_TWEET_LANGUAGES = A.mix(_BATCH, A.LANG_BUCKET, "data.lang IS NOT NULL", A._LANGS, POSTS)
STREAM_TWEET_SOURCES = A.mix(_BATCH, A.CLIENT_BUCKET, "data.source IS NOT NULL", A._CLIENTS, POSTS)
STREAM_TWEET_METRICS = A.engagement(_BATCH, POSTS)
STREAM_TWEET_HASHTAGS = f"{POSTS}{A.hashtags(_BATCH)}{A.top_terms('hashtags', _BATCH)}"
STREAM_TWEET_DOMAINS = f"{POSTS}{A.domains(_BATCH)}{A.top_terms('domains', _BATCH)}"
STREAM_TWEET_ANNOTATIONS = f"{POSTS}{A.mentions(_BATCH)}{A.top_terms('mentions', _BATCH)}"
STREAM_TWEET_WORDS = f"{POSTS}{A.words(_BATCH)}{A.top_terms('words', _BATCH)}"
STREAM_TWEET_POPULARITIES = A.top_posts(_BATCH, POSTS)
STREAM_TWEET_GEOLOCATIONS = f"SELECT batch_start, lat, long, rule_id FROM ({A.points(_BATCH, POSTS)})"


def _totals(table: str, rows: str, amounts: str) -> str:
    return (f"SELECT '{table}' AS table_name, batch_start, count(*) AS row_count, CAST({amounts} AS BIGINT) AS total "
            f"FROM ({rows}) GROUP BY batch_start")


# Rows and totals of the ten result tables per window.
PUBLISH_RESULT_TABLES = " UNION ALL ".join([
    _totals("tweet_types", STREAM_TWEET_TYPES, "sum(tweet_count + retweet_count + quote_count + reply_count)"),
    _totals("tweet_languages", STREAM_TWEET_LANGUAGES, "sum(en_count + in_count + other_count)"),
    _totals("tweet_sources", STREAM_TWEET_SOURCES, "sum(web_count + iphone_count + android_count + other_count)"),
    _totals("tweet_metrics", STREAM_TWEET_METRICS, "sum(retweet_count + reply_count + like_count + quote_count)"),
    _totals("tweet_hashtags", STREAM_TWEET_HASHTAGS, 'sum("count")'),
    _totals("tweet_domains", STREAM_TWEET_DOMAINS, 'sum("count")'),
    _totals("tweet_annotations", STREAM_TWEET_ANNOTATIONS, 'sum("count")'),
    _totals("tweet_words", STREAM_TWEET_WORDS, 'sum("count")'),
    _totals("tweet_popularities", STREAM_TWEET_POPULARITIES, "sum(popularity)"),
    _totals("tweet_geolocations", STREAM_TWEET_GEOLOCATIONS, "NULL"),
])

# The archive with the stream's posts added: a record that both hold keeps its archived row.
ARCHIVE_STREAM = f"""
WITH archived AS (SELECT DISTINCT ON (record_id) record_id, arrived_at, data, matching_rules FROM post_archive),
streamed AS ({ENVELOPES} SELECT * FROM envelopes WHERE e.data IS NOT NULL)
SELECT record_id, arrived_at, data.id AS tweet_id, data.author_id AS author_id, data.text AS text, matching_rules[1].id AS rule_id FROM archived
UNION ALL
SELECT record_id, arrived_at, e.data.id, e.data.author_id, e.data.text, e.matching_rules[1].id FROM streamed
WHERE record_id NOT IN (SELECT record_id FROM archived)"""
