"""Schemas of the post envelope and of the tables the jobs read.

The envelope schema is explicit and nullable. Parsing a message body with it
both decodes the fields the analytics need and validates the body: a body that
is not JSON, or whose fields have the wrong JSON type, fills the
``_corrupt_record`` column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORRUPT_COLUMN = "_corrupt_record"


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S = StringType()
_L = LongType()

REFERENCED_POST = _struct(("type", _S), ("id", _S))
PUBLIC_METRICS = _struct(
    ("retweet_count", _L), ("reply_count", _L), ("like_count", _L), ("quote_count", _L)
)
GEO = _struct(
    ("place_id", _S),
    ("coordinates", _struct(("type", _S), ("coordinates", ArrayType(DoubleType())))),
)
HASHTAG = _struct(("start", _L), ("end", _L), ("tag", _S))
ANNOTATION = _struct(
    ("start", _L), ("end", _L), ("probability", DoubleType()), ("type", _S), ("normalized_text", _S)
)
MENTION = _struct(("start", _L), ("end", _L), ("username", _S))
CONTEXT_ANNOTATION = _struct(
    ("domain", _struct(("id", _S), ("name", _S), ("description", _S))),
    ("entity", _struct(("id", _S), ("name", _S))),
)

POST_DATA = _struct(
    ("id", _S),
    ("text", _S),
    ("author_id", _S),
    ("created_at", _S),
    ("lang", _S),
    ("source", _S),
    ("referenced_tweets", ArrayType(REFERENCED_POST)),
    ("public_metrics", PUBLIC_METRICS),
    ("geo", GEO),
    (
        "entities",
        _struct(
            ("hashtags", ArrayType(HASHTAG)),
            ("annotations", ArrayType(ANNOTATION)),
            ("mentions", ArrayType(MENTION)),
        ),
    ),
    ("context_annotations", ArrayType(CONTEXT_ANNOTATION)),
)

MATCHING_RULES = ArrayType(_struct(("id", _S), ("tag", _S)))

# The JSON body of one stream message. Unknown members (such as the "errors"
# list of a disconnect notice) are ignored; wrongly typed known members mark
# the body corrupt.
ENVELOPE = _struct(("data", POST_DATA), ("matching_rules", MATCHING_RULES))

# A body as it is parsed: the only element of a list, before the body's length, which shows that the list
# ended where the body did, and beside the column for malformed input.
WRAPPED = _struct(("m", ArrayType(ENVELOPE)), ("end", _L), (CORRUPT_COLUMN, _S))

# Raw stream records as a consumer receives them.
MESSAGES = _struct(
    ("record_id", _L),
    ("topic", _S),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", _L),
    ("msg_key", _S),
    ("value", _S),
    ("arrived_at", TimestampType()),
)

METRIC_NAMES = ("retweet_count", "reply_count", "like_count", "quote_count")
