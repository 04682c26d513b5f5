"""From raw records to attributed posts.

A *post* is a record with non-null ``data`` whose first matching rule has a
non-null id; that id is the post's ``rule_id``. A post that matched several
rules counts for the first only. A redelivered post (same ``data.id`` under
another record) counts again; exact copies of one record (same
``record_id``) count once, and each operator removes them after projecting
the few columns it needs, so the shuffle that removes them stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from postpulse.functions import posts as P
from postpulse.schema import CORRUPT_COLUMN, ENVELOPE, WRAPPED

# A message body shorter than this many code points cannot be a post
# (keep-alive newlines, empty bodies).
MIN_PAYLOAD_LENGTH = 11

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}


def _string_members(dtype: DataType, leaf: DataType) -> DataType | None:
    """The type with only its string members, as ``leaf``; None if it has none."""
    if isinstance(dtype, StringType):
        return leaf
    if isinstance(dtype, ArrayType):
        element = _string_members(dtype.elementType, leaf)
        return element and ArrayType(element)
    if isinstance(dtype, StructType):
        kept = [(f.name, _string_members(f.dataType, leaf)) for f in dtype.fields]
        return StructType([StructField(name, inner) for name, inner in kept if inner]) or None
    return None


# Members that must be strings: parsing alone would turn any JSON value into one.
_AS_SENT = _string_members(ENVELOPE, VariantType())


def _member_names(dtype: DataType) -> set[str]:
    if isinstance(dtype, ArrayType):
        return _member_names(dtype.elementType)
    if isinstance(dtype, StructType):
        return set().union(*({f.name} if isinstance(f.dataType, VariantType) else _member_names(f.dataType) for f in dtype.fields))
    return set()


_NOT_A_STRING = rf"""[{{,]\s*"({'|'.join(sorted(_member_names(_AS_SENT)))})"\s*:\s*[^"n\s]"""


def is_payload(value: str = "value") -> F.Column:
    return F.coalesce(F.length(F.col(value)) >= MIN_PAYLOAD_LENGTH, F.lit(False))


def message_payloads(messages: DataFrame) -> DataFrame:
    """Bodies long enough to be posts, one row per record."""
    return messages.where(is_payload()).select("record_id", "value").distinct()


def _has_other_type(member: Column, dtype: DataType, number_allowed: bool = False) -> Column:
    """Whether a string member in ``member`` holds anything but a string or null."""
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.exists(member, lambda x: _has_other_type(x, dtype.elementType, number_allowed)), F.lit(False))
    if isinstance(dtype, StructType):
        inner = [_has_other_type(member[f.name], f.dataType, number_allowed and f.name == "id") for f in dtype.fields]
        return reduce(Column.__or__, inner)
    allowed = "STRING|VOID" + ("|BIGINT|DECIMAL.*|DOUBLE" if number_allowed else "")
    return ~F.coalesce(F.schema_of_variant(member), F.lit("VOID")).rlike(f"^({allowed})$")


def _wrongly_typed(value: Column) -> Column:
    """Whether a member that must be a string holds something else; only a rule's id may be a number.

    Few bodies have such a member anywhere; only those are looked at again.
    """
    sent = F.try_variant_get(F.try_parse_json(value), "$", _AS_SENT.simpleString())
    wrong = _has_other_type(sent["data"], _AS_SENT["data"].dataType) | _has_other_type(sent["matching_rules"], _AS_SENT["matching_rules"].dataType, True)
    return F.when(value.rlike(_NOT_A_STRING), wrong).otherwise(False)


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Adds ``body``: the parsed ``envelope`` and whether the message is ``corrupt``.

    The body is parsed as the only element of a list that the body's length follows, so blanks, text after the
    envelope and a second envelope don't pass. The generator keeps Spark from parsing again for each filter above it.
    Messages too short to be posts get a null envelope and aren't corrupt.
    """
    wrapped = F.concat(F.lit('{"m":['), F.col("value"), F.lit('],"end":'), F.length("value"), F.lit("}"))
    parsed = messages.select("*", F.explode(F.array(F.when(is_payload(), F.from_json(wrapped, WRAPPED, _JSON_OPTIONS)))).alias("_parsed"))
    envelope = F.get(F.col("_parsed.m"), 0)
    broken = F.col(f"_parsed.{CORRUPT_COLUMN}").isNotNull() | ~F.coalesce(F.col("_parsed.end") == F.length("value"), F.lit(False)) | (F.coalesce(F.size("_parsed.m"), F.lit(0)) != 1) | envelope.isNull()
    corrupt = is_payload() & (broken | _wrongly_typed(F.col("value")))
    return parsed.select(*messages.columns, F.struct(envelope.alias("envelope"), corrupt.alias("corrupt")).alias("body"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload with the envelope schema.

    Adds ``data``, ``matching_rules`` and ``corrupt`` (true when the body is
    not JSON or a field has the wrong JSON type). Short bodies are dropped.
    The whole envelope is parsed, because a wrongly typed field anywhere in it
    makes the body corrupt.
    """
    return parse_bodies(messages.where(is_payload())).select(
        "record_id", "arrived_at", "value", F.col("body.envelope.data").alias("data"),
        F.col("body.envelope.matching_rules").alias("matching_rules"), F.col("body.corrupt").alias("corrupt"))


def attribute_posts(records: DataFrame) -> DataFrame:
    """Keep posts and tag each with its first rule id and its rule count."""
    return (
        records.withColumn("rule_id", P.first_rule_id())
        .where(F.col("data").isNotNull() & F.col("rule_id").isNotNull())
        .withColumn("rule_count", P.rule_count())
    )


def stream_posts(messages: DataFrame) -> DataFrame:
    """Attributed posts of a message stream or table; corrupt bodies left out."""
    return attribute_posts(decode_messages(messages).where(~F.col("corrupt")))


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Payloads that are not valid envelope JSON, kept unchanged for quarantine."""
    return (
        decode_messages(messages)
        .where(F.col("corrupt"))
        .select("record_id", "arrived_at", "value")
        .distinct()
    )


def message_fate(messages: DataFrame) -> DataFrame:
    """Classify every record: short, corrupt, no_data, no_rule or post.

    The first matching class wins; nothing is dropped.
    """
    parsed = parse_bodies(messages)
    fate = (
        F.when(~is_payload(), "short")
        .when(F.col("body.corrupt"), "corrupt")
        .when(F.col("body.envelope.data").isNull(), "no_data")
        .when(P.first_rule_id("body.envelope.matching_rules").isNull(), "no_rule")
        .otherwise("post")
    )
    return parsed.select("record_id", "arrived_at", fate.alias("fate"))


def parsed_post_fields(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The flat fields of each attributed post, one row per record (after ``by``)."""
    return posts.select(
        *by,
        "record_id",
        "arrived_at",
        F.col("data.id").alias("tweet_id"),
        "rule_id",
        F.col("data.text").alias("text"),
        F.col("data.lang").alias("lang"),
        F.col("data.source").alias("source"),
        P.reference_type().alias("ref_type"),
    ).distinct()
