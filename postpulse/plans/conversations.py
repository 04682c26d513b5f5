"""Reports over the stream and the archive together: whole conversations, and posts that never arrived whole."""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import posts as ops
from postpulse.operators.components import components
from postpulse.session import work_dir
from postpulse.sources.tables import read_archive, read_messages

_BLANKS = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


_JSON = json.JSONDecoder(parse_constant=_no_constant)


def _next(text: str, at: int, expected: str) -> int:
    """The place after the next character but blanks, which must be one of those expected."""
    at = _BLANKS.match(text, at).end()
    if text[at:at + 1] not in tuple(expected):
        raise ValueError(f"no {expected} at {at}")
    return at + 1


def id_of_broken_body(text: str) -> str | None:
    """``data.id`` of a message body that may break off or go wrong anywhere behind it.

    None if the id isn't a whole string with something in it, or if the body goes wrong before it.
    """
    inside = False
    try:
        at = _next(text, 0, "{")
        while True:
            key, at = scanstring(text, _next(text, at, '"'))
            at = _BLANKS.match(text, _next(text, at, ":")).end()
            if inside and key == "id":
                return scanstring(text, _next(text, at, '"'))[0] or None
            if not inside and key == "data" and text[at:at + 1] == "{":
                inside, at = True, at + 1
                continue
            _, at = _JSON.raw_decode(text, at)
            _next(text, at, ",")
            at = _BLANKS.match(text, at).end() + 1
    except (ValueError, RecursionError):
        return None


def sound_posts(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """id, author_id, arrived_at and referenced ids of all records that hold a post, with or without rules."""
    sides = [ops.decode_messages(messages).where(~F.col("corrupt")), archive]
    rows = [side.select(F.col("data.id").alias("id"), F.col("data.author_id").alias("author_id"), "arrived_at",
                        F.col("data.referenced_tweets.id").alias("refers_to")) for side in sides]
    return rows[0].union(rows[1]).where("id is not null")


def threads(posts: DataFrame, folder: str) -> DataFrame:
    """One row per group of two or more ids that refer to each other, directly or through others.

    posts: see ``sound_posts``. thread_id is the group's shortest id, the first in order among equals; ``missing`` counts the ids that
    posts refer to but that aren't among the posts. ``folder`` takes the search's rounds.
    """
    # Ordered by length first, so that the smallest id of a group names it.
    key = lambda name: F.struct(F.length(name).alias("length"), F.col(name).alias("id"))
    links = posts.select("id", F.explode("refers_to").alias("other")).where("other is not null").distinct()
    found = components(links.select(key("id").alias("a"), key("other").alias("b")), folder)
    members = found.select(F.col("component.id").alias("thread_id"), F.col("id.id").alias("id"))
    members = members.union(members.select("thread_id", F.col("thread_id").alias("id")).distinct())
    # A post delivered very often is one row an author from here on.
    records = posts.groupBy("id", "author_id").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    return members.join(records, "id", "left").groupBy("thread_id").agg(
        F.count_distinct(F.when(F.col("first").isNotNull(), F.col("id"))).alias("posts"),
        F.count_distinct(F.when(F.col("first").isNull(), F.col("id"))).alias("missing"),
        F.count_distinct("author_id").alias("authors"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def lost(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Ids of posts that only ever arrived in corrupt messages, with the number of those and when they came."""
    @F.pandas_udf("string")
    def broken_id(bodies: pd.Series) -> pd.Series:
        return bodies.map(id_of_broken_body)

    broken = ops.corrupt_messages(messages).select("record_id", "arrived_at", broken_id("value").alias("tweet_id"))
    seen = broken.where("tweet_id is not null").groupBy("tweet_id").agg(
        F.count("*").alias("records"), F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen"))
    whole = sound_posts(messages, archive).select(F.col("id").alias("tweet_id")).distinct()
    return seen.join(whole, "tweet_id", "left_anti")


def conversation_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = sound_posts(read_messages(spark, tables_dir), read_archive(spark, tables_dir))
    return threads(posts, work_dir(spark, "threads"))


def lost_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost(read_messages(spark, tables_dir), read_archive(spark, tables_dir))
