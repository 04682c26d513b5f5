"""Counting and top-k per scope.

Top-k uses ``row_number`` over a window partitioned by the scope columns
and filtered to the first k; Spark plans that as a ``WindowGroupLimit`` on
each task before the shuffle, so at most k rows per scope and task cross the
network. Without scope columns it is ``orderBy(...).limit(k)``, planned as a
map-side ``TakeOrderedAndProject``. No full sort of the input is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many rows a term ranking and a post ranking keep per scope.
TOP_TERMS = 100
TOP_POSTS = 3
FIRST_POINTS = 100

# Terms holding this character are dropped after the cut (they keep their
# place in the ranking, so a scope can show fewer than k terms).
PIPE = "|"


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[F.Column], k: int) -> DataFrame:
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def count_terms(term_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(scope, rule_id, name, count) from one row per counted occurrence."""
    return term_rows.groupBy(*by, "rule_id", "name").count()


def top_terms(counts: DataFrame, by: Sequence[str] = (), k: int = TOP_TERMS,
              keep_pipe_terms: bool = False) -> DataFrame:
    """The k largest counts per scope across rules, ties by name then rule id."""
    order = [F.desc("count"), F.asc("name"), F.asc("rule_id")]
    ranked = top_k(counts, by, order, k)
    if not keep_pipe_terms:
        ranked = ranked.where(~F.col("name").contains(PIPE))
    return ranked.select(*by, "name", "count", "rule_id")


def top_posts(scores: DataFrame, by: Sequence[str] = (), k: int = TOP_POSTS) -> DataFrame:
    """The k most popular post records per scope, then without empty ids or zero scores.

    Every record is a candidate, so one post delivered twice can take two places.
    """
    order = [F.desc("popularity"), F.asc("tweet_id"), F.asc("rule_id")]
    ranked = top_k(scores.select(*by, "tweet_id", "popularity", "rule_id"), by, order, k)
    return ranked.where((F.col("tweet_id") != "") & (F.col("popularity") != 0))


def first_points(points: DataFrame, by: Sequence[str] = (), k: int = FIRST_POINTS) -> DataFrame:
    """The first k points per scope by arrival time, then record id."""
    order = [F.asc("arrived_at"), F.asc("record_id")]
    return top_k(points, by, order, k)
