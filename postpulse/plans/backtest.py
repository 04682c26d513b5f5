"""What filter rules would have caught among the archived posts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.functions.rules import read_rule, spaced_words, term_holds
from postpulse.sources.tables import read_archive, read_filter_rules

logger = logging.getLogger(__name__)


def matches_of_rules(posts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """rule_id, record_id and ``known`` (the post carries that rule already) wherever a rule's expression holds.

    rules: (rule_id, expression), as many as a stream's filter has, since all of them become one list of conditions.
    Each distinct term is tested once a post. Rules that can't be read are logged and match nothing.
    """
    places: dict[str, int] = {}
    conditions = []
    for rule_id, expression in rules:
        read = read_rule(expression or "")
        if read is None:
            logger.warning("filter rule %s can't be read: %s", rule_id, expression)
            continue
        sql, terms = read
        held = [f"holds[{places.setdefault(term, len(places))}]" for term in terms]
        conditions.append(F.when(F.expr(sql.format(*held)), F.lit(rule_id)))
    fields = posts.where("data is not null").select(
        "record_id", "data", F.col("matching_rules.id").alias("known_ids"), spaced_words(F.col("data.text")).alias("words"), P.hashtag_names().alias("tags"))
    tested = fields.select("record_id", "known_ids", F.array(*map(term_holds, places)).cast("array<boolean>").alias("holds"))
    matched = tested.select("record_id", "known_ids", F.explode(F.array_compact(F.array(*conditions).cast("array<string>"))).alias("rule_id"))
    known = F.coalesce(F.array_contains("known_ids", F.col("rule_id")), F.lit(False))
    return matched.select("rule_id", "record_id", known.alias("known")).distinct()


def rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filter rule, deleted or not, against the archive."""
    rules = [(r.rule_id, r.rule_value) for r in read_filter_rules(spark, tables_dir).select("rule_id", "rule_value").distinct().collect()]
    return matches_of_rules(read_archive(spark, tables_dir), rules)
