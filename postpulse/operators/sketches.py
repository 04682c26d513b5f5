"""Estimates with stated error: distinct counts, quantiles and heavy hitters.

These answer per-rule questions without de-duplicating records first when
copies cannot change the answer (distinct values), and with a bounded error
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.operators import ranking, terms

# Relative standard deviation of the HyperLogLog++ distinct count. At 1% a
# 5% error is five standard deviations away.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Pairs that a frequent-items sketch counts, and those it hands over for the final ranking.
TRACKED_PAIRS, RANKED_PAIRS = 20_000, 5_000
QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def approx_distinct_hashtags(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct lower-cased hashtags per rule; 0 for a rule without any.

    Record copies repeat values already seen, so no de-duplication shuffle is
    needed; the sketch is merged map-side and only sketches are shuffled.
    """
    names = posts.select("rule_id", F.explode_outer(P.hashtag_names()).alias("name"))
    return names.groupBy("rule_id").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("distinct_hashtags")
    )


def approx_popularity_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post popularity per rule."""
    scores = posts.select("record_id", "rule_id", P.popularity().alias("popularity")).distinct()
    q = F.percentile_approx("popularity", [p for _, p in QUANTILES], accuracy)
    return scores.groupBy("rule_id").agg(q.alias("_q")).select(
        "rule_id", *[F.col("_q")[i].cast("bigint").alias(name) for i, (name, _) in enumerate(QUANTILES)]
    )


def approx_top_hashtags(posts: DataFrame, by: Sequence[str], k: int = ranking.TOP_TERMS) -> DataFrame:
    """Most used (hashtag, rule) pairs per scope with estimated post counts.

    Each task sums its posts up in a frequent-items sketch of fixed size, and only sketches are shuffled and merged. Counts are exact
    while a scope has fewer than about TRACKED_PAIRS pairs; beyond that, an estimate is off by at most some 3.5 / TRACKED_PAIRS
    of the scope's tags.
    """
    pairs = terms.hashtags(posts, by)
    # The sketch takes no structs: the rule id's length tells where it ends and the name begins.
    pair = F.concat(F.length("rule_id").cast("string"), F.lit(":"), "rule_id", "name").alias("pair")
    sketch = F.expr(f"approx_top_k(pair, {RANKED_PAIRS}, {TRACKED_PAIRS})")
    top = pairs.select(*by, pair).groupBy(*by).agg(sketch.alias("top")).select(*by, F.explode("top").alias("top"))
    digits = F.substring_index("top.item", ":", 1)
    start, size = F.length(digits) + 2, digits.cast("int")
    counts = top.select(*by, F.substring(F.col("top.item"), start, size).alias("rule_id"),
                        F.substring(F.col("top.item"), start + size, F.length("top.item")).alias("name"), F.col("top.count").alias("count"))
    ranked = ranking.top_terms(counts, by, k, keep_pipe_terms=True)
    return ranked.select(*by, "name", "rule_id", "count")
