"""Reports over the stored message stream (``post_messages``).

These read the raw records, validate and decode each body with the envelope
schema, and group by arrival time: the 10-second batch a record belongs to,
or an hour when replaying the stream in coarser windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.operators import counters, ranking
from postpulse.operators import posts as ops
from postpulse.plans import analytics
from postpulse.sources.tables import read_filter_rules, read_messages, read_stop_words

BATCH = ("batch_start",)
WINDOW = ("window_start",)

# Fates of a record, in the order they are tested.
FATES = ("short", "corrupt", "no_data", "no_rule", "post")


def message_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed posts of the message table with their 10-second ``batch_start``."""
    posts = ops.stream_posts(read_messages(spark, tables_dir))
    return posts.withColumn("batch_start", P.batch_start(F.col("arrived_at")))


def message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.message_payloads(read_messages(spark, tables_dir))


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parsed_post_fields(message_posts(spark, tables_dir))


def corrupt_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.corrupt_messages(read_messages(spark, tables_dir))


def message_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per 10-second batch by fate; the five counts sum to ``records``."""
    fates = ops.message_fate(read_messages(spark, tables_dir)).distinct()
    scoped = fates.withColumn("batch_start", P.batch_start(F.col("arrived_at")))
    return scoped.groupBy("batch_start").agg(
        F.count("*").alias("records"),
        *[F.count_if(F.col("fate") == fate).alias(fate if fate != "post" else "posts") for fate in FATES],
    )


# A record's place in arrival order as one number: arrival microseconds
# shifted past the 20 digits a record id can take, plus the record id.
_RECORD_DIGITS = 10 ** 20


def post_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records delivered each post id, and which came first.

    Records are hash-partitioned by post id once; removing record copies and
    aggregating per post then run in the same stage as hash aggregates. The
    earliest record (arrival time, then record id) is the minimum of a single
    decimal key, which a hash aggregate can keep.
    """
    posts = message_posts(spark, tables_dir).where(F.col("data.id").isNotNull())
    records = (posts.select(F.col("data.id").alias("tweet_id"), "record_id", "arrived_at")
               .repartition("tweet_id").distinct())
    digits = F.lit(str(_RECORD_DIGITS)).cast("decimal(38,0)")
    order_key = (F.unix_micros("arrived_at").cast("decimal(38,0)") * digits
                 + F.col("record_id").cast("decimal(38,0)")).cast("decimal(38,0)")
    firsts = records.groupBy("tweet_id").agg(
        F.count("*").alias("deliveries"),
        F.min(order_key).alias("_first"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return firsts.select(
        "tweet_id",
        "deliveries",
        F.pmod(F.col("_first"), digits).cast("bigint").alias("first_record_id"),
        F.timestamp_micros(F.floor(F.col("_first") / digits).cast("bigint")).alias("first_arrived_at"),
        "last_arrived_at",
    )


def rule_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filter rule: posts it was first for, first and last arrival, posts after deletion."""
    rules = read_filter_rules(spark, tables_dir).select("rule_id", "tag", "deleted_at")
    posts = message_posts(spark, tables_dir).select("record_id", "rule_id", "arrived_at").distinct()
    known = posts.join(rules.select("rule_id", "deleted_at"), "rule_id")
    activity = known.groupBy("rule_id").agg(
        F.count("*").alias("posts"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.count_if(F.col("arrived_at") > F.col("deleted_at")).alias("after_delete"),
    )
    return rules.join(activity, "rule_id", "left").select(
        "rule_id",
        "tag",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        "first_seen",
        "last_seen",
        F.coalesce("after_delete", F.lit(0)).alias("after_delete"),
    )


def distinct_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch the three most popular posts, each post id once.

    A redelivered post keeps its most popular record (ties: smaller rule id).
    """
    posts = message_posts(spark, tables_dir).where(
        F.col("data.id").isNotNull() & (F.col("data.id") != "")
    )
    scores = posts.select("batch_start", F.col("data.id").alias("tweet_id"), "rule_id",
                          P.popularity().alias("popularity"))
    best = ranking.top_k(scores, ("batch_start", "tweet_id"),
                         [F.desc("popularity"), F.asc("rule_id")], 1)
    positive = best.where(F.col("popularity") > 0)
    top = ranking.top_k(positive, BATCH, [F.desc("popularity"), F.asc("tweet_id")], ranking.TOP_POSTS)
    return top.select("batch_start", "tweet_id", "popularity", "rule_id")


def _hourly(analytic, spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = message_posts(spark, tables_dir).withColumn(
        "window_start", P.hour_start(F.col("arrived_at"))
    )
    return analytic(posts, read_stop_words(spark, tables_dir), WINDOW)


def hourly_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly(analytics.tweet_hashtags, spark, tables_dir)


def hourly_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly(analytics.tweet_words, spark, tables_dir)


def batch_analytic(table: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    """One of the ten analytics over the stored stream in 10-second batches."""
    return analytics.ANALYTICS[table](
        message_posts(spark, tables_dir), read_stop_words(spark, tables_dir), BATCH
    )


def client_preview_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All (batch, rule, client) groups with their post counts."""
    return counters.client_groups(message_posts(spark, tables_dir), BATCH)



def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, distinct posts, first and last arrival and share of all posts, per author."""
    posts = message_posts(spark, tables_dir).select(
        "record_id", "arrived_at", F.col("data.author_id").alias("author_id"), F.col("data.id").alias("post_id")).distinct()
    # Counting per author and post first splits a heavy author's posts over all tasks.
    per_post = posts.groupBy("author_id", "post_id").agg(
        F.count("*").alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    authors = per_post.groupBy("author_id").agg(
        F.sum("n").alias("posts"), F.count("post_id").alias("distinct_posts"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    total = authors.agg(F.sum("posts").alias("all_posts"))
    return authors.where(F.col("author_id").isNotNull()).join(F.broadcast(total)).select(
        "author_id", "posts", "distinct_posts", "first_seen", "last_seen", (F.col("posts") / F.col("all_posts")).alias("share"))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second batch, how long after their creation posts arrived, in seconds.

    A quantile is the smallest lag that so large a share of the batch doesn't exceed. Posts whose creation time
    isn't a valid UTC time with milliseconds are left out.
    """
    text = F.col("data.created_at")
    created = F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$"), F.try_to_timestamp(text))
    lags = message_posts(spark, tables_dir).select("record_id", "arrived_at", "batch_start", created.alias("created")).distinct().where(
        F.col("created").isNotNull()).select("batch_start", ((F.unix_micros("arrived_at") - F.unix_micros("created")) / 1e6).alias("lag"))
    # Equal lags are counted before they meet, so a batch's window has one row a distinct lag.
    counts = lags.groupBy("batch_start", "lag").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("batch_start")
    ranked = counts.select("*", F.sum("n").over(whole.orderBy("lag")).alias("through"), F.sum("n").over(whole).alias("posts"))
    quantiles = [F.min(F.when(100 * F.col("through") >= q * F.col("posts"), F.col("lag"))).alias(f"lag_p{q}") for q in (50, 90, 99)]
    return ranked.groupBy("batch_start").agg(F.max("posts").alias("posts"), *quantiles, F.max("lag").alias("lag_max"))


def rule_hashtag_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of filter rules, the posts that matched both, and those that matched each."""
    posts = message_posts(spark, tables_dir).select("record_id", F.col("matching_rules.id").alias("ids")).distinct()
    rules = F.array_sort(F.array_distinct(F.filter("ids", lambda i: i.isNotNull())))
    # Posts with the same rules are one row from here on.
    sets = posts.groupBy(rules.alias("rules")).agg(F.count("*").alias("n"))
    single = sets.select(F.explode("rules").alias("rule"), "n").groupBy("rule").agg(F.sum("n").alias("n"))
    pairs = sets.select("n", "rules", F.explode("rules").alias("rule_a")).select("n", "rule_a", F.explode("rules").alias("rule_b")).where("rule_a < rule_b")
    both = pairs.groupBy("rule_a", "rule_b").agg(F.sum("n").alias("posts"))
    for side in ("a", "b"):
        both = both.join(single.select(F.col("rule").alias(f"rule_{side}"), F.col("n").alias(f"posts_{side}")), f"rule_{side}")
    return both.select("rule_a", "rule_b", "posts", "posts_a", "posts_b")
