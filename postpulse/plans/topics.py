"""Reports on topics and rules: which tags go together, what marks a rule's posts, and what rises or falls.

Every large input is counted down before it meets anything else: a tag, word or rule that is in a large share of
posts reaches the next step as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.operators import posts as ops
from postpulse.operators import terms
from postpulse.plans.archive import archive_posts
from postpulse.plans.stream_table import message_posts
from postpulse.sources.tables import read_messages, read_stop_words


def pairs_of_hashtags(posts: DataFrame) -> DataFrame:
    """Posts that use both tags, for each two tags (``name_a`` before ``name_b``) used together at all.

    Posts with the same tags are one row before pairs are formed, and pairs only form within such a row.
    """
    tags = posts.select("record_id", F.array_sort(P.hashtag_names()).alias("names")).where(F.size("names") > 1).distinct()
    sets = tags.groupBy("names").agg(F.count("*").alias("n"))
    first = sets.select("n", "names", F.posexplode("names").alias("place", "name_a"))
    later = F.slice("names", F.col("place") + 2, F.size("names"))
    return first.select("n", "name_a", F.explode(later).alias("name_b")).groupBy("name_a", "name_b").agg(F.sum("n").alias("posts"))


def keywords_of_rules(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How strongly each word marks a rule's posts: its posts there, weighted by how few rules have the word at all.

    The weight is ln(rules with posts / rules whose posts use the word), so a word that every rule has scores 0.
    """
    counts = terms.counted_words(posts, stop_words).groupBy("rule_id", F.col("name").alias("word")).agg(F.count("*").alias("posts"))
    spread = counts.withColumn("rules", F.count("*").over(Window.partitionBy("word")))
    all_rules = posts.agg(F.count_distinct("rule_id").alias("all_rules"))
    return spread.join(F.broadcast(all_rules)).select(
        "rule_id", "word", "posts", "rules", (F.col("posts") * F.log(F.col("all_rules") / F.col("rules"))).alias("score"))


def _tag_posts(posts: DataFrame, count: str) -> DataFrame:
    """Posts per hashtag; the row without a name counts all posts."""
    tags = posts.select("record_id", F.coalesce(P.hashtag_names(), F.array().cast("array<string>")).alias("names")).distinct()
    return tags.select(F.explode(F.array_append("names", F.lit(None).cast("string"))).alias("name")).groupBy("name").agg(F.count("*").alias(count))


def trends_of_hashtags(now: DataFrame, before: DataFrame) -> DataFrame:
    """Posts of each hashtag now and before, and its share of all posts now divided by that before.

    The quotient is null for a tag that is new, or if one side has no posts at all.
    """
    stream, archive = _tag_posts(now, "stream_posts"), _tag_posts(before, "archive_posts")
    totals = [side.where("name is null").agg(F.max(count).alias(total)) for side, count, total in
              ((stream, "stream_posts", "all_now"), (archive, "archive_posts", "all_before"))]
    both = stream.where("name is not null").join(archive.where("name is not null"), "name", "full").fillna(0, ["stream_posts", "archive_posts"])
    share = lambda count, total: F.try_divide(F.col(count).cast("double"), F.col(total).cast("double"))
    return both.join(F.broadcast(totals[0].join(totals[1]))).select(
        "name", "stream_posts", "archive_posts", F.try_divide(share("stream_posts", "all_now"), share("archive_posts", "all_before")).alias("lift"))


def surges_of_rules(records: DataFrame, posts: DataFrame, before: DataFrame) -> DataFrame:
    """Each rule's posts per hour against its usual number at that time of day.

    records: all stream records, whose hours are reported; posts: their posts; before: the posts that say what is usual: their
    average over the dates that have posts at that time of day. A rule without posts in an hour gets 0 there.
    """
    hour = P.hour_start(F.col("arrived_at"))
    time_of_day = F.pmod(F.floor(F.unix_seconds("arrived_at") / 3600), F.lit(24)).alias("time_of_day")
    now = posts.select("record_id", "rule_id", hour.alias("hour_start")).distinct().groupBy("hour_start", "rule_id").agg(F.count("*").alias("posts"))
    past = before.select("record_id", "rule_id", P.utc_day(F.col("arrived_at")).alias("day"), time_of_day).distinct().groupBy(
        "rule_id", "day", "time_of_day").agg(F.count("*").alias("n"))
    dates = past.groupBy("time_of_day").agg(F.count_distinct("day").alias("dates"))
    usual = past.groupBy("rule_id", "time_of_day").agg(F.sum("n").alias("n"))
    hours = records.select(hour.alias("hour_start")).distinct()
    rules = now.select("rule_id").union(past.select("rule_id")).distinct()
    grid = hours.join(rules).withColumn("time_of_day", F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(24)))
    filled = grid.join(now, ["hour_start", "rule_id"], "left").join(dates, "time_of_day", "left").join(usual, ["rule_id", "time_of_day"], "left")
    average = F.when(F.col("dates").isNotNull(), F.coalesce("n", F.lit(0)) / F.col("dates"))
    return filled.select("hour_start", "rule_id", F.coalesce("posts", F.lit(0)).alias("posts"), average.alias("usual")).withColumn(
        "ratio", F.try_divide(F.col("posts").cast("double"), F.col("usual")))


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs_of_hashtags(archive_posts(spark, tables_dir))


def rule_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords_of_rules(archive_posts(spark, tables_dir), read_stop_words(spark, tables_dir))


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live stream against the archived week."""
    return trends_of_hashtags(message_posts(spark, tables_dir), archive_posts(spark, tables_dir))


def rule_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_messages(spark, tables_dir)
    return surges_of_rules(messages, ops.stream_posts(messages), archive_posts(spark, tables_dir))
