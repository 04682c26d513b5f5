"""A growing archive of posts, and the daily reports published from it.

Posts are only ever appended, and only those whose record the archive doesn't hold yet. So adding the same messages again,
or trying again after a job died half-way, changes nothing. ``PostArchive.add`` can take stored messages
or the micro-batches of a stream (``foreachBatch``).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from postpulse.functions import posts as P
from postpulse.operators import classify, ranking
from postpulse.operators import posts as ops
from postpulse.plans import analytics
from postpulse.sources.streams import OFFSET_BITS
from postpulse.streaming.files import exists, together

DAY = "day"
#: More ranges of record ids than this are looked up as one.
MAX_RANGES = 100


class PostArchive:
    """Posts with all their nested fields, one row per record, in files by UTC day of arrival."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def posts_path(self) -> str:
        return f"{self.path}/posts"

    @property
    def corrupt_path(self) -> str:
        return f"{self.path}/corrupt"

    def _append(self, rows: DataFrame, path: str) -> None:
        """Sorted by record, so that a later lookup can skip most files."""
        (rows.withColumn(DAY, P.utc_day(F.col("arrived_at"))).hint("rebalance", DAY).sortWithinPartitions(DAY, "record_id")
         .write.mode("append").partitionBy(DAY).parquet(path))

    def create(self, posts: DataFrame) -> None:
        """Starts the archive with posts (record_id, arrived_at, data, matching_rules and others). Repeated records are one."""
        self._append(posts.dropDuplicates(["record_id"]), self.posts_path)

    def read(self) -> DataFrame:
        """All posts, with the column ``day``."""
        return self.spark.read.parquet(self.posts_path)

    def add(self, messages: DataFrame, epoch: int | None = None) -> None:
        """Adds the posts among raw records, whether or not a rule matched them. Corrupt bodies are set aside."""
        once = messages.where(ops.is_payload()).select("record_id", "arrived_at", "value").dropDuplicates(["record_id"])
        decoded = ops.decode_messages(once).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            partition = F.shiftright("record_id", OFFSET_BITS)
            ranges = decoded.groupBy(partition).agg(F.min("record_id"), F.max("record_id")).limit(MAX_RANGES + 1).collect()
            if not ranges:
                return
            if len(ranges) > MAX_RANGES:
                ranges = decoded.groupBy().agg(F.lit(0), F.min("record_id"), F.max("record_id")).collect()
            near = reduce(Column.__or__, [F.col("record_id").between(first, last) for _, first, last in ranges])
            archived = self.read()
            posts = decoded.where(~F.col("corrupt") & F.col("data").isNotNull()).select("record_id", "arrived_at", "data", "matching_rules")
            new = posts.join(archived.where(near).select("record_id"), "record_id", "left_anti")
            # The archive's own order of fields, and null for those that messages don't have.
            self._append(new.to(StructType([f for f in archived.schema.fields if f.name != DAY])), self.posts_path)
            corrupt = decoded.where("corrupt").select("record_id", "arrived_at", "value")
            if exists(self.spark, f"{self.corrupt_path}/{DAY}=*"):
                known = self.spark.read.parquet(self.corrupt_path).where(near)
                corrupt = corrupt.join(known.select("record_id"), "record_id", "left_anti")
            self._append(corrupt, self.corrupt_path)
        finally:
            decoded.unpersist()


def _geo_points(posts: DataFrame, stop_words: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return ranking.first_points(classify.coordinates(posts, by), by).select(*by, "record_id", "lat", "long", "rule_id")


DAILY_REPORTS = {
    "daily_type_mix": analytics.tweet_types,
    "daily_language_mix": analytics.tweet_languages,
    "daily_client_mix": analytics.tweet_sources,
    "daily_engagement": analytics.tweet_metrics,
    "daily_top_hashtags": analytics.tweet_hashtags,
    "daily_top_domains": analytics.tweet_domains,
    "daily_top_annotations": analytics.tweet_annotations,
    "daily_top_words": analytics.tweet_words,
    "daily_top_posts": analytics.tweet_popularities,
    "daily_geo_points": _geo_points,
}


class DailyReports:
    """The ten daily reports of an archive as plain files, a folder for each report with a partition for each day.

    A day is written again only if the archive has got more records of it since. The number of records that a day's
    reports cover is noted after all ten are written, so a job that died in between starts that day again.
    """

    def __init__(self, archive: PostArchive, stop_words: DataFrame, root: str):
        self.archive, self.stop_words, self.root = archive, stop_words, root.rstrip("/")

    @property
    def covered_path(self) -> str:
        return f"{self.root}/_covered"

    def refresh(self) -> list:
        """Brings the reports up to date and returns the days that were written."""
        spark = self.archive.spark
        now = self.archive.read().groupBy(DAY).agg(F.count("*").alias("records"))
        covered = spark.createDataFrame([], StructType([StructField(DAY, DateType()), now.schema["records"]]))
        if exists(spark, f"{self.covered_path}/{DAY}=*"):
            covered = spark.read.parquet(self.covered_path)
        changed = now.join(covered, [DAY, "records"], "left_anti").orderBy(DAY).collect()
        days = [row[DAY] for row in changed]
        if not days:
            return []
        posts = ops.attribute_posts(self.archive.read().where(F.col(DAY).isin(days)))
        together(spark, [lambda name=name: self._replace(name, posts, days) for name in DAILY_REPORTS])
        done = spark.createDataFrame(changed, now.schema).coalesce(1)
        done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.covered_path)
        return days

    def _replace(self, name: str, posts: DataFrame, days: list) -> None:
        path = f"{self.root}/{name}"
        rows = DAILY_REPORTS[name](posts, self.stop_words, (DAY,)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            filled = {row[DAY] for row in rows.select(DAY).distinct().collect()}
            rows.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
            # A day whose last row went away leaves no new partition to take the old one's place.
            for folder in [f"{path}/{DAY}={day}" for day in days if day not in filled]:
                if exists(posts.sparkSession, folder):
                    rows.drop(DAY).limit(0).write.mode("overwrite").parquet(folder)
        finally:
            rows.unpersist()
