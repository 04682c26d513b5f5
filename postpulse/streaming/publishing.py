"""Result tables for readers who know nothing of the stream job.

Each table is a folder of plain Parquet files, partitioned by arrival hour, that holds only final rows. A
micro-batch recomputes the windows it touched; their hours are then written whole, old rows of the other windows
included, and swapped for the ones in place.

Spark swaps partitions one by one, so a job could die in between. The new hours are therefore written to a journal
first and marked as ready. If the batch is delivered again, a ready journal is swapped in as it is; without one, nothing
had been swapped and the windows are computed again. Hours published for the first time lose nothing by a
second try and skip the journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postpulse.functions import posts as P
from postpulse.streaming.files import exists, together
from postpulse.streaming.sinks import WINDOW_KEY

HOUR_KEY = "batch_hour"
READY, PUBLISHED = "ready", "published"


class PublishedTables:
    """Publishes the rows of recomputed windows, for one job at a time.

    root: folder of the published tables; journal: a folder that only this job uses. Both must outlive a restart.
    """

    def __init__(self, root: str, journal: str):
        self.root, self.journal = root.rstrip("/"), journal.rstrip("/")
        self.schemas: dict[str, StructType] = {}

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _state(self, spark: SparkSession) -> tuple[int, str] | None:
        path = f"{self.journal}/state"
        row = spark.read.schema("epoch long, state string").parquet(path).first() if exists(spark, path) else None
        return row and (row.epoch, row.state)

    def _mark(self, spark: SparkSession, epoch: int, state: str) -> None:
        spark.range(1).select(F.lit(epoch).cast("bigint").alias("epoch"), F.lit(state).alias("state")).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.journal}/state")

    def begin(self, tables: dict[str, StructType], touched: DataFrame, hours: list[int], epoch: int) -> bool:
        """Prepares an epoch that recomputed the touched windows of some hours.

        tables: each table's columns. False if the epoch needs no computing, because a journal of it was ready.
        """
        spark = touched.sparkSession
        self.schemas, self.touched, self.hours = tables, touched.select(WINDOW_KEY).distinct(), hours
        if self._state(spark) == (epoch, READY):
            self._swap(spark, epoch)
            return False
        self.first_time = not any(self._folders(spark, self.root, table) for table in tables)
        return True

    def _folders(self, spark: SparkSession, root: str, table: str) -> list[str]:
        """The folders there are of the touched hours."""
        return [f for f in (f"{root}/{table}/{HOUR_KEY}={hour}" for hour in self.hours) if exists(spark, f)]

    def _read(self, spark: SparkSession, root: str, table: str) -> DataFrame:
        schema = StructType([*self.schemas[table].fields, StructField(HOUR_KEY, LongType())])
        folders = self._folders(spark, root, table)
        return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders) if folders else spark.createDataFrame([], schema)

    def write_rows(self, table: str, rows: DataFrame, epoch: int) -> None:
        """Takes a table's rows of the touched windows."""
        new = rows.drop(WINDOW_KEY).withColumn(HOUR_KEY, F.unix_seconds(P.hour_start(F.col("batch_start"))))
        if self.first_time:
            self._replace_hours(new, self.table_path(table))
            return
        placed = self._read(rows.sparkSession, self.root, table).withColumn(WINDOW_KEY, F.unix_seconds("batch_start"))
        kept = placed.join(self.touched, WINDOW_KEY, "left_anti").drop(WINDOW_KEY)
        new.unionByName(kept).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(HOUR_KEY).parquet(f"{self.journal}/{table}")

    @staticmethod
    def _replace_hours(rows: DataFrame, path: str) -> None:
        # Rebalancing gives each hour few files, and a very large one several.
        rows.hint("rebalance", HOUR_KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HOUR_KEY).parquet(path)

    def commit_windows(self, windows: DataFrame, epoch: int) -> None:
        """Publishes the epoch once all its tables are written."""
        if not self.first_time:
            self._mark(windows.sparkSession, epoch, READY)
            self._swap(windows.sparkSession, epoch)

    def _swap(self, spark: SparkSession, epoch: int) -> None:
        def publish(table: str) -> None:
            self._replace_hours(self._read(spark, self.journal, table), self.table_path(table))
            # An hour whose last row went away leaves no new partition to take the old one's place.
            filled = {f.rsplit("/", 1)[1] for f in self._folders(spark, self.journal, table)}
            for folder in self._folders(spark, self.root, table):
                if folder.rsplit("/", 1)[1] not in filled:
                    spark.createDataFrame([], self.schemas[table]).write.mode("overwrite").parquet(folder)

        together(spark, [lambda t=t: publish(t) for t in self.schemas])
        self._mark(spark, epoch, PUBLISHED)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """The published rows, none if nothing has been published."""
        path = self.table_path(table)
        if not exists(spark, f"{path}/{HOUR_KEY}=*"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)


def published_totals(spark: SparkSession, root: str, tables: list[str], by: str = "batch_start", partition: str = HOUR_KEY) -> DataFrame:
    """table_name, ``by``, row_count and total of counts or popularity, from the plain files of each table."""
    kind = "date" if by == "day" else "timestamp"
    result = spark.createDataFrame([], f"table_name string, {by} {kind}, row_count long, total long")
    for table in tables:
        if not exists(spark, f"{root}/{table}/{partition}=*"):
            continue
        rows = spark.read.parquet(f"{root}/{table}")
        amounts = [F.col(c) for c in rows.columns if c.endswith("count") or c == "popularity"]
        total = F.sum(sum(amounts[1:], amounts[0])) if amounts else F.lit(None)
        result = result.unionByName(rows.groupBy(by).agg(F.count("*").alias("row_count"), total.cast("bigint").alias("total"))
                                    .select(F.lit(table).alias("table_name"), by, "row_count", "total"))
    return result
