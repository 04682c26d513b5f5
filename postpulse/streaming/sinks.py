"""Result sinks that make a replayed micro-batch replace its own rows.

``WindowTableSink`` keeps, per result table, the rows each micro-batch
(epoch) recomputed for the arrival windows it touched, under ``epoch=N``
partitions written with dynamic partition overwrite, plus a log of the
windows each epoch touched. Reading a table keeps, for every window, the rows
of the latest epoch that touched it. A replayed epoch overwrites exactly its
own partitions; an epoch that died before logging its windows is invisible.

``JdbcWindowSink`` writes the same rows to database tables, deleting the
touched windows' rows before appending them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.streaming.files import exists

WINDOW_KEY = "batch_key"
EPOCH = "epoch"


class WindowTableSink:
    """Versioned per-window result tables under one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    @property
    def windows_path(self) -> str:
        return f"{self.root}/windows"

    def write_rows(self, table: str, rows: DataFrame, epoch: int) -> None:
        (rows.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(self.table_path(table)))

    def commit_windows(self, windows: DataFrame, epoch: int) -> None:
        """Log the windows an epoch recomputed; written after all its tables."""
        (windows.select(WINDOW_KEY).distinct().withColumn(EPOCH, F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(self.windows_path))

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """The current rows of a table: per window, those of its latest epoch."""
        if not all(exists(spark, f"{path}/{EPOCH}=*") for path in (self.windows_path, self.table_path(table))):
            return spark.createDataFrame([], schema)
        windows = spark.read.parquet(self.windows_path)
        rows = spark.read.parquet(self.table_path(table))
        latest = windows.groupBy(WINDOW_KEY).agg(F.max(EPOCH).alias(EPOCH))
        current = rows.join(latest, [WINDOW_KEY, EPOCH], "left_semi")
        return current.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


class JdbcWindowSink:
    """Per-window result tables in a database reached over JDBC.

    Each epoch deletes the rows of the windows it recomputed, then appends the
    new rows with Spark's batched JDBC writer. A replay repeats both steps.
    The tables need a ``batch_key`` column (seconds since the epoch).
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})

    def _delete(self, spark: SparkSession, table: str, keys: list[int]) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            for start in range(0, len(keys), 1000):
                chunk = ",".join(str(int(k)) for k in keys[start:start + 1000])
                stmt.executeUpdate(f"DELETE FROM {table} WHERE {WINDOW_KEY} IN ({chunk})")
            stmt.close()
        finally:
            conn.close()

    def write_rows(self, table: str, rows: DataFrame, epoch: int, keys: list[int]) -> None:
        self._delete(rows.sparkSession, table, keys)
        rows.write.jdbc(self.url, table, mode="append", properties=self.properties)
