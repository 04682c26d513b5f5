"""Small helpers for jobs that manage folders of files on the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark jobs submitted at the same time by one micro-batch.
MAX_CONCURRENT_JOBS = 8


def _path(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the pattern (a plain path matches itself)."""
    place, storage = _path(spark, pattern)
    return bool(storage.globStatus(place))


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder. Only for folders that the calling job has written itself since it started."""
    place, storage = _path(spark, path)
    storage.delete(place, True)


def together(spark: SparkSession, tasks: Sequence[Callable[[], None]]) -> None:
    """Runs independent Spark jobs side by side, so that their small stages share the cores.

    They inherit the caller's job group, so stopping a stream cancels them.
    """
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_JOBS)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]:
            done.result()
