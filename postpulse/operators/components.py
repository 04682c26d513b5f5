"""Groups of ids that are linked to each other, directly or through other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """edges: u > v. Joins each node's neighbours on the given side to its smallest one."""
    sides = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    to = sides.join(least, "u")
    new = to.filter(F.col("v") > F.col("u")) if larger else to
    moved = new.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.filter("u > v").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """Each linked ``id`` and its ``component``, the smallest id it is linked with over any number of links (a, b).

    Ids can have any type that Spark orders. In turn, every node hands its smallest neighbour to the larger and to the smaller
    ones, until each component is a star around its smallest id. Ids without a link to another are left out, and so is a
    component's smallest id. Each round is written to ``folder``, which must be new, in place of the last but one.
    """
    def written(edges: DataFrame, number: int) -> DataFrame:
        path = f"{folder}/{number % 2}"
        edges.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        return links.sparkSession.read.parquet(path)

    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), 0)
    total = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    before, now, number = None, total(edges), 0
    while now != before:
        number += 1
        edges = written(_stars(_stars(edges, larger=True), larger=False), number)
        before, now = now, total(edges)
    return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
