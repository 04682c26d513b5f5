"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over its share of the
input. A document's number of copies is the Poisson distribution of that mean, inverted at a number
between 0 and 1 that the document's hash gives. So runs repeat exactly, no document needs to know of
another, and a hot source costs no more than others. The copies are then shuffled over the whole output.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import work_dir

#: Shares are flattened: a source with a share s of the documents aims at s to this power, rescaled.
FLATTENING = 0.5


def uniform(seed: int, *columns: Column) -> Column:
    """A number from 0 up to 1, fixed by the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_cdf(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... copies, until the rest is too small to matter."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log - mean)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["cdf"], F.array(total)).alias("cdf"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), most), start, add, lambda s: s["cdf"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """source, documents, mean copies (rate) and the cdf to invert, one row a source.

    ``targets`` gives weights by source; others then get none. Without it the present shares are flattened.
    The output has about as many documents as the input.
    """
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.count("*").alias("documents"))
    if targets is None:
        weight = F.pow("documents", F.lit(FLATTENING))
    else:
        weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in targets.items() for x in kv]), F.col("source")), F.lit(0.0)) if targets else F.lit(0.0)
    weighed = counts.withColumn("weight", weight.cast("double"))
    whole = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("documents").alias("all_documents"))
    rate = F.coalesce(F.try_divide(F.col("weight") * F.col("all_documents"), F.col("all_weight") * F.col("documents")), F.lit(0.0))
    return weighed.crossJoin(F.broadcast(whole)).select("source", "documents", rate.alias("rate")).withColumn("cdf", poisson_cdf(F.col("rate")))


def mix(docs: DataFrame, folder: str, targets: dict[str, float] | None = None, seed: int = 11) -> DataFrame:
    """The columns of docs, a row for each copy, in random order, with the copy's number from 0.

    A null source is a source of its own; equal rows get equal numbers of copies; an empty table gives an empty
    result. The rates go to ``folder`` first, so that Spark plans the join by their true size.
    """
    spark = docs.sparkSession
    repetition_rates(docs, targets).write.parquet(folder)
    rates = spark.read.parquet(folder).select(F.col("source").alias("rate_source"), F.col("cdf").alias("rate_cdf"))
    keys = [F.col("doc_id"), F.col("text")]
    place = uniform(seed, *keys)
    copies = F.size(F.filter("rate_cdf", lambda p: p <= place))
    joined = docs.join(rates, F.col("source").cast("string").eqNullSafe(F.col("rate_source")))
    copied = joined.withColumn("copies", copies).filter("copies > 0").select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), *keys, "copy")
    return copied.withColumn("shuffle_key", order).repartition("shuffle_key").sortWithinPartitions("shuffle_key").drop("shuffle_key")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with flattened source shares, shuffled."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "repetition-rates"))
