"""Quality scores learned from preference pairs.

Each pair says that one text is better than another. The chance of that is modelled as the logistic function of the
difference of the two texts' scores (the Bradley-Terry model), and a score is a weighted sum of a text's measures, so only
differences of measures matter. What is good enough is then decided by a quantile of the scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.text import id_and_text, remainder, text_slices
from postpulse.session import work_dir

#: Marks whose share of a text is measured one by one.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
MEASURES = len(MARKS) + 14
#: Each labelled text is in so many pairs at least, with texts of its group. A group has about GROUP_TEXTS of the more
#: frequent kind and PARTNERS of the other, or all there are.
PAIRS_PER_TEXT, GROUP_TEXTS, PARTNERS = 8, 10_000, 100
GOOD_FROM = 0.5


def measures(text: str | None) -> np.ndarray:
    """What the score of a whole text is computed from; all zero for an empty one.

    Shares of kinds of characters, repeated words and lines, how well the text can be compressed, and lengths. Shares
    are square roots, so that the first few odd characters count most.
    """
    out = np.zeros(MEASURES, np.float32)
    data = text.encode("utf-8", "surrogatepass") if text else b""
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line]
    once = len(set(words))
    runs = sum(1 for _ in groupby(words))
    shares = [
        *counts[list(MARKS)] / len(data),
        counts[65:91].sum() / len(data), counts[97:123].sum() / len(data), counts[48:58].sum() / len(data), counts[128:].sum() / len(data),
        counts[:33].sum() / len(data), counts[10] / len(data),
        1 - once / len(words), 1 - runs / len(words), 1 - len(set(lines)) / len(lines) if lines else 0,
        min(len(zlib.compress(data, 1)) / len(data), 1),
    ]
    out[:-4] = np.sqrt(shares)
    out[-4:] = np.log1p(len(words)) / 10, np.log1p(len(data) / len(words)) / 10, np.log1p(len(lines)) / 10, 1
    return out


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and measures (array of float) of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [measures(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "measures"])

    return id_and_text(docs).mapInArrow(measure, "doc_id long, measures array<float>")


@dataclass
class Ranker:
    """score = weights . measures; a text is as likely good as not at the threshold."""
    weights: np.ndarray
    threshold: float = 0.0

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.threshold, -30, 30)))


def pull(better: np.ndarray, worse: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What pairs (row i of better is preferred to row i of worse) add to the number of pairs and the loss's first and second derivatives."""
    gap = (better - worse).astype(float)
    wrong = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
    return np.r_[len(gap), -gap.T @ wrong, ((gap * (wrong * (1 - wrong))[:, None]).T @ gap).ravel()]


def fit(pulls: Callable[[np.ndarray], np.ndarray], size: int, ridge: float = 1e-4, steps: int = 30) -> Ranker:
    """Fits so many weights by Newton's method on the mean logistic loss. pulls: the sum of ``pull`` over all pairs."""
    weights = np.zeros(size)
    for _ in range(steps):
        pairs, slope, bend = np.split(pulls(weights), [1, 1 + size])
        step = np.linalg.solve(bend.reshape(size, size) / pairs + ridge * np.eye(size), slope / pairs + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return Ranker(weights)


def rank(better: np.ndarray, worse: np.ndarray) -> Ranker:
    """Fits the weights to pairs at hand."""
    return fit(lambda weights: pull(better, worse, weights), better.shape[1])


def quantile(scores: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The middle between the two neighbouring scores that divide the rows, of which each stands for so many, at share."""
    order = np.argsort(scores, kind="stable")
    through = np.cumsum(counts[order])
    at = min(int(np.searchsorted(through, share * through[-1] * (1 - 1e-9))), len(scores) - 1)
    return float(scores[order[at]] + scores[order[min(at + 1, len(scores) - 1)]]) / 2


def dividing_score(scores: DataFrame, share: float) -> float:
    """``quantile`` of a column of scores. Only the scores near it leave Spark, the others are counted."""
    near = [max(share - 3e-4, 0.0), min(share + 3e-4, 1.0)]
    low, high = scores.agg(F.percentile_approx("score", near, 10_000)).first()[0]
    below, above = F.col("score") < low, F.col("score") > high
    outside = scores.agg(F.max(F.when(below, F.col("score"))), F.count_if(below), F.min(F.when(above, F.col("score"))), F.count_if(above)).first()
    rows = [*scores.filter(~below & ~above).groupBy("score").count().collect(), outside[:2], outside[2:]]
    # The last row of each score apart from its equals: only after that one does another score follow.
    found, counts = zip(*[part for score, n in rows if n for part in ((score, n - 1), (score, 1))])
    return quantile(np.array(found), np.array(counts), share)


def train(measured: DataFrame, labels: DataFrame, seed: int = 3) -> Ranker | None:
    """Learns from measured texts and labels (doc_id, quality: 1 good, 0 bad); None unless both kinds are there.

    Every good text is preferred to every bad one. All labelled texts are dealt into groups, within which pairs are drawn; texts
    of a rare kind go to several groups. The threshold is the quantile of all their scores below which as large a share lies as
    are bad. Other values of quality count as no label; a document labelled both ways is bad.
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    labelled = measured.join(known, "doc_id").select("quality", "measures", F.xxhash64("doc_id", "measures").alias("hash"))
    sizes = dict(labelled.groupBy("quality").count().collect())
    if len(sizes) < 2:
        return None
    groups = -(-max(sizes.values()) // GROUP_TEXTS)
    copies = [min(groups, -(-PARTNERS * groups // sizes[kind])) for kind in (0, 1)]
    last = F.when(F.col("quality") == 0, copies[0] - 1).otherwise(copies[1] - 1)
    dealt = labelled.withColumn("copy", F.explode(F.sequence(F.lit(0), last))).withColumn("group", (F.pmod("hash", F.lit(groups)) + F.col("copy")) % groups)

    def gather(part: pa.Table) -> pa.Table:
        part = part.sort_by("hash")
        rows = part["measures"].combine_chunks().flatten().to_numpy().reshape(-1, MEASURES)
        good = part["quality"].to_numpy() == 1
        return pa.table({"group": part["group"][:1], "good": [rows[good].tobytes()], "bad": [rows[~good].tobytes()]})

    def pulls(weights: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + MEASURES + MEASURES ** 2)
            for row in (row for batch in batches for row in batch.to_pylist()):
                good, bad = (np.frombuffer(row[kind], np.float32).reshape(-1, MEASURES) for kind in ("good", "bad"))
                if len(good) and len(bad):
                    random = np.random.default_rng([seed, row["group"]])
                    pairs = PAIRS_PER_TEXT * max(len(good), len(bad))
                    better, worse = (np.concatenate([random.permutation(len(rows)) for _ in range(-(-pairs // len(rows)))])[:pairs] for rows in (good, bad))
                    total += pull(good[better], bad[worse], weights)
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})

        return np.sum([row.sums for row in gathered.mapInArrow(add_up, "sums array<double>").collect()], axis=0)

    gathered = dealt.drop("copy").groupBy("group").applyInArrow(gather, "group long, good binary, bad binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranker = fit(pulls, MEASURES)
    finally:
        gathered.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("measures").flatten().to_numpy().reshape(-1, MEASURES)
            yield pa.RecordBatch.from_pydict({"score": pa.array(rows @ ranker.weights)})

    scores = labelled.select("measures").mapInArrow(score, "score double").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranker.threshold = dividing_score(scores, sizes[0] / (sizes[0] + sizes[1]))
    finally:
        scores.unpersist()
    return ranker


def quality(measured: DataFrame, ranker: Ranker | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from GOOD_FROM) of every measured row; all 0 without a ranker.

    Null and empty texts are scored like any other, by measures of zero; repeated rows each get a score.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("measures").flatten().to_numpy().reshape(-1, MEASURES)
            scores = ranker.chances(rows) if ranker else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones outside the held-out third.

    Texts are read once: their measures are written to the shared work folder, and all else uses those.
    """
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = remainder("doc_id", 3) == 1
    folder = work_dir(spark, "text-measures")
    text_measures(docs).write.parquet(folder)
    measured = spark.read.parquet(folder)
    ranker = train(measured, labels.filter(~held_out))
    return quality(measured, ranker).withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")
