"""Quality rules: fixed limits, then an isolation forest over the documents' rule statistics.

Fixed limits catch texts that are too short or repeat themselves. The forest looks at all
statistics together: trees split them at random, and a document that few splits set apart is
unusual. Labelled documents say how unusual a document may be before it is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.text import hashed_sample, id_and_text, text_slices
from postpulse.session import work_dir

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_exclamations"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES, TREE_ROWS = 100, 256
#: A rejected good document weighs as much as so many accepted bad ones, by share of their kind.
GOOD_WEIGHT = 20


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS; all 0 for null."""
    if not text:
        return (0,) * len(STATISTICS)
    words = text.encode("utf-8", "surrogatepass").split()
    # Positions that a three-word window found twice or more covers, each once.
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated, covered = 0, 0
    if len(seen) < len(windows):
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), sum(map(bytes.isupper, words)), text.count("!"))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every row's whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = np.array([statistics(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T.copy())], ["doc_id", *STATISTICS])

    return id_and_text(docs).mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))


def inputs(stats: pd.DataFrame) -> np.ndarray:
    """The forest's inputs: shares that don't depend on a text's length, in coarse steps.

    Steps keep the forest from splitting on the small differences between ordinary texts.
    Repetition is left to the fixed limits: good texts may quote themselves.
    """
    words = np.maximum(stats.n_words, 1)
    shares = [np.minimum(stats[c] / words, 1) for c in ("n_symbols", "n_upper_words", "n_exclamations")]
    return np.column_stack([np.floor(stats.word_chars / words / 4), *(np.floor(10 * s) for s in shares)])


def expected_path(rows: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of so many rows."""
    n = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass
class IsolationForest:
    """Trees as arrays over heap positions: the split column (-1: leaf), its value, the leaf's path."""

    column: np.ndarray
    value: np.ndarray
    path: np.ndarray
    depth: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        random, depth = np.random.default_rng(seed), max(1, int(np.ceil(np.log2(tree_rows))))
        column = np.full((trees, 2 << depth), -1)
        value, path = np.zeros(column.shape), np.zeros(column.shape)
        for tree in range(trees):
            waiting = [(1, 0, rows[random.permutation(len(rows))[:tree_rows]])]
            while waiting:
                node, level, part = waiting.pop()
                low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
                wide = np.flatnonzero(high > low)
                if level == depth or not len(wide):
                    path[tree, node] = level + expected_path(np.array(len(part)))
                    continue
                c = column[tree, node] = random.choice(wide)
                v = value[tree, node] = random.uniform(low[c], high[c])
                waiting += [(2 * node, level + 1, part[part[:, c] < v]), (2 * node + 1, level + 1, part[part[:, c] >= v])]
        return cls(column, value, path, depth)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for rows that fewer splits set apart."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, path in zip(self.column, self.value, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                split = column[node]
                node = np.where(split < 0, node, 2 * node + (rows[every, split] >= value[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.column) / expected_path(np.array(TREE_ROWS)))


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def best_threshold(steps: pd.DataFrame) -> float:
    """From counts of good and bad documents by score, the score from which to reject."""
    steps = steps.sort_values("score", ascending=False)
    if not steps.good.sum() or not steps.bad.sum():
        return 2.0
    gain = steps.bad.cumsum() / steps.bad.sum() - GOOD_WEIGHT * steps.good.cumsum() / steps.good.sum()
    return float(steps.score[gain.idxmax()]) if gain.max() > 0 else 2.0


def scored(rows: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Adds the forest's score of a row's statistics, rounded to the steps that thresholds have."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=np.round(forest.score(inputs(batch)), 3) if forest else 0.0)

    return rows.mapInPandas(score, ", ".join(f"{n} {t}" for n, t in rows.dtypes) + ", score double")


def calibrate(stats: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """The forest, and the score from which documents are rejected.

    The forest is fitted on at most TREES * TREE_ROWS documents within the fixed limits, those whose hashed id is
    smallest. ``labels`` (doc_id, quality 0 or 1) set the threshold, all labelled documents taking part;
    without labels of both kinds only the fixed limits reject.
    """
    usable = stats.filter(~base_failed())
    rows = hashed_sample(usable, "doc_id", TREES * TREE_ROWS, usable.count()).select(*STATISTICS).toPandas()
    forest = IsolationForest.fit(inputs(rows)) if len(rows) else None
    quality = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    labelled = scored(usable.join(quality.filter("quality is not null"), "doc_id"), forest)
    steps = labelled.groupBy("score").agg(
        F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")).toPandas()
    return forest, best_threshold(steps)


def judge(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """One row a document: doc_id, STATISTICS, base_failed, score and kept.

    The statistics are written to ``folder`` once and read for each step. Null texts have no words and
    fail; repeated rows are judged alike; an empty table gives an empty result.
    """
    rule_statistics(docs).write.parquet(folder)
    stats = docs.sparkSession.read.parquet(folder)
    forest, threshold = calibrate(stats, labels)
    return scored(stats, forest).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") < threshold))


def good_documents(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The rows of docs that ``judge`` keeps, with all their columns.

    The texts are measured a second time rather than sent through a shuffle to meet their verdicts.
    """
    rule_statistics(docs).write.parquet(folder)
    forest, threshold = calibrate(docs.sparkSession.read.parquet(folder), labels)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            stats = pd.DataFrame([statistics(t) for t in batch.column("text").to_pylist()], columns=STATISTICS)
            within = (stats.n_words >= MIN_WORDS) & (100 * stats.n_repeat_words <= MAX_REPEAT_PERCENT * stats.n_words)
            usual = np.round(forest.score(inputs(stats)), 3) < threshold if forest else True
            yield batch.filter(pa.array((within & usual).to_numpy(bool)))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, labels, work_dir(spark, "rule-statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
