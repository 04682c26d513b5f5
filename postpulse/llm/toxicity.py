"""Toxicity scores from a classifier that ignores which group a text mentions.

A text's features are its words and the beginnings of its words. The classifier is a logistic
regression with two penalties: the usual one on large weights, and one on the change of a
text's score when its identity terms are swapped for others. The second keeps neutral mentions of a
group, which toxic texts may hold more often, from raising the score.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.text import hashed_sample, id_and_text, remainder, text_slices

#: Neutral names of groups; each is swapped for the next one of its line.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab", "african"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["disabled", "deaf", "blind", "elderly"],
]
SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 6)
#: The classifier is fitted on at most so many labelled rows of each class.
MAX_ROWS = 8_000
#: Texts whose features are counted together.
ROWS_AT_ONCE = 500
MIN_ROWS, MIN_Z = 4, 3.0
TOXIC_FROM = 0.7


def features(words: set[str]) -> set[str]:
    """The words and, marked by a star, the beginnings of longer ones."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n and w not in SWAP} for n in PREFIXES))


def words_of(text: str | None) -> set[str]:
    return set(LETTERS.findall(text.lower())) if text else set()


@dataclass
class Classifier:
    index: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, words: set[str]) -> float:
        found = [self.index[f] for f in features(words) if f in self.index]
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.bias, -30, 30))))


class Ones:
    """A matrix of ones and zeros, given as the columns with a one of each row."""

    def __init__(self, rows: list[list[int]], columns: int):
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.array([c for r in rows for c in r], np.int64)
        order = np.argsort(self.column, kind="stable")
        self.row = row[order]
        self.used = [np.unique(places, return_index=True) for places in (row, self.column[order])]
        self.shape = len(rows), columns

    def _added(self, values: np.ndarray, axis: int) -> np.ndarray:
        out, (places, starts) = np.zeros(self.shape[axis]), self.used[axis]
        if len(places):
            out[places] = np.add.reduceat(values, starts)
        return out

    def times(self, values: np.ndarray) -> np.ndarray:
        return self._added(values[self.column], 0)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The transposed matrix times the values."""
        return self._added(values[self.row], 1)


def fit(rows: list[tuple[Collection[str], int]], names: list[str], ridge: float = 2e-3, fairness: float = 1.0, steps: int = 400) -> Classifier:
    """Fits by gradient descent. rows: words of a text and its label, 0 or 1.

    Every row counts so that both classes weigh the same. A text without identity terms has no
    counterfactual and only its label counts.
    """
    index = {f: i for i, f in enumerate(names)}
    label = np.array([y for _, y in rows], float)
    found = [[index[f] for f in features(set(words)) if f in index] for words, _ in rows]
    x = Ones(found, len(names))
    swapped = [i for i, (words, _) in enumerate(rows) if not SWAP.keys().isdisjoint(words)]
    before = Ones([found[i] for i in swapped], len(names))
    after = Ones([[index[f] for f in features({SWAP.get(w, w) for w in rows[i][0]}) if f in index] for i in swapped], len(names))
    share = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    weights, bias, speed, pace = np.zeros(len(names)), 0.0, np.zeros(len(names)), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x.times(weights) + bias, -30, 30))) - label) * share
        slope = x.sums(error) + ridge * weights
        if len(swapped):
            change = fairness * (after.times(weights) - before.times(weights)) / len(swapped)
            slope = slope + after.sums(change) - before.sums(change)
        speed, pace = 0.9 * speed + slope, 0.9 * pace + error.sum()
        weights, bias = weights - 0.3 * speed, bias - 0.3 * pace
    return Classifier(index, weights, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """toxic and text of at most MAX_ROWS labelled documents of each class, those with the smallest hashed ids.

    The ids are chosen first, so only the chosen texts leave their place. labels: doc_id and toxic, 0 or 1; other values
    count as no label, a document labelled both ways is toxic.
    """
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    kinds = [hashed_sample(known.filter(F.col("toxic") == kind), "doc_id", MAX_ROWS, sizes.get(kind, 0)) for kind in (0, 1)]
    return id_and_text(docs).join(F.broadcast(kinds[0].union(kinds[1])), "doc_id").select("toxic", "text")


def train(labelled: DataFrame) -> Classifier | None:
    """Fits the classifier to a bounded sample of texts with toxic 0 or 1; None unless both kinds are there.

    Its features are all those that toxic texts hold more often than others, by the z score of two proportions.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = [sorted(words_of(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    table = labelled.select(F.col("toxic").cast("int"), "text").filter("toxic in (0, 1)").mapInArrow(cut, "toxic int, words array<string>").toArrow()
    label, lists = table["toxic"].to_numpy(), table["words"].combine_chunks()
    n, m = int((label == 1).sum()), int((label == 0).sum())
    if not n or not m:
        return None
    row, coded = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy()), lists.flatten().dictionary_encode()
    word, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    # Each word's features by number, -1 where it has fewer than others.
    index: dict[str, int] = {}
    of_word = np.full((len(distinct), 1 + len(PREFIXES)), -1)
    for i, w in enumerate(distinct):
        own = [index.setdefault(f, len(index)) for f in features({w})]
        of_word[i, :len(own)] = own
    # Some rows at a time: a feature counts once per text, whatever the number of words that have it.
    p, q = np.zeros(len(index)), np.zeros(len(index))
    for start in range(0, len(label), ROWS_AT_ONCE):
        first, last = np.searchsorted(row, [start, start + ROWS_AT_ONCE])
        numbers = of_word[word[first:last]]
        held = np.unique((row[first:last, None] * len(index) + numbers)[numbers >= 0])
        for count, kind in ((p, 1), (q, 0)):
            count += np.bincount(held[label[held // len(index)] == kind] % len(index), minlength=len(index))
    pooled = (p + q + 1) / (n + m + 2)
    z = (p / n - q / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    chosen = np.append((p + q >= MIN_ROWS) & (z > MIN_Z), False)
    names = sorted(f for f, i in index.items() if chosen[i])
    useful = chosen[of_word].any(axis=1) | np.isin(distinct, list(SWAP))
    kept: list[list[str]] = [[] for _ in label]
    for r, w in zip(row[useful[word]].tolist(), word[useful[word]].tolist()):
        kept[r].append(distinct[w])
    del table, lists, coded, row, word
    # Sorted, so that the weights don't depend on the order in which rows arrive.
    rows = sorted(zip(kept, label.tolist()), key=lambda r: (r[1], sorted(r[0])))
    return fit(rows, list(dict.fromkeys([*names, *SWAP])))


def toxicity(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM) of every row's whole text.

    Null and empty texts get the score of a text without known words, without a classifier
    every score is 0; repeated rows each keep theirs.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = [classifier.score(words_of(t)) if classifier else 0.0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = id_and_text(docs).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = remainder("doc_id", 3) == 1
    classifier = train(labelled_sample(docs, labels.filter(~held_out)))
    return toxicity(docs, classifier).withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")
