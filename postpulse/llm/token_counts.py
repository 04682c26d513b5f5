"""Token counts by rank-synchronous merging of symbol arrays.

Counting needs no ids in order, only how many symbols are left after byte-pair merging. The
distinct pre-tokens of a batch of texts lie one after another in one symbol array. Each round
looks up the rank of every neighbouring pair, takes the lowest of each sequence, and merges it
in all sequences at once. Sequences without a known pair leave the array, so few
rounds are needed and all work is array arithmetic.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postpulse.llm.text import id_and_text, text_slices
from postpulse.llm.tokenizing import tokenizer_path

NO_RANK = np.iinfo(np.int64).max


class MergeTable:
    """Ranks and results of a tokenizer's merges, for lookup by arrays of symbol pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.symbols: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self.symbols[a] << 32 | self.symbols[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([self.symbols[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def start(self, pre_token: str) -> list[int]:
        """One symbol a character, the last with the end-of-word suffix; unknown ones drop out."""
        marked = [*pre_token[:-1], pre_token[-1] + self.suffix]
        return [self.symbols[s] for s in marked if s in self.symbols]

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """How many symbols each pre-token has once no merge applies."""
        rows = [self.start(p) for p in pre_tokens]
        counts = np.array([len(r) for r in rows], np.int64)
        owner = np.repeat(np.arange(len(rows)), counts)
        symbols = np.array([s for r in rows for s in r], np.int64)
        while len(symbols) > 1:
            inside = owner[:-1] == owner[1:]
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1][inside] = self.rank(symbols[:-1][inside], symbols[1:][inside])
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(ranks, first), lengths)
            hit = np.flatnonzero((ranks == lowest) & (lowest != NO_RANK))
            if not len(hit):
                break
            # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
            run = np.cumsum(np.r_[True, np.diff(hit) != 1])
            place = np.arange(len(hit)) - np.searchsorted(run, run)
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            keep = lowest != NO_RANK
            keep[hit + 1] = False
            np.subtract.at(counts, owner[hit], 1)
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts tokens of texts as the tokenizer's library would give them.

    Texts are cut at white space first and each distinct word is counted once; max_words bounds
    how many counts are remembered. Special strings inside a text count as one token each.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        self.library = Tokenizer.from_file(path)
        self.merges = MergeTable(path)
        specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self.max_words = max_words
        self.known: dict[str, int] = {}

    def _pre_tokens(self, word: str) -> list[str]:
        if self.library.normalizer:
            word = self.library.normalizer.normalize_str(word)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(word) if p]

    def _learn(self, words: list[str]) -> None:
        cut = [[p for part in self.special.split(w) for p in self._pre_tokens(part)] for w in words]
        distinct = list(set().union(*cut)) if cut else []
        size = dict(zip(distinct, self.merges.count(distinct).tolist()))
        for word, parts in zip(words, cut):
            self.known[word] = sum(map(size.__getitem__, parts)) + len(self.special.findall(word))

    def count(self, texts: Iterable[str | None]) -> list[int]:
        cut = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        if len(self.known) > self.max_words:
            self.known = {}
        self._learn(list(set().union(*cut).difference(self.known)))
        known = self.known.__getitem__
        return [sum(map(known, words)) for words in cut]


def token_counts(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    The tokenizer must drop white space, as word-level ones do. A null or empty text has no
    bytes and no tokens; repeated rows and null ids each keep their row.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(path)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            tokens = counter.count(texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(t.encode("utf-8", "surrogatepass")) if t else 0 for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

    return id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, tokenizer_path("word_bpe_49k.json"), limit=2048)
