"""Words of a text and column helpers shared by the corpus operators.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_bytes(text: str | None) -> list[bytes]:
    """The words in order, as UTF-8. ``bytes.split`` cuts at exactly the six separators."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def lower_word_bytes(text: str | None) -> list[bytes]:
    """The words with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def remainder(id_column: str, divisor: int) -> Column:
    """A stable split of rows into folds: crc32 of the id written as text, modulo the divisor."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % divisor


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns most operators read, so that no others are scanned or clash."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def hashed_sample(rows: DataFrame, id_column: str, size: int, n: int) -> DataFrame:
    """Of n rows, the ``size`` whose hashed ids are smallest.

    A sorted limit alone takes that many from every task; the bound on the hash leaves about
    twice ``size`` from all tasks together, however many there are.
    """
    hashed = F.xxhash64(id_column)
    if n > 2 * size:
        rows = rows.filter(hashed < 2 * size * 2 ** 64 // n - 2 ** 63)
    return rows.orderBy(hashed, id_column).limit(size)


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in order, about max_bytes of text at a time, a single longer text alone.

    A batch has a fixed number of rows, whatever their length; this keeps a Python worker's
    memory even when texts are long.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
