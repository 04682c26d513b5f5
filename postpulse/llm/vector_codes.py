"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Components become whole numbers first, so distances are exact and the same on every machine. A part's squared
distance to an entry is a sum over its positions. At each position only the distinct values of a batch are
compared with the entries; every vector then looks its differences up by the number of its value and adds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import work_dir

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Whole numbers are held within this size, so that squared distances fit in 64 bits.
LARGEST = 2 ** 26
#: Vectors looked up together; their distances to all entries of a part stay in the processor's cache.
ROWS_AT_ONCE = 1024
#: A label's total is joined in so many copies, so that a label of very many vectors is shared out.
LABEL_COPIES = 16


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of values, the index of the nearest entry (the lowest of equals) and its squared distance."""
    tables, codes = [], []
    for column, own in zip(values.T, entries.T):
        distinct, code = np.unique(column, return_inverse=True)
        tables.append((distinct[:, None] - own) ** 2)
        codes.append(code)
    if sum(int(t.max()) for t in tables) < 2 ** 31:
        tables = [t.astype(np.int32) for t in tables]
    index, distance = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
    for start in range(0, len(values), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        total = tables[0][codes[0][rows]]
        for table, code in zip(tables[1:], codes[1:]):
            total += table[code[rows]]
        index[rows] = total.argmin(axis=1)
        distance[rows] = np.take_along_axis(total, index[rows, None], axis=1)[:, 0]
    return index, distance


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The equally long lists of column ``vector`` as rows."""
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def whole_numbers(vectors: DataFrame, folder: str) -> DataFrame:
    """Writes and rereads vec_id, label and vector (whole numbers) of the vectors that take part.

    Left out are rows without an id, null vectors, those with null or non-finite components, and
    those that don't have the usual number of components.
    """
    held = lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LARGEST)), F.lit(-LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad)
    sound.withColumn("vector", F.transform("vector", held)).write.parquet(folder)
    written = vectors.sparkSession.read.parquet(folder)
    sizes = written.groupBy(F.size("vector").alias("n")).count()
    usual = sizes.orderBy(F.desc("count"), "n").first()
    return written.filter(F.size("vector") == (usual.n if usual else 0))


def improve(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    cuts = np.cumsum([book.shape[1] for book in books])[:-1]
    width = max(book.shape[1] for book in books)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), len(books[0])), np.int64)
        totals = np.zeros((*counts.shape, width), np.int64)
        for batch in batches:
            for number, (values, book) in enumerate(zip(np.split(matrix(batch), cuts, axis=1), books)):
                index, _ = nearest_entries(values, book)
                order = np.argsort(index, kind="stable")
                used, first = np.unique(index[order], return_index=True)
                totals[number, used, :values.shape[1]] += np.add.reduceat(values[order], first, axis=0)
                counts[number] += np.bincount(index, minlength=len(book))
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    added = rows.select("vector").mapInArrow(sums, ", ".join(f"{name} long" for name in names))
    better = [book.copy() for book in books]
    for part, entry, n, *total in added.groupBy("part", "entry").agg(*[F.sum(name) for name in names[2:]]).collect():
        better[part][entry] = np.array(total[:books[part].shape[1]]) // n
    return better


def encode(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of vectors (columns vec_id, embedding, label) and the codebook of each part.

    The codes have vec_id, label, code (an entry's index in two hex digits for each part) and error (the squared
    distances to the chosen entries). Codebooks start as the vectors with the smallest ids. See ``whole_numbers``
    for the rows left out; repeated rows each get a code. If the components can't be cut into equal parts, the first
    parts are one longer; a vector shorter than that has fewer parts. An empty table gives no codes. folder is a new shared one for the whole numbers.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an index has two hex digits: use 1 to 256 entries")
    rows = whole_numbers(vectors, folder)
    first = [r.vector for r in rows.orderBy("vec_id", "vector").select("vector").limit(entries).collect()]
    books = [b for b in np.array_split(np.array(first, np.int64), parts, axis=1) if b.size] if first else []
    for _ in range(rounds if first else 0):
        books = improve(rows, books)
    cuts = np.cumsum([book.shape[1] for book in books])[:-1]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(v, b) for v, b in zip(np.split(matrix(batch), cuts, axis=1), books)]
            digits = np.column_stack([index for index, _ in found]).astype(np.uint8).tobytes().hex()
            step = 2 * len(found)
            code = [digits[i:i + step] for i in range(0, len(digits), step)]
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(codes, f"vec_id long, label {label}, code string, error long"), books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds label_error: the error summed over all vectors of the same label, those without one together."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))))
    same = F.col("label").eqNullSafe(F.col("of")) & (F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_COPIES)) == F.col("copy"))
    return codes.join(totals, same).drop("of", "copy")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors."""
    codes, books = encode(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), work_dir(spark, "whole-vectors"))
    folder = work_dir(spark, "vector-codes")
    codes.write.parquet(folder)
    return with_label_error(spark.read.parquet(folder)).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
