"""Packing documents into as few fixed-length sequences as possible.

How many pieces there are of each length is all that matters for the number of sequences. So the
lengths are packed, not the documents: a linear program over the ways to fill one sequence (configurations) says how
often to use each. It is solved by multiplicative weights: every length has a price, a knapsack finds the configurations worth
most, and the prices of the lengths they hold fall. One table of the knapsack gives the best configuration around each
length, so all lengths advance together. Uses are whole numbers and never exceed the pieces left; the few pieces that the program can't
place are filled in greedily. Then every piece looks up its place by its length and its rank among its equals.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.text import id_and_text, text_slices
from postpulse.llm.tokenizing import shared_tokenizer, tokenizer_path
from postpulse.session import work_dir

#: How fast the price of a length falls as its pieces are placed, and how much more the longest lengths are worth for their size.
#: Both are smaller than the worth of one free place, so that they only choose among equally full configurations.
PRICE_FALL, LONG_PREMIUM = 1e-4, 1e-4


def knapsack(worth: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, list[int]]:
    """For each room up to ``size``: the most that lengths, with repeats, can be worth in it, and one of those lengths (or 0)."""
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    ends = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(int(lengths[0]), size + 1):
        gain = worth[:ends[room]] + best[room - lengths[:ends[room]]]
        at = gain.argmax()
        best[room], choice[room] = gain[at], lengths[at]
    return best, choice.tolist()


def fullest(counts: np.ndarray) -> list[int]:
    """One sequence filled greedily: always the longest length left that still fits."""
    room, found, left = len(counts) - 1, [], counts.copy()
    while room > 0 and len(fits := np.flatnonzero(left[:room + 1])):
        found.append(int(fits[-1]))
        left[fits[-1]] -= 1
        room -= found[-1]
    return found


def program(counts: np.ndarray) -> tuple[list[tuple[int, list[int]]], np.ndarray]:
    """Configurations with their numbers of uses, and how many pieces of each length they leave.

    Each round uses every configuration that is worth the most, give or take one free place, as often as pieces are left for it. It ends
    when no such configuration can be used once more.
    """
    size, left, found = len(counts) - 1, counts.tolist(), []
    share = np.arange(size + 1) / size
    fallen = np.zeros(size + 1)
    while lengths := [n for n, many in enumerate(left) if many]:
        at = np.array(lengths)
        price = (share * (1 + LONG_PREMIUM * share) * np.exp(fallen - fallen[at].max()))[at]
        best, choice = knapsack(price, at, size)
        worth = price + best[size - at]
        before = np.array(left)
        for length in at[worth >= worth.max() - 1 / size][::-1].tolist():
            config, room = Counter([length]), size - length
            while room and choice[room]:
                config[choice[room]] += 1
                room -= choice[room]
            times = min(left[n] // held for n, held in config.items())
            if times:
                found.append((times, list(config.elements())))
                for n, held in config.items():
                    left[n] -= times * held
        placed = before - left
        if not placed.any():
            break
        fallen -= PRICE_FALL * placed / np.maximum(before, 1)
    return found, np.array(left)


def configurations(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """How often to use which configuration so that they hold exactly ``counts`` pieces of each length.

    counts[n] is the number of pieces of length n, up to the length of a sequence. The work depends on that length and hardly
    on the number of pieces.
    """
    found, left = program(counts)
    while left.any():
        config = fullest(left)
        held = np.bincount(config, minlength=len(left))
        times = int((left[held > 0] // held[held > 0]).min())
        found.append((times, config))
        left = left - times * held
    return found


def places(found: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For each length in order, which ranks (from ``rank``) go to which sequences (from ``sequence``) at which offset."""
    rows, sequence = [], 0
    for times, config in found:
        offset = 0
        for length in config:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    length, times, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    through = np.cumsum(times)
    start = through - times
    rank = start - start[np.searchsorted(length, length)] if len(length) else start
    return {"length": length, "rank": rank, "sequence": first, "offset": offset}


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The documents' ids cut into pieces of at most ``size``, of which only the first may be shorter.

    part and rank number the pieces of one length that a task has made.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, seen = shared_tokenizer(tokenizer), end_id.to_bytes(4, "little"), np.zeros(size + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches, 2_000_000):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                stops = range((n - 1) % size + 1, n + 1, size)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), part, int(seen[length])))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return id_and_text(docs).mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def pack(docs: DataFrame, folder: str, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """One row a piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Null and empty texts are their end id alone; repeated rows are packed each. ``folder`` takes the pieces, without their ids, before
    they are placed.
    """
    spark = docs.sparkSession
    pieces(docs, tokenizer, end_id, size).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # At most ``size`` rows a task, and ``size`` rows in all.
    made = stored.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = made.select("length", "part", F.coalesce(before, F.lit(0)).alias("first"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in made.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table = places(configurations(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = int(counts.max()) + 1
        keys = table["length"] * shift + table["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy() + batch.column("first").to_numpy()
            at = np.searchsorted(keys, length * shift + rank, side="right") - 1
            sequence = table["sequence"][at] + rank - table["rank"][at]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(table["offset"][at])],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return stored.join(firsts, ["length", "part"]).mapInArrow(
        place, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, work_dir(spark, "pieces"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
