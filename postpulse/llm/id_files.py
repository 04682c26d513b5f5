"""Token ids of a corpus in compressed, checksummed blocks, by adaptive range coding.

Ids are cut into blocks of BLOCK_IDS. Every block starts with fresh models, so any block can be
read alone and a damaged one harms no other. Within a block three orders predict the next id:

* order 2: the id that last followed the two preceding ids;
* order 1: the id that last followed the preceding id;
* order 0: the distribution of the ids seen so far, renewed each time the block has doubled;
* an id that none of them has is coded with equal chances.

How far each order is trusted is itself learned: adaptive chances that an order is right, kept
under two contexts (confidence of orders 1 and 2; outcome of the last two ids), are averaged. The mixed chances drive a range coder.

Blocks don't depend on one another, so numpy codes a whole frame of them in step: position 0 of
every block, then position 1, and so on. A frame holds whole documents; a table of frames is a
Parquet folder that any Spark storage can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.llm.text import id_and_text, text_slices
from postpulse.llm.tokenizing import shared_tokenizer, tokenizer_path
from postpulse.session import work_dir

BLOCK_IDS = 2048
FRAME_IDS = 1024 * BLOCK_IDS
FIRST_RENEWAL = 64
SLOTS = 1024
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
ID_BITS = 16
FRAME_SCHEMA = ("part long, frame long, part_start long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "block_words array<int>, block_crc32 array<long>, payload binary")

# The four outcomes are: new id, order 0, order 1, order 2. Three bounds part them; one number holds all three, FIELD bits each.
FIELD = np.uint64(20)
FIELDS = np.uint64(20) * np.arange(3, dtype=np.uint64)
START = np.bitwise_or.reduce(np.array([20000, 50000, 59000], np.uint64) << FIELDS)
# The contexts that trust is kept under learn by a 16th and by a 32nd of the way to what would have been right.
RATES = np.array([[4], [5]], np.uint64)
KEPT = np.array([[np.bitwise_or.reduce(np.uint64((1 << 16 - r) - 1) << FIELDS)] for r in (4, 5)], np.uint64)
# By context and outcome: that part of the right bounds. They differ by one at least, so that no outcome loses all its chances.
TARGET = np.array([[np.bitwise_or.reduce(np.array([i + ((1 << 16 - r) - 4 if outcome < i else 0) for i in (1, 2, 3)], np.uint64) << FIELDS)
                    for outcome in range(4)] for r in (4, 5)], np.uint64)
# How a slot changes by its confidence, if the id was another (first 16) or the predicted one.
CHANGE = np.array([*(-(c + 1 >> 1) for c in range(16)), *[1] * 15, 0], np.int32)
#: Where checksums start, so that a payload of another coder counts as damaged. Raise it with every change of the coder.
CODER = 2
#: The bounds lie in 0 .. 2 ** CHANCE_BITS.
CHANCE_BITS = np.uint64(17)


class Models:
    """The predictors of many blocks, advanced together by one id a block.

    Tables of all blocks lie in one array; ``lane * size`` is where each block's part begins. Orders 1 and 2 share
    an array, and so do the two contexts of trust, because numpy is faster with few long rows.
    """

    def __init__(self, blocks: int):
        lane = np.arange(blocks)
        # A slot holds the predicted id and, in its low four bits, how often it was right in a row.
        self.after = np.zeros(2 * blocks * SLOTS, np.int32)
        self.slots_from = np.array([lane, lane + blocks]) * SLOTS
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)
        self.outcomes = np.zeros(blocks, np.int64)
        self.trust = np.full(blocks * (64 + 16), START)
        self.trust_from = np.array([lane * 64, blocks * 64 + lane * 16])
        self.bounds = np.zeros((5, blocks), np.uint64)
        self.bounds[4] = 1 << int(CHANCE_BITS)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predicted ids of orders 1 and 2, and the bounds of the four outcomes."""
        mixed = self.last * 40503
        self.slots = np.array([mixed >> 4, mixed + self.before * 30011 >> 3])
        self.slots &= SLOTS - 1
        self.slots += self.slots_from
        self.entries = self.after.take(self.slots)
        self.confidence = self.entries & 15
        one, two = self.confidence >> 1
        self.contexts = np.array([one * 8 + two, self.outcomes])
        self.contexts += self.trust_from
        self.chances = self.trust.take(self.contexts)
        both = self.chances[0] + self.chances[1]  # twice the mean
        np.bitwise_and(both, 0xFFFFF, out=self.bounds[1])
        np.right_shift(both, FIELDS[2], out=self.bounds[3])
        both >>= FIELD
        np.bitwise_and(both, 0xFFFFF, out=self.bounds[2])
        return *(self.entries >> 4), self.bounds

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        self.chances -= self.chances >> RATES & KEPT
        self.chances += TARGET.take(outcome, axis=1)
        self.trust[self.contexts] = self.chances
        new = (ids << 4).astype(np.int32)
        right = (self.entries ^ new) < 16
        changed = self.entries + CHANGE.take(self.confidence + (right.view(np.int8) << 4))
        self.after[self.slots] = np.where(right | (self.confidence > 1), changed, new)
        self.outcomes = (self.outcomes << 2 | outcome) & 15
        self.before, self.last = self.last, ids


class SeenIds:
    """Order 0: the ids of each block so far, sorted, as of the last doubling."""

    def __init__(self, history: np.ndarray):
        self.size = history.shape[1]
        self.bits = np.uint64(self.size.bit_length() - 1)
        self.ids = np.sort(history.astype(np.uint16), axis=1)
        change = np.ones((len(history), self.size + 1), bool)
        change[:, 1:-1] = self.ids[:, 1:] != self.ids[:, :-1]
        place = np.arange(self.size + 1)
        self.start = np.maximum.accumulate(np.where(change, place, 0), axis=1)[:, :-1].astype(np.uint16)
        following = np.where(change, place, self.size)[:, ::-1]
        self.end = np.minimum.accumulate(following, axis=1)[:, ::-1][:, 1:].astype(np.uint16)

    def runs(self) -> np.ndarray:
        """For each place of each block in one number: its id, where the run of that id starts and how long it is."""
        return (self.ids.astype(np.uint64) << WORD | self.start.astype(np.uint64) << np.uint64(16) | self.end - self.start).ravel()

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ids (blocks by positions) lie in the sorted row of their block, and if they do."""
        lane = np.arange(len(ids))[:, None] << ID_BITS
        at = np.searchsorted((self.ids + lane).ravel(), (ids + lane).ravel()).reshape(ids.shape)
        at -= np.arange(len(ids))[:, None] * self.size
        inside = np.minimum(at, self.size - 1)
        return inside, (at < self.size) & (np.take_along_axis(self.ids, inside, 1) == ids)


def _rows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids as one row a block, padded with 0, and the length of each block."""
    blocks = -(-len(ids) // BLOCK_IDS)
    rows = np.zeros((blocks, BLOCK_IDS), np.int64)
    rows.ravel()[:len(ids)] = ids
    return rows, np.minimum(len(ids) - np.arange(blocks) * BLOCK_IDS, BLOCK_IDS)


def _renewals(longest: int) -> list[tuple[int, int]]:
    starts = [0]
    while max(starts[-1] * 2, FIRST_RENEWAL) < longest:
        starts.append(max(starts[-1] * 2, FIRST_RENEWAL))
    return list(zip(starts, [*starts[1:], longest]))


def encode_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Codes ids below 65,536. Returns the payload and each block's 32-bit words and crc32."""
    if not len(ids):
        return b"", np.zeros(0, np.int32), np.zeros(0, np.int64)
    if ids.max() >= 1 << ID_BITS:
        raise ValueError(f"token ids must be below {1 << ID_BITS}")
    rows, lengths = _rows(ids)
    blocks, longest = len(rows), int(lengths[0])
    models, lane, columns = Models(blocks), np.arange(blocks), rows.T.copy()
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 0xFFFFFFFFFFFFFFFF, np.uint64)
    out = np.zeros((blocks, longest + 4), np.uint32)
    size = np.zeros(blocks, np.int64)

    def advance(offset: np.ndarray, width: np.ndarray) -> None:
        """Narrows the range to [offset, offset + width) and carries into words already out."""
        nonlocal low, span
        moved = low + offset
        carry = np.flatnonzero(moved < low)
        low, span = moved, width
        behind = size[carry] - 1
        while len(carry):
            out[carry, behind] += np.uint32(1)
            again = out[carry, behind] == 0
            carry, behind = carry[again], behind[again] - 1

    for start, end in _renewals(longest):
        seen = SeenIds(rows[:, :start]) if start else None
        if seen:
            at, known = seen.find(rows[:, start:end])
            first = np.take_along_axis(seen.start, at, 1).astype(np.uint64).T.copy()
            width = np.take_along_axis(seen.end, at, 1).astype(np.uint64).T.copy() - first
            known = known.T.astype(np.int64)
        for position in range(start, end):
            if position == lengths[-1]:  # the last block is the only one that may be shorter
                short = low[-1], span[-1], size[-1]
            one, two, bounds = models.predict()
            current = columns[position]
            outcome = np.where(two == current, 3, np.where(one == current, 2, known[position - start] if seen else 0))
            at_bound = outcome * blocks + lane
            lower = bounds.take(at_bound)
            unit = span >> CHANCE_BITS
            offset, part = unit * lower, unit * (bounds.take(at_bound + blocks) - lower)
            # Orders 1 and 2 name one id; a new id is one of 65,536 and an old one a run of the seen.
            for kind, bits, place, count in ((0, np.uint64(ID_BITS), current, None), (1, seen and seen.bits, seen and first[position - start], seen and width[position - start])):
                chosen = np.flatnonzero(outcome == kind)
                if len(chosen):
                    unit = part[chosen] >> bits
                    offset[chosen] += unit * place[chosen].astype(np.uint64)
                    part[chosen] = unit if count is None else unit * count[chosen]
            advance(offset, part)
            full = np.flatnonzero(span <= LOW_WORD)
            out[full, size[full]] = low[full] >> WORD
            size[full] += 1
            low[full] <<= WORD
            span[full] <<= WORD
            models.learn(current, outcome)
    if lengths[-1] < longest:
        low[-1], span[-1], size[-1] = short
    for shift in (WORD, np.uint64(0)):
        out[lane, size] = low >> shift & LOW_WORD
        size += 1
    parts = [out[i, :n].tobytes() for i, n in enumerate(size.tolist())]
    return b"".join(parts), size.astype(np.int32), np.array([zlib.crc32(p, CODER) for p in parts], np.int64)


def decode_ids(payload: bytes, words: np.ndarray, crc32: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that encode_ids was given. Raises ValueError if a block doesn't match its crc32."""
    if not n_ids:
        return np.zeros(0, np.uint32)
    rows, lengths = _rows(np.zeros(n_ids, np.int64))
    blocks, longest = len(rows), int(lengths[0])
    code = np.zeros((blocks, int(max(words)) + 4), np.uint32)
    at = 0
    for i, n in enumerate(np.asarray(words).tolist()):
        part = payload[at:at + 4 * n]
        if zlib.crc32(part, CODER) != crc32[i]:
            raise ValueError(f"block {i} is damaged")
        code[i, :n] = np.frombuffer(part, np.uint32)
        at += 4 * n
    models, lane = Models(blocks), np.arange(blocks)
    value = code[:, 0].astype(np.uint64) << WORD | code[:, 1]
    span, size = np.full(blocks, 0xFFFFFFFFFFFFFFFF, np.uint64), np.full(blocks, 2)
    for start, end in _renewals(longest):
        seen = SeenIds(rows[:, :start]) if start else None
        runs = seen and seen.runs()
        for position in range(start, end):
            one, two, bounds = models.predict()
            edges = bounds * (span >> CHANCE_BITS)
            above = (value >= edges[1:4]).view(np.int8)
            outcome = (above[0] + above[1] + above[2]).astype(np.int64)
            at_bound = outcome * blocks + lane
            lower = edges.take(at_bound)
            value = value - lower
            part = edges.take(at_bound + blocks) - lower
            current = np.where(outcome == 3, two, one)
            fresh = np.flatnonzero(outcome == 0)
            if len(fresh):
                unit, place = part.take(fresh) >> np.uint64(ID_BITS), value.take(fresh)
                found = np.minimum(place // np.maximum(unit, np.uint64(1)), np.uint64(65535))
                current[fresh] = found
                value[fresh] = place - found * unit
                part[fresh] = unit
            if seen:
                old = np.flatnonzero(outcome == 1)
                unit, place = part.take(old) >> seen.bits, value.take(old)
                found = np.minimum(place // np.maximum(unit, np.uint64(1)), np.uint64(seen.size - 1)).astype(np.int64)
                run = runs.take(old * seen.size + found)
                current[old] = run >> WORD
                value[old] = place - (run >> np.uint64(16) & np.uint64(0xFFFF)) * unit
                part[old] = (run & np.uint64(0xFFFF)) * unit
            span = part
            full = np.flatnonzero(span <= LOW_WORD)
            value[full] = value[full] << WORD | code[full, np.minimum(size[full], code.shape[1] - 1)]
            size[full] += 1
            span[full] <<= WORD
            rows[:, position] = current
            models.learn(current, outcome)
    return rows.ravel()[:n_ids].astype(np.uint32)


def write_id_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes every text, appends end_id to each, and writes the ids in ascending doc_id order.

    A null or empty text has just the end id. Repeated doc_ids keep a row each, in no fixed
    order among themselves; null ids come first. An empty table gives an empty folder of frames.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_tokenizer(tokenizer)
        part = TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        doc_ids, ids, size, before, number = [], [], 0, 0, 0

        def frame() -> pa.RecordBatch:
            payload, block_words, crc32 = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            row = (part, number, before, size // 4, doc_ids, [len(i) // 4 for i in ids], block_words, crc32, payload)
            names = [c.split()[0] for c in FRAME_SCHEMA.split(", ")]
            types = [*[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2, pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in text_slices(batches, 2_000_000):
            new = [i + end for i in words.encode(batch.column("text").to_pylist())]
            ids += new
            doc_ids += batch.column("doc_id").to_pylist()
            size += sum(map(len, new))
            if size >= 4 * FRAME_IDS:
                yield frame()
                before, number = before + size // 4, number + 1
                doc_ids, ids, size = [], [], 0
        if ids:
            yield frame()

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, FRAME_SCHEMA).write.option("compression", "uncompressed").parquet(folder)


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian, 4 bytes each) of every document."""
    files = spark.read.schema(FRAME_SCHEMA).parquet(folder)
    # One row for each task that wrote, however large the corpus.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    through = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    starts = parts.select("part", (through - F.col("part_ids")).alias("files_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                words, crc32 = row["block_words"].values.to_numpy(), row["block_crc32"].values.to_numpy()
                ids = decode_ids(row["payload"].as_py(), words, crc32, row["n_ids"].as_py())
                lengths = row["doc_lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                offsets = pa.array(np.r_[0, ends] * 4, pa.int64())
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)])
                start = row["files_start"].as_py() + row["part_start"].as_py()
                yield pa.RecordBatch.from_pydict({"doc_id": row["doc_ids"].values, "start": pa.array(start + ends - lengths), "ids": data.cast(pa.binary())})

    return files.join(F.broadcast(starts), "part").mapInArrow(documents, "doc_id long, start long, ids binary")


def document_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents as files, reads them back and sums up each document."""
    folder = work_dir(spark, "token-ids")
    write_id_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_id_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
