"""Near-duplicate documents by HyperMinHash signatures, confirmed on their full word shingles.

Each shingle's hash falls into one of REGISTERS buckets, which keeps the smallest value there as its
count of leading zeros and the next few bits. Documents with equal sets are one from here on. Bands
of registers that agree make documents candidates; the share of equal registers, less what chance explains, estimates
their similarity; those that come near the limit are compared on all their shingles.

Within a band, documents are compared with the first of them only, so a large group of near copies costs
as many comparisons as it has members. Where that leaves a band in several groups, the documents of
different groups are compared block by block inside the tasks, so no link is lost to the shortcut and no
list of pairs is ever written: first by their registers, then, where these are near the limit, by all shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.text import id_and_text, lower_word_bytes, text_slices
from postpulse.operators.components import components
from postpulse.session import work_dir

REGISTERS = 256
#: Sets exactly at the limit may agree in none of the BANDS bands so often: 2 in 10,000. Sets above it do so less often.
BANDS, MISSED = 48, 2e-4
MANTISSA_BITS = 10
#: The buckets in the order in which each register looks for a value: its own, then the others in a fixed random order.
#: TURNS has for each bucket when each register comes to it.
CHOICES = np.random.default_rng(7).random((REGISTERS, REGISTERS))
np.fill_diagonal(CHOICES, -1)
CHOICES = CHOICES.argsort(axis=1)
TURNS = np.ascontiguousarray(CHOICES.argsort(axis=1).T.astype(np.uint8))
#: Two different sets agree in a register by chance about this often.
CHANCE = 2.0 ** -MANTISSA_BITS / 3
#: Pairs are confirmed from so far below the limit: five standard errors of the estimate, and some more for small sets,
#: where two shingles in one bucket weigh.
MARGIN = 0.16
#: A block of documents compared with another one holds about so many shingles; each document counts as LEAST more.
BLOCK, LEAST = 400_000, 400
#: Text taken apart at once; a worker needs some thirty times as much memory.
BYTES_AT_ONCE = 2_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * FACTORS[3]
    x = (x ^ x >> np.uint64(29)) * FACTORS[4]
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of all texts in order, and how many each text has.

    A text with fewer than ``size`` words has them all as one shingle; one without words has none.
    """
    known: dict[bytes, int] = {}
    words = [lower_word_bytes(t) for t in texts]
    for word in set().union(*words):
        known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    counts = np.array([len(w) for w in words], np.int64)
    value = np.fromiter((known[w] for text in words for w in text), np.uint64, int(counts.sum()))
    owner = np.repeat(np.arange(len(texts)), counts)
    shingles = np.zeros(max(len(value) - size + 1, 0), np.uint64)
    for i in range(size):
        shingles = mixed(shingles * FACTORS[0] + value[i:len(shingles) + i] + FACTORS[1])
    inside = owner[:len(shingles)] == owner[size - 1:]
    owners, shingles = owner[:len(shingles)][inside], shingles[inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [int.from_bytes(hashlib.blake2b(b" ".join(words[i]), digest_size=8).digest(), "little") for i in short]
    owners, shingles = np.r_[owners, short], np.r_[shingles, np.array(whole, np.uint64)]
    order = np.lexsort((shingles, owners))
    owners, shingles = owners[order], shingles[order]
    first = np.r_[True, (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])][:len(owners)]
    return shingles[first], np.bincount(owners[first], minlength=len(texts))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of one set that isn't empty.

    A register whose bucket has no shingle takes the value of another bucket, each by an order of its own. So
    the shingles of a small set have about equal shares of the registers, and the estimate is as close as for a large one.
    """
    hashed = mixed(shingles + FACTORS[2])
    bucket = (hashed >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
    rest = mixed(hashed) >> np.uint64(11)
    smallest = np.full(REGISTERS, 1 << 53, np.uint64)
    np.minimum.at(smallest, bucket.astype(np.int64), rest)
    # frexp gives the place of the leading one bit and the bits from there on.
    fraction, exponent = np.frexp(smallest.astype(float))
    value = (53 - exponent) << MANTISSA_BITS | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    filled = np.flatnonzero(smallest < 1 << 53)
    source = CHOICES[np.arange(REGISTERS), TURNS[filled].min(axis=0)]
    return value[source].astype(np.uint16)


def band_places(percent: int) -> np.ndarray:
    """The registers of each band, a fixed choice: as many a band as find sets that share ``percent`` per cent.

    At 85 per cent these are 9, which miss 1.0 in 10,000 such pairs, at 80 per cent 7, which miss 1.6. All bands draw on the
    same registers, so the chance is that of each number of equal registers times that of no band within them.
    """
    share = percent / 100
    chances = [math.comb(REGISTERS, n) * share ** n * (1 - share) ** (REGISTERS - n) for n in range(REGISTERS + 1)]

    def missed(width: int) -> float:
        return sum(c * (1 - math.comb(n, width) / math.comb(REGISTERS, width)) ** BANDS for n, c in enumerate(chances))

    width = next((w for w in range(16, 1, -1) if missed(w) <= MISSED), 1)
    return np.array([np.random.default_rng(band).choice(REGISTERS, width, replace=False) for band in range(BANDS)])


def banded(signed: DataFrame, percent: int) -> DataFrame:
    """doc_id and band, a hash of the registers of each band, from doc_id and registers."""
    chosen = band_places(percent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(1, chosen.shape[1] + 1, dtype=np.uint64) * FACTORS[0]
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                values = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
                keys = mixed(values[:, chosen].astype(np.uint64) + places).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS)), pa.array(mixed(keys).view(np.int64).ravel())], ["doc_id", "band"])

    return signed.select("doc_id", "registers").mapInArrow(cut, "doc_id long, band long")


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (null if it is empty) and the registers of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BYTES_AT_ONCE):
            shingles, counts = shingle_sets(batch.column("text").to_pylist(), size)
            sets = np.split(shingles, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])

    return id_and_text(docs).mapInArrow(sign, "doc_id long, n_shingles long, digest binary, registers binary")


def shingles_of(texts: DataFrame, size: int) -> DataFrame:
    """doc_id and value, the set of shingle hashes of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BYTES_AT_ONCE):
            shingles, counts = shingle_sets(batch.column("text").to_pylist(), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in np.split(shingles, np.cumsum(counts)[:-1])], pa.binary())], ["doc_id", "value"])

    return texts.mapInArrow(cut, "doc_id long, value binary")


def alike_registers(percent: int) -> Callable[[list[bytes], list[bytes]], np.ndarray]:
    """Tells which of two lists of signatures come near the limit, as a matrix."""
    def alike(one: list[bytes], two: list[bytes]) -> np.ndarray:
        left, right = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, REGISTERS) for side in (one, two))
        equal = np.array([(right == row).mean(axis=1) for row in left])
        return (equal - CHANCE) / (1 - CHANCE) >= percent / 100 - MARGIN

    return alike


def alike_sets(percent: int) -> Callable[[list[bytes], list[bytes]], np.ndarray]:
    """Tells which of two lists of shingle sets share ``percent`` per cent of their union or more, as a matrix."""
    def alike(one: list[bytes], two: list[bytes], columns: int = 4096) -> np.ndarray:
        sizes = np.array([len(s) // 8 for s in one + two])
        _, place, uses = np.unique(np.frombuffer(b"".join(one + two), np.uint64), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # A shingle that a single set holds is in no intersection.
        owner, place = owner[uses[place] > 1], (np.cumsum(uses > 1) - 1)[place[uses[place] > 1]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        both = np.zeros((len(one), len(two)), np.float32)
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
            low, high = np.searchsorted(place, [start, start + columns])
            held = np.zeros((len(sizes), columns), np.float32)
            held[owner[low:high], place[low:high] - start] = 1
            both += held[:len(one)] @ held[len(one):].T
        return 100 * both.astype(np.int64) >= percent * (sizes[:len(one), None] + sizes[len(one):] - both.astype(np.int64))

    return alike


def connections(members: DataFrame, values: DataFrame, alike: Callable[[list[bytes], list[bytes]], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect the documents which ``alike`` finds in one group but different components.

    members: group, doc_id, component_id and n_shingles; values: doc_id and value. Groups are cut into blocks, and
    every two blocks of a group meet in one call. A component large enough for blocks of its own isn't
    compared with itself. Of the links found in a call, only enough to connect their documents come out.
    """
    home = ["group", "alone", "home"]
    weight = F.sum(F.col("n_shingles") + LEAST)
    parts = members.groupBy("group", "component_id").agg(weight.alias("weight")).withColumn("alone", F.col("weight") > BLOCK)
    parts = parts.withColumn("home", F.when(F.col("alone"), F.col("component_id")).otherwise(0))
    homes = parts.groupBy(*home).agg(F.ceil(F.sum("weight") / BLOCK).alias("parts"))
    place = F.struct("alone", "home", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"))
    placed = members.join(parts.drop("weight"), ["group", "component_id"]).join(homes, home).select("group", "doc_id", "component_id", place.alias("block")).checkpoint()
    blocks = placed.select("group", "block").distinct()
    one, two = (blocks.withColumnRenamed("block", name) for name in ("one", "two"))
    meetings = one.join(two, "group").filter("one <= two and not (one.alone and two.alone and one.home = two.home)")
    calls = meetings.withColumn("block", F.explode(F.array_distinct(F.array("one", "two"))))
    rows = calls.join(placed, ["group", "block"]).select(
        "group", F.xxhash64("one", "two").alias("call"), (F.col("block") == F.col("one")).alias("left"), (F.col("block") == F.col("two")).alias("right"), "doc_id", "component_id")

    def connect(table: pa.Table) -> pa.Table:
        ids, component, left, right = (table.column(c).to_numpy() for c in ("doc_id", "component_id", "left", "right"))
        left, right = np.flatnonzero(left), np.flatnonzero(right)
        value = table.column("value").to_pylist()
        found = alike([value[i] for i in left], [value[i] for i in right]) & (component[left][:, None] != component[right])
        mark, none = np.arange(len(left)), len(left)
        while True:
            across = np.where(found, mark[:, None], none).min(axis=0)
            lower = np.minimum(mark, np.where(found, across, none).min(axis=1))
            if (lower == mark).all():
                break
            mark = lower
        a, b = np.r_[ids[left], ids[right][across < none]], np.r_[ids[left][mark], ids[left][across[across < none]]]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return rows.join(values, "doc_id").groupBy("group", "call").applyInArrow(connect, "a long, b long")


def similar(pairs: DataFrame, signed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets share at least ``percent`` per cent of their union."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("a_registers", "b_registers"))
            equal = (one == two).mean(axis=1)
            estimate = (equal - CHANCE) / (1 - CHANCE)
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= percent / 100 - MARGIN))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                sides = [batch.column(c).to_pylist() for c in ("a_text", "b_text")]
                distinct = list(dict.fromkeys(sides[0] + sides[1]))
                shingles, counts = shingle_sets(distinct, size)
                sets = dict(zip(distinct, np.split(shingles, np.cumsum(counts)[:-1])))
                keep = []
                for one, two in zip(*sides):
                    both = len(np.intersect1d(sets[one], sets[two], assume_unique=True))
                    keep.append(100 * both >= percent * (len(sets[one]) + len(sets[two]) - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def joined(rows: DataFrame, values: DataFrame, name: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(values.select(F.col("doc_id").alias(side), F.col(name).alias(f"{side}_{name}")), side)
        return rows

    near = joined(pairs, signed, "registers").mapInArrow(likely, "a long, b long").checkpoint()
    ids = near.select("a").union(near.select("b")).distinct().withColumnRenamed("a", "doc_id")
    return joined(near, texts.join(ids, "doc_id"), "text").mapInArrow(confirmed, "a long, b long")


def find(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, a row for each row of docs.

    Documents are linked if their sets of ``size``-word shingles share ``percent`` per cent or more of their union. kept is
    true for the smallest id of each component. Texts without words are null, empty or blank;
    they are linked with nothing. Rows that share a doc_id are one document and are kept together, rows
    without one are kept. ``folder`` takes the signatures.
    """
    spark = docs.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}-checkpoints")
    signatures(docs, size).write.parquet(folder)
    stored = spark.read.parquet(folder)
    firsts = stored.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = stored.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left")
    # Of rows with one id and several texts, each text has a signature; any of them can make a link.
    signed = stored.join(firsts.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]).select("doc_id", "n_shingles", "registers").checkpoint()
    texts = id_and_text(docs).dropDuplicates(["doc_id"])
    bands = banded(signed, percent)

    centres = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).filter("a < last").drop("last")
    shared = bands.join(centres, "band").checkpoint()
    pairs = shared.select("a", F.col("doc_id").alias("b")).filter("a < b").distinct()
    links = similar(pairs, signed, texts, size, percent).checkpoint()

    linked = components(links, f"{folder}-linked").toDF("doc_id", "component_id")
    grouped = shared.select(F.col("band").alias("group"), "doc_id").join(linked, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    apart = grouped.groupBy("group").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("ids"))
    # Many bands hold the same documents; one of them is enough.
    once = apart.filter("low < high and n > 2").groupBy("n", "ids").agg(F.min("group").alias("group")).select("group")
    left = grouped.join(once, "group").join(signed.select("doc_id", "n_shingles"), "doc_id").checkpoint()
    near = components(connections(left, signed.select("doc_id", F.col("registers").alias("value")), alike_registers(percent)), f"{folder}-near").toDF("doc_id", "component_id")
    near = near.withColumnRenamed("component_id", "group").checkpoint()
    sets = shingles_of(texts.join(near.select("doc_id"), "doc_id"), size)
    more = connections(near.join(left.select("doc_id", "component_id", "n_shingles").distinct(), "doc_id"), sets, alike_sets(percent)).checkpoint()

    joined = components(linked.toDF("a", "b").union(more), f"{folder}-joined").toDF("first", "component_id")
    component = F.coalesce("component_id", "first", "doc_id")
    return members.join(joined, "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 per cent or more."""
    return find(spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "signatures"), size=3, percent=85)
