"""Best documents for each query text by matching terms, found with bit-sliced signatures.

The index has no postings. Each document has a signature, a set of bits that its terms switch on. Signatures are stored
by slices: one bitmap for each bit, with a place for every document of a segment. ANDing a term's slices shows which
documents may hold it; other terms may have switched on the same bits, so this finds too many but misses none. A document's
signature also tells whether a term occurs at least 2, 3, 4... times.

Adding up, over a query's terms, the most that such an occurrence can be worth gives an upper bound of each document's score.
The documents with the highest bounds are scored exactly first. Whatever has a bound below the last of the best
scores among these is excluded; the texts of all others are scored exactly.

Texts stay where they are read. The documents left over are marked in a bitmap that every task gets, so what moves is at most
a byte for each document, however many are left.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.text import id_and_text, text_slices
from postpulse.session import work_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Any character below U+0080 but digits and letters becomes a space, A-Z become small.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BITS_PER_KEY, SLICES_PER_KEY, SMALLEST = 16, 6, 64
#: Numbers of occurrences that a signature tells apart.
LEVELS = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64)
SCORES = "query long, doc_id long, score long"
#: Queries and documents compared at once.
QUERIES_AT_ONCE, DOCUMENTS_AT_ONCE = 500, 1024
#: Text taken apart at once; a worker needs some twenty times as much memory.
BYTES_AT_ONCE = 2_000_000
#: For each document wanted, so many with the highest bounds are scored to find what a document must reach.
TRIED = 2
#: Bits of the bitmap that marks documents: so many for each document, up to a limit beyond which more share a bit.
MARKS_PER_DOCUMENT, MOST_MARKS, MARKS_PER_ROW = 8, 1 << 28, 1 << 15
#: What rounding may take from a bound, at most.
ROUNDING = 1e-4


def terms(text: str | None) -> list[bytes]:
    """The terms in order, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


def term_hashes(found: pa.BinaryArray) -> np.ndarray:
    """A 64-bit number for each term: its bytes times powers of an odd number, added up."""
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset:found.offset + len(found) + 1]
    data = np.frombuffer(found.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(found) else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    powers = np.cumprod(np.full(sizes.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    return np.add.reduceat(powers[place] * (data + np.uint64(1)), offsets[:-1] - offsets[0]) if len(data) else np.zeros(0, np.uint64)


def slice_numbers(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The slices, out of width, that stand for a term occurring at least LEVELS[level] times: a row for each term."""
    first = (hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    low, high = first & np.uint64(0xFFFFFFFF), (first >> np.uint64(32)) | np.uint64(1)
    return ((low[:, None] + high[:, None] * np.arange(SLICES_PER_KEY, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def segments(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
    """Index rows of some documents: one for each size of signature, with the number of documents each term occurs in."""
    counted = [Counter(terms(t)) for t in texts]
    sizes = np.array([len(c) for c in counted], np.int64)
    words = pa.array(chain.from_iterable(counted), pa.binary()).dictionary_encode()
    word = words.indices.to_numpy()
    times = np.fromiter(chain.from_iterable(c.values() for c in counted), np.int64, len(word))
    doc = np.repeat(np.arange(len(counted)), sizes)
    lengths = np.bincount(doc, times, len(counted)).astype(np.int64)
    hashes = term_hashes(words.dictionary)
    often = [np.flatnonzero(times >= least) for least in LEVELS]
    keys = sum(np.bincount(doc[pairs], minlength=len(counted)) for pairs in often)
    width = BITS_PER_KEY * 2 ** np.ceil(np.log2(np.maximum(keys, SMALLEST))).astype(np.int64)
    for own in np.unique(width[sizes > 0]).tolist():
        members = np.flatnonzero((width == own) & (sizes > 0))
        place = np.full(len(counted), -1)
        place[members] = np.arange(len(members))
        bits = np.zeros((own, len(members)), bool)
        for level, pairs in enumerate(often):
            mine = pairs[place[doc[pairs]] >= 0]
            bits[slice_numbers(hashes[word[mine]], level, own), place[doc[mine], None]] = True
        holders = np.bincount(word[place[doc] >= 0], minlength=len(words.dictionary))
        held = np.flatnonzero(holders)
        lists = [ids.take(pa.array(members)), pa.array(lengths[members]), words.dictionary.take(pa.array(held)), pa.array(holders[held])]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([own]), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())],
                                         ["ids", "lengths", "terms", "holders", "width", "slices"])


def index(docs: DataFrame, folder: str) -> DataFrame:
    """Writes and rereads the segments of all rows that have an id and a term. folder: a new shared one."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BYTES_AT_ONCE):
            yield from segments(batch.column("doc_id"), batch.column("text").to_pylist())

    form = "ids array<long>, lengths array<long>, terms array<binary>, holders array<long>, width long, slices binary"
    id_and_text(docs).filter("doc_id is not null").mapInArrow(build, form).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Queries:
    """Some queries with the weights of their terms, and what the score needs to know of all documents."""
    ids: list[int | None]
    weights: list[dict[bytes, int]]
    documents: int
    all_terms: int
    least: list[int]

    def __post_init__(self):
        self.vocabulary = sorted(set().union(*self.weights))
        self.number = {term: i for i, term in enumerate(self.vocabulary)}
        self.hashes = term_hashes(pa.array(self.vocabulary, pa.binary()))
        self.places = [np.array([self.number[t] for t in w], np.int64) for w in self.weights]
        self.values = [np.array(list(w.values()), np.float32) for w in self.weights]
        # For each term of the vocabulary, the queries that ask for it and its weight.
        asking = [[] for _ in self.vocabulary]
        for query, places in enumerate(self.places):
            for place in places.tolist():
                asking[place].append(query)
        weight = {term: value for w in self.weights for term, value in w.items()}
        self.asking = [(np.array(q, np.int64), weight[term]) for q, term in zip(asking, self.vocabulary)]

    def evenness(self, lengths):
        """How strongly repeats of a term lose value: more so in short documents."""
        return 50 + 50 * lengths * self.documents // self.all_terms

    def bounds(self, segment: dict) -> Iterator[tuple[slice, np.ndarray]]:
        """For some of the segment's documents at a time, an upper bound of each one's score for each query."""
        count, width = len(segment["lengths"]), segment["width"]
        slices = np.frombuffer(segment["slices"], np.uint8).reshape(width, -1)
        numbers = [slice_numbers(self.hashes, level, width) for level in range(len(LEVELS))]
        for start in range(0, count, DOCUMENTS_AT_ONCE):
            some = slice(start, min(start + DOCUMENTS_AT_ONCE, count))
            evenness = self.evenness(segment["lengths"][some])
            worth = np.zeros((len(self.vocabulary), some.stop - start), np.float32)
            reached, below = np.arange(len(self.vocabulary)), np.zeros(len(evenness))
            bitmap = np.uint8(255)
            for level, number in enumerate(numbers):
                bitmap = np.bitwise_and.reduce(slices[:, start // 8:-(-some.stop // 8)][number[reached]], axis=1) & bitmap
                some_hit = bitmap.any(axis=1)
                reached, bitmap = reached[some_hit], bitmap[some_hit]
                most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.inf
                value = 1e6 / (1 + 0.02 * evenness / most)
                worth[reached] += np.unpackbits(bitmap, axis=1, count=some.stop - start) * (value - below).astype(np.float32)
                below = value
            yield some, np.stack([v @ worth[p] for v, p in zip(self.values, self.places)]) * (1 + ROUNDING)

    def scores(self, found: list[bytes]) -> np.ndarray:
        """The exact score, for every query, of a document with these terms."""
        evenness, total = self.evenness(len(found)), np.zeros(len(self.ids), np.int64)
        for place, n in Counter(map(self.number.get, found)).items():
            if place is not None:
                queries, weight = self.asking[place]
                total[queries] += weight * (1_000_000_000 * n // (1000 * n + 20 * evenness))
        return total


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id and each of its terms (binary) once; rows of one item are taken together."""
    small = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return queries.select(F.col("item_id").cast("long"), F.explode(F.regexp_extract_all(small, F.lit(TERM), F.lit(0))).alias("term")).select(
        "item_id", F.col("term").cast("binary")).distinct()


def candidates(segments_: DataFrame, queries: Queries, k: int | None) -> DataFrame:
    """query (its place in queries), doc_id and bound: of each segment the k highest bounds, or all from the least score on."""
    shared = segments_.sparkSession.sparkContext.broadcast(queries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        least = np.array(asked.least)[:, None]
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {name: batch.column(name)[i] for name in ("ids", "lengths", "width", "slices")}
                ids, lengths = (segment[name].values.to_numpy() for name in ("ids", "lengths"))
                plain = {"lengths": lengths, "width": segment["width"].as_py(), "slices": segment["slices"].as_buffer()}
                for some, bounds in asked.bounds(plain):
                    if k and bounds.shape[1] > k:
                        best = np.argpartition(-bounds, k, axis=1)[:, :k]
                        query, doc = np.repeat(np.arange(len(bounds)), k), best.ravel()
                        query, doc = query[bounds[query, doc] > 0], doc[bounds[query, doc] > 0]
                    else:
                        query, doc = np.nonzero((bounds > 0) & (bounds >= least))
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[some][doc]), pa.array(bounds[query, doc].astype(float))], ["query", "doc_id", "bound"])

    return segments_.select("ids", "lengths", "width", "slices").mapInArrow(find, "query long, doc_id long, bound double")


def score_rows(texts: pa.RecordBatch, queries: Queries) -> pa.RecordBatch:
    """query, doc_id and score wherever a text reaches the query's least score; with a column queries, for these alone."""
    least, query, doc, score = np.array(queries.least), [], [], []
    only = texts.column("queries").to_pylist() if "queries" in texts.schema.names else repeat(None)
    for doc_id, text, wanted in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist(), only):
        scores = queries.scores(terms(text))
        reached = np.flatnonzero(scores >= least) if wanted is None else [q for q in wanted if scores[q] >= least[q]]
        query.extend(reached)
        score.extend(scores[reached])
        doc += [doc_id] * len(reached)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query, doc, score)], ["query", "doc_id", "score"])


def tried_scores(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """query, doc_id and score of the given pairs, from the whole texts. There must be few enough pairs to send them to all executors."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        for batch in text_slices(batches, BYTES_AT_ONCE):
            yield score_rows(batch, asked)

    wanted = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    return id_and_text(docs).join(F.broadcast(wanted), "doc_id").mapInArrow(score, SCORES)


def remaining_scores(docs: DataFrame, found: DataFrame, queries: Queries) -> DataFrame:
    """query, doc_id and score wherever a document in found (doc_id) reaches the query's least score, from the whole texts.

    Documents that share a mark with one in found are scored too; that takes time but changes no score.
    """
    rows = -(-min(MARKS_PER_DOCUMENT * queries.documents, MOST_MARKS) // MARKS_PER_ROW)
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(rows * MARKS_PER_ROW)).alias("mark")
    marked = found.select(mark).groupBy(F.floor(F.col("mark") / MARKS_PER_ROW).alias("row")).agg(
        F.bitmap_construct_agg(F.col("mark") % MARKS_PER_ROW).alias("bits"))
    bitmap = np.zeros((rows, MARKS_PER_ROW // 8), np.uint8)
    for row in marked.collect():
        bitmap[row.row] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast((queries, bitmap.ravel()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, bits = shared.value
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            chosen = batch.filter(pa.array((bits[marks >> 3] >> (marks & 7) & 1).astype(bool)))
            for some in text_slices([chosen], BYTES_AT_ONCE):
                yield score_rows(some, asked)

    return id_and_text(docs).filter("doc_id is not null").select("doc_id", "text", mark).mapInArrow(score, SCORES)


def first(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows of each query, with their rank from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, folder: str, k: int = 50) -> DataFrame:
    """item_id, rank from 1, doc_id and score of the k documents with the highest scores above 0 for every item.

    docs: doc_id, text; queries: item_id, text. Equal scores are ranked by doc_id. Null and empty texts have no terms, so such
    documents are never found and such items find nothing. Documents without an id take no part, and rows that repeat an id are
    documents of their own. folder: a new shared one for the index.
    """
    spark = docs.sparkSession
    made = index(docs, f"{folder}/segments")
    n, total = made.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n, total = n or 0, total or 0
    asked = query_terms(queries)
    held = made.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.holders").alias("df"))
    df = held.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1)))
    asked.join(df, "term").select("item_id", "term", weight.alias("weight")).write.parquet(f"{folder}/queries")
    weighted = spark.read.parquet(f"{folder}/queries")
    parts = -(-weighted.select("item_id").distinct().count() // QUERIES_AT_ONCE)
    results = []
    for part in range(parts):
        mine = weighted.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        grouped = mine.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms")).orderBy("item_id").collect()
        if not grouped:
            continue
        ask = Queries([r.item_id for r in grouped], [{bytes(t.term): t.weight for t in r.terms} for r in grouped], n, total, [1] * len(grouped))
        promising = first(candidates(made, ask, TRIED * k), TRIED * k, F.desc("bound"), F.col("doc_id"))
        tried = tried_scores(docs, promising, ask)
        for query, score in first(tried, k, F.desc("score")).filter(F.col("rank") == k).select("query", "score").collect():
            ask.least[query] = score
        best = first(remaining_scores(docs, candidates(made, ask, None), ask), k, F.desc("score"), F.col("doc_id"))
        names = spark.createDataFrame(list(enumerate(ask.ids)), "query long, item_id long")
        best.join(names, "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/results/part={part}")
        results.append(part)
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return spark.read.parquet(f"{folder}/results").drop("part")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, items, work_dir(spark, "lexical-search"))


#: The same result in DuckDB, over tables documents and benchmark.
RANKED_DOCUMENTS = r"""
WITH held AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents WHERE doc_id IS NOT NULL
), counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM held) GROUP BY ALL
), sizes AS (SELECT doc_id, CAST(len(terms) AS BIGINT) AS n FROM held WHERE len(terms) > 0
), whole AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM sizes
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, whole GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (100 - 50 + (50 * n * docs) // total)))) AS BIGINT) AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), whole GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
