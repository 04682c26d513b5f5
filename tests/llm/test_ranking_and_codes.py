"""Lexical search, quality ranking and vector codes against plain versions, on small rows with odd ones."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import lexical_search, pairwise_quality, vector_codes
from postpulse.session import work_dir

WORDS = "river stone light paper garden winter copper window letter forest market silver thunder candle bridge".split()


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS) + random.choice(["", "s", "ed"]) for _ in range(n))


# Made-up texts, some deliberately odd.
TEXTS = [None, "", " ... ", "İstanbul ΣΑΣ x\x00Y_y", "River-STONE river's 3.14", "é" * 4000, prose(7, 30_000), *[prose(i, 5 + i * 3) for i in range(60)],
         prose(3, 14), prose(3, 14), "candle " * 500]
ITEMS = [(1, "River stone, and river's copper!"), (2, prose(4, 12)), (3, None), (4, "..."), (5, "unseenword"), (6, "y x ΣΑΣ 14"), (2, "candle"),
         (2, "candle"), (None, "thunder")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank long")


def plain_search(docs, items):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("benchmark", items.toPandas())
    return con.execute(lexical_search.RANKED_DOCUMENTS).fetchall()


@pytest.mark.parametrize("at_once, tried", [(500, 2), (2, 1)])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, at_once, tried):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "TRIED", tried)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical_search.search(docs, items, work_dir(spark, "search")).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found), key=key) == sorted(plain_search(docs, items), key=key)


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items, work_dir(spark, "search")).count() == 0
    assert lexical_search.search(docs, items.limit(0), work_dir(spark, "search")).count() == 0


def test_search_ranks_repeated_rows_each_and_leaves_out_rows_without_id(spark):
    docs = spark.createDataFrame([(5, "copper"), (5, "copper"), (None, "copper"), (2, "stone")], "doc_id long, text string")
    found = lexical_search.search(docs, spark.createDataFrame([(1, "copper")], "item_id long, text string"), work_dir(spark, "search"))
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 5), (2, 5)]


def test_search_never_moves_texts(spark, docs, monkeypatch):
    """However many documents are left to score: here Spark takes any table for too large to send to all executors by itself."""
    plans, first = [], lexical_search.first

    def watched(rows, *order):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return first(rows, *order)

    monkeypatch.setattr(lexical_search, "first", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lexical_search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), work_dir(spark, "search"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) > 2 and not any("SortMergeJoin" in plan for plan in plans)


def test_search_marks_documents_in_a_bitmap_of_several_rows(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "MARKS_PER_DOCUMENT", 5 * lexical_search.MARKS_PER_ROW // len(TEXTS))
    items = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    found = lexical_search.search(docs, items, work_dir(spark, "search")).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(docs, items))


def test_quality_ranks_held_out_texts(spark):
    """Good texts are prose; bad ones repeat a word or are full of marks. A third of the labels is held out."""
    kinds = [lambda i: prose(i, 60 + i % 90), lambda i: f"{WORDS[i % 15]} " * (50 + i), lambda i: prose(i, 70).replace(" ", "### ")]
    docs = spark.createDataFrame([(i, kinds[max(i % 6 - 3, 0)](i)) for i in range(360)] + [(900, None), (901, ""), (0, prose(0, 60))], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 6 < 4).cast("int").alias("quality"))
    measured = pairwise_quality.text_measures(docs)
    ranker = pairwise_quality.train(measured, labels.filter("doc_id % 7 != 0"))
    rows = pairwise_quality.quality(measured, ranker).collect()
    assert len(rows) == 363 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id % 7 == 0 and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 6 < 4) for r in held_out]) > 0.95
    assert pairwise_quality.train(measured, labels.filter("quality = 1")) is None
    assert {r.predicted for r in pairwise_quality.quality(measured, None).collect()} == {0}
    assert pairwise_quality.quality(measured.limit(0), ranker).count() == 0


def test_pairs_decide_the_order_and_a_quantile_the_threshold():
    strength = np.random.default_rng(0).normal(size=(400, 3)).astype(np.float32)
    value = strength @ [2.0, -1.0, 0.0]
    a, b = np.arange(0, 400, 2), np.arange(1, 400, 2)
    better, worse = np.where(value[a] > value[b], a, b), np.where(value[a] > value[b], b, a)
    found = strength @ pairwise_quality.rank(strength[better], strength[worse]).weights
    assert np.corrcoef(found, value)[0, 1] > 0.99
    assert pairwise_quality.quantile(np.array([4.0, 1.0, 3.0, 2.0]), np.array([1, 1, 1, 1]), 0.5) == 2.5
    assert pairwise_quality.quantile(np.array([1.0, 2.0, 3.0]), np.array([1, 1, 8]), 0.2) == 2.5


def plain_codes(vectors, parts, entries, rounds):
    values = np.floor(np.array(vectors) * 1024).astype(int)
    pieces = np.split(values, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]

    def nearest():
        distances = [((p[:, None] - b) ** 2).sum(axis=2) for p, b in zip(pieces, books)]
        return [d.argmin(axis=1) for d in distances], sum(d.min(axis=1) for d in distances)

    for _ in range(rounds):
        for piece, book, index in zip(pieces, books, nearest()[0]):
            for entry in set(index):
                members = piece[index == entry]
                book[entry] = members.sum(axis=0) // len(members)
    index, error = nearest()
    return ["".join(f"{i[row]:02x}" for i in index) for row in range(len(values))], error.tolist(), books


def test_vector_codes_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "ROWS_AT_ONCE", 50)
    vectors = np.random.default_rng(2).normal(size=(300, 8)).round(1).tolist()
    vectors[7] = vectors[3]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1), (904, [], 1), (905, [0.5], 1), (None, vectors[0], 1)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode(data, work_dir(spark, "vectors"), parts=4, entries=16, rounds=3)
    got = vector_codes.with_label_error(codes).orderBy("vec_id").collect()
    code, error, plain_books = plain_codes(vectors, 4, 16, 3)
    assert [(r.vec_id, r.code, r.error) for r in got] == list(zip(range(300), code, error))
    assert all((a == b).all() for a, b in zip(books, plain_books))
    totals = {label: sum(e for (_, _, own), e in zip(rows, error) if own == label) for label in (None, 1, 2)}
    assert all(r.label_error == totals[r.label] for r in got)


def test_vector_codes_of_few_large_and_no_vectors(spark):
    data = spark.createDataFrame([(1, [1e30, -1e30, 0.0], "a"), (2, [0.0, 0.0, 0.0], "a")], "vec_id long, embedding array<double>, label string")
    codes, books = vector_codes.encode(data, work_dir(spark, "vectors"), parts=2)
    assert [(r.code, r.error) for r in codes.orderBy("vec_id").collect()] == [("0000", 0), ("0100", 0)]
    assert [b.shape for b in books] == [(2, 2), (2, 1)]
    codes, books = vector_codes.encode(data.limit(0), work_dir(spark, "vectors"))
    assert codes.count() == 0 and vector_codes.digest(books) == hashlib.sha256(b"").hexdigest()


def test_quality_is_learned_from_all_labelled_texts(spark):
    # Measures made up for the test: the only one that tells the kinds apart is zero in half of the texts.
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    labels = ids.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    telling = F.when(F.xxhash64("doc_id") > 0, F.col("doc_id") % 2).otherwise(0).cast("float")
    measured = ids.select("doc_id", F.concat(F.array(telling), F.array_repeat(F.lit(0).cast("float"), pairwise_quality.MEASURES - 1)).alias("measures"))
    assert pairwise_quality.train(measured, labels).weights[0] > 1
    # A single bad text is paired with the good ones of every group.
    rare = labels.withColumn("quality", (F.col("doc_id") != 2).cast("int"))
    assert pairwise_quality.train(measured, rare).weights[0] > 1


def test_dividing_score_is_exact(spark):
    scores = np.random.default_rng(1).normal(size=30_000).round(3)
    column = spark.createDataFrame([(float(s),) for s in scores], "score double")
    for share in (0.0001, 0.3, 0.99999):
        assert pairwise_quality.dividing_score(column, share) == pairwise_quality.quantile(scores, np.ones(len(scores)), share)
