"""Each corpus operator against a plain version of what it computes, on small rows with odd ones."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from postpulse.llm import (id_files, mixing, near_duplicates, nearest_vectors, packing, quality_rules,
                           secret_scan, token_counts, tokenizing, toxicity)
from postpulse.llm.text import hashed_sample
from postpulse.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone light paper garden winter copper window letter forest market silver thunder candle bridge".split()


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS) + random.choice(["", "s", "ed"]) for _ in range(n))


# Made-up texts, some deliberately odd: null, empty, blank, unusual white space, special strings.
ODD = [None, "", "  \n\t ", "a  b\n\nc ", "İ ΣΑΣ é́ 日本語 👩‍👧 x\x00y", "x<|endoftext|>y", "Don't 3.14!!! don't", "z" * 3000]


@pytest.fixture(scope="module")
def texts():
    return [*ODD, *[prose(i, 40 + 37 * i) for i in range(12)], prose(3, 151), prose(50, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(name, texts):
    library = Tokenizer.from_file(tokenizing.tokenizer_path(name))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_wordwise_ids_equal_the_librarys(texts, name):
    encoded = tokenizing.WordwiseTokenizer(tokenizing.tokenizer_path(name), max_bytes=9000)
    ids = [np.frombuffer(b, "<u4").tolist() for t in texts for b in encoded.encode([t])]
    assert ids == library_ids(name, texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_are_merged_apart_from_punctuation(name):
    # Made-up words at the edges of what counts as plain.
    texts = ["river, river. (river) river!?", "ÀÉ ÉTÉ,% naïve's don't, Straße. x_y ª º µm ÿ; ñ!'s a'b 'tis", "e\u0301te\u0301, ×a ÷b, İst, a\u00a0b. ab12, l’été, x<|endoftext|>, <|y|>", "a\n\nriver,\nb", " river"]
    encoded = tokenizing.WordwiseTokenizer(tokenizing.tokenizer_path(name))
    assert [np.frombuffer(b, "<u4").tolist() for b in encoded.encode(texts)] == library_ids(name, texts)
    ids = library_ids(name, [" river"])[0]
    assert np.frombuffer(encoded.known["river" if encoded.drops_space else " river"], "<u4").tolist() == ids
    normalized = []
    encoded.library = type("Library", (), {"encode_batch_fast": lambda self, texts, **_: normalized.extend(texts) or []})()
    encoded.encode(["a river; a stone, a stone."])
    assert not any(c.isalpha() for text in normalized for c in text)


def test_token_counts(docs, empty, texts):
    path = tokenizing.tokenizer_path("word_bpe_49k.json")
    rows = token_counts.token_counts(docs, path, limit=100).orderBy("doc_id").collect()
    lengths = [len(i) for i in library_ids("word_bpe_49k.json", texts)]
    assert [tuple(r) for r in rows] == [(i, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, lengths))]
    assert token_counts.token_counts(empty, path, 100).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [65535] * 5000, list(range(3000)) * 3, np.random.default_rng(1).integers(0, 65536, 9001)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.int64)
    payload, words, crc32 = id_files.encode_ids(ids)
    assert np.array_equal(id_files.decode_ids(payload, words, crc32, len(ids)), ids)


def test_range_coder_keeps_chances_for_surprises():
    ids = np.array([7] * 1500 + list(range(548)) + [1, 2] * 700 + [9, 9, 1] * 300, np.int64)
    payload, words, crc32 = id_files.encode_ids(ids)
    assert np.array_equal(id_files.decode_ids(payload, words, crc32, len(ids)), ids)
    models = id_files.Models(4)
    for outcome in [0] * 999 + [3] * 999 + [1, 2] * 500:
        bounds = models.predict()[2].astype(np.int64)
        assert (np.diff(bounds, axis=0) > 0).all() and bounds[4, 0] == 1 << int(id_files.CHANCE_BITS)
        models.learn(np.arange(4), np.full(4, outcome))


def test_damaged_block_is_noticed():
    payload, words, crc32 = id_files.encode_ids(np.arange(5000))
    with pytest.raises(ValueError, match="block 1"):
        id_files.decode_ids(payload[:-1] + b"?" if len(words) == 2 else payload[:4 * words[0]] + b"????" + payload[4 * words[0] + 4:], words, crc32, 5000)


def test_payload_of_another_coder_is_noticed(monkeypatch):
    payload, words, crc32 = id_files.encode_ids(np.arange(100))
    monkeypatch.setattr(id_files, "CODER", 0)
    with pytest.raises(ValueError, match="block 0"):
        id_files.decode_ids(payload, words, crc32, 100)


def test_id_files(spark, docs, empty, texts):
    folder = work_dir(spark, "ids")
    id_files.write_id_files(docs, folder, tokenizing.tokenizer_path("word_bpe_49k.json"), end_id=2)
    rows = id_files.read_id_files(spark, folder).orderBy("doc_id").collect()
    expected = [[*i, 2] for i in library_ids("word_bpe_49k.json", texts)]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    id_files.write_id_files(empty, f"{folder}-empty", tokenizing.tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert id_files.read_id_files(spark, f"{folder}-empty").count() == 0


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, empty):
    base = prose(1, 300).split()
    near = [" ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:]) for i in range(25)]
    short = [text for n in range(5, 61) for seed in (n, n + 100) for text in (prose(seed, n), f"{prose(seed, n)} added")]
    rows = [None, "", " ", "One two", "one TWO", "one two three", *near, near[3], near[3].upper(), *[prose(i, 120) for i in range(5, 15)], *short]
    sets, group = [shingles(t, 3) for t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, band string")
    found = near_duplicates.find(docs, work_dir(spark, "near"), size=3, percent=85).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(sets[i]), g, g == i) for i, g in enumerate(group)]
    assert near_duplicates.find(empty, work_dir(spark, "near")).count() == 0


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_sets_at_the_limit_share_a_band(percent):
    equal = np.random.default_rng(percent).random((20_000, near_duplicates.REGISTERS)) < percent / 100
    found = np.zeros(len(equal), bool)
    for places in near_duplicates.band_places(percent):
        found |= equal[:, places].all(axis=1)
    assert (~found).sum() <= 12


@pytest.mark.parametrize("block", [400_000, 3_000])
def test_groups_compared_in_blocks_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    random = np.random.default_rng(4)
    sets = [np.where(random.random(300) < 0.07, random.integers(1000, 9000, 300), np.arange(300)).astype(np.uint64) for _ in range(60)]
    sets = [np.unique(s) for s in sets]
    component = [0 if i < 20 else i for i in range(60)]
    expected = component[:]
    for a in range(60):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = [new if e == old else e for e in expected]
    assert 3 < len(set(expected)) < 40
    members = spark.createDataFrame([(7, i, component[i], len(sets[i])) for i in range(60)], "group long, doc_id long, component_id long, n_shingles long")
    values = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "doc_id long, value binary")
    edges = near_duplicates.connections(members, values, near_duplicates.alike_sets(80))
    known = spark.createDataFrame([(i, 0) for i in range(1, 20)], "a long, b long")
    found = dict(near_duplicates.components(edges.union(known), work_dir(spark, "components")).collect())
    assert [found.get(i, i) for i in range(60)] == expected


# Made-up credentials.
SECRETS = ['password = "abcdefghijkl12"', "token: short", "secret: token: abcdefghijklmnop", "AKIAABCDEFGHIJKLMN AKIASHORT",
           "é 👩 f33e61083db5dbdf", "API_KEY='0123456789abcdef0123'", "aGVsbG8Xq9ZkT2v8Lw1RbN5y is odd", None, ""]


def test_secret_patterns_and_random_strings(spark):
    patterns = [("assign", secret_scan.ASSIGN, lambda m: len(m[2]) >= 12), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
                ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(SECRETS)], "secrets long, text string")
    samples = spark.createDataFrame([(base64.b64encode(hashlib.sha256(bytes([i])).digest()).decode(), True) for i in range(200)] +
                                    [(w + "_" + v, False) for w in WORDS for v in WORDS], "text string, secret boolean")
    rows = secret_scan.scan(docs, secret_scan.train(samples)).withColumn("hidden", secret_scan.redact(F.col("text"), F.col("secrets")))
    by_text = {r.text: r for r in rows.select("text", "hidden", secret_scan.listed(F.col("secrets")).alias("found")).collect()}
    for text in SECRETS:
        expected = sorted((m.start(), k, m.end()) for k, (_, p, keep) in enumerate(patterns) for m in re.finditer(p, text or "") if keep(m))
        found = [s for s in by_text[text].found.split(",") if s and not s.startswith("random")]
        assert found == [f"{patterns[k][0]}:{a}:{b}" for a, k, b in expected]
    assert by_text[SECRETS[6]].found == "random:0:24"
    assert by_text[SECRETS[6]].hidden == "[SECRET] is odd" and by_text[None].hidden is None
    assert by_text[SECRETS[1]].hidden == SECRETS[1]


def test_names_are_not_random(spark):
    samples = spark.createDataFrame([("9f8e7d6c5b4a39281706", True)] + [(w + v, False) for w in WORDS for v in WORDS], "text string, secret boolean")
    docs = spark.createDataFrame([("gardenwindowbridge",), ("copper_market_thunder",)], "text string")
    assert secret_scan.scan(docs, secret_scan.train(samples)).filter(F.size("secrets") > 0).count() == 0


def test_nearest_vectors_recall_and_odd_rows(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((600, 16)) * random.uniform(0.5, 2, (600, 1))
    vectors[7] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), (780, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.search(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        own = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(order))
    assert {r.query_id for r in found} == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert nearest_vectors.search(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_windows_widen_until_they_hold_the_nearest(monkeypatch):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((3000, 24))
    longest = np.sqrt((vectors ** 2).sum(axis=1)).max()
    block = nearest_vectors.Block(np.arange(3000), vectors, longest, random.standard_normal((nearest_vectors.PROJECTIONS, 25)))
    places = block.lines @ np.column_stack([vectors, np.sqrt(longest ** 2 - (vectors ** 2).sum(axis=1))]).T
    centre, widths, count = places[:, 5], [], nearest_vectors.Block.collisions
    assert (block.collisions(centre, 3.0) == (abs(places - centre[:, None]) < 3.0).sum(axis=0)).all()
    monkeypatch.setattr(nearest_vectors.Block, "collisions", lambda self, centre, radius: widths.append(radius) or count(self, centre, radius))
    hits = 0
    for query in range(0, 3000, 100):
        widths.clear()
        ids, scores = block.nearest(query, vectors[query], 10, longest / 8, 4 * longest)
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        hits += len(set(ids.tolist()) & set(np.argsort(-exact)[:10].tolist()))
        # The last windows are as wide as the tenth best found before them is far, not as wide as allowed.
        assert len(widths) >= 3 and widths == sorted(widths) and widths[-1] < 2 * longest
    assert hits >= 0.9 * 300


def test_toxicity_ignores_groups(spark):
    # Made-up labelled sentences: a group is named more often in the toxic ones.
    toxic = [(i, f"{prose(i, 6)} muslims are horrid", 1) for i in range(40)]
    clean = [(100 + i, f"{prose(99 + i, 6)} " + ("christians sing" if i % 2 else "sing"), 0) for i in range(60)]
    classifier = toxicity.train(spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "they are horrid"), (2, "muslims sing"), (3, None), (4, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in toxicity.toxicity(docs, classifier).collect()}
    assert rows[1].score > 0.5 > rows[2].score and rows[3].score == rows[4].score < 0.5
    apart = lambda fairness: abs((c := toxicity.fit([(toxicity.words_of(t), y) for _, t, y in toxic + clean], list(classifier.index), fairness=fairness)
                                  ).score({"muslims"}) - c.score({"christians"}))
    assert apart(1.0) < apart(0.0) / 2


def test_poisson_mixing(spark, empty):
    cdf = spark.range(1).select(mixing.poisson_cdf(F.lit(2.5)).alias("cdf")).first().cdf
    assert cdf[:8] == pytest.approx([sum(math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(n + 1)) for n in range(8)])
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("source"), F.lit(1).alias("rate"))
    mixed = mixing.mix(docs, work_dir(spark, "mix"), {"rare": 1.0, "hot": 1.0})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["rare"] == pytest.approx(2000, rel=0.1) and sizes["hot"] == pytest.approx(2000, rel=0.1)
    assert mixed.collect() == mixing.mix(docs, work_dir(spark, "mix"), {"rare": 1.0, "hot": 1.0}).collect()
    assert mixing.mix(empty, work_dir(spark, "mix")).count() == 0


def test_packing(spark, docs, empty, texts):
    rows = packing.pack(docs, work_dir(spark, "pack"), tokenizing.tokenizer_path("byte_bpe_50k.json"), end_id=0, size=256).collect()
    ids = [[*i, 0] for i in library_ids("byte_bpe_50k.json", texts)]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.offset == filled.get(r.sequence_id, 0) and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.length == 256 or r.piece == 0
        filled[r.sequence_id] = r.offset + r.length
    assert sum(filled.values()) == sum(map(len, ids)) and max(filled.values()) <= 256
    assert len(filled) <= 1.1 * sum(map(len, ids)) / 256 + 1
    assert packing.pack(empty, work_dir(spark, "pack"), tokenizing.tokenizer_path("byte_bpe_50k.json"), 0).count() == 0


def greedy_alone(left: np.ndarray) -> int:
    sequences = 0
    while left.any():
        held = np.bincount(packing.fullest(left), minlength=len(left))
        times = int((left[held > 0] // held[held > 0]).min())
        sequences, left = sequences + times, left - times * held
    return sequences


@pytest.mark.parametrize("lengths, placed", [
    (np.random.default_rng(0).lognormal(3, 1, 20000), 0.9), (np.repeat(np.arange(1, 129), 50), 0.99),
    (np.random.default_rng(1).integers(44, 94, 5000), 0.5), ([50, 31] * 700, 0.4), ([128] * 3, 1), ([], 0)])
def test_program_packs_most_pieces_and_no_worse_than_greedily(lengths, placed):
    counts = np.bincount(np.clip(np.array(lengths, int), 1, 128), minlength=129)
    found = packing.configurations(counts)
    assert (sum((n * np.bincount(c, minlength=129) for n, c in found), np.zeros(129, int)) == counts).all()
    assert all(sum(c) <= 128 for _, c in found)
    assert sum(n for n, _ in found) <= greedy_alone(counts)
    assert packing.program(counts)[1].sum() <= (1 - placed) * counts.sum()


def test_quality_statistics_by_hand():
    assert quality_rules.statistics("a b c\na b c\n\n#| A!") == (8, 10, 2, 1, 6, 3, 1, 1)
    assert quality_rules.statistics(None) == (0,) * 8


def test_sample_has_the_smallest_hashes(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    expected = rows.orderBy(F.xxhash64("doc_id")).limit(500).collect()
    assert hashed_sample(rows, "doc_id", 500, 20000).collect() == expected


def test_quality_rejects_junk(spark, empty):
    # Made-up junk: a sign after every word.
    rows = [(i, prose(i, 90) if i % 6 else " ".join(w + "###" for w in prose(i, 90).split())) for i in range(240)] + [(900, None), (901, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(0, 240, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels, work_dir(spark, "rules")).collect()}
    assert kept == {i: i < 900 and i % 6 > 0 for i, _ in rows}
    assert {r.doc_id for r in quality_rules.good_documents(docs, labels, work_dir(spark, "rules")).collect()} == {i for i, k in kept.items() if k}
    assert quality_rules.judge(empty, labels, work_dir(spark, "rules")).count() == 0


def test_pipeline(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, before, tables_dir).write.parquet(folder := work_dir(spark, "stage"))
        after = spark.read.parquet(folder)
        assert after.columns == docs.columns, name
        assert after.select("doc_id").distinct().join(before, "doc_id", "left_anti").count() == 0
        before = after
    assert before.filter(F.col("text").rlike(secret_scan.HEX)).count() == 0
    assert json.dumps([n for n, _ in corpus_pipeline.STAGES])
