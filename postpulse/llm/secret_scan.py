"""Secrets in texts: fixed patterns, and random strings that two Markov models tell from names.

The patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Other
credentials follow no pattern but look random. One model has the character pairs of random strings,
one those of ordinary identifiers; a string that the first makes far likelier is reported too.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
MIN_ASSIGNED = 12
#: What may be a random string: a run of so many characters of usual encodings.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
NAME = r"[A-Za-z][A-Za-z_]{7,}"
#: Small letters stand for themselves, capitals, digits and signs for their kind.
ALPHABET = string.ascii_lowercase + "A0_"
SHAPE = (string.ascii_uppercase + string.digits + "+/_=-", "A" * 26 + "0" * 10 + "_" * 5)
#: How much likelier, as a natural logarithm, a random string must be: secrets are rare.
MIN_LOG_RATIO = 14.0
#: The models are trained on the texts with the smallest hashes, at most so many of each kind.
SAMPLE_TEXTS = 2_000
SPAN = "array<struct<start:int,kind:int,end:int>>"
MARK = "[SECRET]"


def spans(text: Column, pattern: str, kind: str, group: int = 0, keep=None) -> Column:
    """Start and end, in characters, of the leftmost matches that don't overlap.

    What lies between the matches gives their places. keep: a condition on what ``group`` has matched.
    """
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group)]
    matches = F.arrays_zip(found[0].alias("found"), found[1].alias("value"), F.split(text, pattern, -1).alias("between"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        first = state["at"] + F.length(match["between"])
        end = first + F.length(match["found"])
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        wanted = match["found"].isNotNull() if keep is None else match["found"].isNotNull() & keep(match["value"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(matches, start, add, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """The spans of the fixed patterns, kind by kind."""
    assigned = spans(text, ASSIGN, "assign", 2, lambda value: F.length(value) >= MIN_ASSIGNED)
    return F.concat(F.when(text.contains("=") | text.contains(":"), assigned).otherwise(F.array().cast(SPAN)),
                    spans(text, ACCESS, "access"), spans(text, HEX, "hex"))


def train(samples: DataFrame) -> list[float]:
    """Log ratios of character pairs from samples of text and secret (true: random, false: a name).

    A pair's ratio is at its first character's place in ALPHABET times its length, plus the second's. Pairs that no
    sample has count as seen once, so no samples at all make every ratio 0.
    """
    shape = F.translate("text", *SHAPE)
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring(shape, i, F.lit(2))))
    counts = {(r.pair, r.secret): r["count"] for r in samples.filter(F.length("text") > 1).select(
        pair.alias("pair"), "secret").groupBy("pair", "secret").count().collect()}
    ratios = []
    for a in ALPHABET:
        random, name = (sum(counts.get((a + b, s), 0) for b in ALPHABET) + len(ALPHABET) for s in (True, False))
        ratios += [math.log((counts.get((a + b, True), 0) + 1) / random) - math.log((counts.get((a + b, False), 0) + 1) / name) for b in ALPHABET]
    return ratios


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Strings to train on: secrets that the patterns find and hashes in base 64, against names from other texts."""
    def strings(rows: DataFrame, secret: bool, *patterns: tuple[str, int]) -> DataFrame:
        some = rows.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_TEXTS)
        found = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g in patterns])
        return some.select(F.explode(found).alias("text"), F.lit(secret).alias("secret"))

    texts = docs.select(F.col("text").cast("string").alias("text")).filter("text is not null")
    known = F.col("text").rlike(f"{HEX}|{ACCESS}") | F.col("text").contains("=") & F.col("text").rlike(ASSIGN)
    values = strings(texts.filter(known), True, (ASSIGN, 2), (ACCESS, 0), (HEX, 0)).filter(F.length("text") >= MIN_ASSIGNED)
    others = texts.filter(~known)
    made = others.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_TEXTS).select(
        F.base64(F.unhex(F.sha2("text", 256))).alias("text"), F.lit(True).alias("secret"))
    return values.unionByName(made).unionByName(strings(others, False, (NAME, 0)))


def random_spans(text: Column, ratios: list[float]) -> Column:
    """The spans of strings that the models take for random."""
    table = F.lit(ratios)

    def likely(value: Column) -> Column:
        places = F.transform(F.split(F.translate(value, *SHAPE), ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
        step = lambda s, at: F.struct((s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(
            F.get(table, s["last"] * len(ALPHABET) + at))).alias("sum"), at.alias("last"))
        return F.aggregate(places, start, step, lambda s: s["sum"]) >= MIN_LOG_RATIO

    return spans(text, CANDIDATE, "random", 0, likely)


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The columns of docs and ``secrets``: the spans in order, those of the patterns and further random strings.

    Null and empty texts have none; repeated rows each keep theirs. A column named secrets is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The generator keeps Spark from working out the patterns again for each later use.
    found = docs.select(*[c for c in docs.columns if c != "secrets"], F.explode(F.array(
        F.struct(base_spans(text).alias("base"), random_spans(text, ratios).alias("random")))).alias("secrets"))
    new = F.filter("secrets.random", lambda r: ~F.exists("secrets.base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.base", new)))


def redact(text: Column, secrets: Column) -> Column:
    """The text with each stretch of secrets replaced by MARK."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, span: Column) -> Column:
        between = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(MARK))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], between).alias("done"))

    done = F.aggregate(secrets, start, add, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def listed(secrets: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan(docs, train(labelled_samples(docs)))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *map(of, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), of("random"))
