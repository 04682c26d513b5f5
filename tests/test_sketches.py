"""Estimates stay within their stated error of exact values computed in DuckDB."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from postpulse.operators import sketches
from postpulse.plans import archive, archive_sql


def exact(con, sql):
    return con.execute(sql).fetchall()


def connect(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW post_archive AS SELECT * FROM read_parquet('{tables_dir}/post_archive.parquet')")
    return con


def test_distinct_hashtags_within_five_percent(spark, tables_dir):
    con = connect(tables_dir)
    truth = dict(exact(con, f"""{archive_sql.POSTS}{archive_sql.hashtags()}
        SELECT p.rule_id, count(DISTINCT h.name) FROM (SELECT DISTINCT rule_id FROM posts) p
        LEFT JOIN hashtags h ON h.rule_id = p.rule_id GROUP BY p.rule_id"""))
    got = {r.rule_id: r.distinct_hashtags for r in archive.approx_distinct_hashtags(spark, tables_dir).collect()}
    assert set(got) == set(truth)
    for rule, n in truth.items():
        assert (got[rule] == 0) if n == 0 else abs(got[rule] - n) <= 0.05 * n, rule


def test_popularity_quantiles_within_one_percent_of_rank(spark, tables_dir):
    con = connect(tables_dir)
    scores = exact(con, f"""{archive_sql.POSTS}
        SELECT rule_id, list(CAST({archive_sql.POPULARITY} AS BIGINT) ORDER BY 1) FROM posts GROUP BY rule_id""")
    values = {rule: sorted(v) for rule, v in scores}
    got = archive.approx_popularity_quantiles(spark, tables_dir).collect()
    assert {r.rule_id for r in got} == set(values)
    for row in got:
        v = values[row.rule_id]
        n = len(v)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in v if x < est)
            hi = sum(1 for x in v if x <= est)
            target = q * n
            assert est in v
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row.rule_id, q)


def test_top_hashtags_estimates_cover_heavy_pairs(spark, tables_dir):
    con = connect(tables_dir)
    posts_per_day = dict(exact(con, f"{archive_sql.POSTS} SELECT day, count(*) FROM posts GROUP BY day"))
    counts = exact(con, f"""{archive_sql.POSTS}{archive_sql.hashtags()}
        SELECT day, name, rule_id, count(*) FROM hashtags GROUP BY ALL""")
    got = {(r.day, r.name, r.rule_id): r["count"] for r in archive.approx_top_hashtags(spark, tables_dir).collect()}
    truth = {(d, n, r): c for d, n, r, c in counts}
    for key, est in got.items():
        assert abs(est - truth[key]) <= 0.01 * posts_per_day[key[0]]
    for key, c in truth.items():
        if c > 0.02 * posts_per_day[key[0]]:
            assert key in got


def test_top_hashtags_of_more_pairs_than_the_sketch_counts(spark, monkeypatch):
    """A third of all posts has one tag; 30,000 other tags meet a sketch of a tenth of that size."""
    monkeypatch.setattr(sketches, "TRACKED_PAIRS", 3_000)
    monkeypatch.setattr(sketches, "RANKED_PAIRS", 1_000)
    n = 40_000
    number = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 20 == 1, 1).otherwise(F.col("id") % 30_000)
    tag = F.struct(F.concat(F.lit("3:tag"), number).alias("tag"))
    data = F.struct(F.struct(F.array(tag).alias("hashtags")).alias("entities"))
    posts = spark.range(n).select(F.col("id").alias("record_id"), F.lit("r:1").alias("rule_id"), data.alias("data"))
    truth = dict(posts.groupBy("data.entities.hashtags").count().select(F.col("hashtags")[0]["tag"], "count").collect())
    got = {r.name: r["count"] for r in sketches.approx_top_hashtags(posts.withColumn("day", F.lit(1)), ("day",)).collect()}
    assert len(got) <= 100 and {r for r, c in truth.items() if c > 0.02 * n} <= set(got)
    assert all(abs(count - truth[name]) <= 0.01 * n for name, count in got.items())
