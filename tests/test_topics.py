"""Reports on topics and rules against SQL and against results worked out by hand."""

from __future__ import annotations

from math import log

import pytest
from pyspark.sql import functions as F

from postpulse.operators.posts import stream_posts
from postpulse.plans import topics, topics_sql

from batches import messages, post, stop_words
from test_reference_sql import duck, same_rows


@pytest.mark.parametrize("name", ["hashtag_pairs", "rule_keywords", "hashtag_trends", "rule_surges"])
def test_equals_sql(spark, duck, name):
    con, folder = duck
    rows, sql = getattr(topics, name)(spark, folder), getattr(topics_sql, name.upper())
    # The last digits of a division or logarithm may differ; a number stands for null.
    rounded = [c for c, kind in rows.dtypes if kind == "double"]
    columns = ", ".join(f"CAST(round(coalesce({c}, -1), 9) AS DOUBLE) + 0.0 AS {c}" if c in rounded else c for c in rows.columns)
    same_rows(rows.withColumns({c: F.round(F.coalesce(c, F.lit(-1.0)), 9) + 0.0 for c in rounded}), con, f"SELECT {columns} FROM ({sql})")


def tagged(*tags, **more):
    return {"entities": {"hashtags": [{"tag": t} for t in tags]}, **more}


def posts(spark, bodies, **more):
    return stream_posts(messages(spark, bodies, **more))


def test_pairs_form_within_a_post(spark):
    made = posts(spark, [post("1", **tagged("B", "a", "A", "c")), post("2", **tagged("a", "b")), post("3", **tagged("a", "A")), post("4")])
    assert {tuple(r) for r in topics.pairs_of_hashtags(made).collect()} == {("a", "b", 2), ("a", "c", 1), ("b", "c", 1)}


def test_a_word_of_all_rules_marks_none(spark):
    made = posts(spark, [post("1", ["r1"], text="spark rain", lang="en"), post("2", ["r1"], text="the rain", lang="en"),
                         post("3", ["r2"], text="spark", lang="en"), post("4", ["r3"], text="Spark.", lang="fr")])
    rows = {(r.rule_id, r.word): (r.posts, r.rules, round(r.score, 9)) for r in topics.keywords_of_rules(made, stop_words(spark)).collect()}
    assert rows == {("r1", "rain"): (2, 1, round(2 * log(3), 9)), ("r1", "spark"): (1, 3, 0), ("r2", "spark"): (1, 3, 0), ("r3", "spark"): (1, 3, 0)}


def test_trends_include_tags_of_one_side_only(spark):
    now, before = posts(spark, [post("1", **tagged("new", "Both")), post("2")]), posts(spark, [post("3", **tagged("both", "old")), *map(post, "4567")])
    assert {tuple(r) for r in topics.trends_of_hashtags(now, before).collect()} == {("new", 1, 0, None), ("both", 1, 1, 2.5), ("old", 0, 1, 0.0)}
    assert {tuple(r) for r in topics.trends_of_hashtags(now.limit(0), before).collect()} == {("both", 0, 1, None), ("old", 0, 1, None)}


def test_silent_rules_show_up(spark):
    day = 24 * 3600
    now = messages(spark, [post("1"), post("2"), "\r\n"], seconds=[1, 2, 3601])
    before = posts(spark, [post("3"), post("4", ["r2"]), post("5", ["r2"])], seconds=[-day, -day + 1, -2 * day])
    rows = topics.surges_of_rules(now, stream_posts(now), before).collect()
    assert {(r.hour_start.hour, *r[1:]) for r in rows} == {(10, "r1", 2, 0.5, 4.0), (10, "r2", 0, 1.0, 0.0), (11, "r1", 0, None, None), (11, "r2", 0, None, None)}
