"""Plan shape: no Python evaluation, pruned scans, map-side top-k, partition independence."""

from __future__ import annotations

import pytest

from postpulse.plans import archive, stream_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [archive.daily_top_words, archive.rule_summary, archive.top_hashtags,
                                   stream_table.hourly_top_words, stream_table.message_health])
def test_no_python_evaluation(spark, tables_dir, query):
    text = plan(query(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan(archive.hashtag_counts(spark, tables_dir))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "data:struct<entities:struct<hashtags:" in schema
    for unused in ("text:string", "source:string", "context_annotations", "public_metrics", "value"):
        assert unused not in schema


def test_whole_table_top_k_is_map_side(spark, tables_dir):
    text = plan(archive.top_hashtags(spark, tables_dir))
    assert "TakeOrderedAndProject" in text


def test_windowed_top_k_limits_before_shuffle(spark, tables_dir):
    text = plan(archive.daily_top_hashtags(spark, tables_dir))
    assert "WindowGroupLimit" in text


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from postpulse.operators.posts import attribute_posts
    from postpulse.plans import analytics
    from postpulse.sources.tables import read_archive, read_stop_words

    stops = read_stop_words(spark, tables_dir)
    base = attribute_posts(read_archive(spark, tables_dir))
    one = analytics.tweet_words(base.coalesce(1), stops, ())
    many = analytics.tweet_words(base.repartition(13), stops, ())
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
