"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from postpulse.plans import archive, archive_sql, stream_table, stream_table_sql

TABLES = ("post_archive", "post_messages", "stop_words", "filter_rules")

ARCHIVE = [
    "attribute_rule", "classify_post_type", "bucket_language", "bucket_client", "extract_coordinates",
    "popularity_score", "unpivot_metrics", "explode_hashtags", "explode_domains", "explode_annotations",
    "tokenize_words", "remove_stop_words", "post_type_counts", "language_counts", "client_counts",
    "engagement_totals", "daily_type_mix", "daily_language_mix", "daily_client_mix", "daily_engagement",
    "hashtag_counts", "domain_counts", "annotation_counts", "annotation_post_counts", "word_counts",
    "top_hashtags", "top_domains", "top_annotations", "top_words", "daily_top_hashtags",
    "daily_top_domains", "daily_top_annotations", "daily_top_words", "approx_top_hashtags", "top_posts",
    "daily_top_posts", "geo_points", "daily_geo_points", "rule_summary", "daily_top_mentions",
]
MESSAGE_TABLE = [
    "message_payloads", "corrupt_messages", "parse_posts", "message_health", "post_deliveries",
    "rule_activity", "distinct_top_posts", "hourly_top_hashtags", "hourly_top_words",
]
BATCH_ANALYTICS = [
    "tweet_types", "tweet_languages", "tweet_sources", "tweet_metrics", "tweet_hashtags", "tweet_domains",
    "tweet_annotations", "tweet_words", "tweet_popularities", "tweet_geolocations",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con, folder
    con.close()


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            if getattr(out[c].dt, "tz", None) is not None:
                out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = out[c].astype("datetime64[us]")
        out[c] = out[c].astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def same_rows(spark_df, con, sql):
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    pd.testing.assert_frame_equal(normalized(got), normalized(expected))


@pytest.mark.parametrize("name", ARCHIVE)
def test_archive_query(spark, duck, name):
    con, folder = duck
    same_rows(getattr(archive, name)(spark, folder), con, getattr(archive_sql, name.upper()))


@pytest.mark.parametrize("name", MESSAGE_TABLE)
def test_message_table_query(spark, duck, name):
    con, folder = duck
    same_rows(getattr(stream_table, name)(spark, folder), con, getattr(stream_table_sql, name.upper()))


@pytest.mark.parametrize("table", BATCH_ANALYTICS)
def test_batch_analytic(spark, duck, table):
    con, folder = duck
    same_rows(stream_table.batch_analytic(table, spark, folder), con,
              getattr(stream_table_sql, f"STREAM_{table.upper()}"))
