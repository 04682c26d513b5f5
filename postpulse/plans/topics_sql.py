"""DuckDB statements of what the reports on topics and rules return."""

from __future__ import annotations

from postpulse.plans import archive_sql as A
from postpulse.plans import stream_table_sql as M

HASHTAG_PAIRS = f"""{A.POSTS}{A.hashtags()}
SELECT a.name AS name_a, b.name AS name_b, count(*) AS posts
FROM hashtags a JOIN hashtags b ON a.record_id = b.record_id AND a.name < b.name GROUP BY ALL"""

RULE_KEYWORDS = f"""{A.POSTS}{A.words()}
, counts AS (SELECT rule_id, name AS word, count(*) AS posts FROM words GROUP BY ALL)
SELECT rule_id, word, posts, count(*) OVER (PARTITION BY word) AS rules,
       posts * ln((SELECT count(DISTINCT rule_id) FROM posts) / count(*) OVER (PARTITION BY word)) AS score FROM counts"""

_STREAM_TAGS = f"SELECT record_id, name FROM ({M.POSTS}{A.hashtags('batch_start')} SELECT * FROM hashtags)"
_ARCHIVE_TAGS = f"SELECT record_id, name FROM ({A.POSTS}{A.hashtags()} SELECT * FROM hashtags)"
_STREAM_POSTS = f"({M.POSTS} SELECT * FROM posts)"
_ARCHIVE_POSTS = f"({A.POSTS} SELECT * FROM posts)"

HASHTAG_TRENDS = f"""
WITH now AS (SELECT name, count(*) AS n FROM ({_STREAM_TAGS}) GROUP BY name),
before AS (SELECT name, count(*) AS n FROM ({_ARCHIVE_TAGS}) GROUP BY name),
totals AS (SELECT (SELECT count(*) FROM {_STREAM_POSTS}) AS all_now, (SELECT count(*) FROM {_ARCHIVE_POSTS}) AS all_before)
SELECT name, coalesce(now.n, 0) AS stream_posts, coalesce(before.n, 0) AS archive_posts,
       (coalesce(now.n, 0) / nullif(all_now, 0)) / nullif(coalesce(before.n, 0) / nullif(all_before, 0), 0) AS lift
FROM now FULL JOIN before USING (name), totals"""

RULE_SURGES = f"""
WITH now AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, rule_id, count(*) AS posts FROM {_STREAM_POSTS} GROUP BY ALL
), past AS (
    SELECT rule_id, CAST(arrived_at AS DATE) AS day, hour(arrived_at) AS time_of_day FROM {_ARCHIVE_POSTS}
), dates AS (SELECT time_of_day, count(DISTINCT day) AS dates FROM past GROUP BY ALL
), usual AS (SELECT rule_id, time_of_day, count(*) AS n FROM past GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT date_trunc('hour', arrived_at) AS hour_start FROM post_messages),
                  (SELECT rule_id FROM now UNION SELECT rule_id FROM past)
), filled AS (
    SELECT hour_start, grid.rule_id, coalesce(posts, 0) AS posts, CASE WHEN dates IS NOT NULL THEN coalesce(n, 0) / dates END AS usual
    FROM grid LEFT JOIN now USING (hour_start, rule_id) LEFT JOIN dates ON time_of_day = hour(hour_start)
    LEFT JOIN usual ON usual.rule_id = grid.rule_id AND usual.time_of_day = hour(hour_start)
)
SELECT *, posts / nullif(usual, 0) AS ratio FROM filled"""
