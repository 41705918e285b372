"""DuckDB reference SQL for the language, follower count and location queries."""

from moodline.plans.common_sql import (
    FOLLOWER_LEVELS,
    PARSED_CTES,
    floor_time,
    lang_group,
    level_no,
    location_ctes,
    utc,
    window_members,
)
from moodline.plans.series_sql import histogram_ctes

_WINDOW_BOUNDS = "window_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*)::INT AS post_count"
_COMPLETE_POSTS = "(SELECT *, author.followers_count FROM posts WHERE created_at IS NOT NULL AND text IS NOT NULL)"


def _language_windows(source: str) -> str:
    members = window_members(
        f"SELECT msg_offset, {lang_group()} AS code FROM {source} WHERE lang IS NOT NULL"
    )
    return f"SELECT {_WINDOW_BOUNDS}, to_json(histogram(code))::VARCHAR AS counts_json FROM {members} GROUP BY window_no"


def _follower_windows(source: str) -> str:
    query = f"SELECT msg_offset, {level_no('followers_count')} AS level FROM {source} WHERE level IS NOT NULL"
    counts = ", ".join(f"count(*) FILTER (level = {bucket})" for bucket in range(1, 9))
    return f"SELECT {_WINDOW_BOUNDS}, concat_ws('|', {counts}) AS counts_line FROM {window_members(query)} GROUP BY window_no"


LANGUAGE_TOTALS = f"""
SELECT {lang_group()} AS lang_group, count(*) AS post_count, count(DISTINCT author_id) AS author_count,
    count(*) / sum(count(*)) OVER () AS post_share
FROM posts WHERE lang IS NOT NULL GROUP BY 1"""

FOLLOWER_LEVEL_TOTALS = f"""
SELECT {FOLLOWER_LEVELS}[level] AS follower_level, level::INT AS level_no, count(msg_offset) AS post_count,
    count(DISTINCT author_id) AS author_count
FROM range(1, 9) levels(level) LEFT JOIN posts ON level = {level_no()} GROUP BY level"""

POST_LOCATIONS = f"""
WITH {location_ctes("posts", "coordinates.coordinates", "place.bounding_box.coordinates[1]")} SELECT * FROM located"""

LANGUAGE_COUNT_WINDOWS = _language_windows(_COMPLETE_POSTS)

FOLLOWER_COUNT_WINDOWS = _follower_windows(_COMPLETE_POSTS)

FOLLOWER_HISTOGRAM = f"""
WITH numbers AS (
    SELECT 0 AS series_id, arg_max(author.followers_count, msg_offset)::DOUBLE AS y
    FROM posts WHERE author_id IS NOT NULL AND author.followers_count >= 0 GROUP BY author_id),
{histogram_ctes("rule_name = 'scott'")}
SELECT bin_no, x0, x1, value_count AS author_count,
    sum(value_count) OVER (ORDER BY bin_no) / sum(value_count) OVER () AS cumulative_share
FROM bins"""

STREAM_STATISTICS_JOB = f"""
WITH {PARSED_CTES}, {location_ctes("parsed", "point", "ring")}
SELECT 'geo' AS topic, msg_offset, NULL::VARCHAR AS counts, latitude, longitude, epoch_ms FROM located
UNION ALL SELECT 'lang', last_offset, counts_json, NULL, NULL, NULL FROM ({_language_windows("parsed")})
UNION ALL SELECT 'fans', last_offset, counts_line, NULL, NULL, NULL FROM ({_follower_windows("parsed")})"""

STREAM_EVENT_TIME_LANGUAGES = f"""
SELECT {floor_time("created_at", 60)} - to_minutes(back) AS window_start, {lang_group()} AS lang_group,
    count(*) AS post_count, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS post_share
FROM (SELECT *, unnest(range(5)) AS back FROM posts)
WHERE lang IS NOT NULL AND epoch_us(arrived_at) - epoch_us(created_at) <= 600000000 GROUP BY 1, 2"""

STREAM_AUTHOR_UPSERT = f"""
SELECT author_id, author.screen_name, author.followers_count, {FOLLOWER_LEVELS}[{level_no()}] AS follower_level,
    {utc("min(created_at) OVER own")} AS first_posted, {utc("created_at")} AS last_posted,
    count(*) OVER own AS delivery_count
FROM posts WHERE author_id IS NOT NULL AND created_at IS NOT NULL WINDOW own AS (PARTITION BY author_id)
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, msg_offset DESC) = 1"""
