"""DuckDB reference SQL for the queries on the terms and sentiment of posts."""

from moodline.plans.common_sql import (
    ENGLISH,
    DEDUPLICATED_POSTS,
    FOLLOWER_LEVELS,
    floor_time,
    keywords,
    lang_group,
    level_no,
    sentence_ctes,
    tokens_ctes,
    window_members,
)

_SCORED_POSTS_CTES = sentence_ctes(
    "SELECT *, msg_offset AS id FROM posts WHERE text IS NOT NULL"
)
_SCORED_DEDUPLICATED_CTES = sentence_ctes(
    f"SELECT *, msg_offset AS id FROM {DEDUPLICATED_POSTS} WHERE text IS NOT NULL AND created_at IS NOT NULL"
)
_SENTIMENT_COUNTS = """count(*) FILTER (weighted = 1) AS positive, count(*) FILTER (weighted = 0) AS neutral,
    count(*) FILTER (weighted = -1) AS negative"""

CLEAN_TOKENS = f"""
WITH {tokens_ctes("cleaned", "FROM posts WHERE text IS NOT NULL")}
SELECT msg_offset, tokens, len(tokens)::INT AS token_count FROM cleaned"""

SENTENCE_SCORES = (
    f"WITH {_SCORED_POSTS_CTES} SELECT id AS msg_offset, * EXCLUDE (id) FROM sentences"
)

WEIGHTED_SENTIMENT = f"""
WITH {_SCORED_POSTS_CTES}
SELECT msg_offset, coalesce(sentence_count, 0) AS sentence_count, coalesce(mean_class, -1) AS mean_class,
    weighted AS polarity
FROM judged"""

LONGEST_SENTENCE_SENTIMENT = f"""
WITH {_SCORED_POSTS_CTES}
SELECT msg_offset, longest_no AS sentence_no, longest_class AS sentence_class, longest AS polarity FROM judged"""

TOP_TERMS_BY_SENTIMENT = f"""
WITH {_SCORED_POSTS_CTES}, {tokens_ctes("cleaned", f"FROM judged WHERE created_at IS NOT NULL AND {ENGLISH}")},
terms AS (
    SELECT {floor_time("created_at", 3600)} AS hour_start, weighted AS polarity, token,
        count(*) AS occurrences, count(DISTINCT id) AS post_count
    FROM (SELECT id, created_at, weighted, unnest(tokens) AS token FROM cleaned) GROUP BY 1, 2, 3)
SELECT hour_start, polarity,
    row_number() OVER (PARTITION BY hour_start, polarity ORDER BY occurrences DESC, token)::INT AS rank_no,
    token, occurrences, post_count
FROM terms QUALIFY rank_no <= 20"""

SENTIMENT_BY_KEYWORD = f"""
WITH {_SCORED_DEDUPLICATED_CTES}
SELECT *, sum(positive - negative) OVER (PARTITION BY keyword ORDER BY window_start)::BIGINT AS running_net FROM (
    SELECT keyword, {floor_time("created_at", 300)} AS window_start, {_SENTIMENT_COUNTS}
    FROM (SELECT *, unnest({keywords("text")}) AS keyword FROM judged WHERE {ENGLISH}) GROUP BY 1, 2)"""

SENTIMENT_BY_AUDIENCE = f"""
WITH {_SCORED_POSTS_CTES},
placed AS (
    SELECT {lang_group()} AS code, {FOLLOWER_LEVELS}[{level_no()}] AS level, weighted,
        greatest(author.followers_count, 0) AS readers
    FROM judged WHERE code IS NOT NULL AND level IS NOT NULL)
SELECT coalesce(code, 'all') AS lang_group, coalesce(level, 'all') AS follower_level, {_SENTIMENT_COUNTS},
    sum(readers)::BIGINT AS reach, sum(readers * weighted) / nullif(sum(readers), 0) AS reach_mood
FROM placed GROUP BY CUBE (code, level) HAVING count(*) > 0"""

AUTHOR_SENTIMENT_TREND = f"""
WITH {_SCORED_DEDUPLICATED_CTES}
SELECT post_id, author_id, row_number() OVER own AS post_no, weighted AS polarity,
    count(*) FILTER (weighted = 1) OVER own AS positive_so_far,
    count(*) FILTER (weighted = -1) OVER own AS negative_so_far,
    avg(weighted) OVER (own ROWS 99 PRECEDING) AS recent_mood
FROM judged WHERE author_id IS NOT NULL WINDOW own AS (PARTITION BY author_id ORDER BY created_at, msg_offset)"""

SENTIMENT_DRIFT = f"""
WITH {_SCORED_POSTS_CTES},
minutes AS (
    SELECT {lang_group()} AS lang_group, floor(epoch_us(arrived_at) / 60e6) AS minute_no, avg(weighted) AS y
    FROM judged WHERE lang IS NOT NULL GROUP BY 1, 2)
SELECT lang_group, count(*) AS minute_count, regr_slope(y, x) AS gradient, regr_intercept(y, x) AS intercept
FROM (SELECT *, minute_no - min(minute_no) OVER () AS x FROM minutes) GROUP BY 1 HAVING count(*) >= 2"""

STREAM_BATCH_SENTIMENT = f"""
WITH {_SCORED_POSTS_CTES}
SELECT {floor_time("arrived_at", 15)} AS batch_start, count(*) AS received, count(weighted) AS scored,
    {_SENTIMENT_COUNTS}, avg(weighted) AS mood
FROM posts LEFT JOIN (SELECT msg_offset, weighted FROM judged WHERE {ENGLISH}) USING (msg_offset) GROUP BY 1"""

_SENTIMENT_BY_LANGUAGE = f"SELECT msg_offset, weighted, {lang_group()} AS lang_group FROM judged WHERE lang IS NOT NULL"

STREAM_KEYED_COUNT_WINDOWS = f"""
WITH {_SCORED_POSTS_CTES}
SELECT lang_group, window_no, max(msg_offset) AS last_offset, {_SENTIMENT_COUNTS}
FROM {window_members(_SENTIMENT_BY_LANGUAGE, "lang_group")} GROUP BY 1, 2"""
