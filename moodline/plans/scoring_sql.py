"""DuckDB reference SQL for the scoring jobs.

SQL cannot reproduce the trained word-vector model, so the ``*_FIXED_COLUMNS`` queries omit its columns.
"""

from moodline.plans.common_sql import (
    ENGLISH,
    DEDUPLICATED_POSTS,
    PARSED_CTES,
    REVIEWS_CTES,
    VALID_EXAMPLE_FILTER,
    bayes_prediction_ctes,
    floor_time,
    sentence_ctes,
    utc,
)
from moodline.plans.dashboard_sql import relay_query

_BOTH_METHODS_CTES = (
    f"{sentence_ctes('FROM texts')}, {bayes_prediction_ctes('FROM texts')}"
)
_LOCATION_TIME_COLUMNS = f"""coalesce(latitude, -1) AS latitude, coalesce(longitude, -1) AS longitude, image,
    strftime({utc("created_at")}, '%a %b %d %H:%M:%S +0000 %Y') AS posted"""

STREAM_SENTIMENT_JOB = f"""
WITH {PARSED_CTES},
texts AS (
    SELECT * REPLACE (replace(text, chr(10), '') AS text), msg_offset AS id
    FROM parsed WHERE lang = 'en' AND author_lang = 'en'),
{_BOTH_METHODS_CTES}
SELECT msg_offset, post_id, screen_name, text, weighted AS nlp_polarity, label // 2 - 1 AS nb_polarity,
    0 AS dl_polarity, {_LOCATION_TIME_COLUMNS}
FROM judged JOIN verdicts USING (id)"""

STREAM_GEO_SENTIMENT_JOB = f"""
WITH {sentence_ctes(f"SELECT *, msg_offset AS id FROM posts WHERE text IS NOT NULL AND {ENGLISH}")}
SELECT msg_offset, post_id, author.screen_name, replace(text, chr(10), '') AS text, longest AS sentiment,
    coordinates.coordinates[2] AS latitude, coordinates.coordinates[1] AS longitude
FROM judged WHERE isfinite(latitude) AND isfinite(longitude)"""

VECTOR_SENTIMENT_FIXED_COLUMNS = f"""
WITH {PARSED_CTES}
SELECT msg_offset, 'dl4j' || post_id AS record_id, screen_name, text, 0 AS nlp_polarity, 0 AS nb_polarity,
    {_LOCATION_TIME_COLUMNS}
FROM (SELECT * REPLACE ('dl4j' AS image) FROM parsed) WHERE has_user AND length(text) >= 5"""

_LINE_FIELDS = "post_id screen_name text nlp_polarity nb_polarity dl_polarity latitude longitude image posted"
_LINE = " || '¦' || ".join(
    f"coalesce({field}::VARCHAR, 'null')" for field in _LINE_FIELDS.split()
)

TOPIC_TO_DASHBOARD_JOB = f"""
WITH lines AS (SELECT msg_offset, {_LINE} AS payload FROM ({STREAM_SENTIMENT_JOB}))
SELECT {floor_time("arrived_at", 60)} AS minute_start, count(*) AS published,
    count(*) FILTER (NOT is_valid) AS rejected,
    sum(count(*) FILTER (nlp_polarity = 1)) OVER so_far::BIGINT AS nlp_positive,
    sum(count(*) FILTER (nlp_polarity = -1)) OVER so_far::BIGINT AS nlp_negative,
    sum(count(*) FILTER (nb_polarity = 1)) OVER so_far::BIGINT AS nb_positive,
    sum(count(*) FILTER (nb_polarity = -1)) OVER so_far::BIGINT AS nb_negative
FROM ({relay_query("lines")}) JOIN raw_posts USING (msg_offset) GROUP BY 1 WINDOW so_far AS (ORDER BY minute_start)"""

THREE_METHOD_FIXED_COLUMNS = f"""
WITH texts AS (
    SELECT post_id AS id, created_at, replace(text, chr(10), '') AS text
    FROM {DEDUPLICATED_POSTS} WHERE text IS NOT NULL AND created_at IS NOT NULL AND {ENGLISH}),
{_BOTH_METHODS_CTES}
SELECT id AS post_id, {utc("created_at")}::DATE AS post_day, weighted AS nlp_polarity, label // 2 - 1 AS nb_polarity
FROM judged JOIN verdicts USING (id)"""

METHOD_ACCURACY_REPORT = f"""
WITH {REVIEWS_CTES},
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT 'posts' AS corpus, polarity // 2 - 1 AS actual, status AS text
        FROM labelled_posts WHERE data_set = 'test' AND {VALID_EXAMPLE_FILTER}
        UNION ALL SELECT 'reviews', label, body FROM reviews WHERE data_set = 'test')),
{_BOTH_METHODS_CTES}
SELECT corpus, method_name, count(*) AS text_count, count(*) FILTER (given = actual) AS hits,
    count(*) FILTER (abs(given - actual) = 2) AS opposite, count(*) FILTER (given = 0) AS called_neutral,
    100 * hits / text_count AS accuracy_pct
FROM (
    SELECT corpus, actual, unnest(['weighted', 'longest', 'bayes']) AS method_name,
        unnest([weighted, longest, label // 2 - 1]) AS given
    FROM judged JOIN verdicts USING (id))
GROUP BY 1, 2"""
