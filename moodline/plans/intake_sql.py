"""DuckDB reference SQL for the ingestion queries."""

from moodline.plans.common_sql import (
    PARSED_CTES,
    REVIEWS_CTES,
    SPACE,
    floor_time,
    is_json_object,
    keywords,
    location_ctes,
    utc,
)

COLLECT_TRACKED_POSTS = f"""
WITH {PARSED_CTES}
SELECT msg_offset, {keywords("text")} AS keywords, payload FROM messages WHERE len(keywords) > 0"""

ARCHIVE_POSTS_JOB = f"""
SELECT msg_offset, {utc("arrived_at")} AS arrived_at, post_id, author_id, {utc("created_at")} AS created_at, text, lang,
    author.screen_name, author.lang AS author_lang, author.followers_count, author.profile_image_url AS image,
    coordinates.coordinates AS point_values, place.bounding_box.coordinates AS rings
FROM posts"""

ARCHIVE_RAW_TOPIC_JOB = f"""
WITH {PARSED_CTES}
SELECT msg_offset, {utc("raw_posts.arrived_at")} AS arrived_at, raw_posts.payload, doc IS NOT NULL AS is_post, post_id,
    doc->>'$.source' AS client, TRY_CAST(doc->>'$.user.verified' AS BOOLEAN) AS verified,
    doc->>'$.place.name' AS place_name, doc->>'$.reposted_status.text' AS repost_text,
    doc->>'$.reposted_status.user.screen_name' AS repost_author,
    CASE WHEN json_type(doc, '$.entities.hashtags') = 'ARRAY'
        THEN list_transform(json_extract(doc, '$.entities.hashtags[*]'), lambda tag: tag->>'$.text') END AS hashtags
FROM raw_posts LEFT JOIN parsed USING (msg_offset)"""

STREAM_FIRST_DELIVERIES = f"""
WITH {PARSED_CTES}
SELECT post_id, msg_offset, {utc("arrived_at")} AS arrived_at, {utc("created_at")} AS created_at, text
FROM parsed WHERE post_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY msg_offset) = 1"""

POST_PARSE = f"""
WITH {PARSED_CTES}
SELECT msg_offset, post_id, {utc("created_at")} AS created_at, text, lang, screen_name, author_lang,
    followers_count, image, longitude, latitude
FROM parsed"""

POST_DEAD_LETTERS = f"""
WITH {PARSED_CTES}
SELECT msg_offset, {utc("arrived_at")} AS arrived_at,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '{SPACE}*') THEN 'blank' WHEN doc IS NULL THEN 'malformed'
        WHEN text IS NULL THEN 'no_text' WHEN created_at IS NULL THEN 'bad_date' END AS reason,
    payload
FROM messages WHERE reason IS NOT NULL"""

POST_PARSE_STRICT = f"""
SELECT strftime({floor_time("arrived_at", 15)}, '%Y%m%d%H%M%S') AS batch_stamp, count(*) AS message_count,
    count(*) FILTER (NOT sound) AS malformed, min(msg_offset) FILTER (NOT sound) AS first_bad_offset,
    bool_and(sound) AS accepted
FROM (SELECT *, {is_json_object("payload")} AS sound FROM raw_posts WHERE payload <> '') GROUP BY 1"""

JSON_SCHEMA_DISCOVERY = rf"""
SELECT regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS field_path,
    CASE WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type)
        WHEN node.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(DISTINCT msg_offset) AS message_count, count(*) AS value_count
FROM raw_posts, json_tree(CASE WHEN {is_json_object("payload")} THEN payload END) node
WHERE node.fullkey <> '$' GROUP BY 1, 2"""

CONSUMER_FILTER_FUNNEL = f"""
WITH {PARSED_CTES}, {location_ctes("parsed", "point", "ring")},
trimmed AS (SELECT regexp_replace(payload, '^{SPACE}+|{SPACE}+$', '', 'g') AS payload FROM raw_posts),
english AS (FROM parsed WHERE lang = 'en' AND author_lang = 'en')
SELECT *, passed / nullif((SELECT count(*) FROM raw_posts), 0) AS passed_share FROM (
    SELECT 'all' AS filter_name, count(*) AS passed FROM raw_posts
    UNION ALL SELECT 'not_empty', count(*) FROM raw_posts WHERE payload <> ''
    UNION ALL SELECT 'not_blank', count(*) FROM trimmed WHERE payload <> ''
    UNION ALL SELECT 'over_5', count(*) FROM trimmed WHERE length(payload) > 5
    UNION ALL SELECT 'post', count(*) FROM parsed
    UNION ALL SELECT 'text_5', count(*) FROM parsed WHERE length(text) >= 5
    UNION ALL SELECT 'english', count(*) FROM english
    UNION ALL SELECT 'english_point', count(latitude) FROM english
    UNION ALL SELECT 'located', count(*) FROM located
    UNION ALL SELECT 'has_lang', count(lang) FROM parsed
    UNION ALL SELECT 'has_user', count(*) FROM parsed WHERE has_user)"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

LABEL_CSV_LOAD = f"""
WITH split AS (
    SELECT line_id, regexp_full_match(csv_line, '{",".join([_FIELD] * 6)}') AS well_formed,
        list_transform(regexp_extract_all(csv_line || ',', '{_FIELD},', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM label_csv_lines),
checked AS (
    SELECT line_id,
        CASE WHEN NOT well_formed THEN 'malformed' WHEN fields[1] NOT IN ('0', '2', '4') THEN 'bad_label'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'bad_id' WHEN fields[6] = '' THEN 'no_text'
            ELSE 'ok' END AS verdict,
        CASE WHEN verdict = 'ok' THEN list_transform(fields, lambda f: nullif(f, '')) END AS good
    FROM split)
SELECT line_id, verdict, good[1]::INT AS polarity, good[2]::BIGINT AS post_id, good[3] AS posted,
    good[4] AS search_term, good[5] AS screen_name, good[6] AS status
FROM checked"""

REVIEW_CORPUS_LOAD = (
    f"WITH {REVIEWS_CTES} SELECT *, length(body)::INT AS char_count FROM reviews"
)
