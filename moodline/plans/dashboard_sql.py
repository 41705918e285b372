"""DuckDB reference SQL for the dashboard queries."""

from moodline.plans.audience_sql import STREAM_STATISTICS_JOB
from moodline.plans.common_sql import (
    SPACE,
    parse_date_text,
    floor_time,
    is_json_object,
    majority,
    number,
    utc,
)


def _sentiment_label(polarity: str, zero_label: str = "neutral") -> str:
    return f"CASE {polarity} WHEN 1 THEN 'positive' WHEN 0 THEN '{zero_label}' ELSE 'negative' END"


def _parse_int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INT) END"


def relay_query(source_table: str) -> str:
    """Build a query that parses a table of ten-field delimited lines into typed records."""
    numeric_fields = [
        *(_parse_int(f"parts[{index}]") for index in (4, 5, 6)),
        number("parts[7]"),
        number("parts[8]"),
    ]
    return f"""
    SELECT msg_offset, f IS NOT NULL AS is_valid, f[1] AS record_id, f[2] AS screen_name, f[3] AS text,
        f[4]::INT AS nlp_polarity, f[5]::INT AS nb_polarity, f[6]::INT AS dl_polarity,
        f[7]::DOUBLE AS latitude, f[8]::DOUBLE AS longitude, f[9] AS image, f[10] AS posted
    FROM (
        SELECT msg_offset, string_split(payload, '¦') AS parts,
            CASE WHEN parts[10] <> '' AND {" AND ".join(f"({field}) IS NOT NULL" for field in numeric_fields)} THEN parts END AS f
        FROM {source_table})"""


RELAY_SCORED_LINES_JOB = relay_query("scored_lines")

COMMENT_WALL_JOB = f"""
SELECT msg_offset, method_name, mood,
    chr(CASE mood WHEN 'positive' THEN 128525 WHEN 'neutral' THEN 128528 ELSE 128557 END) || ' '
        || if(length(text) < 50, text, text[:50] || '..') AS wall_line
FROM (
    SELECT *, 'nlp' AS method_name, {_sentiment_label("nlp_polarity")} AS mood FROM feed_records WHERE channel = 'sentiment'
    UNION ALL SELECT *, 'nb', {_sentiment_label("nb_polarity")} FROM feed_records WHERE channel = 'sentiment'
    UNION ALL SELECT *, 'dl', {_sentiment_label("dl_polarity", "negative")} FROM feed_records WHERE channel = 'deep')
WHERE text IS NOT NULL"""

SENTIMENT_TREND_JOB = f"""
WITH records AS (SELECT *, {floor_time("arrived_at", 2)} AS tick_start FROM feed_records),
ticks AS (
    SELECT unnest(generate_series(min(tick_start), max(tick_start), INTERVAL 2 SECONDS)) AS tick_start FROM records)
SELECT DISTINCT tick_start,
    count(*) FILTER (channel = 'sentiment' AND nlp_polarity = 1) OVER so_far AS nlp_positive,
    count(*) FILTER (channel = 'sentiment' AND nlp_polarity = -1) OVER so_far AS nlp_negative,
    count(*) FILTER (channel = 'sentiment' AND nb_polarity = 1) OVER so_far AS nb_positive,
    count(*) FILTER (channel = 'sentiment' AND nb_polarity = -1) OVER so_far AS nb_negative,
    count(*) FILTER (channel = 'deep' AND dl_polarity = 1) OVER so_far AS dl_positive,
    count(*) FILTER (channel = 'deep' AND dl_polarity IS DISTINCT FROM 1) OVER so_far AS dl_negative
FROM ticks LEFT JOIN records USING (tick_start) WINDOW so_far AS (ORDER BY tick_start)"""

FEED_RATE_CAP = f"""
SELECT msg_offset, {floor_time("arrived_at", 15)} AS window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY msg_offset)::INT AS slot_no, channel, record_id,
    greatest(count(*) OVER (PARTITION BY window_start) - 50, 0) AS dropped
FROM feed_records QUALIFY slot_no <= 50"""

FEED_BUFFER_SHEDDING = """
WITH numbered AS (
    SELECT msg_offset, channel, row_number() OVER (PARTITION BY channel ORDER BY msg_offset) AS n FROM feed_records)
SELECT own.msg_offset, own.channel,
    CASE WHEN cause.n IS NULL THEN row_number() OVER (PARTITION BY own.channel, cause.n ORDER BY own.n)::INT END
        AS buffer_place,
    cause.msg_offset AS shed_by_offset
FROM numbered own LEFT JOIN numbered cause
    ON cause.channel = own.channel AND cause.n = CASE WHEN own.n > 50 THEN 2001 + (own.n - 51) // 200 * 200 END"""

STREAM_CHANNEL_JOIN = """
SELECT s.msg_offset AS sentiment_offset, d.msg_offset AS deep_offset, s.record_id, s.nlp_polarity, s.nb_polarity,
    d.dl_polarity
FROM (FROM feed_records WHERE channel = 'sentiment') s LEFT JOIN (FROM feed_records WHERE channel = 'deep') d
    ON d.record_id = 'dl4j' || s.record_id AND abs(epoch_us(s.arrived_at) - epoch_us(d.arrived_at)) <= 60000000"""

STREAM_SCORE_UPSERT = """
WITH newest AS (
    SELECT *, if(channel = 'deep' AND record_id LIKE 'dl4j%', record_id[5:], record_id) AS post_key,
        count(*) OVER (PARTITION BY channel, post_key) AS records
    FROM feed_records WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, post_key ORDER BY msg_offset DESC) = 1)
SELECT post_key, s.msg_offset AS sentiment_offset, s.nlp_polarity, s.nb_polarity, d.msg_offset AS deep_offset,
    d.dl_polarity, coalesce(s.records, 0) + coalesce(d.records, 0) AS record_count
FROM (FROM newest WHERE channel = 'sentiment') s FULL JOIN (FROM newest WHERE channel = 'deep') d USING (post_key)"""

_CHART_SERIES = ", ".join(
    f"coalesce(counts['{code}'], 0) AS {code}" for code in ("en", "fr", "es", "pt")
)

LANGUAGE_CHART_JOB = f"""
WITH objects AS (
    SELECT *, CASE WHEN {is_json_object("payload")} THEN payload::JSON END AS doc
    FROM stat_messages WHERE topic = 'lang'),
ticks AS (
    SELECT {floor_time("arrived_at", 3)} AS tick_start, max(msg_offset) AS msg_offset, count(*) - 1 AS skipped,
        arg_max(doc, msg_offset)::JSON::MAP(VARCHAR, BIGINT) AS counts
    FROM objects WHERE len(list_filter(json_type(doc, '$.*'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
    GROUP BY 1)
SELECT tick_start, msg_offset, skipped, {_CHART_SERIES},
    (coalesce(list_sum(map_values(counts)), 0) - en - fr - es - pt)::BIGINT AS other_langs,
    nullif(greatest(row_number() OVER (ORDER BY tick_start) - greatest(count(*) OVER () - 6, 0), 0), 0)::INT
        AS chart_slot
FROM ticks"""

FOLLOWER_CHART_JOB = rf"""
SELECT tick_start, msg_offset, n[1] + n[2] AS upto_800, n[3] AS upto_2k, n[4] AS upto_5k, n[5] AS upto_20k,
    n[6] + n[7] + n[8] AS over_20k
FROM (
    SELECT {floor_time("arrived_at", 3)} AS tick_start, max(msg_offset) AS msg_offset,
        string_split(arg_max(payload, msg_offset), '|')::BIGINT[] AS n
    FROM stat_messages WHERE topic = 'fans' AND regexp_full_match(payload || '|', '([0-9]{{1,9}}\|){{8}}')
    GROUP BY 1)"""

STATISTICS_TO_CHARTS_JOB = f"""
WITH stat_messages AS (
    SELECT msg_offset, arrived_at, topic, counts AS payload
    FROM ({STREAM_STATISTICS_JOB}) JOIN raw_posts USING (msg_offset))
SELECT 'languages' AS chart, tick_start, msg_offset, series_name, post_count
FROM ({LANGUAGE_CHART_JOB}) UNPIVOT (post_count FOR series_name IN (en, fr, es, pt, other_langs))
UNION ALL SELECT 'followers', tick_start, msg_offset, series_name, post_count
FROM ({FOLLOWER_CHART_JOB}) UNPIVOT (post_count FOR series_name IN (upto_800, upto_2k, upto_5k, upto_20k, over_20k))"""

GEO_TOPIC_DENSITY = f"""
SELECT make_timestamp(parts[3]::BIGINT // 3600000 * 3600000000) AS hour_start, floor(lat)::INT AS cell_lat,
    floor(lon)::INT AS cell_lon, count(*) AS post_count
FROM (
    SELECT string_split(payload, '|') AS parts, {number("parts[1]")} AS lat, {number("parts[2]")} AS lon
    FROM stat_messages WHERE topic = 'geo')
WHERE len(parts) = 3 AND abs(lat) <= 90 AND abs(lon) <= 180 AND regexp_full_match(parts[3], '[0-9]{{1,13}}')
GROUP BY ALL"""

_ALL_TOPICS = """(
    SELECT *, 'raw' AS topic, 1 AS sender FROM raw_posts
    UNION ALL BY NAME SELECT *, 'result' AS topic, 2 AS sender FROM scored_lines
    UNION ALL BY NAME SELECT *, 3 AS sender FROM stat_messages)"""

MERGE_TOPICS_JOB = f"""
SELECT row_number() OVER (ORDER BY clock, topic, sender, msg_offset) AS feed_no, topic, msg_offset,
    {utc("arrived_at")} AS arrived_at, {utc("clock")} AS ordered_at, payload
FROM (SELECT *, max(arrived_at) OVER (PARTITION BY topic, sender ORDER BY msg_offset) AS clock FROM {_ALL_TOPICS})"""

STREAM_TOPIC_MONITOR = f"""
SELECT topic, {floor_time("arrived_at", 60)} AS minute_start, count(*) AS message_count,
    count(*) FILTER (payload = 'ping-alive') AS heartbeats,
    count(*) FILTER (regexp_full_match(coalesce(payload, ''), '{SPACE}*')) AS blanks,
    sum(strlen(coalesce(payload, '')))::BIGINT AS byte_count, max(msg_offset) AS last_offset,
    date_diff('minute', lag(minute_start) OVER (PARTITION BY topic ORDER BY minute_start), minute_start) - 1
        AS silent_minutes
FROM {_ALL_TOPICS} GROUP BY 1, 2"""

RECORD_DETAIL_JOB = f"""
SELECT record_id, msg_offset, screen_name, text,
    CASE WHEN image IS DISTINCT FROM 'dl4j' THEN {_sentiment_label("nlp_polarity")} END AS nlp_mood,
    CASE WHEN image IS DISTINCT FROM 'dl4j' THEN {_sentiment_label("nb_polarity")} END AS nb_mood,
    CASE WHEN image = 'dl4j' THEN {_sentiment_label("dl_polarity", "negative")} END AS dl_mood,
    nullif(latitude, -1) AS latitude, nullif(longitude, -1) AS longitude, posted
FROM feed_records WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY msg_offset) = 1"""

SENTIMENT_MAP_JOB = """
SELECT floor(longitude)::INT AS cell_lon, floor(latitude)::INT AS cell_lat, count(*) AS record_count,
    avg(longitude) AS longitude, avg(latitude) AS latitude,
    100 * count(*) FILTER (nlp_polarity = 1) / count(*) AS mood_index, mood_index / 10 AS symbol_size
FROM feed_records
WHERE channel = 'sentiment' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND latitude <> -1 AND longitude <> -1
GROUP BY 1, 2"""

FEED_LATENCY = f"""
SELECT channel, {floor_time("arrived_at", 3600)} AS hour_start, count(*) AS record_count,
    count(*) - count(ms) AS bad_dates, min(ms) AS min_ms, max(ms) AS max_ms, avg(ms) AS mean_ms,
    median(ms) AS median_ms, count(*) FILTER (ms > 60000) AS over_minute
FROM (SELECT *, floor(epoch_us(arrived_at) / 1000)::BIGINT - epoch_ms({parse_date_text("posted")}) AS ms FROM feed_records)
GROUP BY 1, 2"""

METHOD_AGREEMENT = f"""
WITH firsts AS (
    FROM feed_records QUALIFY row_number() OVER (PARTITION BY channel, record_id ORDER BY msg_offset) = 1)
SELECT s.nlp_polarity, s.nb_polarity, d.dl_polarity, count(*) AS post_count,
    count(*) / sum(count(*)) OVER () AS post_share,
    {majority("s.nlp_polarity", "s.nb_polarity", "d.dl_polarity")} AS majority
FROM firsts s JOIN firsts d ON s.channel = 'sentiment' AND d.channel = 'deep' AND d.record_id = 'dl4j' || s.record_id
WHERE s.nlp_polarity IN (-1, 0, 1) AND s.nb_polarity IN (-1, 0, 1) AND d.dl_polarity IN (-1, 0, 1) GROUP BY 1, 2, 3"""
