"""DuckDB reference SQL for the word-vector queries that do not need a trained model."""

from moodline.plans.common_sql import REVIEWS_CTES, is_finite_vector, lang_group

_VECTORS_CTES = f"vectors AS (FROM word_vectors WHERE {is_finite_vector('vec', 300)})"


def _split_words(text: str) -> str:
    cleaned = """lower(translate(p, '0123456789.:,"''()[]|/?!;', ''))"""
    tokens = rf"list_transform(regexp_split_to_array({text}, '[ \t\n\r\f]'), lambda p: {cleaned})"
    return f"list_filter({tokens}, lambda p: p <> '')"


_STEPS_CTES = f"""{REVIEWS_CTES}, {_VECTORS_CTES},
pieces AS (
    SELECT file_path, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT file_path, {_split_words("body")} AS words FROM reviews)),
steps AS (
    SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY place) - 1)::INT AS step_no, word
    FROM pieces SEMI JOIN vectors USING (word) QUALIFY step_no < 256),
measured AS (
    SELECT file_path, data_set, label, count(word)::INT AS known_words
    FROM reviews LEFT JOIN steps USING (file_path) GROUP BY ALL)"""

REVIEW_TOKEN_SEQUENCES = f"""
WITH {_STEPS_CTES}
SELECT file_path, step_no, word, vec, step_no = known_words - 1 AS is_last
FROM steps JOIN vectors USING (word) JOIN measured USING (file_path)"""

REVIEW_MEAN_VECTORS = f"""
WITH {_STEPS_CTES},
cells AS (SELECT word, generate_subscripts(vec, 1) AS dim, unnest(vec)::DOUBLE AS cell FROM vectors),
means AS (SELECT file_path, dim, avg(cell) AS mean FROM steps JOIN cells USING (word) GROUP BY ALL)
SELECT * FROM measured
LEFT JOIN (SELECT file_path, list(mean ORDER BY dim) AS mean_vec FROM means GROUP BY ALL) USING (file_path)"""

REVIEW_MINIBATCHES = f"""
WITH {_STEPS_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY data_set, label ORDER BY file_path) AS turn FROM measured),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY data_set ORDER BY turn, label DESC) - 1 AS example_no FROM ranked)
SELECT file_path, data_set, label, example_no, example_no // 64 AS batch_no, known_words,
    max(known_words) OVER (PARTITION BY data_set, example_no // 64) AS padded_length,
    nullif(known_words, 0) - 1 AS label_step
FROM ordered"""

VOCABULARY_COVERAGE = f"""
WITH {_VECTORS_CTES},
pieces AS (
    SELECT msg_offset, {lang_group()} AS lang_group, unnest(list_append({_split_words("text")}, NULL)) AS piece
    FROM posts WHERE text IS NOT NULL AND lang IS NOT NULL)
SELECT lang_group, count(DISTINCT msg_offset) AS post_count, count(piece) AS word_count, count(word) AS known_count,
    count(DISTINCT piece) FILTER (word IS NULL) AS unknown_distinct,
    post_count - count(DISTINCT msg_offset) FILTER (word IS NOT NULL) AS blind_posts,
    known_count / nullif(word_count, 0) AS coverage
FROM pieces LEFT JOIN vectors ON piece = word GROUP BY lang_group"""

VECTOR_COLUMN_STATS = f"""
WITH {_VECTORS_CTES}
SELECT dim_no, count(*) AS vector_count, sum(cell) AS dim_sum, avg(cell) AS dim_mean,
    min(cell) AS dim_min, max(cell) AS dim_max
FROM (SELECT (generate_subscripts(vec, 1) - 1)::INT AS dim_no, unnest(vec)::DOUBLE AS cell FROM vectors) GROUP BY 1"""
