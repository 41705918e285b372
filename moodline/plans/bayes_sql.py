"""DuckDB reference SQL for the Naive Bayes queries."""

from moodline.plans.common_sql import (
    TRAINING_CTES,
    VALID_EXAMPLE_FILTER,
    bayes_model_ctes,
    bayes_prediction_ctes,
    tokens_ctes,
)
from moodline.plans.intake_sql import LABEL_CSV_LOAD

BAYES_TRAIN_VALIDATE_JOB = f"""
WITH held_out AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM labelled_posts WHERE data_set = 'test' AND {VALID_EXAMPLE_FILTER}),
{bayes_prediction_ctes("SELECT id, status AS text FROM held_out")}
SELECT post_id, polarity AS actual, label AS predicted, replace(status, chr(10), '') AS text,
    100 * avg((label = polarity)::INT) OVER () AS accuracy_pct
FROM held_out JOIN verdicts USING (id)"""

BAYES_MODEL_TABLE = f"""
WITH {TRAINING_CTES}, {bayes_model_ctes()}
SELECT label, token, coalesce(uses.occurrences, 0) AS occurrences, label_rows, label_tokens, log_prior,
    ln((coalesce(uses.occurrences, 0) + 1) / (label_tokens + 1048576)) AS log_likelihood
FROM (FROM labels, (SELECT DISTINCT token FROM uses)) LEFT JOIN uses USING (label, token)"""

BAYES_SCORE_POSTS = f"""
WITH {bayes_prediction_ctes("SELECT msg_offset AS id, text FROM posts WHERE text IS NOT NULL")}
SELECT id AS msg_offset, label, label // 2 - 1 AS polarity, log_score FROM verdicts"""

BAYES_DISCRIMINATIVE_TERMS = f"""
WITH model AS ({BAYES_MODEL_TABLE}),
terms AS (
    SELECT token, good.occurrences AS positive_count, bad.occurrences AS negative_count,
        good.log_likelihood - bad.log_likelihood AS log_ratio, unnest(['positive', 'negative']) AS side
    FROM model good JOIN model bad USING (token)
    WHERE good.label = 4 AND bad.label = 0 AND good.occurrences + bad.occurrences > 0)
SELECT side, row_number() OVER (PARTITION BY side
        ORDER BY if(side = 'positive', -1, 1) * (positive_count + 1) / (negative_count + 1), token)::INT AS rank_no,
    token, positive_count, negative_count, log_ratio
FROM terms QUALIFY rank_no <= 100"""

BAYES_CONFUSION_MATRIX = f"""
WITH predictions AS ({BAYES_TRAIN_VALIDATE_JOB}),
counts AS (
    SELECT label, count(*) FILTER (actual = label AND predicted = 0) AS predicted_0,
        count(*) FILTER (actual = label AND predicted = 2) AS predicted_2,
        count(*) FILTER (actual = label AND predicted = 4) AS predicted_4,
        coalesce(avg((actual = label)::INT) FILTER (predicted = label), 0) AS label_precision,
        coalesce(avg((predicted = label)::INT) FILTER (actual = label), 0) AS label_recall,
        coalesce(2 * label_precision * label_recall / nullif(label_precision + label_recall, 0), 0) AS label_f1,
        coalesce(max(accuracy_pct), 0) AS accuracy_pct
    FROM (VALUES (0), (2), (4)) labels(label) LEFT JOIN predictions ON true GROUP BY label)
SELECT label AS actual, * EXCLUDE (label) FROM counts"""

BAYES_MODEL_MERGE = f"""
WITH {TRAINING_CTES},
{tokens_ctes("delivery", f"SELECT polarity, status AS text FROM ({LABEL_CSV_LOAD}) WHERE verdict = 'ok'")},
combined AS (
    SELECT polarity, tokens, false AS added FROM training UNION ALL SELECT polarity, tokens, true FROM delivery),
{bayes_model_ctes("combined")}
SELECT label, token, count(*) FILTER (NOT added) AS old_count, count(*) FILTER (added) AS added_count,
    CASE WHEN old_count = 0 THEN 'inserted' WHEN added_count = 0 THEN 'kept' ELSE 'updated' END AS change_kind,
    log_prior, ln((count(*) + 1) / (label_tokens + 1048576)) AS log_likelihood
FROM (SELECT polarity AS label, added, unnest(tokens) AS token FROM combined) JOIN labels USING (label)
GROUP BY label, token, log_prior, label_tokens"""

BAYES_SMOOTHING_SEARCH = f"""
WITH {TRAINING_CTES},
examples AS MATERIALIZED (
    SELECT row_number() OVER () AS id, ((coalesce(post_id, 0) % 5 + 5) % 5)::INT AS fold_no, polarity, tokens
    FROM training),
others AS (
    SELECT held::INT AS fold_no, polarity AS label, tokens FROM examples, range(5) f(held) WHERE held <> fold_no),
labels AS (
    SELECT fold_no, label, count(*) AS label_rows, sum(len(tokens)) AS label_tokens,
        sum(count(*)) OVER (PARTITION BY fold_no) AS all_rows, count(*) OVER (PARTITION BY fold_no) AS label_count
    FROM others GROUP BY fold_no, label),
uses AS (
    SELECT fold_no, label, token, count(*) AS n
    FROM (SELECT fold_no, label, unnest(tokens) AS token FROM others) GROUP BY ALL),
scores AS (
    SELECT a, fold_no, id, polarity, label, ln((label_rows + a) / (all_rows + a * label_count)) + coalesce(
        sum(ln((coalesce(n, 0) + a) / (label_tokens + a * 1048576))) FILTER (token IS NOT NULL), 0) AS score
    FROM (SELECT id, fold_no, polarity, unnest(list_append(tokens, NULL)) AS token FROM examples)
    JOIN labels USING (fold_no) LEFT JOIN uses USING (fold_no, label, token),
        (SELECT unnest([0.01, 0.1, 0.5, 1, 2])::DOUBLE AS a)
    GROUP BY a, fold_no, id, polarity, label, label_rows, all_rows, label_count),
outcomes AS (
    SELECT a, fold_no, min(label) = polarity AS hit
    FROM (FROM scores QUALIFY score >= max(score) OVER (PARTITION BY a, id) - 1e-9) GROUP BY a, fold_no, id, polarity)
SELECT a AS smoothing, fold_no, count(*) AS row_count, count(*) FILTER (hit) AS hits,
    100 * hits / row_count AS accuracy_pct,
    a = (SELECT a FROM outcomes GROUP BY a ORDER BY count(*) FILTER (hit) DESC, a LIMIT 1) AS is_best
FROM outcomes GROUP BY a, fold_no"""
