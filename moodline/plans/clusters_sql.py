"""DuckDB reference SQL for the only clustering query that does not depend on random initialization."""

from moodline.plans.common_sql import is_finite_vector

NEAREST_CENTROID_ASSIGN = f"""
WITH usable AS (SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings WHERE {is_finite_vector("embedding", 64)}),
means AS (
    SELECT label, dim, avg(cell) AS mean
    FROM (SELECT label, generate_subscripts(v, 1) AS dim, unnest(v) AS cell FROM usable WHERE label IS NOT NULL)
    GROUP BY ALL),
centroids AS (SELECT label AS candidate, list(mean ORDER BY dim) AS centroid FROM means GROUP BY label),
ties AS (
    SELECT vec_id, label, candidate, list_distance(v, centroid) AS gap FROM usable LEFT JOIN centroids ON true
    QUALIFY gap IS NULL OR gap <= min(gap) OVER (PARTITION BY vec_id) + 1e-9)
SELECT vec_id, label, min(candidate) AS nearest_label, arg_min(gap, candidate) AS distance,
    distance * distance AS squared_error
FROM ties GROUP BY vec_id, label"""
