"""DuckDB reference SQL for the chart-series queries. Regressions are tested with exact fractions instead."""

from moodline.plans.common_sql import number

_NUMBERS_CTES = f"numbers AS (SELECT series_id, {number('''trim(y, ' ')''')} AS y FROM chart_points)"

_WIDTHS_CTES = """
extents AS (
    SELECT series_id, count(y) AS n, min(y) AS low, max(y) AS high, stddev_samp(y) AS s,
        quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS q
    FROM numbers GROUP BY series_id HAVING low < high),
targets AS (
    SELECT *, unnest(['squareRoot', 'sturges', 'scott', 'freedmanDiaconis']) AS rule_name,
        unnest([least(ceil(sqrt(n)), 50), ceil(log2(n)) + 1, ceil((high - low) / (3.5 * s * n ** (-1 / 3)) - 1e-9),
            ceil((high - low) / nullif(2 * q * n ** (-1 / 3), 0) - 1e-9)])::BIGINT AS bin_target
    FROM extents),
widths AS (
    SELECT *, floor(log10((high - low) / bin_target))::INT AS e, (high - low) / bin_target / 10 ** e AS m,
        (CASE WHEN m >= sqrt(50) THEN 10 WHEN m >= sqrt(10) THEN 5 WHEN m >= sqrt(2) THEN 2 ELSE 1 END
            || 'e' || e)::DOUBLE AS bin_width
    FROM targets WHERE bin_target IS NOT NULL)"""


def _to_fixed_point(value: str) -> str:
    """Return SQL that scales a double's shortest decimal representation by 10^12 to an integer."""
    return (
        f"({value}::VARCHAR::DECIMAL(25, 12) * 1000000000000::DECIMAL(13, 0))::HUGEINT"
    )


def _floor_div(a: str, b: str) -> str:
    return f"((({a}) - (({a}) % {b} + {b}) % {b}) // {b})::BIGINT"


def histogram_ctes(rule_filter: str = "true") -> str:
    """Build CTEs ending in ``bins``: histograms of ``numbers (series_id, y)`` for rules matching ``rule_filter``."""
    return f"""{_WIDTHS_CTES},
    layouts AS (SELECT *, {_to_fixed_point("bin_width")} AS w FROM widths WHERE {rule_filter}),
    slots AS (
        SELECT series_id, rule_name, w, {_floor_div(_to_fixed_point("low") + " - 1", "w")} AS first_k,
            unnest(generate_series(first_k, {_floor_div(_to_fixed_point("high"), "w")})) AS k
        FROM layouts),
    hits AS (
        SELECT series_id, rule_name, {_floor_div(_to_fixed_point("y"), "w")} AS k, count(y) AS hits
        FROM numbers JOIN layouts USING (series_id) GROUP BY ALL),
    bins AS (
        SELECT series_id, rule_name, k - first_k AS bin_no, (k * w || 'e-12')::DOUBLE AS x0,
            ((k + 1) * w || 'e-12')::DOUBLE AS x1, ((2 * k + 1) * w || 'e-12')::DOUBLE / 2 AS midpoint,
            coalesce(hits, 0) AS value_count
        FROM slots LEFT JOIN hits USING (series_id, rule_name, k))"""


NUMERIC_ROWS_CLEAN = f"""
SELECT * FROM (
    SELECT point_id, series_id, {number("trim(x, ' ')")} AS x, {number("trim(y, ' ')")} AS y FROM chart_points)
WHERE x IS NOT NULL AND y IS NOT NULL"""

SERIES_SUMMARY = f"""
WITH {_NUMBERS_CTES}
SELECT series_id, count(*) AS row_count, count(y) AS number_count, coalesce(sum(y), 0) AS y_sum,
    y_sum / row_count AS y_mean, coalesce(sum((y - mean) ** 2) / nullif(row_count - 1, 0), 0) AS y_variance,
    sqrt(y_variance) AS y_deviation, coalesce(min(y), 'inf'::DOUBLE) AS y_min, coalesce(max(y), '-inf'::DOUBLE) AS y_max
FROM (SELECT *, avg(coalesce(y, 0)) OVER (PARTITION BY series_id) AS mean FROM numbers) GROUP BY series_id"""

SERIES_QUANTILES = f"""
WITH {_NUMBERS_CTES}
SELECT series_id, pct, number_count, coalesce(y_quantile, 0) AS y_quantile FROM (
    SELECT series_id, unnest([0, 5, 25, 50, 75, 95, 100]) AS pct, count(y) AS number_count,
        unnest(quantile_cont(y, [0, 0.05, 0.25, 0.5, 0.75, 0.95, 1])) AS y_quantile
    FROM numbers GROUP BY series_id)"""

HISTOGRAM_BIN_RULES = f"""
WITH {_NUMBERS_CTES}, {_WIDTHS_CTES} SELECT series_id, rule_name, bin_target, bin_width FROM widths"""

SERIES_HISTOGRAMS = f"WITH {_NUMBERS_CTES}, {histogram_ctes()} SELECT * FROM bins"
