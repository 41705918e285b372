"""Cross-validate Naive Bayes smoothing in two passes, regardless of the number of folds and candidate values.

Tokens are counted once, per fold and label. Each fold is evaluated using the total counts minus its
own, and a single lookup by fold and token returns the lifts for every label and smoothing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.polarity import LABELS
from moodline.functions.sql_text import sql_array, sql_double, sql_struct
from moodline.models.bayes import (
    LabelTotals,
    cell_totals,
    count_tokens,
    log_lift_sql,
    with_predicted_label,
)
from moodline.operators.word_table import WordTable
from moodline.sources.scratch import materialize


def cross_validate(
    examples: DataFrame, n_folds: int, smoothing_values: Sequence[float]
) -> DataFrame:
    """Return ``row_count`` and ``hits`` (correct out-of-fold predictions) per ``smoothing`` and ``fold_no``.

    The examples must have ``polarity``, ``tokens`` and a ``fold_no`` from 0 to ``n_folds - 1``.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    examples = materialize(examples.select("fold_no", "polarity", "tokens"))
    conditions = [
        f"fold_no = {fold} AND polarity = {label}"
        for fold in range(n_folds)
        for label in LABELS
    ]
    counts_df = materialize(count_tokens(examples, conditions))
    row_totals, token_totals = cell_totals(counts_df, len(conditions))

    def build_trials_sql(fold: int) -> str:
        train_totals = _out_of_fold_totals(row_totals, fold), _out_of_fold_totals(
            token_totals, fold
        )
        return sql_array(
            sql_struct(
                smoothing=sql_double(smoothing),
                baselines=LabelTotals(*train_totals, smoothing).baselines(),
            )
            for smoothing in smoothing_values
        )

    lookup_keys = F.expr("transform(tokens, token -> concat(fold_no, token))")
    summed_df = _lifts_by_fold(counts_df, n_folds, smoothing_values).sum_vectors(
        examples, lookup_keys
    )
    trials_df = summed_df.selectExpr(
        "*",
        f"posexplode({sql_array(map(build_trials_sql, range(n_folds)))}[fold_no]) AS (number, trial)",
    )
    lifts_sql = f"slice(vec_sum, number * {len(LABELS)} + 1, {len(LABELS)}) AS lifts"
    predictions_df = with_predicted_label(
        trials_df.selectExpr(
            "fold_no", "polarity", "trial.*", "size(tokens) AS token_count", lifts_sql
        )
    )
    return (
        predictions_df.filter(F.col("label").isNotNull())
        .groupBy("smoothing", "fold_no")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("label") == F.col("polarity")).alias("hits"),
        )
    )


def _out_of_fold_totals(group_totals: Sequence[int], fold: int) -> list[int]:
    """Return per-label totals over all folds except ``fold``."""
    n_labels = len(LABELS)
    return [
        sum(group_totals[i::n_labels]) - group_totals[fold * n_labels + i]
        for i in range(n_labels)
    ]


def _lifts_by_fold(
    counts_df: DataFrame, n_folds: int, smoothing_values: Sequence[float]
) -> WordTable:
    """Build a lookup table of out-of-fold lifts per smoothing value and label, keyed by ``concat(fold_no, token)``."""
    n_labels = len(LABELS)

    def build_out_of_fold_count_sql(label_index: int) -> str:
        total_sql = " + ".join(
            f"counts[{fold * n_labels + label_index}]" for fold in range(n_folds)
        )
        return f"({total_sql} - counts[fold_no * {n_labels} + {label_index}])"

    lifts_sql = sql_array(
        log_lift_sql(build_out_of_fold_count_sql(i), smoothing)
        for smoothing in smoothing_values
        for i in range(n_labels)
    )
    per_fold_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1})) AS fold_no"
    )
    return WordTable(
        per_fold_df.selectExpr("concat(fold_no, token) AS word", f"{lifts_sql} AS vec"),
        n_labels * len(smoothing_values),
    )
