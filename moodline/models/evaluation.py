"""Evaluation metrics for predictions. Each report is a single aggregation over the scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.numbers import ratio
from moodline.functions.sql_text import sql_array, sql_struct


def _precision_recall_f1(
    prefix: str, true_positives: Column, predicted_count: Column, actual_count: Column
) -> list[Column]:
    return [
        ratio(true_positives, predicted_count).alias(f"{prefix}_precision"),
        ratio(true_positives, actual_count).alias(f"{prefix}_recall"),
        ratio(2 * true_positives, predicted_count + actual_count).alias(f"{prefix}_f1"),
    ]


def accuracy_pct() -> Column:
    """Return an aggregate expression for the percentage of rows where ``predicted`` equals ``actual``."""
    return ratio(
        100 * F.count_if(F.col("predicted") == F.col("actual")), F.count("*")
    ).alias("accuracy_pct")


def polarity_metrics() -> list[Column]:
    """Return aggregate expressions that compare ``predicted`` with ``actual`` polarities."""
    return [
        F.count("*").alias("text_count"),
        F.count_if(F.col("predicted") == F.col("actual")).alias("hits"),
        F.count_if(F.col("predicted") * F.col("actual") == -1).alias("opposite"),
        F.count_if(F.col("predicted") == 0).alias("called_neutral"),
        accuracy_pct(),
    ]


def confusion_matrix(scored_df: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Return ``predicted_counts`` in label order, precision, recall, F1 and overall accuracy per ``actual`` label."""

    def build_row_sql(label: int) -> str:
        return sql_struct(
            actual=label,
            predicted_counts=sql_array(
                f"count_if(actual = {label} AND predicted = {predicted})"
                for predicted in labels
            ),
            hits=f"count_if(actual = {label} AND predicted = {label})",
            called=f"count_if(predicted = {label})",
            present=f"count_if(actual = {label})",
        )

    totals_df = scored_df.agg(
        F.expr(sql_array(map(build_row_sql, labels))).alias("rows"), accuracy_pct()
    )
    per_label_df = totals_df.select(F.inline("rows"), "accuracy_pct")
    metrics = _precision_recall_f1(
        "label", F.col("hits"), F.col("called"), F.col("present")
    )
    return per_label_df.select("actual", "predicted_counts", *metrics, "accuracy_pct")


def threshold_sweep(scored_df: DataFrame, thresholds_pct: Sequence[int]) -> DataFrame:
    """Compute binary classification metrics per threshold, predicting 1 when ``p_positive`` exceeds it."""
    counts_sql = sql_array(
        sql_struct(
            threshold_pct=threshold,
            true_positives=f"count_if(actual = 1 AND p_positive > {threshold} / 100)",
            false_positives=f"count_if(actual = -1 AND p_positive > {threshold} / 100)",
        )
        for threshold in thresholds_pct
    )
    totals_df = scored_df.selectExpr(
        "count_if(actual = 1) AS positives",
        "count_if(actual = -1) AS negatives",
        f"{counts_sql} AS calls",
    )
    positives, negatives, tp, fp = map(
        F.col, ("positives", "negatives", "true_positives", "false_positives")
    )
    return totals_df.select(positives, negatives, F.inline("calls")).select(
        "threshold_pct",
        positives,
        negatives,
        tp,
        fp,
        *_precision_recall_f1("pos", tp, tp + fp, positives),
        ratio(100 * (tp + negatives - fp), positives + negatives).alias("accuracy_pct"),
    )
