"""Multinomial Naive Bayes over post tokens, stored as a table of counts.

Unlike a fitted ``pyspark.ml`` model, counts support incremental updates: a new delivery of labelled
posts is merged in without retraining. Every token is its own feature; the feature dimension is used
only for smoothing, so there are no hash collisions.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.polarity import LABELS
from moodline.functions.sql_text import sql_array, sql_case, sql_double, sql_struct
from moodline.functions.terms import NUM_FEATURES
from moodline.operators.word_table import WordTable
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput

logger = logging.getLogger(__name__)

# Scores within this tolerance of the maximum count as ties, which resolve to the smallest label.
TIE = 1e-9

# Real tokens are never empty, so this sentinel can count rows in the same aggregation.
_ROW_COUNT_TOKEN = ""
_COUNTS_SCHEMA = "token string, counts array<bigint>"
_LABEL_CONDITIONS = tuple(f"polarity = {label}" for label in LABELS)


def is_valid_example() -> Column:
    """Return a non-null predicate that is true for posts with a known label and non-null text."""
    return (
        F.coalesce(F.col("polarity").isin(*LABELS), F.lit(False))
        & F.col("status").isNotNull()
    )


def count_tokens(
    examples: DataFrame, conditions: Sequence[str] = _LABEL_CONDITIONS
) -> DataFrame:
    """Count occurrences of each ``token`` into a ``counts`` array, with one group of rows per SQL condition."""
    group_index = F.expr(
        sql_case((condition, i) for i, condition in enumerate(conditions))
    )
    tagged_df = examples.select(
        group_index.alias("cell_no"),
        F.array_append("tokens", _ROW_COUNT_TOKEN).alias("tokens"),
    )
    exploded_df = tagged_df.select("cell_no", F.explode_outer("tokens").alias("token"))
    counts_sql = sql_array(f"count_if(cell_no = {i})" for i in range(len(conditions)))
    return exploded_df.groupBy("token").agg(F.expr(counts_sql).alias("counts"))


def cell_totals(counts_df: DataFrame, n_groups: int) -> tuple[list[int], list[int]]:
    """Return the row totals and token totals for each group of a ``count_tokens`` table."""

    def build_sums_sql(condition: str) -> str:
        return sql_array(
            f"zeroifnull(sum(counts[{i}]) FILTER (WHERE {condition}))"
            for i in range(n_groups)
        )

    return tuple(
        counts_df.selectExpr(
            build_sums_sql(f"token = '{_ROW_COUNT_TOKEN}'"),
            build_sums_sql(f"token <> '{_ROW_COUNT_TOKEN}'"),
        ).first()
    )


def log_lift_sql(occurrences: str, smoothing: float) -> str:
    """Build SQL for a token's log lift: its log-likelihood minus that of an unseen token.

    A text's score is the score of equally many unseen tokens plus its tokens' lifts, so unseen tokens
    need no entry in any table.
    """
    return f"log1p({occurrences} / {sql_double(smoothing)})"


@dataclass(frozen=True)
class LabelTotals:
    """Row and token totals for each of ``LABELS``, used to compute priors and likelihoods."""

    rows: Sequence[int]
    tokens: Sequence[int]
    smoothing: float

    @property
    def trained(self) -> list[int]:
        """Indices into ``LABELS`` of the labels with at least one training row."""
        return [i for i, row_count in enumerate(self.rows) if row_count]

    def log_prior(self, label_index: int) -> float:
        """Return the label's smoothed log prior."""
        n_labels = max(len(self.trained), 1)
        return math.log(
            (self.rows[label_index] + self.smoothing)
            / (sum(self.rows) + self.smoothing * n_labels)
        )

    def log_unseen(self, label_index: int) -> float:
        """Return the log-likelihood of a token never seen with the label."""
        return math.log(
            self.smoothing / (self.tokens[label_index] + self.smoothing * NUM_FEATURES)
        )

    def baselines(self) -> str:
        """Build SQL for an array of each label's ``log_prior`` (null if untrained) and ``log_unseen``."""
        return sql_array(
            sql_struct(
                log_prior=(
                    sql_double(self.log_prior(i)) if self.rows[i] else "double(NULL)"
                ),
                log_unseen=sql_double(self.log_unseen(i)),
            )
            for i in range(len(LABELS))
        )


def with_predicted_label(df: DataFrame) -> DataFrame:
    """Add ``label`` and ``log_score``, computed from ``token_count`` and the per-label ``baselines`` and ``lifts``."""
    scores = {
        f"_score_{label}": F.expr(
            f"baselines[{i}].log_prior + token_count * baselines[{i}].log_unseen + lifts[{i}]"
        )
        for i, label in enumerate(LABELS)
    }

    def select_by_max_score(values: Iterable[object]) -> Column:
        conditions = (
            f"{score} >= greatest({', '.join(scores)}) - {TIE}" for score in scores
        )
        return F.expr(sql_case(zip(conditions, values, strict=True)))

    prediction_cols = {
        "label": select_by_max_score(LABELS),
        "log_score": select_by_max_score(scores),
    }
    return df.withColumns(scores).withColumns(prediction_cols).drop(*scores)


@dataclass(frozen=True)
class BayesModel:
    """Token counts per label, and the fingerprints of the deliveries that were merged into them."""

    counts: DataFrame
    smoothing: float = 1.0
    deliveries: tuple[str, ...] = ()
    version: Location | None = None

    @classmethod
    def train(cls, examples: DataFrame, smoothing: float = 1.0) -> BayesModel:
        """Train in a single aggregation on rows with ``tokens`` and a ``polarity`` of 0, 2 or 4."""
        if not smoothing > 0:
            raise ValueError("smoothing must be positive")
        return cls(count_tokens(examples), smoothing)

    @classmethod
    def load(cls, root: Location) -> BayesModel:
        """Load the latest version saved at ``root``."""
        version = VersionedOutput(root).latest()
        metadata = json.loads((version / "model.json").read_bytes())
        counts_df = root.spark.read.schema(_COUNTS_SCHEMA).parquet(
            (version / "counts").path
        )
        return cls(
            counts_df, metadata["smoothing"], tuple(metadata["deliveries"]), version
        )

    def save(self, root: Location, replacing: BayesModel | None = None) -> BayesModel:
        """Save a new version at ``root`` and return it reloaded. Readers see the previous one until it is committed."""
        with VersionedOutput(root).new(
            after=replacing.version if replacing else None
        ) as staging_dir:
            self.counts.write.parquet((staging_dir / "counts").path)
            metadata = {
                "labels": LABELS,
                "smoothing": self.smoothing,
                "deliveries": self.deliveries,
            }
            (staging_dir / "model.json").write_bytes(json.dumps(metadata).encode())
        return self.load(root)

    def merge(self, new_counts_df: DataFrame, fingerprint: str) -> BayesModel:
        """Return a model with a delivery's ``count_tokens`` output added and its fingerprint recorded."""
        summed_counts = F.array(
            *(F.sum(F.col("counts")[i]) for i in range(len(LABELS)))
        ).alias("counts")
        merged_df = (
            self.counts.unionByName(new_counts_df).groupBy("token").agg(summed_counts)
        )
        return BayesModel(merged_df, self.smoothing, (*self.deliveries, fingerprint))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``label`` and its ``log_score`` from ``tokens``. Both are null for an untrained model."""
        if not self._totals.trained:
            logger.warning(
                "the Bayes model has seen no usable training row and gives no labels"
            )
        summed_df = self._lifts.sum_vectors(df, F.col("tokens"))
        score_inputs = (
            f"{self._totals.baselines()} AS baselines",
            "size(tokens) AS token_count",
            "vec_sum AS lifts",
        )
        return with_predicted_label(summed_df.selectExpr("*", *score_inputs)).select(
            *df.columns, "label", "log_score"
        )

    def table(self) -> DataFrame:
        """Return one human-readable row per label and token, with its counts, prior and likelihood."""
        totals = self._totals
        label_structs = sql_array(
            sql_struct(
                label=label,
                token="token",
                occurrences=f"counts[{i}]",
                label_rows=f"{totals.rows[i]}L",
                label_tokens=f"{totals.tokens[i]}L",
                log_prior=sql_double(totals.log_prior(i)),
                log_likelihood=self._log_likelihood(i),
            )
            for i, label in enumerate(LABELS)
        )
        return self._tokens.selectExpr(f"inline({label_structs})").filter(
            "label_rows > 0"
        )

    def contrast(self, label: int, other_label: int) -> DataFrame:
        """Return ``own_count``, ``other_count`` and the likelihood ``log_ratio`` for tokens seen with either label."""
        label_index = LABELS.index(label)
        other_index = LABELS.index(other_label)
        comparison_df = self._tokens.selectExpr(
            "token",
            f"counts[{label_index}] AS own_count",
            f"counts[{other_index}] AS other_count",
            f"{self._log_likelihood(label_index)} - {self._log_likelihood(other_index)} AS log_ratio",
        )
        both_trained = {label_index, other_index} <= set(self._totals.trained)
        return comparison_df.filter(F.lit(both_trained)).filter(
            "own_count + other_count > 0"
        )

    def _log_likelihood(self, label_index: int) -> str:
        return f"({sql_double(self._totals.log_unseen(label_index))} + {log_lift_sql(f'counts[{label_index}]', self.smoothing)})"

    @property
    def _tokens(self) -> DataFrame:
        return self.counts.filter(F.col("token") != _ROW_COUNT_TOKEN)

    @cached_property
    def _totals(self) -> LabelTotals:
        return LabelTotals(*cell_totals(self.counts, len(LABELS)), self.smoothing)

    @cached_property
    def _lifts(self) -> WordTable:
        lifts_sql = (
            f"transform(counts, n -> {log_lift_sql('n', self.smoothing)}) AS vec"
        )
        return WordTable(
            self._tokens.selectExpr("token AS word", lifts_sql), len(LABELS)
        )
