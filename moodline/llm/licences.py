"""Detect licence statements in paragraphs using only built-in DataFrame functions.

A multinomial logistic regression over unigrams and bigrams predicts each paragraph's licence family
or ``unknown``. Scoring joins every n-gram in the corpus to the weights table, so only in-vocabulary
n-grams are shuffled. A prediction is accepted only if it matches a template of the predicted family.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.licence_texts import (
    CITATIONS,
    NAMES,
    NOTICES,
    OTHER_NAMES,
    OTHER_SENTENCES,
    UNKNOWN,
)
from moodline.llm.rows import ROW_KEY, hash_sample, with_row_key
from moodline.operators.layout import evaluate_once
from moodline.sources.scratch import materialize

# Minimum fraction of a template's n-grams that a paragraph must contain.
MIN_TEMPLATE_COVERAGE = 0.7
# Stop words carry no signal alone, so they are only used in bigrams with other words.
FUNCTION_WORDS = "a an and are as at be by for from has in is it not of on or that the this to was with you".split()

# A newline ends a paragraph unless it wraps a sentence, i.e. it separates two lines of text and the
# first is long and has no closing punctuation.
_PARAGRAPH_BREAK = r"\n(?:(?<![^\n]{50}[^.!?:\s]\r?\n)|(?=\s*\n))"
# Each example is augmented with word dropout. The last variants are held out for calibration.
_VARIANTS = 4
_TRAINING_VARIANTS = 3
_MISSING_ONE_IN = 8
_MAX_NAME_WORDS = 8
_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier: class labels (``unknown`` first), calibrated intercepts, n-gram weights and templates."""

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        labelled: DataFrame | None = None,
        max_examples: int = 20_000,
        max_features: int = 20_000,
    ) -> LicenceModel:
        """Train on the built-in texts plus at most ``max_examples`` paragraphs from ``labelled``.

        ``labelled`` has ``family`` and ``text`` columns; null or unrecognized families are treated as unknown.
        The model keeps the ``max_features`` most frequent n-grams, which bounds the broadcast size in a scan.
        """
        templates = [
            (family, text)
            for table in (NAMES, NOTICES)
            for family in table
            for text in table[family]
        ]
        examples = _literal_table(
            spark, _built_in_examples(templates), family="string", text="string"
        )
        if labelled is not None:
            sampled = hash_sample(
                labelled.select("family", "text"),
                labelled.count(),
                max_examples,
                "family",
                "text",
            )
            examples = examples.union(sampled)

        classes = [UNKNOWN, *sorted({*NAMES, *NOTICES})]
        intercepts, weights = _fit_regression(
            materialize(_augment_examples(examples, classes)), max_features
        )
        templates_df = _literal_table(spark, templates, family="string", text="string")
        ngram_hashes = F.transform(
            _extract_ngrams(_words(F.col("text"))), lambda ngram: F.xxhash64(ngram)
        )
        by_family = templates_df.groupBy("family").agg(
            F.collect_list(ngram_hashes).alias("templates")
        )
        return cls(classes, intercepts, materialize(weights), materialize(by_family))

    def findings(self, documents: DataFrame) -> DataFrame:
        """Return one row per paragraph whose most likely class is a licence family, breaking ties by name.

        The columns are ``doc_id``, zero-based ``paragraph_no``, ``family``, ``probability``, ``template_share``
        and ``confirmed`` (whether ``template_share`` meets the threshold). Duplicate rows are counted once.
        """
        return self._findings(with_row_key(documents)).drop(*ROW_KEY)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the confirmed ``licences`` sorted by name, and all ``findings`` for each row.

        Texts are never truncated; null and empty texts have no findings. Duplicate rows and rows with null ids
        each get their own result, other columns are ignored, and empty input produces empty output.
        """
        rows = with_row_key(documents)
        finding = F.struct(
            "paragraph_no", "family", "probability", "template_share", "confirmed"
        )
        licences = F.sort_array(
            F.collect_set(F.when(F.col("confirmed"), F.col("family")))
        ).alias("licences")
        findings = F.sort_array(F.collect_list(finding)).alias("findings")
        findings_by_row = self._findings(rows).groupBy(*ROW_KEY).agg(licences, findings)
        joined = rows.select("doc_id", *ROW_KEY).join(
            findings_by_row, list(ROW_KEY), "left"
        )
        return joined.select(
            "doc_id",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("licences", "findings")
            ),
        )

    def _findings(self, rows: DataFrame) -> DataFrame:
        key_cols = ["doc_id", *ROW_KEY, "paragraph_no"]
        exploded = rows.select(
            "*",
            F.posexplode_outer(paragraphs("text")).alias("paragraph_no", "paragraph"),
        )
        tokenized = evaluate_once(exploded, "words", _words(F.col("paragraph"))).select(
            *key_cols, "words"
        )
        words = tokenized.select(
            "*", F.posexplode_outer("words").alias("word_no", "word")
        )
        bigram = F.concat("word", F.lit(" "), F.get("words", F.col("word_no") + 1))
        ngrams = words.select(
            *key_cols,
            F.explode_outer(F.array(F.xxhash64("word"), F.xxhash64(bigram))).alias(
                "gram"
            ),
        )
        # Paragraphs with no in-vocabulary n-grams can be dropped: the intercepts alone predict unknown.
        matched = ngrams.join(
            F.broadcast(self.weights.select("gram")), "gram", "left_semi"
        ).distinct()
        logits = [
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        by_paragraph = matched.join(F.broadcast(self.weights), "gram").groupBy(
            *key_cols
        )
        scored = by_paragraph.agg(
            F.array(*logits).alias("logits"), F.collect_list("gram").alias("grams")
        )

        best_index = F.array_position("logits", F.array_max("logits")).cast("int") - 1
        pred_cols = {
            "family": F.lit(self.classes)[best_index],
            "probability": _softmax(F.col("logits"), best_index),
        }
        predicted = scored.withColumns(pred_cols)
        coverage = F.transform(
            "templates",
            lambda t: F.array_size(F.array_intersect(t, "grams")) / F.array_size(t),
        )
        joined = predicted.join(F.broadcast(self.templates), "family").withColumn(
            "template_share", F.array_max(coverage)
        )
        confirmed = (F.col("template_share") >= MIN_TEMPLATE_COVERAGE).alias(
            "confirmed"
        )
        return joined.select(
            *key_cols, "family", "probability", "template_share", confirmed
        )


def paragraphs(text: Column | str) -> Column:
    """Split text into an array of paragraphs, indexed by the ``paragraph_no`` reported in findings."""
    return F.split(text, _PARAGRAPH_BREAK)


def _words(text: Column) -> Column:
    return F.split(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"
    )


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up entirely of function words."""
    words = F.array_remove(words, "")
    next_words = F.slice(words, 2, F.array_size(words))
    bigrams = F.zip_with(
        words, next_words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    stop_pattern = f"^(?:(?:{'|'.join(FUNCTION_WORDS)})(?: |$))+$"
    return F.array_distinct(
        F.filter(F.concat(words, bigrams), lambda ngram: ~ngram.rlike(stop_pattern))
    )


def _built_in_examples(templates: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Build training examples from the templates and every combination of licence name and citation.

    Negative examples, including single words from multi-word templates, are labelled unknown.
    """
    names = [
        (family, name)
        for family, aliases in (NAMES | {UNKNOWN: OTHER_NAMES}).items()
        for name in aliases
    ]
    citations = [
        (family, citation.format(name))
        for (family, name), citation in product(names, CITATIONS)
    ]
    tokenized = (re.findall(r"\w+", text) for _, text in templates)
    single_words = [
        word
        for words in tokenized
        if 1 < len(words) <= _MAX_NAME_WORDS
        for word in words
    ]
    negatives = [
        *OTHER_SENTENCES,
        *single_words,
        *(citation for citation in CITATIONS if "reserved" not in citation),
    ]
    return [*templates, *citations, *((UNKNOWN, text) for text in negatives)]


def _augment_examples(examples: DataFrame, classes: list[str]) -> DataFrame:
    """Apply word dropout and return ``label``, ``variant`` and ``grams``. Variant 0 is the unmodified example."""
    variants = examples.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1)))
    ).fillna("", "text")

    def should_keep_word(_: Column, index: Column) -> Column:
        return (F.col("variant") == 0) | (
            F.pmod(F.xxhash64("text", "variant", index), F.lit(_MISSING_ONE_IN)) > 0
        )

    label = F.greatest(F.array_position(F.lit(classes), F.col("family")) - 1, F.lit(0))
    augmented = evaluate_once(
        variants, "words", F.filter(_words(F.col("text")), should_keep_word)
    )
    return augmented.select(
        label.cast("int").alias("label"),
        "variant",
        _extract_ngrams(F.col("words")).alias("grams"),
    )


def _fit_regression(
    variants: DataFrame, max_features: int
) -> tuple[list[float], DataFrame]:
    """Fit the logistic regression and return its calibrated intercepts and weights table."""
    is_training = F.col("variant") < _TRAINING_VARIANTS
    counts = (
        variants.filter("variant = 0")
        .select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
    )
    vocabulary = [
        row.gram for row in counts.orderBy(F.desc("count"), "gram").take(max_features)
    ]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(variants)
    regression = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    )
    model = regression.fit(vectors.filter(is_training))

    held_out = model.transform(vectors.filter(~is_training)).select(
        "label", vector_to_array("rawPrediction").alias("raw")
    )
    temperature, shift = _calibrate(held_out)
    intercepts = [
        value / temperature + shift * (i == 0)
        for i, value in enumerate(model.interceptVector.tolist())
    ]
    entries = zip(
        vocabulary,
        (model.coefficientMatrix.toArray().T / temperature).tolist(),
        strict=True,
    )
    weights = _literal_table(
        variants.sparkSession, list(entries), gram="string", weights="array<double>"
    )
    return intercepts, weights.withColumn("gram", F.xxhash64("gram"))


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search for the temperature and unknown-class logit shift that minimize held-out log loss."""
    grid = held_out.withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
    grid = grid.withColumn("shift", F.explode(F.lit(list(_UNKNOWN_SHIFTS))))
    logits = F.transform(
        "raw",
        lambda value, i: value / F.col("temperature")
        + F.col("shift") * (i == 0).cast("int"),
    )
    loss = F.avg(-F.log(_softmax(F.col("logits"), F.col("label")))).alias("loss")
    losses = (
        evaluate_once(grid, "logits", logits).groupBy("temperature", "shift").agg(loss)
    )
    return tuple(losses.orderBy("loss", "temperature", "shift").drop("loss").first())


def _softmax(logits: Column, class_index: Column) -> Column:
    return 1 / F.aggregate(
        logits,
        F.lit(0.0),
        lambda total, logit: total + F.exp(logit - logits[class_index]),
    )


def _literal_table(
    spark: SparkSession, rows: list[tuple], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal, as ``createDataFrame`` would start Python on the executors."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    schema = f"array<struct<{', '.join(f'{name} {dtype}' for name, dtype in column_types.items())}>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )
