"""Tests for the quality and toxicity classifiers, using synthetic low-quality text and insults."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from moodline.llm.kneser_ney import DISCOUNT, ClassModels, encode_trigrams
from moodline.llm.labelled import PlattCalibration, sample_labelled_documents
from moodline.llm.quality import QualityModel
from moodline.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ["grubwit", "snarfhead", "plonkoid", "dweebix"]


def quality_text(number, is_good):
    words = prose(60 + number % 100, number).split()
    low_quality_text = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:2] * 50),
    ][number % 3]
    return " ".join(words) if is_good else low_quality_text


def toxicity_text(number, is_toxic):
    rng = random.Random(number)
    words = prose(60 + number % 100, number).split()
    for _ in range(3 if is_toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TEXT_FUNCTIONS_BY_MODEL = {QualityModel: quality_text, ToxicityModel: toxicity_text}


@pytest.fixture(scope="module", params=TEXT_FUNCTIONS_BY_MODEL)
def taught(request, spark):
    """Return a model trained on the first 400 of 500 documents, all the documents, and the training labels."""
    docs_df = documents(
        spark,
        [
            TEXT_FUNCTIONS_BY_MODEL[request.param](doc_id, doc_id % 4 == 0)
            for doc_id in range(500)
        ],
    )
    labels_df = table(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    return (
        request.param.fit(with_conflicting_columns(docs_df), labels_df),
        docs_df,
        labels_df,
    )


def test_held_out_documents_are_classified(taught):
    model, docs_df, _ = taught
    scores = collect_by_id(model.score(docs_df.filter("doc_id >= 400")), "score")
    assert (
        sum((score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in scores.items())
        >= 97
    )


def test_fit_is_independent_of_partitioning(taught):
    model, docs_df, labels_df = taught
    refitted_model = type(model).fit(docs_df.repartition(5), labels_df.repartition(3))
    assert collect_by_id(refitted_model.score(docs_df), "score") == pytest.approx(
        collect_by_id(model.score(docs_df), "score")
    )


def test_save_and_load_preserve_scores(taught, folder):
    model, docs_df, _ = taught
    model.save(folder)
    assert collect_by_id(
        type(model).load(folder).score(docs_df), "score"
    ) == collect_by_id(model.score(docs_df), "score")


def test_edge_case_probabilities_depend_only_on_text(spark, taught):
    model = taught[0]
    rows = make_edge_case_rows("some text")
    scores_by_text = dict(
        table(spark, rows[::-1]).select("text", model.probability("text")).collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores_by_text.values())
        and scores_by_text[None] == scores_by_text[""]
    )
    expected = [(doc_id, scores_by_text[text]) for doc_id, text in rows]
    assert to_sorted_tuples(
        model.score(with_conflicting_columns(table(spark, rows)))
    ) == to_sorted_tuples(expected)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("kind", TEXT_FUNCTIONS_BY_MODEL)
def test_fit_handles_empty_or_single_class_training_data(spark, kind):
    docs_df = table(spark, make_edge_case_rows("some text"))
    labels_df = table(spark, [(-1, 1)], LABEL_SCHEMA)
    for untrained_model in (
        kind.fit(docs_df, labels_df.limit(0)),
        kind.fit(docs_df.limit(0), labels_df),
    ):
        assert set(collect_by_id(untrained_model.score(docs_df), "score").values()) == {
            0.5
        }
    single_class_model = kind.fit(docs_df, docs_df.selectExpr("doc_id", "0 AS label"))
    assert max(collect_by_id(single_class_model.score(docs_df), "score").values()) < 0.5


def test_flags_unseen_insult_variants_but_not_bare_stem(spark):
    def make_text(number, is_toxic):
        variants = [f"grub{prose(1, seed=3 * number + i)}{number}" for i in range(3)]
        return " ".join(
            [
                prose(50, number),
                *(variants if is_toxic else ["grub"] * 3),
                prose(50, -number),
            ]
        )

    docs_df = documents(
        spark, [make_text(doc_id, doc_id % 4 == 0) for doc_id in range(300)]
    )
    model = ToxicityModel.fit(
        docs_df,
        table(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)],
            LABEL_SCHEMA,
        ),
    )
    non_toxic_df = model.drop_toxic(docs_df.filter("doc_id >= 200"))
    assert to_sorted_tuples(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id in range(200, 300) if doc_id % 4
    ]


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(spark, [None, "b", "c", "d", "e"])
    labels_df = table(
        spark,
        [(0, 1), (1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)],
        LABEL_SCHEMA,
    )
    assert to_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, 10), "text", "label"
    ) == [("", 1), ("b", 0)]
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000)
    labels = rng.random(len(raw_scores)) < 1 / (1 + np.exp(1 - 2 * raw_scores))
    assert PlattCalibration.fit(raw_scores, labels).weights == pytest.approx(
        [-1, 2], abs=0.1
    )


def test_kneser_ney_matches_reference_implementation():
    rng, n_symbols = random.Random(0), 5
    texts = [[0, 0, *rng.choices(range(size), k=60)] for size in (3, 4)]
    counts_by_class = [Counter(zip(text, text[1:], text[2:])) for text in texts]
    seen_trigrams = sorted(counts_by_class[0] | counts_by_class[1])
    bigram_counts = Counter(ngram[1:] for ngram in seen_trigrams)

    def smoothed_probability(ngram, counts, lower_order_prob):
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        mass = (
            max(counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        )
        return mass / sum(context_counts) if context_counts else lower_order_prob

    def expected_probability(ngram, counts):
        unigram_prob = smoothed_probability(
            ngram[2:], Counter(bigram[1:] for bigram in bigram_counts), 1 / n_symbols
        )
        return smoothed_probability(
            ngram, counts, smoothed_probability(ngram[1:], bigram_counts, unigram_prob)
        )

    def encode(trigrams):
        return np.array(
            [encode_trigrams(np.array(ngram), np.arange(3))[-1] for ngram in trigrams]
        )

    models = ClassModels.of(
        encode(seen_trigrams),
        [
            np.array([counts[ngram] for ngram in seen_trigrams])
            for counts in counts_by_class
        ],
        n_symbols,
    )
    all_trigrams = list(product(range(n_symbols), repeat=3))
    for actual, counts in zip(
        models.probabilities(encode(all_trigrams)), counts_by_class
    ):
        assert actual == pytest.approx(
            [expected_probability(ngram, counts) for ngram in all_trigrams]
        )
        assert actual.reshape(-1, n_symbols).sum(axis=1) == pytest.approx(1)
