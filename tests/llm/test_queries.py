"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import html
import re
import shutil
import zlib

import pytest

import corpus_pipeline
from moodline.llm import queries, queries_sql
from moodline.llm.tables import read_corpus_table
from moodline.sources.tables import table_path
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_by_id,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import shingles
from tests.llm.test_lines import expected_rows
from tests.llm.test_pieces import LIBRARY
from tests.llm.test_token_counts import expected_count
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    write_rows,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


def find_contaminated_ids(texts, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_table_rows(data_dir, "benchmark")]
    return {
        doc_id
        for doc_id, text in zip(texts, map(normalize, texts.values()))
        if any(item in text for item in items)
    }


def test_repeated_lines_match_reference_sql(spark, sample_dir):
    sql = f"WITH documents AS (FROM '{table_path(sample_dir, 'documents')}') FROM ({queries_sql.REPEATED_LINES})"
    assert_same_rows(
        collect_rows(queries.repeated_lines(spark, sample_dir)),
        run_duckdb_query(sample_dir, sql),
    )


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


def test_token_ids_and_counts_match_reference_tokenizers(spark, sample_dir, texts):
    assert collect_by_id(queries.piece_ids(spark, sample_dir), "ids") == {
        doc_id: LIBRARY.encode(texts[doc_id]) for doc_id in texts
    }
    expected = [
        (doc_id, len(text.encode()), count := expected_count(text), count > 1_024)
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(
        queries.token_counts(spark, sample_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold, threshold
):
    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= threshold)
    label_rows = read_table_rows(sample_dir, "labels")
    is_correct = [
        predictions[record["doc_id"]].predicted == record[label]
        for record in label_rows
        if predictions[record["doc_id"]].held_out
    ]
    assert sum(is_correct) >= 0.94 * len(is_correct)

    flipped_rows = [
        record | {label: record[label] ^ predictions[record["doc_id"]].held_out}
        for record in label_rows
    ]
    write_rows(
        tmp_path / "labels.parquet", flipped_rows, like=table_path(sample_dir, "labels")
    )
    shutil.copyfile(table_path(sample_dir, "documents"), tmp_path / "documents.parquet")
    assert to_sorted_tuples(query(spark, str(tmp_path))) == to_sorted_tuples(
        list(predictions.values())
    )


def test_detects_licence_statements(spark, sample_dir, texts):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU Gen",
        "MIT": "MIT Lic",
        "proprietary": "rights res",
    }
    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(queries.licence_scan(spark, sample_dir), "licences") == expected
    )


def test_detects_benchmark_contamination(spark, sample_dir, texts):
    contaminated_ids = find_contaminated_ids(texts, sample_dir)
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_dir), "contaminated")
    assert contaminated_ids and actual == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }


def count_similar_docs(texts):
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text))) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        return 0.8 <= len(left) / len(right) <= 1.25 and 9 * len(left & right) >= 4 * (
            len(left) + len(right)
        )

    return {
        doc_id: sum(is_similar(shingle_set, other) for other in shingle_sets.values())
        - 1
        for doc_id, shingle_set in shingle_sets.items()
    }


def test_similar_documents_link_counts_match_brute_force(spark, sample_dir, texts):
    assert collect_by_id(
        queries.similar_documents(spark, sample_dir), "n_links"
    ) == count_similar_docs(texts)


def test_pipeline_applies_every_stage_and_reuses_outputs_on_rerun(
    spark, sample_dir, texts, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_corpus_table(spark, sample_dir, "documents").dtypes
        for df in stage_dfs
    )
    non_toxic, line_deduped, doc_deduped, decontaminated = (
        collect_by_id(df, "text") for df in stage_dfs
    )

    filter_outcomes = [
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_table_rows(sample_dir, "labels")
    ]
    assert filter_outcomes.count((0, False)) <= 2 and filter_outcomes.count(
        (1, False)
    ) > filter_outcomes.count((1, True))
    assert non_toxic.items() < texts.items()
    assert (
        line_deduped
        == {
            doc_id: text
            for doc_id, text, _, _ in expected_rows(list(non_toxic.items()))
        }
        != non_toxic
    )
    assert doc_deduped.items() < line_deduped.items() and not any(
        count_similar_docs(doc_deduped).values()
    )
    assert doc_deduped.keys() >= {
        doc_id
        for doc_id, n_links in count_similar_docs(line_deduped).items()
        if not n_links
    }
    assert (
        decontaminated.keys()
        == doc_deduped.keys() - find_contaminated_ids(doc_deduped, sample_dir)
        != doc_deduped.keys()
    )
    assert {
        doc_id: LIBRARY.decode(ids) or ""
        for doc_id, ids in collect_by_id(encoded_df, "ids").items()
    } == decontaminated
    assert (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).inputFiles()
        == encoded_df.inputFiles()
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows("a line that is long enough to count"), []],
    ids=["awkward", "empty"],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir, rows):
    docs_df = input_df = with_conflicting_columns(table(spark, rows))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, sample_dir).checkpoint()
        assert docs_df.dtypes == input_df.dtypes
    encoded_rows = corpus_pipeline.encode(spark, docs_df, sample_dir).collect()
    assert len(encoded_rows) == docs_df.count() >= len(rows) - 6 and all(
        row.round_trip for row in encoded_rows
    )
