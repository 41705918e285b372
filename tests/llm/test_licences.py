"""Tests for the licence scan on wording not seen in training. The surrounding sentences are synthetic."""

import re

import pytest

from moodline.llm.licences import LicenceModel, paragraphs
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, get_physical_plan

UNSEEN_LICENCE_CASES = {
    "Frobnicator is made available under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software and associated "
    "documentation files (the 'Software'),\n# to deal in the Software without restriction.": "MIT",
    "We ship all of our tools under the Apache License 2.0, see NOTICE.": "Apache",
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL",
    "Our game may be passed on under version 3 of the GNU General Public License.": "GPL",
    "The bindings fall under the GNU Lesser General Public License.": "LGPL",
    "The server part is covered by the GNU Affero General Public License v3.": "AGPL",
    "Photo: A. Nobody, CC BY-SA 4.0": "CC-BY-SA",
    "Slides shared as CC BY 4.0.": "CC-BY",
    "THE DATA SET IS PUBLISHED AS CC-BY-NC 4.0!": "CC-BY-NC",
    "Covered by a BSD-style license that can be found nearby.": "BSD",
    "These files use the Mozilla Public License.": "MPL",
    "© 2031 Nobody Ltd. All Rights Reserved": "proprietary",
    "My fishing license expired under the old rules.": None,
    "Wir fahren mit der Bahn.": None,
    "The Apache people have a long history.": None,
    "Licensed under the Wibble Community License.": None,
    "The table was reserved for all of us.": None,
    "Public libraries are free in general.": None,
    "Upgrade from 2.0 to 3.0 first.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenceModel.fit(spark)


def test_classifies_unseen_licence_statements_and_ignores_other_text(spark, model):
    licences_by_id = collect_by_id(
        model.scan(documents(spark, UNSEEN_LICENCE_CASES)), "licences"
    )
    assert dict(
        zip(
            UNSEEN_LICENCE_CASES,
            (licences_by_id[doc_id] for doc_id in range(len(UNSEEN_LICENCE_CASES))),
        )
    ) == {
        text: [family] if family else []
        for text, family in UNSEEN_LICENCE_CASES.items()
    }


def test_classifies_every_paragraph_of_long_document(spark, model):
    filler = prose(30_000, seed=1)
    text = f"{filler}.\nReleased under the MIT License.\n\n{filler} Licensed under CC BY-NC 4.0. {filler}"
    findings_df = model.findings(documents(spark, [text])).where(
        "confirmed AND probability > 0.9"
    )
    assert to_sorted_tuples(findings_df, "paragraph_no", "family") == [
        (1, "MIT"),
        (3, "CC-BY-NC"),
    ]


def test_line_wrap_does_not_split_paragraph(spark):
    wrapped = "word " * 11 + "and\nits end."
    assert evaluate_expression(spark, paragraphs, [f"Title\n{wrapped}\nNext."]) == [
        ["Title", wrapped, "Next."]
    ]


def test_out_of_vocabulary_paragraph_defaults_to_unknown(model):
    assert model.classes[model.intercepts.index(max(model.intercepts))] == "unknown"


def test_prediction_without_template_match_is_excluded_from_licences(spark):
    rows = [("MIT", f"blorp zangle {i}") for i in range(100, 140)] + [
        (None, None),
        ("other", ""),
    ]
    model = LicenceModel.fit(spark, table(spark, rows, "family string, text string"))
    (row,) = model.scan(documents(spark, ["blorp zangle"])).collect()
    assert row.licences == [] and [
        (finding.family, finding.confirmed) for finding in row.findings
    ] == [("MIT", False)]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    rows = make_edge_case_rows("All rights reserved.")
    expected = [
        (doc_id, ["proprietary"] if text == "All rights reserved." else [])
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        model.scan(with_conflicting_columns(table(spark, rows))), "doc_id", "licences"
    ) == to_sorted_tuples(expected)
    assert model.scan(documents(spark, [])).collect() == []


def test_scan_uses_no_python_udfs(spark, model):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Pandas|Arrow|UDF", get_physical_plan(model.scan(docs_df))
    )
