"""Licence detection tests, using synthetic notices worded differently from the templates."""

import re

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, generate_text
from wardhouse.llm import queries
from wardhouse.llm.licences import regression
from wardhouse.llm.licences.classifier import scan_licences, train_licence_model

HELD_OUT_NOTICES = {
    "This project is released under the MIT license; see the file COPYING.": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    ' * Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "The library is available under the GNU Lesser General Public License v2.1.": "lgpl",
    "Our server is licensed under the GNU Affero General Public License.": "agpl",
    "Everything here is released under the GNU General Public License (GPL).": "gpl",
    "REDISTRIBUTION AND USE IN SOURCE AND BINARY FORMS, WITH OR WITHOUT CHANGES": "bsd",
    "Text is available under CC BY-SA 4.0; other terms may apply.": "cc-by-sa",
    "Photos licensed under CC BY-NC-SA 4.0 by their makers.": "cc-by-nc",
    "The data are released under CC BY 4.0 unless noted.": "cc-by",
    "© 2021 Quux GmbH. Alle Rechte vorbehalten!": "proprietary",
    f"{generate_text(1, 80)} All rights reserved. {generate_text(2, 80)}": "proprietary",
    "This work is licensed under the Frobnitz License.": None,
    "He holds a license from MIT and reserved all the rooms.": None,
    "Er kam mit der Bahn.": None,
    "The general public may use the Apache trail under the bridge.": None,
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_licence_model(queries.read_table(spark, sample_dir))


def test_classifies_held_out_notices_without_false_positives(corpus, model):
    rows = sorted(scan_licences(corpus(enumerate(HELD_OUT_NOTICES)), model).collect())
    assert [row.licences for row in rows] == [
        [f] if f else [] for f in HELD_OUT_NOTICES.values()
    ]


def test_classifies_each_paragraph_and_requires_template_match(corpus, model):
    text = f"All rights reserved.\n{generate_text(1, 30_000)}\nMozilla Public License\nLicensed under MIT"
    (row,) = scan_licences(corpus([(1, text)]), model).collect()
    assert row.licences == ["mit", "proprietary"]
    assert [(f.paragraph, f.family, f.confirmed) for f in row.findings] == [
        (0, "proprietary", True),
        (2, "mpl", False),
        (3, "mit", True),
    ]
    assert row.findings[0].probability > 0.9


def test_edge_case_rows_have_no_licence(corpus):
    model = train_licence_model(
        corpus(EDGE_CASE_ROWS), {"own": ["Free for all under our own terms."]}
    )
    scanned_df = scan_licences(
        corpus([*EDGE_CASE_ROWS, (30, "free for all under our own terms")]), model
    )
    assert to_multiset(row[:2] for row in scanned_df.collect()) == to_multiset(
        [*((doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS), (30, ("own",))]
    )
    assert scan_licences(corpus([]), train_licence_model(corpus([]))).collect() == []


def test_calibration_matches_probabilities_to_held_out_frequencies():
    examples = regression.SparseDataset(
        [[0]] * 100 + [[]] * 100, [1] * 80 + [0] * 110 + [1] * 10, 1
    )
    overconfident_weights = np.array([[0.0, 7.0], [2.0, 0.0]])
    probabilities = regression.softmax(
        examples.logits(regression.calibrate(overconfident_weights, examples))
    )
    assert probabilities[[0, -1], 1] == pytest.approx([0.8, 0.1], abs=0.05)


def test_query_finds_all_notices_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_rows, capsys
):
    notices = {
        "apache": "under the Apache License",
        "cc-by-nc": "under CC BY-NC",
        "gpl": "under the GNU General Public License",
        "mit": "under the MIT License",
        "proprietary": "All rights reserved",
    }
    scanned_df = queries.licence_families(spark, sample_dir)
    assert dict(scanned_df.select("doc_id", "licences").collect()) == {
        doc_id: ",".join(family for family, notice in notices.items() if notice in text)
        or "unknown"
        for doc_id, text in sample_rows
    }
    scanned_df.explain()
    assert not re.search("Exchange|Python|Arrow|from_json", capsys.readouterr().out)
