import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
)
from waypost.llm.licence_notices import HARD_NEGATIVES, NOTICES
from waypost.llm.licences import scan_licences, train_licence_model
from waypost.llm.queries import document_licences
from waypost.llm.tables import read_table

# Examples held out from the classifier's training data. Author and company names are fictional.
HELD_OUT = [
    ("Copyright 2019 Acme. This library is distributed under the MIT licence.", "MIT"),
    (
        "The code in this folder is made available under the Apache License 2.0.",
        "Apache",
    ),
    (
        "You can use it under the terms of the GNU General\nPublic License as published by the FSF.",
        "GPL",
    ),
    ("It is covered by the GNU Lesser General Public License, version 2.1.", "LGPL"),
    ("The server falls under the GNU Affero General Public License.", "AGPL"),
    (
        "Redistribution and use in source and binary forms are permitted provided that this notice stays.",
        "BSD",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-SA",
    ),
    ("Photo by A. Person, licensed under CC BY-NC 2.0.", "CC-BY-NC"),
    ("Photo by A. Person, licensed under CC BY 4.0.", "CC-BY"),
    ("© 2021 Example Media. ALL RIGHTS RESERVED", "proprietary"),
    ("The pilot's license was released by the court under protest.", "unknown"),
    ("Er kommt mit der Bahn und mit seinem Hund.", "unknown"),
    ("All tables were reserved, so the general public had to wait.", "unknown"),
    ("Taxi drivers are licensed under municipal law.", "unknown"),
]


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_licence_model(read_table(spark, small_data, "documents"))


def scan(spark, model, texts):
    return sorted(
        scan_licences(make_documents_df(spark, list(enumerate(texts))), model).collect()
    )


def test_model_is_sparse_and_classifies_training_examples(spark, model):
    labelled = [
        (text, family)
        for family, texts in {**NOTICES, "unknown": HARD_NEGATIVES}.items()
        for text in texts
    ]
    assert [
        (row.text, row.licence)
        for row in scan(spark, model, [text for text, _ in labelled])
    ] == labelled
    assert len(model.weights) < 400


def test_accuracy_on_held_out_examples(spark, model):
    predictions = [
        (row.text, row.licence)
        for row in scan(spark, model, [text for text, _ in HELD_OUT])
    ]
    misclassified = set(predictions) - set(HELD_OUT)
    assert len(misclassified) <= 1 and all(
        licence == "unknown" for _, licence in misclassified
    ), misclassified


def test_prediction_without_matching_notice_text_is_not_confirmed(spark, model):
    (row,) = scan(spark, model, ["affero agpl gnu affero"])
    assert [(match.family, match.confirmed) for match in row.findings] == [
        ("AGPL", False)
    ] and row.licence == "unknown"


def test_scans_every_paragraph_of_long_document(spark, model):
    filler = "".join(f"{generate_text(i, 20)}.\n\n" for i in range(3_000))
    (row,) = scan(
        spark,
        model,
        [
            f"All rights reserved.\n{filler}{generate_text(0, 50)} released under the MIT License"
        ],
    )
    assert row.licences == ["MIT", "proprietary"]
    assert [(match.paragraph, match.similarity) for match in row.findings] == [
        (0, 1),
        (3_001, 1),
    ]


def test_handles_edge_cases_and_column_collisions_without_python_udfs_or_shuffle(
    spark, model
):
    result = scan_licences(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
            {"Licence": F.lit(1), "a.b": F.lit(2)}
        ),
        model,
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
    assert [tuple(row[2:]) for row in result.collect()] == [
        (2, "unknown", [], [])
    ] * len(EDGE_CASE_ROWS)


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert scan_licences(empty_df, train_licence_model(empty_df)).count() == 0


def test_detects_licence_families_named_in_documents(spark, medium_data):
    markers = {
        "MIT L": "MIT",
        "Apache": "Apache",
        "GNU Gen": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    expected = {
        doc_id: sorted(
            family
            for marker, family in markers.items()
            if re.search(rf"(?m)^[A-Z][a-z].*{marker}", text)
        )
        for doc_id, text in read_parquet_rows(
            medium_data, "documents", "doc_id", "text"
        )
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licences
        for row in document_licences(spark, medium_data).collect()
    } == expected
