"""Test licence detection on text not seen in training. The notices and copyright holders are fictional."""

import random
from collections import Counter

import pytest

from tendermill.llm import licences
from tendermill.llm.licence_texts import NONE, generate_labelled_paragraphs
from tendermill.llm.licences import (
    classify_paragraphs,
    scan_licences,
    train_licence_model,
)
from tendermill.storage.scratch import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    get_executed_plan,
    random_text,
    table,
)

LICENCE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "our toolkit ships under the mit licence, enjoy": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated\n"
    'documentation files (the "Software"), to deal in the Software without restriction': "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "You can share it under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "The server is covered by the GNU Affero General Public License.": "AGPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Photo by A. Example, licensed CC BY 2.0.": "CC-BY",
    "Content is available under Creative Commons Attribution-ShareAlike unless otherwise noted.": "CC-BY-SA",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He lost his driving license after the crash.",
    "MIT students built an Apache helicopter model for the general public.",
    "We reserved all tables, which was within our rights.",
    "The new software version 2.0 was released under pressure.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_confirms_licence_families_and_ignores_non_licence_text(spark, model):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 50)}.\n{line}\n\n{random_text(rng, 50)}"
        for line in [*LICENCE_NOTICES, *NON_LICENCE_TEXTS]
    ]
    rows = sorted(scan_licences(documents(spark, enumerate(texts)), model).collect())
    assert [row.licences for row in rows] == [
        [family] for family in LICENCE_NOTICES.values()
    ] + [[]] * len(NON_LICENCE_TEXTS)
    assert {finding.paragraph for row in rows for finding in row.licence_findings} == {
        1
    }
    assert not any(row.needs_review for row in rows[: len(LICENCE_NOTICES)])


def test_detects_all_licences_in_paragraph_without_nested_matches(spark, model):
    notices = {
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.": [
            "Apache",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Copyright 2020 Example Ltd. All rights reserved. Released under the BSD License.": [
            "BSD",
            "proprietary",
        ],
        "The code is licensed under the GNU General Public License, the text under CC BY-SA 4.0.": [
            "CC-BY-SA",
            "GPL",
        ],
        "Released under the Mozilla Public License. Released under the ISC License. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC",
            "ISC",
            "MPL",
        ],
        "Licensed under Creative Commons Attribution-ShareAlike (CC BY-SA 4.0).": [
            "CC-BY-SA"
        ],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.": [
            "LGPL"
        ],
    }
    rows = sorted(scan_licences(documents(spark, enumerate(notices)), model).collect())
    assert [row.licences for row in rows] == list(notices.values())


def test_flags_unknown_and_modified_licences_for_review(spark, model):
    texts = [
        "This work is licensed under the Quuxbar Public License, version 3.",
        "Redistribution and use in source and binary forms are forbidden",
    ]
    rows = sorted(scan_licences(documents(spark, enumerate(texts)), model).collect())
    assert [
        (row.licence_findings[0].family, row.licences, row.needs_review) for row in rows
    ] == [
        ("unknown", [], True),
        ("BSD", [], True),
    ]


def test_probabilities_are_calibrated_on_unseen_examples(spark, model):
    examples = [
        (i, *example) for i, example in enumerate(generate_labelled_paragraphs(seed=1))
    ]
    predictions_df = classify_paragraphs(
        table(spark, examples, "number long, label string, text string"), model
    )
    rows = predictions_df.collect()
    accuracy = sum(row.family == row.label for row in rows) / len(rows)
    assert accuracy > 0.97 and len(rows) > 0.97 * sum(
        label != NONE for _, label, _ in examples
    )
    assert sum(row.probability for row in rows) / len(rows) == pytest.approx(
        accuracy, abs=0.03
    )


def test_scan_uses_no_python_udfs(spark, model, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(licences, "materialize", materialize_spy)
    plans.append(
        get_executed_plan(
            scan_licences(documents(spark, enumerate(LICENCE_NOTICES)), model)
        )
    )
    assert any("regexp_extract_all" in plan for plan in plans)
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "UDF")
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, model):
    long_text = f"All rights reserved.\n{random_text(random.Random(2), 30_000)} Released under the MIT License."
    corpus = [
        *edge_case_documents(),
        (1, long_text),
        (1, long_text),
        (None, "All rights reserved."),
    ]
    scanned_df = scan_licences(
        documents(spark, corpus, "licences", "paragraph", "licence_findings"), model
    )
    expected = Counter((doc_id, ()) for doc_id, _ in edge_case_documents())
    expected += {(1, ("MIT", "proprietary")): 2, (None, ("proprietary",)): 1}
    assert row_multiset(scanned_df, "doc_id", "licences") == expected
    assert_colliding_columns_preserved(scanned_df)


def test_handles_empty_input(spark, model):
    assert scan_licences(documents(spark, []), model).isEmpty()
