"""Tests for license detection. The notices are synthetic and worded differently from the templates."""

import pytest

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import TextGenerator, collect_by_id, documents
from trunkline.llm.license_notices import NOTICES, NEGATIVE_SENTENCES
from trunkline.llm.licenses import scan_licenses, train_license_model

UNSEEN_NOTICES = {
    "Our widgets are distributed under the MIT licence, see the top folder.": ["mit"],
    "# Permission is hereby granted, free of charge, to any person\n"
    "# obtaining a copy of this software and associated\n"
    '# documentation files (the "Software"), to deal in the Software\n# without restriction.': [
        "mit"
    ],
    "You may use this under the Apache License 2.0.": ["apache"],
    "Available under a BSD 3-clause arrangement.": ["bsd"],
    "Covered by the GNU General Public License, version 2 or later.": ["gpl"],
    "Covered by the GNU Lesser General Public License, version 2.1.": ["lgpl"],
    "The server falls under the GNU AFFERO GENERAL PUBLIC LICENSE.": ["agpl"],
    "Made available under the Mozilla Public License.": ["mpl"],
    "Photo by a made-up person, CC BY 4.0.": ["cc-by"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "cc-by-sa"
    ],
    "Shared as CC BY-ND 3.0.": ["cc-by-nd"],
    "Shared as CC BY-NC-SA 4.0.": ["cc-by-nc"],
    "The author has released this into the public domain.": ["public-domain"],
    "(c) 1999 Made Up Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "She studied at MIT and lost her driving license.": [],
    "The general public has rights, and some seats are reserved.": [],
    "This work is licensed under the Made Up Public License, version 3.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    licensed_texts = (f"Page {i} is under the MIT License." for i in range(100))
    return train_license_model(
        documents(
            spark, [None, "", *licensed_texts, *(generator.text() for _ in range(200))]
        )
    )


def test_classifies_unseen_notices_and_ignores_hard_negatives(spark, model, writer):
    docs = documents(
        spark,
        (f"{writer.text()}\n{notice}\n\n{writer.text()}" for notice in UNSEEN_NOTICES),
    )
    assert (
        dict(
            zip(
                UNSEEN_NOTICES,
                collect_by_id(scan_licenses(docs, model), "licenses"),
                strict=True,
            )
        )
        == UNSEEN_NOTICES
    )


def test_classifies_templates_correctly(spark, model):
    expected = {text: [family] for family, texts in NOTICES.items() for text in texts}
    expected |= dict.fromkeys(NEGATIVE_SENTENCES, [])
    actual = collect_by_id(scan_licenses(documents(spark, expected), model), "licenses")
    assert dict(zip(expected, actual, strict=True)) == expected


def test_high_probability_prediction_still_requires_template_match(spark, model):
    fragment = "Redistribution and use in source and binary forms"
    docs = documents(spark, [fragment, NOTICES["bsd"][-1], "See the license file."])
    (partial,), (full,), (unknown,) = collect_by_id(
        scan_licenses(docs, model, min_probability=0), "findings"
    )
    assert (partial.family, partial.confirmed, full.confirmed, full.template_share) == (
        "bsd",
        False,
        True,
        1.0,
    )
    assert (
        unknown.probability < 0.1
        and partial.probability > 0.5
        and full.probability > 0.95
    )


def test_handles_edge_case_rows(spark, model, writer):
    repeated_notice = (
        "MIT License.\nSome prose.\r\nAll rights reserved.\n\n \nMIT License"
    )
    long_text = f"{writer.text(10_000)}\nGNU GPL"
    rows = [
        (None, None, 1, 1),
        (1, "", 1, None),
        (2, repeated_notice, 1, 1),
        (2, repeated_notice, 1, 1),
        (3, long_text, 1, 1),
    ]
    scanned_df = scan_licenses(
        make_df(spark, "doc_id bigint, text string, FINDINGS int, grams int", rows),
        model,
    )
    families = ["mit", "proprietary"]
    assert to_sorted_tuples(scanned_df, "doc_id", "licenses") == [
        (None, []),
        (1, []),
        (2, families),
        (2, families),
        (3, ["gpl"]),
    ]
    assert (
        to_sorted_tuples(scanned_df.filter("doc_id = 2"), "findings.paragraph")
        == [([0, 2, 3],)] * 2
    )
