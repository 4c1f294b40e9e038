import pytest

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import collect_by_id, documents
from trunkline.llm.line_rules import LineRules, clean_lines

RULE_COUNT_COLUMNS = (
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
)


def test_removes_failing_lines_and_keeps_prose(spark, writer):
    first, second = (writer.text(8).replace("\n", " ") for _ in range(2))
    cookie_prose = f"The bakery uses cookies {' '.join(writer.words(40))}."
    prose = [
        first,
        "",
        "She asked: “Why?”",
        "As follows:",
        "It ends here. or does it",
        cookie_prose,
        "完了。",
        second,
    ]
    navigation = ["Home | About us | Contact", "Shop » Shoes", "[Back to top]"]
    boilerplate = [
        "This site uses cookies.",
        "© 2020 Made Up Ltd. All Rights Reserved.",
        "As follows:",
    ]
    punctuation = ["best cheap deals online", "WIN!!! NOW!!! $$$."]
    text = "\n".join(
        [
            navigation[0],
            *prose[:4],
            *navigation[1:],
            *boilerplate,
            *prose[4:],
            *punctuation,
        ]
    )
    (row,) = clean_lines(documents(spark, [text])).collect()
    assert row.clean_text == "\n".join(prose)
    assert [row[name] for name in RULE_COUNT_COLUMNS] == [3, 3, 2]
    assert row.kept


def test_max_lost_share_is_inclusive(spark):
    sentence = " ".join(f"w{i:02}" for i in range(20)) + "."
    docs = documents(spark, [f"{sentence}\n{'x' * 61}", f"{sentence}\n{'x' * 62}"])
    assert to_sorted_tuples(clean_lines(docs), "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]
    assert collect_by_id(
        clean_lines(docs, LineRules(max_lost_share=0.6, navigation_phrases=())), "kept"
    ) == [True, True]


def test_repeated_ngrams_are_counted_per_document(spark):
    ngram = "a b c d e f g h"
    docs = documents(spark, [ngram, ngram, f"{ngram} x\n{ngram}", "a " * 8, "a " * 9])
    assert collect_by_id(clean_lines(docs), "n_repeat_words") == [0, 0, 16, 0, 9]


def test_handles_edge_case_rows(spark, writer):
    long_text = writer.text(30_000)
    rows = [
        (None, None, "x", None),
        (1, "", "x", 1),
        *[(2, "ok.", None, 2)] * 2,
        (3, f"{long_text}\nMenu", "x", 3),
    ]
    cleaned_df = clean_lines(
        make_df(spark, "doc_id bigint, text string, KEPT string, col int", rows)
    )
    assert to_sorted_tuples(
        cleaned_df, "doc_id", "col", "kept", "n_navigation_lines", "clean_text"
    ) == [
        (None, None, False, 0, None),
        (1, 1, False, 0, ""),
        *[(2, 2, False, 0, "ok.")] * 2,
        (3, 3, True, 1, long_text),
    ]


@pytest.mark.parametrize(
    ("text", "n_words"), [("string(unhex('61FF20C3'))", 2), ("NULL", 0)]
)
def test_handles_invalid_utf8_and_untyped_nulls(spark, text, n_words):
    assert clean_lines(spark.sql(f"SELECT {text} AS text")).first().n_words == n_words
