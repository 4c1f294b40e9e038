import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import SYLLABLES, TextGenerator, collect_by_id, documents
from trunkline.llm.language import (
    MAX_LANGUAGES,
    identify_language,
    learn_dictionaries,
    learn_word_dictionaries,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (TextGenerator(language, seed).text(), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return make_df(
        spark,
        "text string, lang string",
        [*rows, (None, "west"), ("123", "west"), ("unlabelled", None)],
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return learn_dictionaries(labelled)


def test_identifies_language_of_unseen_texts_regardless_of_case_or_length(
    spark, dictionaries
):
    generators = {language: TextGenerator(language, seed=99) for language in SYLLABLES}
    samples = [
        (generator.text(n), language)
        for language, generator in generators.items()
        for n in (1, 2, 5, 3000)
    ]
    samples += [(text.upper(), language) for text, language in samples]
    predictions = identify_language(
        documents(spark, (text for text, _ in samples)), dictionaries
    ).collect()
    assert [(row.text, row.lang_pred) for row in predictions] == samples
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_prediction_uses_full_text(spark, dictionaries):
    text = f"{TextGenerator('north', 99).text(300)} {TextGenerator('south', 99).text(2000)}"
    assert collect_by_id(
        identify_language(documents(spark, [text]), dictionaries), "lang_pred"
    ) == ["south"]


def test_tie_predicts_first_language_and_is_rejected(spark, dictionaries, writer):
    identical_dictionaries = {"b": dictionaries["north"], "a": dictionaries["north"]}
    predictions_df = identify_language(
        documents(spark, [writer.text()]), identical_dictionaries
    )
    assert to_sorted_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("b", 0.0, True)
    ]


def test_rejects_unknown_script(spark, dictionaries):
    assert collect_by_id(
        identify_language(documents(spark, ["これは知らない言葉です"]), dictionaries),
        "rejected",
    ) == [True]


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert learn_dictionaries(labelled.repartition(5)) == dictionaries
    assert all(
        len(content.decode()) <= 3 * 21
        for content in learn_dictionaries(labelled, 3, 20).values()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_word_dictionaries_end_with_most_frequent_words_and_exclude_foreign_words(
    spark, partitions
):
    rows = [("Aa, bb", "north")] * 60 + [
        ("aa", "north"),
        *[("cc", "north")] * 2,
        ("dd dd dd", "north"),
    ]
    rows += [("xx", "south")] * 70 + [("aa", "south"), ("語" * 130, "east")]
    rows += [(None, "west"), ("123", "west"), ("unlabelled", None), ("unknown", "und")]
    docs = make_df(spark, "text string, lang string", rows).repartition(partitions)
    actual = [
        (language, content.decode())
        for language, content in learn_word_dictionaries(docs).items()
    ]
    assert actual == [
        ("south", " xx"),
        ("north", " dd cc bb aa"),
        ("east", f" 語語 {'語' * 64}"),
    ]
    assert learn_word_dictionaries(docs, dictionary_bytes=7)["north"] == b" bb aa"


def test_high_cardinality_language_column_raises(spark):
    with pytest.raises(ValueError, match="language column"):
        learn_dictionaries(
            spark.range(MAX_LANGUAGES + 1).withColumn("text", lit("word")),
            lang_col="id",
        )


@pytest.mark.parametrize(
    ("known", "expected"), [(SYLLABLES, "north"), (["north"], "north"), ([], "und")]
)
def test_handles_edge_case_rows(spark, dictionaries, writer, known, expected):
    prose = writer.text()
    rows = [
        (None, None, "x"),
        (1, "", None),
        (2, "12 ... 😀", "x"),
        (3, prose, "x"),
        (3, prose, "x"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, Score string", rows)
    predictions_df = identify_language(
        docs, {language: dictionaries[language] for language in known}
    )
    assert to_sorted_tuples(predictions_df, "doc_id", "lang_pred", "rejected") == [
        *((doc_id, "und", True) for doc_id in (None, 1, 2)),
        *[(3, expected, False)] * 2,
    ]
    assert dict(predictions_df.dtypes)["score"] == "double"
