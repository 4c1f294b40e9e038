import math
from collections import Counter

import pytest

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, tokenize
from trunkline.llm.backoff import BackoffConfig, score_fluency


def reference_backoff_score(text, corpus, model):
    counts = Counter(
        tuple(words[start : start + n])
        for words in (tokenize(doc, lower=True) for doc in corpus)
        for n in range(1, model.order + 1)
        for start in range(len(words) - n + 1)
    )
    total_words = sum(len(tokenize(doc)) for doc in corpus)

    def score(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total_words + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else model.discount * score(ngram[1:])
        )

    words = tokenize(text, lower=True)
    return sum(
        math.log10(score(tuple(words[max(end - model.order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


@pytest.fixture
def texts(writer):
    prose = [writer.text() for _ in range(20)]
    return [
        *EDGE_CASE_TEXTS,
        *prose,
        prose[0],
        writer.reword(prose[1], 9),
        "hot pair " * 500,
        "hot pair",
    ]


@pytest.mark.parametrize(
    "model",
    [
        BackoffConfig(order=1, passes=1),
        BackoffConfig(
            order=5, discount=0.3, block_bytes=900, bucket_ngrams=300, passes=2
        ),
    ],
)
def test_scores_match_reference_implementation_regardless_of_partitioning(
    spark, texts, model
):
    expected = [
        reference_backoff_score(text, texts[:i] + texts[i + 1 :], model)
        for i, text in enumerate(texts)
    ]
    assert collect_by_id(
        score_fluency(documents(spark, texts), model=model), "log10_score"
    ) == pytest.approx(expected)


def test_ngram_counts_come_only_from_reference_corpus(spark, texts):
    model = BackoffConfig(block_bytes=2000, passes=1)
    reference = texts[5:15]
    scored_df = score_fluency(
        documents(spark, texts), documents(spark, reference).drop("doc_id"), model
    )
    assert collect_by_id(scored_df, "log10_score") == pytest.approx(
        [reference_backoff_score(text, reference, model) for text in texts]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, 1, 1),
        ("a", "", 1, 1),
        *[("b", "x y", None, 1)] * 2,
        ("c", "z " * 300_000, 1, 1),
    ]
    scored_df = score_fluency(
        make_df(spark, "doc_id string, text string, id int, block int", rows),
        model=BackoffConfig(passes=1),
    )
    assert to_sorted_tuples(
        scored_df, "doc_id", "n_words", "n_full_matches", "n_unknown_words"
    ) == [
        (None, 0, 0, 0),
        ("a", 0, 0, 0),
        *[("b", 2, 2, 0)] * 2,
        ("c", 300_000, 0, 300_000),
    ]
