"""Tests for benchmark decontamination. All benchmark items and answers are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import TextGenerator, collect_by_id, documents
from trunkline.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from trunkline.llm.latent import (
    NUM_TERMS,
    split_passages,
    fit_latent_space,
    inverse_document_frequencies,
    build_passage_table,
)
from trunkline.llm.words import tokenize_normalised

SMALL_SEARCH_CONFIG = LeakSearchConfig(rank=32, common_terms=200)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", enumerate(items))


def get_leaked_item_ids(docs, benchmark_df, search=SMALL_SEARCH_CONFIG, **kwargs):
    return [
        [leak.item_id for leak in leaks]
        for leaks in collect_by_id(
            find_leaks(docs, benchmark_df, search, **kwargs), "leaks"
        )
    ]


def wrap_in_random_text(writer, passage):
    return f"{' '.join(writer.words(writer.random.randrange(80)))} {passage} {writer.text(4)}"


def test_idf_counts_each_term_once_per_row(spark):
    idf = inverse_document_frequencies(
        documents(spark, ["a b", "a b", "a c " * 50, "", None]).select("text")
    )
    terms = split_passages(tokenize_normalised(pa.array(["a", "b", "c", "d"]))).terms()[
        :, 0
    ]
    assert idf[terms] == pytest.approx(np.log(7 / np.array([4, 3, 2, 1])) + 1)
    assert idf[NUM_TERMS] == 0


def test_randomised_svd_approximates_exact_svd(spark):
    generators = [
        TextGenerator(language, seed)
        for language in ("north", "south", "east")
        for seed in range(2)
    ]
    texts = [generator.text(5) for generator in generators for _ in range(25)]
    text_df = documents(spark, texts).select("text")
    idf = inverse_document_frequencies(text_df)
    terms = split_passages(tokenize_normalised(pa.array(texts))).terms()
    vocabulary = np.unique(terms[terms < NUM_TERMS])
    matrix = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    space = fit_latent_space(
        build_passage_table(text_df).withColumn("weight", lit(1.0)),
        idf,
        vocabulary,
        rank=12,
    )
    basis = space.vectors[:-1] / idf[vocabulary, None]
    assert basis.T @ basis == pytest.approx(np.eye(12), abs=1e-4)
    assert np.sum((matrix @ basis) ** 2) > 0.85 * np.sum(
        np.linalg.svd(matrix, compute_uv=False)[:12] ** 2
    )
    assert space.project(
        split_passages(tokenize_normalised(pa.array(texts)))
    ) == pytest.approx(matrix @ basis, abs=1e-4)


def test_cosine_similarity_matches_exact_svd_of_all_passages(spark, writer):
    """The randomised SVD is exact when the vocabulary is only slightly larger than the rank."""
    words, rank = [f"word{i}" for i in range(12)], 4
    item = " ".join(words[:9])
    choices = writer.random.choices
    texts = [
        item,
        *(f"{' '.join(choices(words, range(1, 13), k=3))} {i}" for i in range(25_000)),
    ]
    texts.append(
        " ".join(
            word
            for start in (0, 3, 5)
            for word in choices([*words[start : start + 4], "x"], k=20_000)
        )
    )
    docs = documents(spark, texts)
    idf = inverse_document_frequencies(docs.select("text"))
    vocabulary = np.argsort(idf[:NUM_TERMS])[: len(words)]

    def compute_tfidf(input_texts):
        terms = split_passages(tokenize_normalised(pa.array(input_texts))).terms()
        norms = np.sqrt(
            ((terms[:, :, None] == terms[:, None]).sum(axis=2) * idf[terms] ** 2).sum(
                axis=1
            )
        )
        return (
            (terms[:, :, None] == vocabulary).sum(axis=1)
            * idf[vocabulary]
            / norms[:, None]
        )

    corpus = compute_tfidf(texts)
    query = compute_tfidf([item])
    basis = (
        np.linalg.svd(
            np.vstack([corpus, query * len(corpus) ** 0.5]), full_matrices=False
        )
        .Vh[:rank]
        .T
    )
    leaks_df = find_leaks(
        docs,
        make_benchmark_df(spark, [item]),
        LeakSearchConfig(rank=rank, common_terms=len(words)),
    )
    (leak,) = leaks_df.filter("doc_id = 0").first().leaks
    assert leak.cosine == pytest.approx(np.linalg.norm(query @ basis), abs=2e-6)


def test_latent_space_is_independent_of_partitioning_and_batch_size(
    spark, writer, session_settings, monkeypatch
):
    text_df = documents(
        spark, [writer.text(400), *(writer.text() for _ in range(40))]
    ).select("text")
    idf = inverse_document_frequencies(text_df)
    passages = build_passage_table(text_df).withColumn("weight", lit(1.0))
    vocabulary = np.argsort(idf[:NUM_TERMS])[:300]
    baseline = fit_latent_space(passages, idf, vocabulary, rank=8).vectors

    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr("trunkline.llm.latent._PASSAGES_PER_TASK", 200)
    monkeypatch.setattr("trunkline.llm.latent._LOAD_HALVES", 50)
    repartitioned = fit_latent_space(
        passages.repartition(5), idf, vocabulary, rank=8
    ).vectors
    assert repartitioned @ repartitioned.T == pytest.approx(
        baseline @ baseline.T, abs=1e-5
    )


def test_retrieval_closely_matches_exhaustive_search(spark, writer):
    items = [" ".join(writer.words(15 + i % 45)) for i in range(300)]
    copies = [wrap_in_random_text(writer, item) for item in items[:100]]
    reworded = [
        wrap_in_random_text(writer, writer.reword(item, len(item.split()) // 4))
        for item in items[100:200]
    ]
    docs = documents(spark, [*copies, *reworded, *(writer.text() for _ in range(50))])
    retrieved = get_leaked_item_ids(
        docs, make_benchmark_df(spark, items), LeakSearchConfig()
    )
    exhaustive = get_leaked_item_ids(
        docs,
        make_benchmark_df(spark, items),
        replace(SMALL_SEARCH_CONFIG, min_cosine=-1e9),
    )
    assert exhaustive == [[i] for i in range(200)] + [[]] * 50
    assert retrieved[:100] == exhaustive[:100] and retrieved[200:] == exhaustive[200:]
    assert (
        sum(
            actual == expected
            for actual, expected in zip(
                retrieved[100:200], exhaustive[100:200], strict=True
            )
        )
        >= 95
    )


def test_retrieval_finds_minimum_length_quotes(spark, writer):
    search = LeakSearchConfig()
    items = [writer.words(30 + i % 30) for i in range(300)]
    quotes = [
        " ".join(item[i % 17 :][: search.quote_words]) for i, item in enumerate(items)
    ]
    docs = documents(
        spark,
        [
            *(wrap_in_random_text(writer, quote) for quote in quotes),
            *(writer.text(30) for _ in range(300)),
        ],
    )
    retrieved = get_leaked_item_ids(
        docs, make_benchmark_df(spark, map(" ".join, items)), search
    )
    assert np.mean([leaks == [i] for i, leaks in enumerate(retrieved[:300])]) >= 0.95
    assert retrieved[300:] == [[]] * 300


def test_candidates_are_verified_by_word_order_and_answer(spark, writer):
    words = writer.vocabulary[1000:1030]
    partial_match = " ".join(
        word if i % 5 < 3 else "filler" for i, word in enumerate(words)
    )
    benchmark_df = make_df(
        spark,
        "item_id string, text string, solution string",
        [("q", " ".join(words), "Forty-two")],
    )
    expected_by_passage = {
        ", ".join(words).upper(): ["q"],
        " ".join(words[5:21]): ["q"],
        f"{partial_match}? It is forty two.": ["q"],
        f"{partial_match}? It is forty one.": [],
        f"{partial_match} {writer.text(40)} forty two": [],
        f"{' '.join(reversed(words))} forty two": [],
    }
    docs = documents(
        spark, (wrap_in_random_text(writer, passage) for passage in expected_by_passage)
    )
    assert get_leaked_item_ids(docs, benchmark_df, answer_col="solution") == list(
        expected_by_passage.values()
    )


def test_large_benchmark_is_searched_in_blocks(spark, writer):
    items = [" ".join(writer.words(40)) for _ in range(12)]
    docs = documents(
        spark, [wrap_in_random_text(writer, " and ".join(items)), writer.text()]
    )
    assert get_leaked_item_ids(
        docs,
        make_benchmark_df(spark, items),
        replace(SMALL_SEARCH_CONFIG, block_bytes=2000),
    ) == [list(range(12)), []]


def test_handles_edge_case_rows(spark, writer):
    item = " ".join(writer.words(20))
    long_item = " ".join(writer.words(500))
    prose = writer.text()
    rows = [
        (None, item),
        (1, long_item),
        (1, long_item),
        (2, None),
        (3, ""),
        (4, "..."),
        (5, " ".join(prose.split()[:4])),
    ]
    benchmark_df = make_df(spark, "item_id bigint, text string, answer int", rows)
    texts = [None, "", prose, prose, item, f"{writer.text(20_000)} {long_item[-300:]}"]
    assert get_leaked_item_ids(documents(spark, texts), benchmark_df) == [
        [],
        [],
        [],
        [],
        [None],
        [1],
    ]

    docs = make_df(
        spark,
        "doc_id bigint, text string, LEAKS int",
        [(None, text, 7) for text in texts],
    )
    clean_df = drop_contaminated(docs, benchmark_df, SMALL_SEARCH_CONFIG)
    assert clean_df.schema == docs.schema
    assert to_sorted_tuples(clean_df) == [(None, text, 7) for text in texts[:4]]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(texts)
    assert drop_contaminated(docs.limit(0), benchmark_df, SMALL_SEARCH_CONFIG).isEmpty()
