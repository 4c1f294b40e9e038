from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import (
    SCHEMAS,
    TextGenerator,
    documents,
    make_edge_case_tables,
    tokenize,
    write_corpus,
)
from trunkline.llm import quality_model
from trunkline.llm.latent import split_passages, fit_latent_space
from trunkline.llm.words import tokenize_normalised
from trunkline.workspace import materialize_to_parquet

CONFLICTING_COLUMNS_SCHEMA = "score string, rejected int, predicted int, lang_pred int, leaks int, row int, size int, kept int"


def test_each_stage_removes_only_its_expected_documents(spark, tmp_path):
    generators = {language: TextGenerator(language) for language in ("north", "south")}
    north = generators["north"]
    benchmark_item = " ".join(north.words(30))
    clean_rows = [
        (generator.text(15), language)
        for _ in range(100)
        for language, generator in generators.items()
    ]
    rejected_by_stage = {
        "language_id": [None, "", "12 34", "これは知らない言葉です"],
        "quality_classifier": [
            separator.join(north.words(90))
            for separator in (" | ", "### ")
            for _ in range(20)
        ],
        "near_dedup": [clean_rows[0][0], f"{clean_rows[2][0]} {north.text(1)}"],
        "decontamination": [f"{north.text(7)} {benchmark_item}. {north.text(7)}"],
    }
    rows = [(text, language, "stays") for text, language in clean_rows]
    rows += [
        (text, None, stage)
        for stage, texts in rejected_by_stage.items()
        for text in texts
    ]
    tables = {
        "documents": [
            (doc_id, text, language, f"s{doc_id % 3}")
            for doc_id, (text, language, _) in enumerate(rows)
        ],
        "labels": [(doc_id, 1) for doc_id in range(120)],
        "benchmark": [(0, benchmark_item)],
    }
    data_dir = write_corpus(tmp_path, tables)

    docs, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), list(
        range(len(rows))
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(
            stage(spark, docs, data_dir), f"{data_dir}/{name}"
        )
        expected_ids = [doc_id for doc_id in expected_ids if rows[doc_id][2] != name]
        assert [
            doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")
        ] == expected_ids, name

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    words_per_weight = sum(len(tokenize(text)) for text, _ in clean_rows) / 6
    sampled_words = [
        sum(len(tokenize(piece.text)) for piece in mix if piece.source == f"s{i}")
        for i in range(3)
    ]
    assert sampled_words == pytest.approx(
        [words_per_weight, 2 * words_per_weight, 3 * words_per_weight], abs=0.5
    )


def test_language_id_trains_on_full_text_of_every_labelled_document(spark, tmp_path):
    """Each unlabelled text can only be identified from the last words of a single labelled text."""
    generators = {language: TextGenerator(language) for language in ("north", "south")}
    east = TextGenerator("east")
    rare_phrases = [
        " ".join(east.vocabulary[start : start + 8]) for start in range(1000, 1160, 8)
    ]
    rows = [
        (generator.text(1), language)
        for language, generator in generators.items()
        for _ in range(1500)
    ]
    rows += [
        (f"{generators['north'].text(100)} {phrase}", "north")
        for phrase in rare_phrases
    ] + [(phrase, None) for phrase in rare_phrases]
    filtered_df = corpus_pipeline.keep_clear_languages(
        spark, make_df(spark, "text string, lang string", rows), str(tmp_path)
    )
    assert {row.text for row in filtered_df.filter("lang IS NULL").collect()} == set(
        rare_phrases
    )


def test_quality_model_trains_on_every_trusted_id(spark, writer, tmp_path):
    """Almost all labels reference documents that are not in the input."""
    clean_texts = [writer.text() for _ in range(100)]
    junk_texts = [writer.junk() for _ in range(40)]
    data_dir = str(tmp_path)
    spark.range(-500_000, 60).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    filtered_df = corpus_pipeline.keep_good_quality(
        spark, documents(spark, clean_texts + junk_texts), data_dir
    )
    assert to_sorted_tuples(filtered_df) == list(enumerate(clean_texts))


def test_quality_model_trains_on_every_document(spark, tmp_path, monkeypatch):
    training_sizes = []
    original_fit = quality_model._fit_stored

    def spy_fit(examples):
        training_sizes.extend(examples.sizes)
        return original_fit(examples)

    monkeypatch.setattr(quality_model, "_fit_stored", spy_fit)
    data_dir = write_corpus(
        tmp_path, {"labels": [(doc_id, 1) for doc_id in range(21_000)]}
    )
    docs = documents(spark, (f"Text {doc_id:05}." for doc_id in range(25_000)))
    assert corpus_pipeline.keep_good_quality(spark, docs, data_dir).count() == 25_000
    assert training_sizes == [21_000, 25_000]


def test_decontamination_trains_on_every_passage_of_every_document(
    spark, writer, tmp_path, monkeypatch
):
    """With fewer passages than dimensions, every training passage lies entirely in the latent space."""
    latent_spaces = []
    benchmark_item = " ".join(writer.words(30))
    clean_texts = [writer.text(30) for _ in range(4)]

    def spy_fit(*args):
        latent_spaces.append(fit_latent_space(*args))
        return latent_spaces[-1]

    monkeypatch.setattr("trunkline.llm.decontamination.fit_latent_space", spy_fit)
    data_dir = write_corpus(tmp_path, {"benchmark": [(0, benchmark_item)]})
    texts = [*clean_texts, f"{writer.text()} {benchmark_item}"]
    filtered_df = corpus_pipeline.keep_uncontaminated(
        spark, documents(spark, texts), data_dir
    )
    assert to_sorted_tuples(filtered_df) == list(enumerate(clean_texts))
    projections = latent_spaces[0].project(
        split_passages(tokenize_normalised(pa.array(texts)))
    )
    assert np.linalg.norm(projections, axis=1) == pytest.approx(1, abs=1e-3)


def test_stages_handle_edge_case_rows_and_filters_preserve_columns(spark, odd_corpus):
    rows = [
        (*row, "own", *range(7))
        for row in [*make_edge_case_tables()["documents"] * 2, (None,) * 5]
    ]
    docs = make_df(spark, f"{SCHEMAS['documents']}, {CONFLICTING_COLUMNS_SCHEMA}", rows)

    def run_stage(stage):
        result_df = stage(spark, docs, odd_corpus)
        return result_df.dtypes, to_sorted_tuples(result_df)

    with ThreadPoolExecutor() as pool:
        *filter_results, (_, mixed_rows) = pool.map(
            run_stage, dict(corpus_pipeline.STAGES).values()
        )
    assert mixed_rows
    for dtypes, filtered_rows in filter_results:
        assert dtypes == docs.dtypes
        assert set() < set(filtered_rows) < set(rows)


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
