import numpy as np
import pytest

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import TextGenerator, collect_by_id, documents
from trunkline.llm.quality_model import (
    estimate_prior,
    fit_quality_model,
    minimise_non_negative_risk,
    score_quality,
    select_trusted_documents,
)


@pytest.fixture(scope="module")
def samples(spark):
    generator = TextGenerator(seed=1)
    trusted_df = documents(spark, (generator.text(3 + i % 20) for i in range(200)))
    web_texts = (
        generator.junk() if i % 10 < 3 else generator.text(3 + i % 19)
        for i in range(500)
    )
    return trusted_df, documents(spark, web_texts)


@pytest.fixture(scope="module")
def model(samples):
    return fit_quality_model(*samples)


def test_detects_junk_without_negative_labels(spark, model, writer):
    held_out_df = documents(
        spark,
        [*(writer.text() for _ in range(100)), *(writer.junk() for _ in range(100))],
    )
    assert (
        collect_by_id(score_quality(held_out_df, model), "predicted")
        == [1] * 100 + [0] * 100
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)


def test_clean_corpus_has_no_rejected_documents(spark, samples, writer):
    clean_df = documents(spark, (writer.text(3 + i % 20) for i in range(400)))
    assert set(
        collect_by_id(
            score_quality(clean_df, fit_quality_model(samples[0], clean_df)),
            "predicted",
        )
    ) == {1}


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_and_decision_boundary_for_overlapping_classes(prior):
    rng = np.random.default_rng(0)

    def sample_features(size, centre):
        return np.c_[rng.normal(centre, 1, (round(size), 2)), np.ones(round(size))]

    positive = sample_features(3000, 1.5)
    unlabelled = rng.permutation(
        np.r_[
            sample_features(6000 * prior, 1.5),
            sample_features(6000 * (1 - prior), -1.5),
        ]
    )
    estimated_prior = estimate_prior(positive, unlabelled)
    weights = minimise_non_negative_risk(positive, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert (
        prior * np.mean(sample_features(2000, 1.5) @ weights < 0)
        + (1 - prior) * np.mean(sample_features(2000, -1.5) @ weights > 0)
        < 0.04
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark, samples):
    trusted_df, web_df = samples
    assert (
        select_trusted_documents(web_df, web_df.union(web_df), max_examples=30).count()
        == 30
    )
    first, second = (
        fit_quality_model(
            trusted_df.repartition(n), web_df.repartition(n), max_examples=60
        )
        for n in (1, 5)
    )
    assert first.weights.tolist() == second.weights.tolist()


def test_distributed_fit_matches_in_memory_fit_regardless_of_partitioning(
    samples, model
):
    trusted_df, web_df = samples
    first, second = (
        fit_quality_model(trusted_df, docs, None)
        for docs in (web_df, web_df.union(web_df).repartition(5))
    )
    assert (first.weights.tolist(), first.bias) == (
        second.weights.tolist(),
        second.bias,
    )
    assert first.prior == pytest.approx(model.prior, abs=0.005)
    scores, expected = (
        collect_by_id(score_quality(web_df, fitted), "score")
        for fitted in (first, model)
    )
    assert scores == pytest.approx(expected, abs=0.01)


def test_accepts_all_non_empty_texts_when_training_data_is_insufficient(
    spark, samples, caplog
):
    fallback_model = fit_quality_model(
        documents(spark, ["Only one.", None, ""]), samples[1]
    )
    scored_df = score_quality(documents(spark, ["###", ""]), fallback_model)
    assert to_sorted_tuples(scored_df, "doc_id", "score", "predicted") == [
        (0, 0.5, 1),
        (1, 0.0, 0),
    ]
    assert "only 1 trusted" in caplog.text


def test_handles_edge_case_rows(spark, model, writer):
    prose, trailing_spam_text = (
        writer.text(),
        f"{writer.text(500)} {' '.join(['spam###'] * 200_000)}",
    )
    rows = [
        (None, None, "x"),
        (1, " \n", None),
        (2, prose, "x"),
        (2, prose, "x"),
        (3, trailing_spam_text, "x"),
    ]
    scored_df = score_quality(
        make_df(spark, "doc_id bigint, text string, SCORE string", rows), model
    )
    assert to_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (None, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 0),
    ]
    assert to_sorted_tuples(scored_df, "doc_id", "score")[:2] == [(None, 0.0), (1, 0.0)]
