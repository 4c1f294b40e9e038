"""A text quality classifier trained with positive-unlabelled (PU) learning, so no negative labels are needed.

The class prior, the fraction of good text in the unlabelled data, is estimated first (Garg et al., "Mixture
proportion estimation and PU learning", 2021). Given the prior, the negative-class risk is estimated from the
trusted and unlabelled samples and minimised under a non-negativity constraint (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from trunkline.llm.examples import StoredExamples, build_example_blocks
from trunkline.llm.frames import bounded_sample, with_text_metrics
from trunkline.llm.words import (
    TokenizedTexts,
    byte_class,
    count_bytes,
    distinct,
    tokenize_whitespace,
    segment_sums,
)
from trunkline.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

# Training is skipped if either the trusted or the unlabelled sample is smaller than this.
MIN_EXAMPLES = 10

# Character groups whose per-word frequency is a feature. They capture layout and tone, not topic or language.
_CHARACTER_GROUPS = (
    b".",
    b",;:",
    b"!?",
    b"|/\\<>",
    b"#*$%&@^~=+_",
    b"()[]{}",
    b"\"'-",
    b"0123456789",
    b"\n",
)
_BYTE_CLASSES = tuple(
    map(byte_class, (bytes(range(ord("A"), ord("Z") + 1)), *_CHARACTER_GROUPS))
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 7

_NUM_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
# Stored examples are rescanned when the weights move farther than this from the last expansion point.
_TRUST_RADIUS = 0.25
# Score histogram bin width for stored examples. The bin edges are the candidate thresholds for prior estimation.
_BIN_WIDTH = 1 / 1024
# A risk within this tolerance below zero is rounding error in the distributed sums, not overfitting.
_ROUNDING_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A linear model over text features, with the estimated positive class prior used to fit it."""

    weights: np.ndarray
    bias: float
    prior: float


def select_trusted_documents(
    docs: DataFrame,
    ids: DataFrame,
    max_examples: int | None = 20_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """Select the documents for up to ``max_examples`` trusted ids, or for all of them if it is None.

    A limit allows the ids to be broadcast. Without one, a large id list causes the documents to be shuffled.
    """
    if max_examples is None:
        return docs.join(broadcast_if_small(ids.select(id_col)), id_col, "left_semi")
    sampled_ids = bounded_sample(ids.select(id_col), max_examples, id_col)
    return docs.join(broadcast(sampled_ids), id_col, "left_semi")


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    max_examples: int | None = 20_000,
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on up to ``max_examples`` hash-sampled texts per input, collecting only their features.

    If ``max_examples`` is None, all distinct texts are used and the features stay in Spark.

    Texts with no words are ignored. If either input has fewer than ``MIN_EXAMPLES`` texts, a warning is
    logged and a neutral model is returned. It scores any text that has words as 0.5, and so accepts it.
    """
    if max_examples is None:
        return _fit_stored(
            StoredExamples(
                [
                    _build_feature_blocks(docs, text_col)
                    for docs in (trusted, unlabelled)
                ]
            )
        )
    positive, mixture = (
        _collect_sample_features(docs, max_examples, text_col)
        for docs in (trusted, unlabelled)
    )
    if min(len(positive), len(mixture)) < MIN_EXAMPLES:
        return _neutral_model(len(positive), len(mixture))
    mean = mixture.mean(axis=0)
    std = np.maximum(mixture.std(axis=0), 0.1)
    positive, mixture = (
        np.c_[(sample - mean) / std, np.ones(len(sample))]
        for sample in (positive, mixture)
    )
    prior = estimate_prior(positive, mixture)
    *weights, bias = minimise_non_negative_risk(positive, mixture, prior)
    return QualityModel(weights / std, float(bias - weights @ (mean / std)), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0) without a shuffle.

    The score depends only on the text, which is not truncated. Null texts and texts with no words score 0.
    Duplicate rows get identical results. Other columns pass through unchanged, including nulls, unless an
    output column overwrites them. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, has_word = _extract_features(texts)
        scores = np.where(
            has_word, _sigmoid((features * model.weights).sum(axis=1) + model.bias), 0.0
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_text_metrics(
        docs, text_col, {"score": "double", "predicted": "int"}, score_batch
    )


def estimate_prior(positive: np.ndarray, mixture: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled mixture using best-bin estimation.

    Scores come from two-fold cross-fitting of a positive-versus-unlabelled classifier. Only positives score
    above a high enough threshold, so there the ratio of the two samples' tail fractions equals the prior.
    The threshold with the lowest upper confidence bound on that ratio is used.
    """
    fold_weights = [
        _fit_logistic_regression(positive[fold::2], mixture[fold::2]) for fold in (1, 0)
    ]
    positive_scores, mixture_scores = (
        np.sort(
            np.concatenate(
                [sample[fold::2] @ weights for fold, weights in enumerate(fold_weights)]
            )
        )
        for sample in (positive, mixture)
    )
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive
    )
    mixture_tail = 1 - np.searchsorted(mixture_scores, positive_scores) / len(mixture)
    return _best_bin_ratio(positive_tail, mixture_tail, (len(positive), len(mixture)))


def minimise_non_negative_risk(
    positive: np.ndarray, mixture: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise ``prior * R(positive, +) + max(0, R(mixture, -) - prior * R(positive, -))``.

    ``R`` is a sample's mean sigmoid loss for the given label. The second term is the negative-class risk.
    When its estimate drops below zero the model is overfitting, so that step does gradient ascent on it instead.
    """

    def loss_and_gradient(
        sample: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probs = _sigmoid(sample @ weights)
        return probs.mean(), (probs * (1 - probs)) @ sample / len(sample)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return _risk_gradient(
            *zip(
                loss_and_gradient(positive, weights),
                loss_and_gradient(mixture, weights),
                strict=True,
            ),
            prior,
        )

    return _run_gradient_descent(gradient, _fit_logistic_regression(positive, mixture))


def _neutral_model(n_trusted: int, n_unlabelled: int) -> QualityModel:
    log.warning(
        "only %d trusted and %d unlabelled texts: no junk will be rejected",
        n_trusted,
        n_unlabelled,
    )
    return QualityModel(np.zeros(_NUM_FEATURES), 0.0, 1.0)


def _best_bin_ratio(
    positive_tail: np.ndarray, mixture_tail: np.ndarray, sample_sizes: Sequence[int]
) -> float:
    error_probability = 0.1
    confidence_margin = sum(
        np.sqrt(np.log(4 / error_probability) / (2 * size)) for size in sample_sizes
    )
    best_bin = np.argmin((mixture_tail + confidence_margin) / positive_tail)
    return float(min(mixture_tail[best_bin] / positive_tail[best_bin], 1.0))


def _risk_gradient(
    losses: Sequence[float],
    gradients: Sequence[np.ndarray],
    prior: float,
    tolerance: float = 0,
) -> np.ndarray:
    """Compute the non-negative PU risk gradient from the positive and mixture mean losses and their gradients."""
    (positive_loss, mixture_loss), (positive_grad, mixture_grad) = losses, gradients
    negative_grad = mixture_grad - prior * positive_grad
    return (
        negative_grad - prior * positive_grad
        if mixture_loss + tolerance >= prior * positive_loss
        else -negative_grad
    )


def _fit_stored(examples: StoredExamples) -> QualityModel:
    """Run the equivalent of ``estimate_prior`` and ``minimise_non_negative_risk``, aggregating in Spark."""
    if min(examples.sizes) < MIN_EXAMPLES:
        return _neutral_model(*examples.sizes)
    mean, mean_square = np.split(
        examples.means(lambda block: np.c_[block, block**2].sum(axis=0))[1], 2
    )
    std = np.sqrt(np.maximum(mean_square - mean**2, 0.1**2))

    def make_preprocessor(rows: slice) -> Callable[[np.ndarray], np.ndarray]:
        return lambda block: np.c_[
            (block[rows] - mean) / std, np.ones(len(block[rows]))
        ]

    preprocess_all = make_preprocessor(slice(None))
    preprocess_even = make_preprocessor(slice(0, None, 2))
    preprocess_odd = make_preprocessor(slice(1, None, 2))
    initial_weights, even_weights, odd_weights = (
        _fit_logistic_regression_stored(examples, preprocess)
        for preprocess in (preprocess_all, preprocess_even, preprocess_odd)
    )
    bin_counts = examples.histograms(
        lambda block: np.r_[
            preprocess_even(block) @ odd_weights, preprocess_odd(block) @ even_weights
        ]
        // _BIN_WIDTH
    )
    tail_fractions = (
        np.cumsum(bin_counts[:, ::-1], axis=1)[:, ::-1] / np.c_[examples.sizes]
    )
    prior = _best_bin_ratio(*tail_fractions[:, bin_counts[0] > 0], examples.sizes)

    mean_loss = _MeanLoss(examples, preprocess_all, _sigmoid_loss)
    *weights, bias = _run_gradient_descent(
        lambda weights: _risk_gradient(
            *mean_loss.at(weights), prior, _ROUNDING_TOLERANCE
        ),
        initial_weights,
    )
    return QualityModel(weights / std, float(bias - weights @ (mean / std)), prior)


class _MeanLoss:
    """A second-order Taylor approximation of the mean loss and its gradient for each group of stored examples.

    One pass over the examples computes the exact loss, gradient and Hessian. The expansion is reused within
    ``_TRUST_RADIUS``, so gradient descent needs only a few Spark jobs instead of one per step.
    """

    def __init__(
        self,
        examples: StoredExamples,
        preprocess: Callable[[np.ndarray], np.ndarray],
        loss_fn: Callable,
    ):
        self._examples = examples
        self._inputs = preprocess
        self._loss = loss_fn
        self._anchor = None

    def at(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._anchor is None
            or np.linalg.norm(weights - self._anchor) > _TRUST_RADIUS
        ):
            self._expand(weights)
        weight_delta = weights - self._anchor
        gradient_delta = self._curvatures @ weight_delta
        return (
            self._values + (self._slopes + gradient_delta / 2) @ weight_delta,
            self._slopes + gradient_delta,
        )

    def _expand(self, weights: np.ndarray) -> None:
        preprocess = self._inputs
        loss_fn = self._loss
        n_weights = len(weights)

        def aggregate_block(block: np.ndarray) -> np.ndarray:
            features = preprocess(block)
            losses, first_derivative, second_derivative = loss_fn(features @ weights)
            return np.r_[
                len(features),
                losses.sum(),
                first_derivative @ features,
                ((features.T * second_derivative) @ features).ravel(),
            ]

        means = self._examples.means(aggregate_block)
        mean_losses, self._slopes, hessians = np.hsplit(
            means[:, 1:] / means[:, :1], [1, 1 + n_weights]
        )
        self._anchor, self._values, self._curvatures = (
            weights,
            mean_losses[:, 0],
            hessians.reshape(-1, n_weights, n_weights),
        )


def _sigmoid_loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sigmoid loss for the negative label and its first two derivatives at ``scores``."""
    probs = _sigmoid(scores)
    return probs, probs * (1 - probs), probs * (1 - probs) * (1 - 2 * probs)


def _logistic_loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss for the negative label and its first two derivatives at ``scores``."""
    return np.logaddexp(0, scores), *_sigmoid_loss(scores)[:2]


def _fit_logistic_regression_stored(
    examples: StoredExamples, preprocess: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run the equivalent of ``_fit_logistic_regression`` on examples stored in Spark."""
    mean_loss = _MeanLoss(examples, preprocess, _logistic_loss)
    zero_weights = np.zeros(_NUM_FEATURES + 1)
    # Positive-label loss is negative-label loss minus the score. At zero weights, the gradient is half the mean input.
    mean_positive = 2 * mean_loss.at(zero_weights)[1][0]
    return _run_gradient_descent(
        lambda weights: mean_loss.at(weights)[1].sum(axis=0) - mean_positive,
        zero_weights,
    )


def _fit_logistic_regression(positive: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression with balanced class weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        mixture_errors = _sigmoid(mixture @ weights)
        positive_errors = 1 - _sigmoid(positive @ weights)
        return mixture_errors @ mixture / len(
            mixture
        ) - positive_errors @ positive / len(positive)

    return _run_gradient_descent(gradient, np.zeros(positive.shape[1]))


def _run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run gradient descent with momentum. Weight decay excludes the last weight, which is the bias."""
    velocity = np.zeros_like(weights)
    for _ in range(_NUM_STEPS):
        velocity = (
            0.9 * velocity
            + gradient(weights)
            + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        )
        weights = weights - _LEARNING_RATE * velocity
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _collect_sample_features(docs: DataFrame, size: int, text_col: str) -> np.ndarray:
    texts = docs.select(col(text_col).cast("string").alias("text"))
    sample = bounded_sample(texts, size, "text", reduce=_featurize_rows).toArrow()[
        "features"
    ]
    return sample.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _build_feature_blocks(docs: DataFrame, text_col: str) -> DataFrame:
    texts = docs.select(col(text_col).cast("string").alias("text"))
    return build_example_blocks(
        _featurize_rows(texts.withColumn("lot", xxhash64("text"))), texts.count()
    )


def _featurize_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with null or blank ``text`` and replace that column with ``features``."""

    def featurize_batch(texts: pa.Array) -> dict:
        return {"features": list(_extract_features(texts)[0])}

    non_blank_rows = rows.filter(col("text").rlike(r"\S"))
    return with_text_metrics(
        non_blank_rows, "text", {"features": "array<double>"}, featurize_batch
    ).drop("text")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix (one row per text, values from 0 to about 1) and a mask of texts that have words."""
    words = tokenize_whitespace(texts)
    n_words = np.maximum(words.counts(), 1)
    n_bytes = np.maximum(segment_sums(words.byte_lengths, words.bounds), 1)
    uppercase_counts, *char_group_counts = count_bytes(texts, *_BYTE_CLASSES)
    text_indices = words.owners()
    repeat_text_indices = text_indices[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (text_indices[1:] == text_indices[:-1])
    ]
    columns = [
        uppercase_counts / n_bytes,
        *(np.minimum(count / n_words, 1) for count in char_group_counts),
        np.log(n_words) / 10,
        np.log(n_bytes / n_words) / 4,
        segment_sums(words.byte_lengths <= 3, words.bounds) / n_words,
        segment_sums(words.byte_lengths > 20, words.bounds) / n_words,
        np.bincount(repeat_text_indices, minlength=len(texts)) / n_words,
        *(1 - _count_distinct_ngrams(words, text_indices, n) / n_words for n in (1, 3)),
    ]
    return np.column_stack(columns), words.counts() > 0


def _count_distinct_ngrams(
    words: TokenizedTexts, text_indices: np.ndarray, n: int
) -> np.ndarray:
    """Count the distinct n-grams in each text, using hashes truncated to 40 bits."""
    keys = distinct(
        text_indices << 40 | (words.ngrams(n) >> np.uint64(24)).view(np.int64)
    )
    return np.bincount(keys >> 40, minlength=len(words.bounds) - 1)
