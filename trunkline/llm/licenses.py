"""Licence scanning with a trained paragraph classifier. The scan uses only built-in Spark functions.

A multinomial logistic regression over sparse word unigrams and bigrams classifies each paragraph as a licence
family or unknown. The logit margin over the unknown class is calibrated into a probability on a holdout set
(Platt scaling). A prediction is confirmed only if the paragraph contains most of a template for that family.
"""

import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    exp,
    explode,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from trunkline.llm.frames import (
    ScratchStorage,
    prevent_inlining,
    nested_literal,
    hash_sample_predicate,
)
from trunkline.llm.license_notices import NOTICES, NEGATIVE_SENTENCES, STOP_WORDS

# Split on a line break after a sentence or on a blank line, so a hard-wrapped notice stays one paragraph.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)\s*|[ \t\r]*\n\s*)"
_NUM_VARIANTS = 40
_DROPOUT_PERCENT = 15
_HOLDOUT_INTERVAL = 4
_REGULARISATION = 1e-4
# Spark map lookups are linear scans, so the weights are sharded across many small maps.
_WEIGHT_MAPS = 128


class LicenseModel(NamedTuple):
    """A trained licence classifier. Class 0 is unknown and class ``i`` is ``families[i - 1]``.

    ``weights`` maps each n-gram to its per-class coefficients. ``calibration`` is the slope and intercept that
    convert the margin over the unknown class to log odds. ``templates`` lists each family's templates as n-grams.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    calibration: tuple[float, float]
    templates: list[list[list[str]]]


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_negative_examples: int = 2000,
    text_col: str = "text",
) -> LicenseModel:
    """Train the classifier on augmented ``notices``, sampling the unknown class from ``docs``.

    Up to ``max_negative_examples`` paragraphs are sampled from the corpus by hash, excluding any that resemble
    a notice. Built-in negative sentences are always included, so the corpus may be empty. A quarter of all
    examples is held out for calibration.
    """
    spark = docs.sparkSession
    families = sorted(notices)
    sentences = _labelled_sentences(
        spark, [NEGATIVE_SENTENCES, *(notices[family] for family in families)]
    )
    sentence_rows = sentences.collect()
    vocabulary = sorted({ngram for row in sentence_rows for ngram in row.grams})
    templates = [
        [row.grams for row in sentence_rows if row.label == label]
        for label in range(1, len(families) + 1)
    ]

    negatives = _sample_negative_paragraphs(
        docs, vocabulary, sum(templates, []), max_negative_examples, text_col
    )
    examples = _augment_sentences(sentences, vocabulary).unionByName(negatives)
    examples = ScratchStorage(spark, "licenses").keep(
        "examples", examples.repartition(1).sortWithinPartitions("lot")
    )
    examples = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    is_holdout = pmod("lot", lit(_HOLDOUT_INTERVAL)) == 0

    params = {
        "regParam": _REGULARISATION,
        "standardization": False,
        "maxIter": 40,
        "tol": 1e-4,
    }
    classifier = LogisticRegression(family="multinomial", **params).fit(
        examples.filter(~is_holdout)
    )
    margins = classifier.transform(examples.filter(is_holdout)).select(
        (col("label") > 0).cast("int").alias("label"),
        array_to_vector(
            array(_margin_over_unknown(vector_to_array(col("rawPrediction"))))
        ).alias("features"),
    )
    calibration = LogisticRegression(**params).fit(margins)
    return LicenseModel(
        families,
        dict(
            zip(
                vocabulary,
                classifier.coefficientMatrix.toArray().T.round(4).tolist(),
                strict=True,
            )
        ),
        classifier.interceptVector.toArray().tolist(),
        (float(calibration.coefficients[0]), calibration.intercept),
        templates,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_template_overlap: float = 0.75,
    text_col: str = "text",
) -> DataFrame:
    """Classify every paragraph of every text, without a shuffle, and add ``findings`` and ``licenses``.

    A finding is a paragraph classified as a known licence with at least ``min_probability``. It contains the
    zero-based ``paragraph`` index, ``family``, ``probability``, ``template_share`` (the largest fraction of any
    of the family's templates found in the paragraph) and ``confirmed`` (whether that fraction reaches
    ``min_template_overlap``). ``licenses`` is the sorted list of distinct confirmed families. Each paragraph
    is assigned one family, with ties broken by sort order.

    Null or empty texts get two empty arrays. Duplicate rows get identical results. Other columns are preserved,
    including nulls, unless an output column overwrites them. Empty input produces empty output.
    """
    slope, intercept = model.calibration
    templates = nested_literal(model.templates, "array<array<array<string>>>")

    def add_logits(paragraph: Column) -> Column:
        return paragraph.withField("logits", _logits(paragraph["grams"], model))

    def predict_probability(paragraph: Column) -> Column:
        return 1 / (
            1 + exp(-slope * _margin_over_unknown(paragraph["logits"]) - intercept)
        )

    def build_finding(paragraph: Column) -> Column:
        family_logits = _known_class_logits(paragraph["logits"])
        family_index = (
            array_position(family_logits, array_max(family_logits)) - 1
        ).cast("int")
        return struct(
            paragraph["number"].alias("paragraph"),
            lit(model.families)[family_index].alias("family"),
            predict_probability(paragraph).alias("probability"),
            _max_template_overlap(paragraph["grams"], templates[family_index]).alias(
                "template_share"
            ),
        )

    def flag_confirmed(finding: Column) -> Column:
        return finding.withField(
            "confirmed", finding["template_share"] >= min_template_overlap
        )

    # Skip paragraphs without features: they overlap no template, so they could never be confirmed.
    paragraphs = F.filter(
        _paragraph_features(text_col, list(model.weights)),
        lambda paragraph: size(paragraph["grams"]) > 0,
    )
    candidates = F.filter(
        transform(paragraphs, add_logits),
        lambda paragraph: predict_probability(paragraph) >= min_probability,
    )
    scanned = docs.withColumn(
        "findings",
        prevent_inlining(
            transform(transform(candidates, build_finding), flag_confirmed)
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scanned.withColumn(
        "licenses", array_sort(array_distinct(confirmed["family"]))
    )


def _split_paragraphs(text_col: str) -> Column:
    return split(coalesce(col(text_col).cast("string"), lit("")), _PARAGRAPH_BREAK)


def _tokenize(paragraph: Column) -> Column:
    return split(
        replace(lower(paragraph), lit("licence"), lit("license")), r"[^\p{L}\p{N}]+"
    )


def _ngrams(words: Column) -> Column:
    return concat(
        words,
        transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        ),
    )


def _extract_features(words: Column, vocabulary: Sequence[str]) -> Column:
    return array_distinct(
        F.filter(_ngrams(words), lambda ngram: ngram.isin(vocabulary))
    )


def _paragraph_features(text_col: str, vocabulary: Sequence[str]) -> Column:
    """Return each paragraph's index (``number``) and in-vocabulary n-grams (``grams``)."""
    return transform(
        transform(_split_paragraphs(text_col), _tokenize),
        lambda words, index: struct(
            index.alias("number"), _extract_features(words, vocabulary).alias("grams")
        ),
    )


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    weight_maps = [{} for _ in range(_WEIGHT_MAPS)]
    for ngram, weights in model.weights.items():
        weight_maps[zlib.crc32(ngram.encode()) % _WEIGHT_MAPS][ngram] = weights
    weight_lookup = nested_literal(weight_maps, "array<map<string, array<double>>>")

    def add_weights(logits: Column, ngram: Column) -> Column:
        weights = weight_lookup[
            (crc32(ngram.cast("binary")) % _WEIGHT_MAPS).cast("int")
        ][ngram]
        return zip_with(logits, weights, lambda logit, weight: logit + weight)

    return aggregate(
        ngrams, nested_literal(model.intercepts, "array<double>"), add_weights
    )


def _known_class_logits(logits: Column) -> Column:
    return F.slice(logits, 2, size(logits) - 1)


def _margin_over_unknown(logits: Column) -> Column:
    """Return the highest family logit minus the logit of the unknown class."""
    return array_max(_known_class_logits(logits)) - logits[0]


def _max_template_overlap(ngrams: Column, templates: Column) -> Column:
    return array_max(
        transform(
            templates,
            lambda template: size(array_intersect(template, ngrams)) / size(template),
        )
    )


def _labelled_sentences(
    spark: SparkSession, sentences_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``label`` and ``grams`` for each sentence with at least one feature."""
    sentences_literal = nested_literal(sentences_by_class, "array<array<string>>")
    by_class = spark.range(1).select(
        posexplode(sentences_literal).alias("label", "all")
    )
    sentences = by_class.select(
        "label", explode(transform("all", _tokenize)).alias("words")
    )
    ngrams = array_distinct(array_compact(_ngrams(array_remove("words", ""))))
    features = F.filter(
        ngrams,
        lambda ngram: exists(split(ngram, " "), lambda word: ~word.isin(*STOP_WORDS)),
    )
    return sentences.select("label", features.alias("grams")).filter(size("grams") > 0)


def _augment_sentences(sentences: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Generate variants of each sentence with feature dropout and up to one noise word, to mimic real text."""
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    variants = sentences.withColumn(
        "copy", explode(sequence(lit(1), lit(_NUM_VARIANTS)))
    )
    variants = variants.withColumn("lot", xxhash64("grams", "label", "copy"))
    retained_ngrams = F.filter(
        "grams",
        lambda ngram: pmod(xxhash64(ngram, "lot"), lit(100)) >= _DROPOUT_PERCENT,
    )
    noise_word = get(
        nested_literal(unigrams, "array<string>"),
        pmod(F.hash("lot"), lit(2 * len(unigrams))),
    )
    non_empty = variants.filter(size(retained_ngrams) > 0)
    return non_empty.select(
        "label",
        array_compact(array_append(retained_ngrams, noise_word)).alias("grams"),
        "lot",
    )


def _sample_negative_paragraphs(
    docs: DataFrame,
    vocabulary: Sequence[str],
    templates: list[list[str]],
    sample_size: int,
    text_col: str,
) -> DataFrame:
    """Sample the unknown class: one paragraph from each of about ``sample_size`` texts, excluding likely notices."""
    sampled = docs.filter(
        hash_sample_predicate(text_col, sample_size / max(docs.count(), 1))
    )
    paragraphs = sampled.select(
        xxhash64(text_col).alias("lot"),
        prevent_inlining(_split_paragraphs(text_col)).alias("all"),
    )
    sampled_paragraph = col("all")[pmod(F.hash("lot"), size("all"))]
    tokenized = paragraphs.select(
        "lot", prevent_inlining(_tokenize(sampled_paragraph)).alias("words")
    )
    features = tokenized.select(
        "lot",
        prevent_inlining(_extract_features(col("words"), vocabulary)).alias("grams"),
    )
    negatives = features.filter(
        _max_template_overlap(
            col("grams"), nested_literal(templates, "array<array<string>>")
        )
        < 0.5
    )
    return (
        negatives.distinct()
        .orderBy("lot")
        .limit(sample_size)
        .withColumn("label", lit(0))
    )
