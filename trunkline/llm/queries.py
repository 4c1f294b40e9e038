"""Queries that apply the corpus operators to the tables in a directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    size,
)

from trunkline.llm.backoff import score_fluency
from trunkline.llm.decontamination import find_leaks
from trunkline.llm.language import identify_language, learn_dictionaries
from trunkline.llm.licenses import scan_licenses, train_license_model
from trunkline.llm.line_rules import clean_lines
from trunkline.llm.mixing import assign_cyclic_weights, plan_mix, count_sampled_words
from trunkline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from trunkline.llm.quality_model import (
    fit_quality_model,
    score_quality,
    select_trusted_documents,
)
from trunkline.llm.tables import read_corpus_table, read_trusted_ids


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, line-level cleaning statistics and filter decision."""
    cleaned = clean_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("clean_chars", length("clean_text")).drop(
        "text", "clean_text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document languages by compression, holding out a quarter of the documents from dictionary training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    predictions = identify_language(docs, learn_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        (~col("rejected")).alias("kept"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with positive-unlabelled learning, holding out a third from both training samples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    trusted = select_trusted_documents(
        docs, read_trusted_ids(spark, data_dir).filter(~held_out)
    )
    model = fit_quality_model(trusted, docs.filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram Stupid Backoff score using counts from all other documents."""
    return score_fluency(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and evidence for the best match."""
    docs_with_leaks = find_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    best_match = expr(
        "get(filter(leaks, leak -> leak.lcs_share = array_max(leaks.lcs_share)), 0)"
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "near_word", "cosine", "lcs_share", "answer_found")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_sampled_words(plan_mix(docs, assign_cyclic_weights(docs)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and evidence for its first confirmed notice, or ``unknown`` if none."""
    docs = read_corpus_table(spark, data_dir, "documents")
    first_confirmed = expr("get(filter(findings, finding -> finding.confirmed), 0)")
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        coalesce(first_confirmed["family"], lit("unknown")).alias("license"),
        *(
            first_confirmed[name].alias(name)
            for name in ("paragraph", "probability", "template_share")
        ),
        array_join("licenses", ",").alias("all_licenses"),
        expr(
            "size(filter(findings, finding -> NOT finding.confirmed)) AS n_unconfirmed"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
