"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes all rows
of ``docs``. The four filter stages preserve the input columns, including null values and extra columns of
any name. Every stage accepts an empty DataFrame and texts of any length. Models are fitted on the full
dataset, without sampling.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trunkline.llm.decontamination import drop_contaminated
from trunkline.llm.frames import filter_documents
from trunkline.llm.language import identify_language, learn_word_dictionaries
from trunkline.llm.mixing import assign_cyclic_weights, plan_mix, with_piece_texts
from trunkline.llm.near_duplicates import drop_near_duplicates
from trunkline.llm.quality_model import (
    fit_quality_model,
    score_quality,
    select_trusted_documents,
)
from trunkline.llm.tables import read_corpus_table, read_trusted_ids
from trunkline.session import build_session
from trunkline.workspace import new_job_folder, materialize_to_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score almost equally for two labelled languages."""
    dictionaries = learn_word_dictionaries(docs)
    return filter_documents(
        docs, lambda df: identify_language(df, dictionaries), ~col("rejected")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words and, if there are enough labels to train on, texts classified as low quality."""
    trusted_df = select_trusted_documents(
        docs, read_trusted_ids(spark, sf_dir), max_examples=None
    )
    model = fit_quality_model(trusted_df, docs, max_examples=None)
    return filter_documents(
        docs, lambda df: score_quality(df, model), col("predicted") == 1
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on five-word shingles), keeping the smallest id in each group.

    Duplicate rows are reduced to one. Empty texts are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix as document chunks, to be read in ``slot`` and ``position`` order.

    The mix has the same word count as ``docs``. Sources are weighted 1, 2, 3 cyclically (nulls last), and each
    word is used at most three times. Null and empty texts produce no chunks, and duplicate rows count once.
    """
    return with_piece_texts(plan_mix(docs, assign_cyclic_weights(docs)), docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_clear_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    job_dir = new_job_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a corpus folder into a training mix."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
