"""Readers for the tables of a corpus folder, stored as ``<folder>/<table>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (1 for high quality, 0 for low), toxic; covers a subset of the documents
- ``benchmark``: item_id, text; evaluation items that must be excluded from training data
- ``pages``: page_id, url, html; raw web pages
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
