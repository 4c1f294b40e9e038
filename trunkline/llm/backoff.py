"""Stupid Backoff scoring, implemented as joins against a distributed n-gram count table.

A word's score is the relative frequency of the longest n-gram ending at that word that occurs in the
corpus, multiplied by a fixed discount for each context word dropped (Brants et al., "Large language
models in machine translation", 2007).

Documents are grouped into blocks of a few megabytes. Each block is exploded into its distinct n-grams,
which are bucketed by hash. Each bucket is aggregated into its partition of the count table and joined
with it, and the counts are then regrouped by block to score each document. One row stores all n-grams
of a (block, bucket) pair as an array. This keeps the cost per n-gram close to eight bytes and limits
skew, since even the most frequent n-gram appears at most once per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from trunkline.llm.frames import ScratchStorage, to_valid_utf8
from trunkline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    segment_positions,
    iter_chunk_slices,
    tokenize_whitespace,
    segment_sums,
)

_KEY_RANGE = 1 << 62
_SCORES_SCHEMA = (
    "n_words bigint, log10_score double, n_full_matches bigint, n_unknown_words bigint"
)


@dataclass(frozen=True)
class BackoffConfig:
    """Model parameters and partitioning settings. Partitioning does not affect the scores.

    A task processes one block of ``block_bytes`` of text, or one bucket of about ``bucket_ngrams`` n-grams,
    at a time. Buckets are split across ``passes``, each of which cleans up its shuffle files before the
    next starts, so local disks only hold the n-grams of one pass.
    """

    order: int = 3
    discount: float = 0.4
    block_bytes: int = 4 << 20
    bucket_ngrams: int = 2_000_000
    passes: int = 3


def score_fluency(
    docs: DataFrame,
    reference: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each full document against the n-gram counts of ``reference``, or of all other rows if omitted.

    Leave-one-out counting prevents a document from inflating its own score. Text is split on ASCII
    whitespace and A-Z is lowercased. Leading words use the available context without a discount. Unigrams
    are smoothed to (count + 1) / (total words + 1), so unknown words get a small nonzero score.

    Returns one row per input row: the id, ``n_words``, ``log10_score`` (summed over the words),
    ``n_full_matches`` (words that needed no backoff), ``n_unknown_words`` and ``perplexity``. Null or empty
    text scores 0 and has a null perplexity. Ids are passed through and may be null or duplicated; duplicate
    rows contribute to each other's counts. Other columns are ignored. Empty input produces empty output.
    """
    scratch = ScratchStorage(docs.sparkSession, "backoff")
    leave_one_out = reference is None
    texts = docs.select(col(id_col).alias("id"), to_valid_utf8(text_col).alias("text"))
    blocks = _group_into_blocks(
        texts, model.block_bytes, scored=True, counted=leave_one_out
    )
    if not leave_one_out:
        ref_texts = reference.select(
            to_valid_utf8(text_col).alias("text"),
            lit(None).cast(texts.dtypes[0][1]).alias("id"),
        )
        blocks = blocks.union(
            _group_into_blocks(ref_texts, model.block_bytes, scored=False, counted=True)
        )
    blocks = scratch.keep_wide(
        "blocks", blocks.withColumn("block", monotonically_increasing_id())
    )
    totals = blocks.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(size) FILTER (WHERE counted), 0)"
    )
    total_words, counted_words = totals.first()

    n_buckets = max(
        math.ceil(total_words * model.order / model.bucket_ngrams), model.passes
    )
    count_dfs = []
    for pass_idx in range(model.passes):
        buckets = range(
            pass_idx * n_buckets // model.passes,
            (pass_idx + 1) * n_buckets // model.passes,
        )
        ngrams = _explode_ngrams(
            blocks, model.order, buckets, bucket_width=-(-_KEY_RANGE // n_buckets)
        )
        # With leave-one-out, n-grams that occur once can be pruned: no other document contains them.
        count_table = _build_count_table(ngrams, min_count=2 if leave_one_out else 1)
        count_dfs.append(scratch.keep_wide("counts", _join_counts(ngrams, count_table)))

    scores = _score_documents(
        blocks.filter("scored"),
        reduce(DataFrame.union, count_dfs),
        model,
        counted_words,
    )
    perplexity = F.pow(10, try_divide(-col("log10_score"), "n_words"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


def _group_into_blocks(
    texts: DataFrame, block_bytes: int, scored: bool, counted: bool
) -> DataFrame:
    """Return one row per block, with its ``ids``, ``texts`` and ``size`` in words."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], block_bytes):
                lowercased = pc.ascii_lower(batch["text"][chunk])
                lists = [
                    pa.ListArray.from_arrays([0, len(lowercased)], arr)
                    for arr in (batch["id"][chunk], lowercased)
                ]
                yield pa.record_batch(
                    [*lists, tokenize_whitespace(lowercased).bounds[-1:]],
                    ["ids", "texts", "size"],
                )

    schema = f"ids array<{dict(texts.dtypes)['id']}>, texts array<string>, size bigint"
    return texts.mapInArrow(build_blocks, schema).withColumns(
        {"scored": lit(scored), "counted": lit(counted)}
    )


def _explode_ngrams(
    blocks: DataFrame, order: int, buckets: range, bucket_width: int
) -> DataFrame:
    """Return the sorted distinct ``ngrams`` and their partial ``counts`` for each block and requested bucket.

    Buckets are hash ranges, so reading a block's rows in bucket order yields all its n-grams in sorted order.
    """

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, is_valid = _ngram_keys(_tokenize_block(block), order)
            in_range = (
                is_valid
                & (keys >= buckets.start * bucket_width)
                & (keys < buckets.stop * bucket_width)
            )
            keys, counts = np.unique(keys[in_range], return_counts=True)
            bucket_ids, bucket_sizes = np.unique(
                keys // bucket_width, return_counts=True
            )
            partial_counts = counts.astype(np.int32) * block["counted"][0].as_py()
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(bucket_ids)),
                    "scored": pa.repeat(block["scored"][0], len(bucket_ids)),
                    "bucket": bucket_ids,
                    "ngrams": pa.ListArray.from_arrays(
                        lengths_to_offsets(bucket_sizes), keys
                    ),
                    "counts": pa.ListArray.from_arrays(
                        lengths_to_offsets(bucket_sizes), partial_counts
                    ),
                }
            )

    schema = "block bigint, scored boolean, bucket bigint, ngrams array<bigint>, counts array<int>"
    return blocks.drop("ids").mapInArrow(explode_blocks, schema)


def _build_count_table(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Aggregate corpus counts into one row per bucket, with sorted ``known`` n-grams and their ``totals``."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        exploded = pa.table(
            {name: pc.list_flatten(rows[name]) for name in ("ngrams", "counts")}
        )
        totals = exploded.group_by("ngrams", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        totals = totals.filter(pc.field("counts_sum") >= min_count).sort_by("ngrams")
        lists = [[totals[name].to_numpy()] for name in ("ngrams", "counts_sum")]
        return pa.table([rows["bucket"][:1], *lists], ["bucket", "known", "totals"])

    return ngrams.groupBy("bucket").applyInArrow(
        sum_counts, "bucket bigint, known array<bigint>, totals array<bigint>"
    )


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Replace each n-gram in the scored blocks with its corpus count, or 0 if it is not in the count table."""

    def join_bucket(queries: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        queries = queries.filter(queries["scored"])
        matches = pc.index_in(
            pc.list_flatten(queries["ngrams"]), pc.list_flatten(bucket_counts["known"])
        )
        totals = (
            pc.list_flatten(bucket_counts["totals"])
            .take(matches)
            .fill_null(0)
            .to_numpy()
        )
        offsets = lengths_to_offsets(pc.list_value_length(queries["ngrams"]).to_numpy())
        return queries.select(["block", "bucket"]).append_column(
            "totals", pa.ListArray.from_arrays(offsets, totals)
        )

    cogrouped = ngrams.groupBy("bucket").cogroup(count_table.groupBy("bucket"))
    return cogrouped.applyInArrow(
        join_bucket, "block bigint, bucket bigint, totals array<bigint>"
    )


def _score_documents(
    blocks: DataFrame, counts_df: DataFrame, model: BackoffConfig, counted_words: int
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        words = _tokenize_block(block)
        leave_one_out = block["counted"][0].as_py()
        totals = pc.list_flatten(block_counts.sort_by("bucket")["totals"]).to_numpy()
        counts = _counts_at_words(words, model.order, totals, leave_one_out)
        corpus_words = counted_words - leave_one_out * words.counts()
        return pa.table(
            {"id": pc.list_flatten(block["ids"])}
            | _compute_backoff_scores(words, counts, corpus_words, model.discount)
        )

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return (
        blocks.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(score_block, f"id {id_type}, {_SCORES_SCHEMA}")
    )


def _tokenize_block(block: pa.RecordBatch | pa.Table) -> TokenizedTexts:
    return tokenize_whitespace(block["texts"][0].values)


def _ngram_keys(words: TokenizedTexts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys indexed by length and end position, and a mask of those that fit within their text."""
    keys = np.stack([words.ngrams(n) for n in range(1, order + 1)]).view(np.int64) & (
        _KEY_RANGE - 1
    )
    return keys, segment_positions(words.counts()) >= np.arange(order)[:, None]


def _counts_at_words(
    words: TokenizedTexts, order: int, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return n-gram counts indexed by length and end position. ``totals`` must be in key order."""
    keys, is_valid = _ngram_keys(words, order)
    keys = keys[is_valid]
    doc_indices = np.broadcast_to(words.owners(), is_valid.shape)[is_valid]
    sort_order = np.argsort(keys, kind="stable")
    is_new_key = np.diff(keys[sort_order], prepend=-1) != 0
    ngram_counts = totals[np.cumsum(is_new_key) - 1]
    if leave_one_out:
        run_ids = np.cumsum(
            is_new_key | (np.diff(doc_indices[sort_order], prepend=-1) != 0)
        )
        ngram_counts = np.maximum(ngram_counts - np.bincount(run_ids)[run_ids], 0)
    counts = np.zeros(is_valid.shape, np.int64)
    counts.ravel()[np.flatnonzero(is_valid)[sort_order]] = ngram_counts
    return counts


def _compute_backoff_scores(
    words: TokenizedTexts, counts: np.ndarray, corpus_words: np.ndarray, discount: float
) -> dict:
    doc_indices = words.owners()
    matched_order = (counts > 0).sum(axis=0)
    max_order = np.minimum(segment_positions(words.counts()) + 1, len(counts))
    frequency = (counts[0] + 1) / (corpus_words[doc_indices] + 1)
    for n in range(2, len(counts) + 1):
        ends = np.flatnonzero(matched_order == n)
        frequency[ends] = counts[n - 1, ends] / counts[n - 2, ends - 1]
    log_scores = np.log10(frequency) + (
        max_order - np.maximum(matched_order, 1)
    ) * math.log10(discount)
    return {
        "n_words": words.counts(),
        "log10_score": np.bincount(doc_indices, log_scores, len(corpus_words)).astype(
            float
        ),
        "n_full_matches": segment_sums(matched_order == max_order, words.bounds),
        "n_unknown_words": segment_sums(matched_order == 0, words.bounds),
    }
