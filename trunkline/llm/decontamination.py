"""Detect verbatim or paraphrased benchmark items in training documents using latent semantic indexing.

Documents and items are split into overlapping passages. Each document passage is compared with each item
passage by the cosine similarity of its TF-IDF vector to the item's low-rank projection (Berry, Drmač and
Jessup, "Matrices, vector spaces, and information retrieval", 1999). Cosine similarity ignores word order, so
candidates are then verified by longest common subsequence (LCS) and by checking for the answer nearby.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from trunkline.llm.alignment import (
    windowed_lcs_length,
    contains,
    has_common_run,
    match_masks,
    extract_word_windows,
)
from trunkline.llm.frames import (
    ScratchStorage,
    Shared,
    filter_documents,
    temp_column_name,
    to_valid_utf8,
    limit_arrow_batch_size,
    with_text_metrics,
)
from trunkline.llm.latent import (
    PASSAGE_WORDS,
    NUM_TERMS,
    LatentSpace,
    Passages,
    count_passages,
    split_passages,
    distinct_passages,
    fit_latent_space,
    inverse_document_frequencies,
    build_passage_table,
)
from trunkline.llm.words import TokenizedTexts, lengths_to_offsets, tokenize_normalised
from trunkline.workspace import materialize

_CLOSING_WORDS = 5
# Passages and candidates are compared in tiles of this size to bound memory usage per task.
_TILE_SIZE = 1024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and index size settings.

    An item passage has leaked if a document contains ``copy_share`` of its words in order, ``quote_words``
    consecutive words, or ``paraphrase_share`` of its words in order with the item's answer nearby. A match
    always requires at least ``min_words`` matching words, so shorter items are never detected.

    A candidate must reach ``min_cosine`` times the cosine similarity of a verbatim copy. The shortest quote
    averages 0.4 on that scale, or about half that if its words are common. The latent space has ``rank``
    dimensions over the benchmark's terms and the corpus's ``common_terms``. It is fitted on all benchmark and
    corpus passages, with the two sources weighted equally and duplicate texts counted once. The IDF and the
    search cover every document. A benchmark larger than ``block_bytes`` is searched in multiple blocks.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    quote_words: int = 13
    min_words: int = 8
    min_cosine: float = 0.22
    rank: int = 192
    common_terms: int = 4096
    block_bytes: int = 2 << 20


class _BenchmarkIndex(NamedTuple):
    """Search index for one block of the benchmark. The last three fields have one entry per passage."""

    space: LatentSpace
    item_ids: pa.Array
    items: TokenizedTexts
    answers: list[np.ndarray]
    passages: Passages
    directions: np.ndarray
    min_cosines: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (item_id, text) found anywhere in each document.

    Each leak has the ``item_id``, the best passage's position in the document (``near_word``), its ``cosine``
    and ``lcs_share``, and ``answer_found``. An item with no answer in ``answer_col`` is treated as a
    completion task whose answer is its last five words. Matching ignores case and punctuation.

    Null or empty documents have no leaks, and null or empty items never match. Item ids may be null, and
    items are deduplicated. Ties between passages resolve to the first. Duplicate documents get identical
    results. Other columns pass through, including nulls, but an existing ``leaks`` column is replaced. Either
    DataFrame may be empty. Raw text is never shuffled; the word hashes of all texts are shuffled once.
    """
    answer = to_valid_utf8(answer_col) if answer_col else lit("")
    items = benchmark.select(
        "item_id", to_valid_utf8("text").alias("text"), answer.alias("answer")
    )
    items = items.filter(col("text").rlike(r"[\p{L}\p{N}]"))
    item_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "text", "answer")))).first()[0] or 0
    )
    n_blocks = math.ceil(item_bytes / search.block_bytes)
    leak_schema = f"item_id {items.dtypes[0][1]}, near_word bigint, cosine double, lcs_share double, answer_found boolean"
    leaks_type = f"array<struct<{leak_schema}>>"
    result = docs.withColumn("leaks", array().cast(leaks_type))
    if not n_blocks:
        return result

    limit_arrow_batch_size(docs.sparkSession)
    scratch = ScratchStorage(docs.sparkSession, "decontamination")
    texts = docs.select(to_valid_utf8(text_col).alias("text"))
    background = scratch.keep("passages", distinct_passages(texts))
    idf = inverse_document_frequencies(texts, background)
    for block_idx in range(n_blocks):
        block = scratch.keep(
            "items",
            items.filter(pmod(xxhash64("text"), lit(n_blocks)) == block_idx).distinct(),
        )
        if index := _build_index(block, background.drop("copies"), idf, search):
            # Search each block in a separate stage so a task never holds two indexes in memory.
            result = _append_leaks(
                materialize(result) if block_idx else result,
                index,
                search,
                text_col,
                leaks_type,
            )
    return result


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving the input columns regardless of their names."""
    annotate = partial(
        find_leaks, benchmark=benchmark, search=search, answer_col=answer_col
    )
    return filter_documents(docs, annotate, size("leaks") == 0, text_col)


def _build_index(
    block: DataFrame, background: DataFrame, idf: np.ndarray, search: LeakSearchConfig
) -> _BenchmarkIndex | None:
    item_ids, texts, answer_texts = (
        column.combine_chunks() for column in block.toArrow().sort_by("text").columns
    )
    items = tokenize_normalised(texts)
    answer_texts = tokenize_normalised(answer_texts)
    passages = split_passages(items)
    if not len(passages.firsts):
        return None
    weight = math.sqrt(max(count_passages(background) / len(passages.firsts), 1))
    matrix = (
        build_passage_table(block)
        .withColumn("weight", lit(weight))
        .union(background.withColumn("weight", lit(1.0)))
    )
    common_terms = np.argsort(idf[:NUM_TERMS], kind="stable")[: search.common_terms]
    space = fit_latent_space(
        matrix,
        idf,
        np.union1d(passages.halves[passages.halves < NUM_TERMS], common_terms),
        search.rank,
    )

    projections = space.project(passages)
    norms = np.maximum(np.linalg.norm(projections, axis=1), 1e-9)
    verbatim_cosines = norms * np.sqrt(
        passages.lengths / PASSAGE_WORDS, dtype=np.float32
    )
    pairs = zip(
        np.split(answer_texts.hashes, answer_texts.bounds[1:-1]),
        np.split(items.hashes, items.bounds[1:-1]),
        strict=True,
    )
    answers = [
        answer if len(answer) else item[-_CLOSING_WORDS:] for answer, item in pairs
    ]
    unit_vectors = projections / norms[:, None]
    return _BenchmarkIndex(
        space,
        item_ids,
        items,
        answers,
        passages,
        unit_vectors,
        search.min_cosine * verbatim_cosines,
    )


def _append_leaks(
    docs: DataFrame,
    index: _BenchmarkIndex,
    search: LeakSearchConfig,
    text_col: str,
    leaks_type: str,
) -> DataFrame:
    broadcast_index = Shared(docs.sparkSession, index)
    new_leaks_col = temp_column_name()

    def detect_leaks(texts: pa.Array) -> dict:
        return {
            new_leaks_col: _find_batch_leaks(
                tokenize_normalised(texts), broadcast_index.value, search
            )
        }

    annotated = with_text_metrics(
        docs, text_col, {new_leaks_col: leaks_type}, detect_leaks
    )
    return annotated.withColumn(
        "leaks", array_sort(concat("leaks", new_leaks_col))
    ).drop(new_leaks_col)


def _find_batch_leaks(
    words: TokenizedTexts, index: _BenchmarkIndex, search: LeakSearchConfig
) -> pa.Array:
    """Return a list of leaks for each text in the batch."""
    best_matches: dict[tuple[int, int], tuple] = {}
    for doc, item, start, cosine, lcs_ratio, is_copy in _align_candidates(
        words, index, search
    ):
        current_best = best_matches.get((doc, item))
        if current_best and (current_best[2], -current_best[0]) >= (lcs_ratio, -start):
            continue
        radius = PASSAGE_WORDS + 2 * (
            index.items.bounds[item + 1]
            - index.items.bounds[item]
            + len(index.answers[item])
        )
        context = words.hashes[words.bounds[doc] : words.bounds[doc + 1]][
            max(start - radius, 0) : start + radius
        ]
        answer_found = contains(context, index.answers[item])
        if is_copy or answer_found:
            best_matches[doc, item] = (start, cosine, lcs_ratio, answer_found)

    docs, items = np.array(sorted(best_matches), np.int64).reshape(-1, 2).T
    fields = {
        "near_word": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
    matches = pa.array(
        [best_matches[key] for key in sorted(best_matches)], pa.struct(fields)
    )
    leaks = pa.StructArray.from_arrays(
        [index.item_ids.take(items), *matches.flatten()], ["item_id", *fields]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(docs, minlength=len(words.bounds) - 1)), leaks
    )


def _align_candidates(
    words: TokenizedTexts, index: _BenchmarkIndex, search: LeakSearchConfig
) -> Iterator[tuple]:
    """Yield (document, item, position, cosine, LCS ratio, is_copy). A copy is a leak even without the answer."""
    windows = split_passages(words)
    passages = index.passages
    for window, passage, cosines in _find_similar_passages(windows, index):
        docs = windows.owners[window]
        starts = windows.starts[window]
        lengths = passages.lengths[passage]
        masks = match_masks(
            extract_word_windows(
                index.items,
                passages.owners[passage],
                passages.starts[passage],
                PASSAGE_WORDS,
                filler=0,
            ),
            extract_word_windows(
                words, docs, starts - PASSAGE_WORDS, 3 * PASSAGE_WORDS, filler=1
            ),
        )
        lcs_lengths = windowed_lcs_length(masks, spans=lengths + lengths // 4)
        lcs_ratios = lcs_lengths / lengths
        is_copy = (lcs_ratios >= search.copy_share) | has_common_run(
            masks, search.quote_words
        )
        is_candidate = (lcs_lengths >= search.min_words) & (
            is_copy | (lcs_ratios >= search.paraphrase_share)
        )
        columns = (docs, passages.owners[passage], starts, cosines, lcs_ratios, is_copy)
        yield from zip(
            *(column[is_candidate].tolist() for column in columns), strict=True
        )


def _find_similar_passages(
    windows: Passages, index: _BenchmarkIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all (document passage, item passage) pairs that meet the cosine threshold, one tile at a time."""
    for window_offset in range(0, len(windows.firsts), _TILE_SIZE):
        vectors = index.space.project(
            windows.part(window_offset, window_offset + _TILE_SIZE)
        )
        for passage_offset in range(0, len(index.directions), _TILE_SIZE):
            cosines = (
                vectors
                @ index.directions[passage_offset : passage_offset + _TILE_SIZE].T
            )
            matches = np.flatnonzero(
                cosines
                >= index.min_cosines[passage_offset : passage_offset + _TILE_SIZE]
            )
            for start in range(0, len(matches), _TILE_SIZE):
                window, passage = np.divmod(
                    matches[start : start + _TILE_SIZE], cosines.shape[1]
                )
                yield window_offset + window, passage_offset + passage, cosines[
                    window, passage
                ]
