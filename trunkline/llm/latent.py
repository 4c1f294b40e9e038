"""Passage-level TF-IDF vectors and latent semantic analysis (LSA) using a distributed randomised SVD.

The SVD uses subspace iteration (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011):
passages stay on the executors, and only term-by-dimension matrices are broadcast and collected.
"""

from collections.abc import Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trunkline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    distinct,
    segment_positions,
    tokenize_normalised,
    iter_chunk_slices,
)

# Number of feature-hashing buckets, which bounds every lookup table here. One extra term ID is used for padding.
NUM_TERMS = 1 << 18
PASSAGE_WORDS = 32

_HALF_PASSAGE_WORDS = PASSAGE_WORDS // 2
_LOW_32_BITS_MASK = (1 << 32) - 1
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_PASSAGES_PER_TASK = 1 << 19
_TERMS_PER_STRIPE = 32
# Chunking parameters that bound per-task memory usage.
_LOAD_HALVES = 3 << 18
_TERM_GROUPS = 4
_GRAM_ROWS = 256
_TILE_SIZE = 1024


class Passages(NamedTuple):
    """Sliding windows with 50% overlap that cover every word in a batch of texts.

    Passage ``i`` consists of rows ``firsts[i]`` and ``firsts[i] + 1`` of the term ID matrix ``halves``. It has
    ``lengths[i]`` words and starts at word offset ``starts[i]`` of text ``owners[i]``. Terms are deduplicated
    within each half so that a heavily repeated word cannot dominate a passage.
    """

    halves: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def terms(self) -> np.ndarray:
        """Return one row of term IDs per passage."""
        return np.hstack([self.halves[self.firsts], self.halves[self.firsts + 1]])

    def part(self, start: int, stop: int) -> "Passages":
        """Return the passages in ``[start, stop)``. The slice must not be empty."""
        first_halves, *metadata = (column[start:stop] for column in self[1:])
        return Passages(
            self.halves[first_halves[0] : first_halves[-1] + 2],
            first_halves - first_halves[0],
            *metadata
        )


class LatentSpace(NamedTuple):
    """A fitted LSA model: each term's ``idf`` and row index into ``vectors``, the IDF-weighted term embeddings."""

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        half_vectors = np.zeros(
            (len(passages.halves), self.vectors.shape[1]), np.float32
        )
        for row_indices in self.rows[passages.halves].T:
            half_vectors += self.vectors.take(row_indices, axis=0)
        return (
            half_vectors[passages.firsts] + half_vectors[passages.firsts + 1]
        ) / _tfidf_norms(passages.terms(), self.idf)[:, None]


def split_passages(words: TokenizedTexts) -> Passages:
    """Split tokenized texts into overlapping passages. Texts without words produce no passages."""
    word_counts = words.counts()
    n_halves = np.where(
        word_counts > 0, np.maximum(-(-word_counts // _HALF_PASSAGE_WORDS), 2), 0
    )
    half_offsets = lengths_to_offsets(n_halves)
    terms = np.full(half_offsets[-1] * _HALF_PASSAGE_WORDS, NUM_TERMS, np.int32)
    terms[
        np.repeat(half_offsets[:-1] * _HALF_PASSAGE_WORDS, word_counts)
        + segment_positions(word_counts)
    ] = _to_term_ids(words)
    halves = np.sort(terms.reshape(-1, _HALF_PASSAGE_WORDS), axis=1)
    halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = NUM_TERMS
    n_passages = np.maximum(n_halves - 1, 0)
    doc_indices = np.repeat(np.arange(len(word_counts)), n_passages)
    positions = segment_positions(n_passages)
    starts = positions * _HALF_PASSAGE_WORDS
    lengths = np.minimum(word_counts[doc_indices] - starts, PASSAGE_WORDS)
    return Passages(
        halves, half_offsets[doc_indices] + positions, doc_indices, starts, lengths
    )


def inverse_document_frequencies(
    texts: DataFrame, passages: DataFrame | None = None
) -> np.ndarray:
    """Compute each term's IDF over the ``text`` column. Values are positive, except 0 for the padding term.

    Pass the materialised output of ``distinct_passages`` as ``passages`` to avoid splitting the texts again.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["halves"]):
                halves, counts = _unpack_halves(batch[chunk])
                doc_term_keys = distinct(
                    (
                        np.repeat(np.arange(len(counts)) << 32, counts)[:, None]
                        | halves
                    ).ravel()
                )
                np.add.at(
                    doc_freqs,
                    doc_term_keys & _LOW_32_BITS_MASK,
                    batch["copies"][chunk].to_numpy().take(doc_term_keys >> 32),
                )
        terms = np.flatnonzero(doc_freqs[:NUM_TERMS])
        yield pa.record_batch({"term": terms, "holders": doc_freqs[terms]})

    passages = _limit_partitions(
        distinct_passages(texts) if passages is None else passages
    )
    totals = (
        passages.mapInArrow(count_doc_freqs, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_TERMS)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.append(np.log((texts.count() + 2) / (doc_freqs + 1)) + 1, 0).astype(
        np.float32
    )


def build_passage_table(texts: DataFrame) -> DataFrame:
    """Split ``text`` into passages, returning packed ``halves`` and ``n_passages`` for each text that has words."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                passages = split_passages(tokenize_normalised(batch["text"][chunk]))
                counts = np.unique_counts(passages.owners).counts
                yield pa.record_batch(
                    {
                        "halves": _pack_halves(passages.halves, counts + 1),
                        "n_passages": counts,
                    }
                )

    return texts.mapInArrow(split_batches, "halves binary, n_passages bigint")


def distinct_passages(texts: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``build_passage_table``, with occurrence counts in ``copies``."""
    return (
        build_passage_table(texts)
        .groupBy("halves", "n_passages")
        .agg(count("*").alias("copies"))
    )


def count_passages(passages: DataFrame) -> int:
    """Count the passages in a DataFrame produced by ``build_passage_table``."""
    return passages.agg(F.sum("n_passages")).first()[0] or 0


def fit_latent_space(
    passages: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a latent space from the top ``rank`` right singular vectors of the full passage TF-IDF matrix.

    ``passages`` is the output of ``build_passage_table`` plus a ``weight`` column that sets each passage's L2
    norm. The matrix has one column per term in ``vocabulary``; other terms only contribute to the norm.
    """
    passages = _limit_partitions(passages)
    term_to_row = np.full(NUM_TERMS + 1, len(vocabulary), np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))
    subspace_dim = min(rank + _OVERSAMPLING, len(vocabulary))
    basis = np.random.default_rng(0).standard_normal(
        (len(vocabulary), subspace_dim), np.float32
    )
    term_idf = idf[vocabulary, None]
    for _ in range(_POWER_ITERATIONS):
        basis = _left_singular_vectors(
            term_idf
            * _multiply_gram_matrix(passages, idf, term_to_row, term_idf * basis)
        )
    vectors = basis[:, :rank] * term_idf
    return LatentSpace(idf, term_to_row, np.pad(vectors, ((0, 1), (0, 0))))


def _limit_partitions(passages: DataFrame) -> DataFrame:
    """Coalesce partitions based on the passage count, since every task emits partial sums for all terms."""
    return passages.coalesce(count_passages(passages) // _PASSAGES_PER_TASK + 1)


def _multiply_gram_matrix(
    passages: DataFrame, idf: np.ndarray, term_to_row: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where each row of ``A`` is a passage's term counts scaled by weight / TF-IDF norm.

    Partial products from each task are summed in Spark, grouped by blocks of terms.
    """
    inputs_bc = passages.sparkSession.sparkContext.broadcast(
        (idf, term_to_row, np.pad(basis, ((0, 1), (0, 0))))
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        idf, term_to_row, basis = inputs_bc.value
        basis = basis.astype(np.float64)
        product = np.zeros(basis.shape)
        for col_indices, scales in _iter_matrix_chunks(
            batches, idf, term_to_row.astype(np.min_scalar_type(len(basis)))
        ):
            _add_gram_product(product, col_indices, scales, basis)
        for start in range(0, len(basis), _TERMS_PER_STRIPE):
            yield pa.record_batch(
                {
                    "first": [start],
                    "values": [product[start : start + _TERMS_PER_STRIPE].ravel()],
                }
            )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["values"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch(
            {"first": batch["first"][:1], "values": [total.astype(np.float32)]}
        )

    partials = passages.mapInArrow(
        multiply_partition, "first bigint, values array<double>"
    )
    blocks = (
        partials.groupBy("first")
        .applyInArrow(sum_partials, "first bigint, values array<float>")
        .toArrow()
    )
    inputs_bc.destroy()
    return (
        pc.list_flatten(blocks.sort_by("first")["values"])
        .to_numpy()
        .reshape(-1, basis.shape[1])[:-1]
    )


def _iter_matrix_chunks(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, term_to_row: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of halves: their column indices in ``A``, and the squared scale of the passage each starts (or 0)."""
    buffer = []

    def flush() -> tuple[np.ndarray, np.ndarray]:
        # Pad both ends with an empty half so that every real half has two neighbours.
        padding = term_to_row[np.full((1, _HALF_PASSAGE_WORDS), NUM_TERMS)], np.zeros(1)
        col_indices, scales = map(
            np.concatenate, zip(padding, *buffer, padding, strict=True)
        )
        buffer.clear()
        return col_indices, scales

    for batch in batches:
        halves, counts = _unpack_halves(batch)
        first_halves = np.repeat(
            lengths_to_offsets(counts)[:-1], counts - 1
        ) + segment_positions(counts - 1)
        weights, scales = np.repeat(batch["weight"].to_numpy(), counts), np.zeros(
            len(halves)
        )
        for tile in _iter_tiles(first_halves):
            terms = halves.take(np.column_stack([tile, tile + 1]), axis=0).reshape(
                -1, PASSAGE_WORDS
            )
            scales[tile] = np.square(weights[tile] / _tfidf_norms(terms, idf))
        buffer.append((term_to_row.take(halves), scales))
        if sum(len(scales) for _, scales in buffer) >= _LOAD_HALVES:
            yield flush()
    if buffer:
        yield flush()


def _add_gram_product(
    product: np.ndarray, col_indices: np.ndarray, scales: np.ndarray, basis: np.ndarray
) -> None:
    """Add one chunk's ``A.T @ A @ basis`` to ``product`` in place, building ``A.T @ A`` in row blocks.

    A word co-occurs only with words in its own half and the two adjacent halves. Accumulating these 48
    weights is cheaper than gathering and summing latent vectors for every word.
    """
    neighbour_offsets = np.arange(3)[:, None]
    gram_rows = np.empty((_GRAM_ROWS, len(basis)))
    weights = np.column_stack([scales[:-2], scales[:-2] + scales[1:-1], scales[1:-1]])
    for postings_batch in batched(
        _iter_postings(col_indices[1:-1], len(basis) - 1), _GRAM_ROWS
    ):
        gram_rows.fill(0)
        for row, (_, half_indices) in enumerate(postings_batch):
            for tile in _iter_tiles(half_indices):
                context_terms = col_indices.take((tile + neighbour_offsets).T, axis=0)
                np.add.at(
                    gram_rows[row],
                    context_terms.ravel(),
                    weights.take(tile, axis=0).repeat(_HALF_PASSAGE_WORDS),
                )
        product[[term for term, _ in postings_batch]] += (
            gram_rows[: len(postings_batch)] @ basis
        )


def _iter_postings(
    col_indices: np.ndarray, padding_index: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each observed column index below ``padding_index`` with the indices of the halves that contain it."""
    flat_indices = col_indices.ravel()
    for group in range(_TERM_GROUPS):
        terms = np.arange(group, padding_index, _TERM_GROUPS)
        postings = np.flatnonzero(
            np.isin(np.arange(padding_index + 1), terms)[flat_indices]
        )
        # Pack the term into the upper bits and sort in place to avoid allocating a second array of this size.
        for tile in _iter_tiles(postings, _HALF_PASSAGE_WORDS * _TILE_SIZE):
            tile[:] = (flat_indices[tile].astype(np.int64) << 32) | (
                tile // _HALF_PASSAGE_WORDS
            )
        postings.sort()
        posting_lists = np.split(postings, np.searchsorted(postings, terms << 32))[1:]
        postings &= _LOW_32_BITS_MASK
        yield from (
            (term, half_indices)
            for term, half_indices in zip(terms, posting_lists, strict=True)
            if len(half_indices)
        )


def _iter_tiles(values: np.ndarray, size: int = _TILE_SIZE) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return a tall matrix's left singular vectors by descending singular value, dropping numerically negligible ones."""
    matrix = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    significant = eigenvalues > 1e-11 * eigenvalues[-1]
    return (
        matrix
        @ (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]))[
            :, ::-1
        ].copy()
    ).astype(np.float32)


def _to_term_ids(words: TokenizedTexts) -> np.ndarray:
    return words.hashes.view(np.int64) & (NUM_TERMS - 1)


def _tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector. A term in both halves adds ``4 * idf**2`` to its square."""
    sorted_terms = np.sort(terms, axis=1)
    term_idf = idf.take(sorted_terms)
    duplicate_idf = term_idf[:, 1:] * (sorted_terms[:, 1:] == sorted_terms[:, :-1])
    return np.sqrt(
        np.einsum("ij,ij->i", term_idf, term_idf)
        + 2 * np.einsum("ij,ij->i", duplicate_idf, duplicate_idf)
    )


def _pack_halves(halves: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialise each group of ``counts[i]`` consecutive halves as one binary value."""
    halves, offsets = halves.astype("<i4", copy=False), lengths_to_offsets(counts)
    return pa.array(
        [halves[start:stop].tobytes() for start, stop in pairwise(offsets)], pa.binary()
    )


def _unpack_halves(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a batch of ``build_passage_table`` rows into the halves and the number of halves per row."""
    halves = np.frombuffer(b"".join(batch["halves"].to_pylist()), "<i4").reshape(
        -1, _HALF_PASSAGE_WORDS
    )
    return halves, batch["n_passages"].to_numpy() + 1
