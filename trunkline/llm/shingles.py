"""Shingle sets of texts, their min-wise signatures, and comparisons within a small group, for use in tasks."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trunkline.llm.words import (
    lengths_to_offsets,
    distinct,
    iter_chunk_slices,
    mix64,
    tokenize_whitespace,
)

SIGNATURE_TOKENS = 128

# Odd multipliers, each of which permutes the 32-bit integers.
_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
# Signatures rule a pair out only this many standard deviations below the threshold.
_TOLERANCE_SIGMAS = 4.5


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its different runs of ``width`` words, with A-Z lowered.

    A text with fewer words has their whole sequence as its one shingle; a text with none has an empty set.
    """
    for portion in iter_chunk_slices(texts):
        words = tokenize_whitespace(pc.ascii_lower(texts[portion]))
        grams = words.ngrams(width)
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            yield distinct(grams[max(start, min(start + width, end) - 1) : end])


def compute_minhash_signatures(sets: Sequence[np.ndarray]) -> list[bytes]:
    """For each set, 16 bits of its first element under each permutation; zeros for an empty set."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    tokens = np.zeros((len(sets), SIGNATURE_TOKENS), "<u2")
    tokens[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in _PERMUTATIONS]
    )
    return [row.tobytes() for row in tokens]


def signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Signatures as one row of tokens each."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(
        -1, SIGNATURE_TOKENS
    )


def flag_link_candidates(
    tokens: np.ndarray, sides: np.ndarray, threshold: float
) -> np.ndarray:
    """Which signatures come close enough to one on another side for the sets to be worth comparing."""
    spread = math.sqrt(SIGNATURE_TOKENS * threshold * (1 - threshold))
    agreeing = np.zeros((len(tokens), len(tokens)), np.uint8)
    for columns in np.split(np.ascontiguousarray(tokens.T), 4):
        agreeing += (columns[:, :, None] == columns[:, None, :]).sum(
            axis=0, dtype=np.uint8
        )
    return (
        (agreeing >= SIGNATURE_TOKENS * threshold - _TOLERANCE_SIGMAS * spread)
        & (sides[:, None] != sides)
    ).any(axis=1)


def find_spanning_edges(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Pairs of positions that connect whatever the pairs of at least this exact Jaccard similarity connect.

    Sets on the same side count as connected already. A pair is skipped once it is connected, so a group
    of copies takes one sweep and gives one link per copy.
    """
    needed = Fraction(threshold).limit_denominator(10_000)
    sizes = np.array([len(shingles) for shingles in sets])
    sides = sides.copy()
    _, codes, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = [
        own[holders[own] > 1]
        for own in np.split(codes, lengths_to_offsets(sizes)[1:-1])
    ]
    n_shared = np.array([len(own) for own in shared])

    def reaches(common: np.ndarray, total: np.ndarray) -> np.ndarray:
        return needed.denominator * common >= needed.numerator * (total - common)

    links, held = [], np.zeros(len(holders), bool)
    for one in range(len(sets)):
        possible = (sides != sides[one]) & reaches(
            np.minimum(n_shared, n_shared[one]), sizes + sizes[one]
        )
        others = one + np.flatnonzero(possible[one:])
        if not len(others):
            continue
        held[shared[one]] = True
        hits = held.take(np.concatenate([shared[other] for other in others]))
        held[shared[one]] = False
        common = np.add.reduceat(
            hits, lengths_to_offsets(n_shared[others])[:-1], dtype=np.int64
        )
        similar = others[reaches(common, sizes[others] + sizes[one])]
        joined, firsts = np.unique(sides[similar], return_index=True)
        links += [(one, other) for other in similar[firsts].tolist()]
        sides[np.isin(sides, joined)] = sides[one]
    return links
