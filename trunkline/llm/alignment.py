"""Vectorized, bit-parallel alignment of short passages with text regions, using one bit per passage word."""

import numpy as np

from trunkline.llm.words import TokenizedTexts

_SPAN_STEP = 8


def extract_word_windows(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    width: int,
    filler: int,
) -> np.ndarray:
    """Extract ``width`` word hashes from each start offset, padding out-of-bounds positions with ``filler``."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = (positions >= 0) & (positions < words.counts()[text_indices, None])
    return np.where(
        in_bounds,
        words.hashes.take(words.bounds[text_indices, None] + positions, mode="clip"),
        np.uint64(filler),
    )


def match_masks(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return a bitmask per region word marking which of the paired passage's 32 words it matches."""
    matches = regions[:, :, None] == passages[:, None, :]
    return np.packbits(matches, axis=2, bitorder="little").view("<u4")[:, :, 0]


def windowed_lcs_length(masks: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return each passage's longest common subsequence (LCS) length over ``spans``-word windows of its region.

    Windowing keeps chance matches on frequent words from inflating the score. Uses the bit-vector recurrence
    from Crochemore et al., "A fast and practical bit-vector algorithm for the LCS problem", 2001.
    """
    window_sizes = spans + _SPAN_STEP - 1
    padded = np.pad(masks, ((0, 0), (0, window_sizes.max(initial=0))))
    unmatched = np.full(masks[:, ::_SPAN_STEP].shape, 0xFFFFFFFF, np.uint32)
    for offset in range(window_sizes.max(initial=0)):
        matches = (
            unmatched
            & padded[:, offset : offset + masks.shape[1] : _SPAN_STEP]
            * (offset < window_sizes)[:, None]
        )
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).max(axis=1).astype(np.int64)


def has_common_run(masks: np.ndarray, length: int) -> np.ndarray:
    """Return whether each passage and its region share ``length`` consecutive words."""
    for _ in range(length - 1):
        masks = (masks[:, :-1] << np.uint32(1)) & masks[:, 1:]
    return masks.any(axis=1)


def contains(text: np.ndarray, phrase: np.ndarray) -> bool:
    """Return whether the non-empty ``phrase`` occurs as a contiguous word sequence in ``text``."""
    starts = np.flatnonzero(text[: max(len(text) - len(phrase) + 1, 0)] == phrase[0])
    return any(
        np.array_equal(text[start : start + len(phrase)], phrase) for start in starts
    )
