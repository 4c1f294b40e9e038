"""Words and word n-grams of a batch of texts as 64-bit hashes, for use inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in portions of about this size, which bounds a task's memory.
CHUNK_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# A character of a script written without blanks, or punctuation outside ASCII.
_UNICODE_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


def byte_class(members: bytes) -> np.ndarray:
    """For each byte value, whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


_NON_WHITESPACE = ~byte_class(b" \t\n\v\f\r")
_ALPHANUMERIC = np.array([value > 127 or chr(value).isalnum() for value in range(256)])


class TokenizedTexts(NamedTuple):
    """The words of several texts, end to end. Text ``i`` has those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_lengths: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def ngrams(self, n: int) -> np.ndarray:
        """For each word, a hash of the ``n`` words that end with it; of fewer at the start of a text."""
        grams = self.hashes
        firsts = self.bounds[:-1][self.counts() > 0]
        for _ in range(n - 1):
            before = np.roll(grams, 1)
            before[firsts] = 1
            grams = mix64(before * _GOLDEN_GAMMA + self.hashes)
        return grams


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit integers that spreads every bit (the SplitMix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def salt_hashes(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where the numbers are equal too."""
    return hashes + numbers.astype(np.uint64) * _GOLDEN_GAMMA


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of the given lengths."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags in each run."""
    return np.diff(lengths_to_offsets(values)[bounds])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. For hashes this is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of at most ``size`` bytes plus one text."""
    row_overhead = 64
    starts = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead
    )[:-1]
    cuts = [*np.flatnonzero(np.diff(starts // size, prepend=-1)), len(texts)]
    return map(slice, cuts, cuts[1:])


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters other than ASCII white space. A null text has none."""
    return _tokenize(texts, _NON_WHITESPACE)


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters and digits in lower case; in scripts without blanks, single characters."""
    return _tokenize(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
        ),
        _ALPHANUMERIC,
    )


def count_bytes(texts: pa.Array, *classes: np.ndarray) -> list[np.ndarray]:
    """For each class of bytes, how many each text holds."""
    data, bounds = _padded_bytes(texts)
    found = np.flatnonzero(np.any(classes, axis=0).take(data))
    values, bounds = data[found], np.searchsorted(found, bounds)
    return [segment_sums(members.take(values), bounds) for members in classes]


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and their bounds. Eight blanks follow each text."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * 8
    )
    bounds = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def _tokenize(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedTexts:
    data, text_bounds = _padded_bytes(texts)
    edges = np.flatnonzero(np.diff(word_bytes.take(data), prepend=False))
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    return TokenizedTexts(
        _hash_spans(data, starts, lengths),
        np.searchsorted(starts, text_bounds),
        lengths,
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span as the sum of its eight-byte pieces, each mixed with its distance from the end."""
    eight_from = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def piece(start: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            salt_hashes(
                eight_from[start] & _LOW_BYTE_MASKS.take(left, mode="clip"), left
            )
        )

    hashes = piece(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    spans = np.repeat(long, further)
    skipped = 8 * (segment_positions(further) + 1)
    np.add.at(hashes, spans, piece(starts[spans] + skipped, lengths[spans] - skipped))
    return hashes
