"""Line-level cleaning: remove lines that fail quality rules and reject documents that lose too much content."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trunkline.llm.frames import with_text_metrics
from trunkline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    byte_class,
    count_bytes,
    segment_positions,
    tokenize_whitespace,
    segment_sums,
    salt_hashes,
)

REPEAT_WINDOW = 8

_SYMBOLS = byte_class(b"#*$%&|<>")
_EMPHASIS_MARKS = byte_class(b"!?")
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]|[:;]\s*$"""
_MENU_SEPARATOR = r"\s[|»›>•·/](\s|$)"

_OUTPUT_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "n_navigation_lines": "bigint",
    "n_boilerplate_lines": "bigint",
    "n_punctuation_lines": "bigint",
    "lost_share": "double",
    "clean_text": "string",
}


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrases for line filtering. Phrases are case-insensitive RE2 patterns."""

    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    max_marks_per_word: float = 0.5
    max_words_per_menu_entry: int = 3
    max_boilerplate_words: int = 30
    navigation_phrases: tuple[str, ...] = (
        "home",
        "menu",
        "search",
        "(next|previous)( page| post| article)?",
        "back to top",
        "skip to (main )?content",
        "(read|show|load) more",
        "(log|sign) ?(in|out|up)",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "(privacy|cookie) policy",
        "terms (of use|of service|and conditions)",
        "uses? (of )?cookies",
        "enable javascript",
        "subscribe to our newsletter",
        "lorem ipsum",
    )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Add the cleaned text, line removal metrics and a ``kept`` flag, without a shuffle.

    A non-blank line that fails a rule is removed and counted under the first rule it fails:

    - ``n_navigation_lines``: short entries between menu separators, or a standalone navigation phrase;
    - ``n_boilerplate_lines``: a short line with a boilerplate phrase, or a duplicate of an earlier line;
    - ``n_punctuation_lines``: no sentence-ending punctuation, or a high density of symbols, ``!`` and ``?``.

    ``clean_text`` contains the remaining lines, and ``lost_share`` is the fraction of word characters
    removed. The base metrics are computed before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words covered by 8-grams that occur more than once).
    ``base_failed`` flags texts that are too short or too repetitive. A document is ``kept`` unless
    ``base_failed`` is true or ``lost_share`` exceeds ``rules.max_lost_share``.

    Null or empty texts have zero counts and are not kept; their ``clean_text`` stays null or empty. Texts
    are never truncated. Rows are evaluated independently, so duplicate rows get identical results. Other
    columns are preserved, including nulls, unless an output column overwrites them. Empty input produces
    empty output.
    """
    return with_text_metrics(
        docs, text_col, _OUTPUT_TYPES, partial(_clean_batch, rules)
    )


def _clean_batch(rules: LineRules, texts: pa.Array) -> dict:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    offsets = lines_by_text.offsets.to_numpy()
    line_words = tokenize_whitespace(lines)
    words = TokenizedTexts(line_words.hashes, line_words.bounds[offsets])
    n_whitespace = pc.binary_length(lines).to_numpy() - segment_sums(
        line_words.byte_lengths, line_words.bounds
    )
    n_chars = pc.utf8_length(lines).to_numpy() - n_whitespace
    n_symbols, n_emphasis_marks = count_bytes(lines, _SYMBOLS, _EMPHASIS_MARKS)
    is_duplicate = _flag_duplicate_lines(lines, offsets) & (n_chars > 0)

    is_navigation, is_boilerplate, fails_punctuation = _evaluate_line_rules(
        rules, lines, line_words.counts(), n_symbols + n_emphasis_marks, is_duplicate
    )
    keep_mask = ~(is_navigation | is_boilerplate | fails_punctuation)
    retained_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets],
        lines.filter(keep_mask),
        mask=texts.is_null(),
    )

    n_words = words.counts()
    word_chars = segment_sums(n_chars, offsets)
    n_repeat_words = _count_repeated_words(words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_fraction = segment_sums(n_chars * ~keep_mask, offsets) / np.maximum(
        word_chars, 1
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": segment_sums(n_symbols, offsets),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        "n_navigation_lines": segment_sums(is_navigation, offsets),
        "n_boilerplate_lines": segment_sums(is_boilerplate, offsets),
        "n_punctuation_lines": segment_sums(fails_punctuation, offsets),
        "lost_share": removed_fraction,
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    }


def _evaluate_line_rules(
    rules: LineRules,
    lines: pa.Array,
    n_words: np.ndarray,
    n_marks: np.ndarray,
    is_duplicate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return mutually exclusive failure masks for the navigation, boilerplate and punctuation rules, in priority order."""

    def matches_any(pattern_template: str, phrases: tuple[str, ...]) -> np.ndarray:
        matches = pc.match_substring_regex(
            lines, pattern_template % "|".join(phrases), ignore_case=True
        )
        return matches.to_numpy(zero_copy_only=False) & bool(phrases)

    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators > 0) & (
        n_words - n_separators <= rules.max_words_per_menu_entry * (n_separators + 1)
    )
    is_navigation = is_menu | matches_any(
        r"^[^\pL\pN]*(%s)[^\pL\pN.]*$", rules.navigation_phrases
    )
    is_notice = (n_words <= rules.max_boilerplate_words) & matches_any(
        r"\b(%s)\b", rules.boilerplate_phrases
    )
    is_boilerplate = (is_notice | is_duplicate) & ~is_navigation
    has_excess_marks = n_marks > np.maximum(1, rules.max_marks_per_word * n_words)
    fails_punctuation = (
        (n_words > 0)
        & (has_excess_marks | ~matches_any("%s", (_SENTENCE_END,)))
        & ~is_navigation
        & ~is_boilerplate
    )
    return is_navigation, is_boilerplate, fails_punctuation


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, first_indices = np.unique(
        doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_ends = np.flatnonzero(segment_positions(words.counts()) >= REPEAT_WINDOW - 1)
    ngram_hashes = salt_hashes(words.ngrams(REPEAT_WINDOW), words.owners())[ngram_ends]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_ends = ngram_ends[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[duplicate_ends - offset] = True
    return segment_sums(covered, words.bounds)
