"""Test the array helpers against pure Python reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import tokenize
from trunkline.llm.alignment import windowed_lcs_length, has_common_run, match_masks
from trunkline.llm.words import (
    tokenize_normalised,
    iter_chunk_slices,
    tokenize_whitespace,
)

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
text_list_strategy = st.lists(
    st.none() | st.text("aab \n\v\x00é\u00a0😀", max_size=40), max_size=6
)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@deterministic_settings
@given(text_list_strategy, st.integers(1, 4))
def test_ngrams_map_one_to_one_to_hashes(texts, n):
    tokenized = [tokenize(text) for text in texts]
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts().tolist() == [len(tokens) for tokens in tokenized]
    ngrams = [
        tuple(tokens[max(end - n, 0) : end])
        for tokens in tokenized
        for end in range(1, len(tokens) + 1)
    ]
    assert_one_to_one(ngrams, words.ngrams(n).tolist())


def test_long_words_that_differ_anywhere_have_different_hashes():
    words = [
        "x" * position + "y" + "x" * (length - position)
        for length in range(40)
        for position in range(length + 1)
    ]
    words += [a + b for a, b in combinations(["aaaaaaaa", "bbbbbbbb", "aaaaaaaa"], 2)]
    assert_one_to_one(words, tokenize_whitespace(pa.array(words)).hashes.tolist())


def test_tokenize_normalised_ignores_case_and_punctuation_and_splits_ideographs():
    words = tokenize_normalised(
        pa.array(["“Élan”—it’s\u00a0漢字, 4.0!", "élan it s 漢 字 4 0"])
    )
    assert words.counts().tolist() == [7, 7]
    assert words.hashes[:7].tolist() == words.hashes[7:].tolist()


@deterministic_settings
@given(text_list_strategy, st.integers(1, 300))
def test_chunks_cover_every_text_once(texts, chunk_size):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts


@deterministic_settings
@given(
    st.lists(st.integers(2, 5), min_size=1, max_size=32),
    st.lists(st.integers(2, 6), min_size=3, max_size=60),
)
def test_bit_parallel_lcs_matches_dynamic_programming(passage, region):
    row = [0] * (len(region) + 1)
    for word in passage:
        prev_row, row = row, [0]
        for i, region_word in enumerate(region):
            row.append(
                prev_row[i] + 1
                if word == region_word
                else max(row[-1], prev_row[i + 1])
            )
    masks = match_masks(
        np.array([passage + [0] * (32 - len(passage))]), np.array([region])
    )
    assert windowed_lcs_length(masks, np.array([len(region)])).tolist() == [row[-1]]
    trigrams = [
        set(zip(words, words[1:], words[2:], strict=False))
        for words in (passage, region)
    ]
    assert has_common_run(masks, 3).tolist() == [bool(trigrams[0] & trigrams[1])]
