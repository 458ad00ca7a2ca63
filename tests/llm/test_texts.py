"""Test the array helpers against plain Python and the tokenizers library."""

from __future__ import annotations

import os
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split
from tierwise.llm import subwords
from tierwise.llm.subwords import DEFAULT_TOKENIZER, SubwordEncoder
from tierwise.llm.texts import SLICE_BYTES, TextBatch, iter_batch_slices

TEXT_FRAGMENTS = [
    *"aAbZ .,'\n\t\r\v1é\u0301\u00a0İΣ😀\x00",
    "'s",
    "<|endoftext|>",
    "x" * 7,
    "y" * 45,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 6))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    window_hashes = (
        TextBatch(pa.array(["skipped", *texts], pa.string())[1:])
        .words()
        .hashes()
        .windows(width)
    )
    expected = [
        [words[start : start + width] for start in range(len(words) - width + 1)]
        for words in map(split, texts)
    ]
    assert window_hashes.sizes().tolist() == [len(windows) for windows in expected]
    pairs = combinations(
        zip(
            window_hashes.values, (window for windows in expected for window in windows)
        ),
        2,
    )
    assert all(
        (hash_a == hash_b) == (words_a == words_b)
        for (hash_a, words_a), (hash_b, words_b) in pairs
    )


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_subword_ids_match_reference_tokenizer(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer.from_file(path)
    encoder = SubwordEncoder(spark, path)

    def assert_matches_tokenizer(texts):
        actual = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert [actual[row].tolist() for row in range(len(texts))] == expected

    assert_matches_tokenizer([text for _, text in EDGE_CASE_DOCUMENTS])
    settings(deadline=None, max_examples=300)(
        given(TEXTS_STRATEGY)(assert_matches_tokenizer)
    )()


def test_slices_cover_all_rows_and_isolate_oversized_text():
    column = pa.array(["a" * 3 * SLICE_BYTES, None, "b", "c" * SLICE_BYTES, ""])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_batch_slices(column)
    ] == [(0, 1), (1, 4), (4, 5)]
    assert list(iter_batch_slices(column[:0])) == []


def test_words_with_accents_or_trailing_punctuation_avoid_slow_path(spark, monkeypatch):
    original_encode = subwords._WordCache._encode_fully
    slow_path_words = []

    def encode_spy(cache, words):
        slow_path_words.extend(words)
        return original_encode(cache, words)

    monkeypatch.setattr(subwords._WordCache, "_encode_fully", encode_spy)
    stems = ["".join(letters) for letters in combinations("aBéÜßñzÿ", 3)]
    text = " ".join(
        stem + suffix
        for stem in stems
        for suffix in ("", "!!", "'s", ",", "<|endoftext|>")
    )
    expected = (
        Tokenizer.from_file(subwords.default_tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert SubwordEncoder(spark).encode(pa.array([text]), end_id=2)[0].tolist() == [
        *expected,
        2,
    ]
    assert len(slow_path_words) < 10
