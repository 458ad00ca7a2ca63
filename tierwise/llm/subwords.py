"""Encode text as subword token IDs using a tokenizer file, with a cache to avoid re-encoding words."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from tierwise.llm.texts import RaggedArray, Spans, TextBatch, factorize, concat_ranges

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CACHE_SLOTS = 1 << 21
_MAX_CACHED_IDS = 1 << 23
_WORDS_PER_CALL = 256

# Letters whose normalization does not depend on adjacent characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTERS_ONLY_PATTERN = f"^[{_LETTERS}]+$"
_STEM_AND_PUNCTUATION_PATTERN = f"^([{_LETTERS}]+)([[:punct:]])"


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class SubwordEncoder:
    """Encode text as token IDs using a `tokenizers` file, without special tokens.

    The file is read on the driver and broadcast. A tokenizer that lowercases, drops whitespace and
    splits on punctuation encodes words independently, so their IDs are stored in a fixed-size cache.
    The cache is attached to the broadcast value, which a Python worker reuses across tasks.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        per_word_ids = [
            token
            for word in ("one", ",", "two", ".")
            for token in _encode_text(tokenizer, word).ids
        ]
        self._by_word = (
            _encode_text(tokenizer, " One, \t\n\v\f\rTwo. ").ids == per_word_ids
        )
        self.vocabulary_size = tokenizer.get_vocab_size()
        self.id_type = "<u2" if self.vocabulary_size < 1 << 16 else "<u4"
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, column: pa.Array, end_id: int) -> RaggedArray:
        """Return the token IDs of each text, followed by `end_id`."""
        worker_state = self._shared.value
        if "cache" not in worker_state or worker_state["cache"].is_full():
            worker_state["cache"] = _WordCache(
                Tokenizer.from_str(worker_state["definition"]), self.id_type
            )
        cache = worker_state["cache"]
        if self._by_word:
            ids = cache.ids_of(_split_normalized_words(TextBatch(column)))
        else:
            ids_per_text = [
                np.array(_encode_text(cache.tokenizer, text or "").ids, self.id_type)
                for text in column.to_pylist()
            ]
            ids = RaggedArray.of_sizes(
                np.concatenate(ids_per_text),
                [len(text_ids) for text_ids in ids_per_text],
            )
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes() + 1
        )


class _WordCache:
    """A direct-mapped cache in which each hash slot points to its latest word's token IDs in a shared pool."""

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self.tokenizer = tokenizer
        self._table = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.empty(0, id_type)

        # Alphabetic words only need a character mapping, so skip normalization and splitting, which dominate the cost.
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._spelling = {
            ord(letter): _spelling(tokenizer, letter) for letter in _LETTERS
        }
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        probe = f"{_LETTERS} a"
        if (
            suffix
            and _encode_text(self._bare, probe.translate(self._spelling)).ids
            == _encode_text(tokenizer, probe).ids
        ):
            self._ends_word[
                [
                    token_id
                    for token, token_id in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = 1
        unspaced, spaced = (
            " ".join(f"a{separator}{punct}s" for punct in string.punctuation)
            for separator in ("", " ")
        )
        self._signs_end_words = (
            _encode_text(tokenizer, unspaced).ids == _encode_text(tokenizer, spaced).ids
        )

    def is_full(self) -> bool:
        return len(self._pool) > _MAX_CACHED_IDS

    def ids_of(self, words: Spans) -> RaggedArray:
        hashes = words.hashes()
        slots = (hashes.values & np.uint64(_CACHE_SLOTS - 1)).view(np.int64)
        entries = self._table.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes.values)
        codes, unique_indices = factorize(hashes.values[misses])
        unique_misses = misses[unique_indices]
        new_entries = self._learn(
            words.strings(unique_misses), hashes.values[unique_misses]
        )
        entries[misses] = new_entries[codes]
        self._table[slots[unique_misses]] = new_entries

        lengths = entries["length"].astype(np.int64)
        return RaggedArray.of_sizes(
            self._pool[concat_ranges(entries["start"], lengths)],
            hashes.holding(lengths).sums(),
        )

    def _learn(self, words: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        """Encode uncached words, append their token IDs to the pool and return their cache entries."""
        use_fast_path = (
            _regex_match_mask(words, _LETTERS_ONLY_PATTERN) & self._ends_word.any()
        )
        entries = np.zeros(len(words), self._table.dtype)
        fallback_indices = np.flatnonzero(~use_fast_path)
        entries["hash"] = hashes

        # Split at the punctuation mark after the leading letters, since both parts are usually cached already.
        is_splittable = (
            _regex_match_mask(
                words.take(fallback_indices), _STEM_AND_PUNCTUATION_PATTERN
            )
            & self._signs_end_words
        )
        split_indices = fallback_indices[is_splittable]
        fallback_indices = fallback_indices[~is_splittable]
        encoded_batches = []
        if len(split_indices):
            split_ids = self.ids_of(
                TextBatch(
                    pc.replace_substring_regex(
                        words.take(split_indices),
                        _STEM_AND_PUNCTUATION_PATTERN,
                        r"\1 \2",
                    )
                ).words()
            )
            encoded_batches.append(
                (split_indices, split_ids.values, split_ids.bounds[1:])
            )
        word_array = words.to_numpy(zero_copy_only=False)
        for indices, encode in (
            (np.flatnonzero(use_fast_path), self._encode_bare),
            (fallback_indices, self._encode_fully),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                encoded_batches.append(
                    (batch_indices, *encode(word_array[batch_indices]))
                )

        id_chunks = [self._pool]
        pool_size = len(self._pool)
        for batch_indices, batch_ids, ends in encoded_batches:
            lengths = np.diff(ends, prepend=0)
            entries["start"][batch_indices], entries["length"][batch_indices] = (
                pool_size + ends - lengths,
                lengths,
            )
            id_chunks.append(batch_ids)
            pool_size += len(batch_ids)
        self._pool = np.concatenate(id_chunks)
        return entries

    def _encode_bare(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = self._bare.encode_batch_fast(
            [" ".join(words).translate(self._spelling)]
        )
        ids = np.array(encoding.ids, self._pool.dtype)
        return ids, np.flatnonzero(self._ends_word[ids]) + 1

    def _encode_fully(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and each word's end offset within them."""
        encoding = _encode_text(self.tokenizer, " ".join(words))
        next_word_starts = np.cumsum([len(word) + 1 for word in words])
        return np.array(encoding.ids, self._pool.dtype), np.searchsorted(
            [start for start, _ in encoding.offsets], next_word_starts
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> Encoding:
    return tokenizer.encode(text, add_special_tokens=False)


def _spelling(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer is None:
        return letter
    return "".join(
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
    )


def _regex_match_mask(words: pa.StringArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _split_normalized_words(texts: TextBatch) -> Spans:
    """Return words with ASCII initials lowercased, splitting off a trailing comma or period after a letter.

    This lets "Word", "word," and "word." share one cache entry.
    """
    words = texts.words()
    data = texts.bytes.values.copy()
    capital_offsets = words.starts[
        (data[words.starts] - np.uint8(ord("A")) < 26) & (data[words.starts + 1] < 0x80)
    ]
    data[capital_offsets] |= 0x20
    last_bytes = data[words.ends - 1]
    preceding_bytes = data[words.ends - 2]
    split_indices = np.flatnonzero(
        ((last_bytes == ord(",")) | (last_bytes == ord(".")))
        & (preceding_bytes - np.uint8(ord("a")) < 26)
    )
    split_offsets = words.ends[split_indices] - 1
    return Spans(
        texts.bytes.holding(data),
        np.insert(words.starts, split_indices + 1, split_offsets),
        np.insert(words.ends, split_indices, split_offsets),
    )
