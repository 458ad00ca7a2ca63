"""Word shingles, MinHash signatures and exact Jaccard similarities, computed locally within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierwise.llm.texts import RaggedArray, TextBatch, factorize, mix64

_COLUMNS_PER_PRODUCT = 1024


def compute_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Hash every window of `width` consecutive words, keeping duplicates.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = TextBatch(texts).words().hashes()
    pad_lengths = np.where(
        word_hashes.sizes() > 0, np.maximum(width - word_hashes.sizes(), 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], pad_lengths), 0
    )
    windows = RaggedArray.of_sizes(padded, word_hashes.sizes() + pad_lengths).windows(
        width
    )
    return windows.holding(mix64(windows.values))


def minhash_signatures(shingles: RaggedArray, n_permutations: int) -> RaggedArray:
    """Compute a MinHash signature of `n_permutations` 32-bit values for each non-empty set."""
    non_empty = shingles.sizes() > 0
    starts = shingles.bounds[:-1][non_empty]
    permuted = np.empty_like(shingles.values)
    multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    min_hashes = [
        np.minimum.reduceat(
            np.multiply(shingles.values, multiplier, out=permuted), starts
        )
        for multiplier in multipliers
    ]
    return RaggedArray.of_sizes(
        mix64(np.stack(min_hashes, axis=1).ravel()).astype(np.int32),
        non_empty * n_permutations,
    )


def majority_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(
        np.concatenate([np.unique(shingle_set) for shingle_set in shingle_sets]),
        return_counts=True,
    )
    return shingles[2 * counts > len(shingle_sets)]


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two sets. At least one must be non-empty."""
    left = set(left.tolist())
    right = set(right.tolist())
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def jaccard_matrix(
    shingles: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise Jaccard similarities of the non-empty sets `left` and `right`. Self-pairs are undefined."""
    overlaps, sizes = overlap_matrix(shingles, left, right)
    return overlaps / (sizes[left, None] + sizes[right] - overlaps)


def overlap_matrix(
    shingles: RaggedArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection sizes of the sets indexed by `left` and `right`, and the sizes of all sets.

    Intersections are computed as products of a membership matrix. Shingles found in only one set are
    omitted, so self-pairs are undefined. Shingles found in exactly the same sets share a column, which
    keeps the matrix narrow for near-duplicates.
    """
    n_sets = len(shingles)
    flat_indices = np.sort(
        factorize(shingles.values)[0].astype(np.int64) * n_sets + shingles.rows()
    )
    shingle_ids, set_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) != 0], n_sets
    )
    sizes = np.bincount(set_ids, minlength=n_sets)
    postings = RaggedArray.of_sizes(set_ids, np.bincount(shingle_ids))

    shared_shingles = np.flatnonzero(postings.sizes() > 1)
    set_hashes = mix64(np.arange(1, n_sets + 1, dtype=np.uint64))
    pattern_ids, representatives = factorize(
        postings.holding(set_hashes[set_ids]).sums(np.uint64)[shared_shingles]
    )
    weights = np.bincount(pattern_ids).astype(np.float32)

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(representatives), _COLUMNS_PER_PRODUCT):
        columns = postings.take(
            shared_shingles[representatives[start : start + _COLUMNS_PER_PRODUCT]]
        )
        membership = np.zeros((n_sets, len(columns)), np.float32)
        membership[columns.values, columns.rows()] = 1
        overlaps += (
            membership[left] * weights[start : start + len(columns)]
        ) @ membership[right].T
    return overlaps, sizes
