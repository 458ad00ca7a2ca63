"""Pack documents into training sequences, ordered by a space-filling curve.

Each document's hashed bag of words is projected to a few dimensions, and the Hilbert index of that
point is its sort key. The curve preserves locality, so documents in the same sequence tend to have
similar vocabulary. The sorted corpus is treated as a single token stream and split every
`sequence_length` tokens, so only the final sequence needs padding.

Only keys and lengths are range-sorted. Token ids are shuffled once, in the join with their offsets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    nullif,
    rpad,
    sort_array,
    struct,
)

from tierwise.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    Arrays,
    flat_map_batches,
    select_key_and_text,
    apply_arrow_udf,
    materialise,
    expand_struct,
)
from tierwise.llm.subwords import SubwordEncoder
from tierwise.llm.texts import (
    RaggedArray,
    TextBatch,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from tierwise.operators.running import running_sums
from tierwise.runtime import checkpoint

_NUM_FEATURES = 1 << 14
_DOCUMENTS_PER_BLOCK = 1 << 16
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint"
)


def pack_along_curve(
    docs: DataFrame,
    sequence_length: int = 4096,
    end_id: int = 2,
    dimensions: int = 4,
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    Each document is encoded as its subword ids followed by `end_id`, `doc_tokens` in total, so a null or
    empty text yields one token. A piece covers `length` tokens from `start`, stored in `ids` as
    little-endian uint32, and begins at `offset` in `sequence_id`. Sequence ids are consecutive from 0.

    Ties in `curve_key` are broken by document id, and duplicate rows are packed separately. The result
    is independent of input partitioning. Other columns of `docs` are dropped.
    """
    encoder = SubwordEncoder(docs.sparkSession, tokenizer_path)
    projection = np.random.default_rng(seed).standard_normal(
        (dimensions, _NUM_FEATURES)
    )
    encode = partial(
        _encode_documents, encoder=encoder, end_id=end_id, projection=projection
    )
    encoded_df = expand_struct(
        select_key_and_text(docs),
        apply_arrow_udf(
            encode, "ids binary, doc_tokens bigint, curve_key bigint", "text"
        ),
    )
    encoded_df = materialise(
        encoded_df.drop("text").withColumn("row", monotonically_increasing_id()),
        "packing-ids",
    )

    with_offsets_df = encoded_df.join(
        _compute_token_offsets(encoded_df).hint("shuffle_hash"), "row"
    ).select(
        "ids",
        nullif("ident", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "curve_key",
        "stream_offset",
    )
    return flat_map_batches(
        with_offsets_df,
        partial(
            _split_at_sequence_boundaries,
            sequence_length=sequence_length,
            id_type=encoder.id_type,
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids`, `n_tokens`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `cells`, given `bits` bits per coordinate.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode each by XOR with the previous output bit.
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys


def _compute_curve_keys(word_hashes: RaggedArray, projection: np.ndarray) -> np.ndarray:
    features = (word_hashes.values % np.uint64(_NUM_FEATURES)).view(np.int64)
    flat_indices, counts = np.unique(
        word_hashes.rows() * _NUM_FEATURES + features, return_counts=True
    )
    rows, features = np.divmod(flat_indices, _NUM_FEATURES)
    norms = np.sqrt(np.maximum(np.bincount(rows, counts**2, len(word_hashes)), 1))
    points = (
        np.stack(
            [
                np.bincount(rows, counts * axis[features], len(word_hashes))
                for axis in projection
            ]
        )
        / norms
    )
    # A projected unit vector is standard normal. This sigmoid approximates the CDF, giving near-uniform values in (0, 1).
    uniform_points = 1 / (1 + np.exp(-1.7 * points))
    bits = min(62 // len(projection), 16)
    return hilbert_keys(np.minimum(uniform_points * (1 << bits), (1 << bits) - 1), bits)


def _encode_documents(
    texts: pa.Array, encoder: SubwordEncoder, end_id: int, projection: np.ndarray
) -> Arrays:
    token_ids = encoder.encode(texts, end_id)
    curve_keys = _compute_curve_keys(TextBatch(texts).words().hashes(), projection)
    return {
        "ids": pack_lists(token_ids),
        "doc_tokens": token_ids.sizes(),
        "curve_key": curve_keys,
    }


def _compute_token_offsets(encoded_df: DataFrame) -> DataFrame:
    """Return the number of tokens preceding each `row` in curve order."""
    sort_cols = ["curve_key", *DOC_KEY, "row"]
    sorted_df = (
        encoded_df.select(*sort_cols, "doc_tokens")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    ranked_df = checkpoint(
        sorted_df.select(
            "row",
            "doc_tokens",
            lit(0).alias("stream"),
            monotonically_increasing_id().alias("rank"),
        )
    )
    cumulative_df = running_sums(
        ranked_df, ["stream"], "rank", ["doc_tokens"], _DOCUMENTS_PER_BLOCK
    )
    return cumulative_df.select("row", col("doc_tokens_before").alias("stream_offset"))


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, sequence_length: int, id_type: str
) -> Arrays:
    token_ids = unpack_lists(docs["ids"], id_type)
    doc_starts = docs["stream_offset"].to_numpy()
    doc_ends = doc_starts + token_ids.sizes()
    first_seq = doc_starts // sequence_length
    last_seq = (doc_ends - 1) // sequence_length
    doc_indices = np.repeat(np.arange(len(docs)), last_seq - first_seq + 1)
    sequence_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": lengths,
        "ids": pack_lists(
            RaggedArray.of_sizes(token_ids.values.astype("<u4"), lengths)
        ),
        "doc_tokens": token_ids.sizes()[doc_indices],
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "curve_key": docs["curve_key"].take(doc_indices),
    }
