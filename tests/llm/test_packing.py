"""Tests that sequence packing is lossless and keeps similar documents adjacent."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_docs_df, generated, words
from tests.support import sort_rows, collect_sorted_rows
from tierwise.llm.packing import assemble_sequences, hilbert_keys, pack_along_curve
from tierwise.llm.queries import curve_packing
from tierwise.llm.subwords import default_tokenizer_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    chunks_df = pack_along_curve(
        create_docs_df(spark, EDGE_CASE_DOCUMENTS), sequence_length=1000
    )
    sequences = collect_sorted_rows(
        assemble_sequences(chunks_df, 1000, pad_id=7), "sequence_id", "ids", "n_tokens"
    )
    assert [seq_id for seq_id, _, _ in sequences] == list(range(len(sequences)))
    assert {len(ids) for _, ids, _ in sequences} == {4000} and {
        size for _, _, size in sequences[:-1]
    } == {1000}

    stream = np.frombuffer(b"".join(ids for _, ids, _ in sequences), "<u4").tolist()
    first_chunks = collect_sorted_rows(
        chunks_df.where("start = 0"), "doc_id", "sequence_id", "offset", "doc_tokens"
    )
    unpacked = [
        (doc_id, stream[1000 * seq_id + offset :][:size])
        for doc_id, seq_id, offset, size in first_chunks
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert set(stream[sum(size for *_, size in first_chunks) :]) == {7}


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpora, ids_of
):
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in generated("documents", "doc_id", "text")
    }
    chunks = (
        curve_packing(spark, corpora["generated"])
        .orderBy("sequence_id", "offset")
        .collect()
    )
    global_offset = 0
    doc_offsets = dict.fromkeys(expected, 0)
    for doc_id, start, length, crc, doc_tokens, seq_id, offset, _ in chunks:
        assert (start, doc_tokens, (seq_id, offset)) == (
            doc_offsets[doc_id],
            len(expected[doc_id]),
            divmod(global_offset, 4096),
        )
        assert (
            crc == zlib.crc32(np.array(expected[doc_id][start : start + length], "<u4"))
            and offset + length <= 4096
        )
        global_offset, doc_offsets[doc_id] = global_offset + length, start + length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_same_topic_documents_are_adjacent_regardless_of_partitioning(spark):
    rng = random.Random(0)
    topics = [words(("topic", topic), 12) for topic in range(6)]
    docs = create_docs_df(
        spark,
        [" ".join(rng.choices(topics[doc_id % 6], k=300)) for doc_id in range(180)],
    )
    chunks = collect_sorted_rows(
        pack_along_curve(docs), "sequence_id", "offset", "doc_id", "start"
    )
    doc_order = [doc_id for *_, doc_id, start in chunks if start == 0]
    assert sum(
        prev_id % 6 == next_id % 6 for prev_id, next_id in pairwise(doc_order)
    ) > 0.8 * len(doc_order)
    assert (
        collect_sorted_rows(
            pack_along_curve(docs.repartition(3)),
            "sequence_id",
            "offset",
            "doc_id",
            "start",
        )
        == chunks
    )
