"""Tests that results are joined back to their documents without shuffling unmatched documents."""

from __future__ import annotations

from tests.llm.corpus import create_docs_df
from tests.support import create_df, collect_sorted_rows, work_done
from tierwise.llm.decontamination import flag_contamination


def test_unmatched_documents_are_not_shuffled(spark, no_broadcast, tmp_path):
    # Synthetic benchmark item.
    item = (
        "which river runs through the old town and under how many bridges does it pass"
    )
    docs = create_docs_df(
        spark, [item if doc_id == 7 else "nothing to see" for doc_id in range(3000)]
    )
    with work_done(spark, tmp_path) as metrics:
        flagged_df = flag_contamination(
            docs, create_df(spark, [(1, item)], "item_id bigint, text string")
        )
        assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == [
            (doc_id, doc_id == 7) for doc_id in range(3000)
        ]
    assert 0 < metrics["rows_shuffled"] < 500
