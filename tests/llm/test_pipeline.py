"""Each pipeline stage must affect only the test documents that target it."""

from __future__ import annotations

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import generate_text, write_tables
from tests.support import collect_sorted_rows
from tierwise.llm.__main__ import main
from tierwise.sources.tables import load_table, save_table


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, tmp_path):
    notice = generate_text("notice", 10)
    benchmark_text = generate_text("item", 30)
    clean = {doc_id: generate_text(doc_id, 60) for doc_id in range(20)}
    # Deliberately corrupted text, used as negative examples when learning the quality rules.
    low_quality = {
        doc_id: generate_text(doc_id, 60).replace(" ", "### ")
        for doc_id in range(20, 30)
    } | {30: None, 31: "short"}
    with_notice = {
        40: f"{generate_text(40, 30)}\n{notice}",
        41: f"{notice}\n{generate_text(41, 30)}",
    }
    texts = (
        clean
        | low_quality
        | with_notice
        | {
            42: clean[0],
            50: clean[1] + " more",
            60: f"{generate_text(60, 30)} {benchmark_text}",
        }
    )
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in [*texts.items(), (2, clean[2])]
        ],
        "labels": [(doc_id, int(doc_id in clean), 0) for doc_id in range(5, 28)],
        "benchmark": [(1, benchmark_text)],
    }
    data_dir = write_tables(tmp_path, tables)
    extra_columns = (
        "kept",
        "others",
        "contaminated",
        "removed_lines",
        "class_id",
        "a.`b",
    )
    docs = load_table(spark, data_dir, "documents").withColumns(
        {name: lit("mine") for name in extra_columns}
    )
    schema, remaining_ids = docs.dtypes, set(texts)

    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {42}, {50}, {60}]
    ):
        docs, remaining_ids = (
            save_table(stage(spark, docs, data_dir), f"{data_dir}/{name}"),
            remaining_ids - removed_ids,
        )
        rows = docs.collect()
        assert (
            docs.dtypes == schema and {row["doc_id"] for row in rows} == remaining_ids
        )
        assert all(
            row["n_chars"] == len(row["text"])
            and {row[column] for column in extra_columns} == {"mine"}
            for row in rows
        )
    assert collect_sorted_rows(docs, "doc_id", "text") == sorted(
        (clean | with_notice | {41: generate_text(41, 30)}).items()
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert collect_sorted_rows(packed.where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(remaining_ids)
    ]


def test_edge_case_documents_appear_at_most_once(spark, corpora):
    packed = corpus_pipeline.run(spark, corpora["odd"])
    assert collect_sorted_rows(packed.where("start = 0"), "doc_id") == [
        (None,),
        (5,),
        (6,),
        (9,),
    ]


def test_empty_corpus_produces_no_sequences(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()


def test_cli_runs_query_and_saves_result(spark, corpora, tmp_path):
    main(
        ["page_main_texts", "--data", corpora["odd"], "--save", str(tmp_path / "texts")]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "texts")).where("page_id = 5"), "text"
    ) == [("deep",)]
