"""Test queries on generated, edge-case and empty tables, and operators on inputs with column name collisions."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpus import EDGE_CASE_TABLES, create_docs_df, generate_text
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tierwise.llm import queries
from tierwise.llm.decontamination import flag_contamination
from tierwise.llm.jaccard_join import similarity_classes
from tierwise.llm.language_model import score_documents
from tierwise.llm.line_dedup import remove_shared_blocks
from tierwise.llm.main_text import extract_main_text
from tierwise.llm.packing import pack_along_curve
from tierwise.llm.quality import apply_quality_rules
from tierwise.llm.sanitisation import sanitise
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.llm.url_filter import classify_urls, create_rule_table

SQL_BY_QUERY = {
    "url_verdicts": queries.URL_RULE_MATCHES_SQL,
    "quality_verdicts": queries.TEXT_STATISTICS_SQL,
    "language_model_scores": queries.UNIGRAM_SCORES_SQL,
    "repeated_passage_removal": queries.REPEATED_PASSAGE_REMOVAL_SQL,
}


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, side_by_side, corpora, name, tables):
    def check(spark, name, tables):
        doc_ids = (
            pq.read_table(f"{corpora[tables]}/documents.parquet")["doc_id"]
            .drop_null()
            .to_pylist()
        )
        held_out_ids = [
            doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
        ]
        sql = f"WITH held_out_ids AS (SELECT unnest({held_out_ids}::BIGINT[])) FROM ({SQL_BY_QUERY[name]})"
        expected_columns = run_sql(f"{sql} LIMIT 0", corpora[tables]).column_names
        assert_matches_sql(
            getattr(queries, name)(spark, corpora[tables]).select(*expected_columns),
            sql,
            corpora[tables],
        )

    side_by_side(request.node, check)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in queries.QUERIES if name not in SQL_BY_QUERY]
)
def test_query_returns_result_for_every_input_row(
    request, side_by_side, corpora, name, tables
):
    def check(spark, name, tables):
        result = queries.QUERIES[name](spark, corpora[tables])
        assert not any(
            node in get_physical_plan(result)
            for node in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
        )
        input_rows = (
            EDGE_CASE_TABLES["pages" if "page_id" in result.columns else "documents"]
            if tables == "odd"
            else []
        )
        output_df = result.where("start = 0") if "start" in result.columns else result
        assert sorted(str(row[0]) for row in output_df.collect()) == sorted(
            str(row[0]) for row in input_rows
        )

    side_by_side(request.node, check)


OPERATORS = {
    "packing": pack_along_curve,
    "sanitisation": sanitise,
    "decontamination": lambda docs: flag_contamination(
        docs, docs.withColumn("item_id", lit(1))
    ),
    "url filter": lambda docs: classify_urls(
        docs, create_rule_table(docs.sparkSession, queries.URL_RULES)
    ),
    "quality": lambda docs: apply_quality_rules(docs, []),
    "line dedup": remove_shared_blocks,
    "jaccard join": similarity_classes,
    "language model": lambda docs: score_documents(docs, col("doc_id") == 0),
    "main text": extract_main_text,
    "substrings": remove_repeated_passages,
}
INTERNAL_COLUMN_NAMES = "ident variant row count node first term entity anchor runs digest source tally prefix a.b".split()
RESULT_COLUMN_NAMES = "n_words spans class_id kept rule verdict item_ids removed_lines n_chars score offset".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten(request, side_by_side, name):
    def check(spark, name):
        docs = create_docs_df(
            spark, [generate_text(1, 40) + " made.up@example.org"] * 2
        )
        extra_columns = {
            column: create_map(lit("key"), lit(1))
            for column in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
        }
        result = OPERATORS[name](
            docs.withColumns(
                {"url": lit("a://b.net/"), "html": lit("<p>x"), **extra_columns}
            )
        )
        assert len(set(result.columns)) == len(result.columns)
        assert any(
            not dtype.startswith("map")
            for column, dtype in result.dtypes
            if column in RESULT_COLUMN_NAMES
        )
        rows = result.collect()
        assert len(rows) == 2
        if name not in ("packing", "language model"):
            assert all(
                row[column] == {"key": 1}
                for row in rows
                for column in INTERNAL_COLUMN_NAMES
            )

    side_by_side(request.node, check)


@pytest.mark.parametrize(
    "name", ["curve_packing", "personal_data_spans", "aligned_line_dedup"]
)
def test_result_is_unchanged_after_losing_shuffle_and_cached_data(spark, corpora, name):
    result = queries.QUERIES[name](spark, corpora["generated"])
    expected = collect_sorted_rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        spark_env.blockManager().master().removeRdd(rdd.id(), True)
    assert collect_sorted_rows(result) == expected
