"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage is a function of `(spark, docs, sf_dir)` and consumes the full output of the previous stage.
All but the last preserve their input columns and keep `n_chars` in sync with the text. Null, empty
and very short texts are dropped in the first stage, and duplicate rows in the third. Nulls in other
columns and extra columns of any name pass through. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from tierwise.functions.names import column
from tierwise.llm.decontamination import flag_contamination
from tierwise.llm.frames import limit_arrow_batch_size
from tierwise.llm.jaccard_join import drop_near_duplicates
from tierwise.llm.line_dedup import remove_shared_blocks
from tierwise.llm.packing import pack_along_curve
from tierwise.llm.quality import apply_quality_rules, learn_quality_rules
from tierwise.runtime import new_scratch_path
from tierwise.sources.tables import load_table, save_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from `labels`."""
    limit_arrow_batch_size(spark)
    rules = learn_quality_rules(docs, load_table(spark, sf_dir, "labels"))
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, rules).where("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left blank as a result."""
    limit_arrow_batch_size(spark)
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"[^\x20\x09-\x0D]")
    deduped_df = _apply_preserving_columns(
        docs, lambda df: remove_shared_blocks(df).where(should_keep)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    limit_arrow_batch_size(spark)
    benchmark_df = load_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark_df).where("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack them into 4,096-token sequences."""
    limit_arrow_batch_size(spark)
    return pack_along_curve(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with passthrough columns nested in a struct, so columns it adds cannot overwrite them."""
    other_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    passthrough_struct = struct("doc_id", *map(column, other_cols))
    result = transform(
        docs.select("doc_id", "text", passthrough_struct.alias("others"))
    )
    return result.select(
        *(
            col("others")[name].alias(name) if name in other_cols else name
            for name in docs.columns
        )
    )
