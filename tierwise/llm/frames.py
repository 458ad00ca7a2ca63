"""DataFrame helpers for building document keys, running Arrow UDFs and joining results back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.llm.texts import iter_batch_slices
from tierwise.operators.joins import split_by_bloom_filter
from tierwise.runtime import new_scratch_path
from tierwise.sources.tables import save_table

# Documents are keyed by id plus a hash of the text, which distinguishes rows that share an id.
DOC_KEY = ["ident", "variant"]
DOC_KEY_SCHEMA = "ident bigint, variant int"
NULL_ID_SENTINEL = 2**63 - 1

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Arrays = Mapping[str, np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for `DOC_KEY`. Neither is ever null."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)),
        F.hash(text_or_empty()),
    ]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only `text` and `DOC_KEY`, so that other input columns cannot conflict with an operator's."""
    return docs.select(text_or_empty(), *key_columns()).toDF("text", *DOC_KEY)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return (
        f"_{uuid.uuid4().hex[:16].translate(str.maketrans('0123456789', 'ghijklmnop'))}"
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join `findings` (at most one row per `DOC_KEY`) to `docs` as a struct column; also return its name."""
    join_keys = [temp_column_name() for _ in DOC_KEY]
    finding_col = temp_column_name()
    finding_structs = findings.select(*DOC_KEY, struct(*findings.columns)).toDF(
        *join_keys, finding_col
    )
    # Findings are the smaller side, so build a shuffle hash join on them to avoid sorting the texts.
    joined = docs.withColumns(dict(zip(join_keys, key_columns()))).join(
        finding_structs.hint("shuffle_hash"), join_keys, "left"
    )
    return joined.drop(*join_keys), finding_col


def join_sparse_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Like `join_findings`, but avoid shuffling most unmatched documents. Both inputs are read more than once."""
    id_col = temp_column_name()
    finding_ids = findings.select(col("ident").alias(id_col))
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        docs.withColumn(id_col, key_columns()[0]), finding_ids, [id_col]
    )
    joined, finding_col = join_findings(candidate_docs.drop(id_col), findings)
    return (
        joined.union(unmatched_docs.drop(id_col).withColumn(finding_col, lit(None))),
        finding_col,
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, however often they are used or filtered on."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, explode(F.array(struct_col)))
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def apply_arrow_udf(
    func: Callable[..., Arrays], schema: str, *columns: Column | str
) -> Column:
    """Apply `func` to slices of `columns` and return a struct column. Pass the largest first, as it sizes the slices."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_slices(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*(array[rows] for array in arrays)), arrow_schema)
            for rows in iter_batch_slices(arrays[0])
        ]
        return pa.concat_arrays(
            [batch.to_struct_array() for batch in batches]
            or [pa.array([], pa.struct(arrow_schema))]
        )

    return arrow_udf(process_slices, struct_type)(*columns)


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Arrays], schema: str
) -> DataFrame:
    """Flat-map `func` over slices of `df`. The first column should be the largest, as it sizes the slices."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch.column(0)):
                yield _to_record_batch(func(batch[rows]), arrow_schema)

    return df.mapInArrow(process_slices, schema)


def take_keys(
    batch: pa.RecordBatch | pa.Table, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the `DOC_KEY` columns for the given rows."""
    return {name: batch[name].take(row_indices) for name in DOC_KEY}


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise `df` as Parquet in the shared scratch directory, so that later reads can prune columns."""
    return save_table(df, new_scratch_path(df.sparkSession, purpose))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session already sets a limit. This only reduces memory usage."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(4 << 20))


def _to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(arrays), schema)
