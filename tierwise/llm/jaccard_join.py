"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into one weighted text.
2. Chosen Path search generates candidate pairs; each connected component of them is a *neighbourhood*.
3. Links are counted exactly within each neighbourhood, so there are no false positives (see `neighbourhoods`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tierwise.llm.chosen_path import SIGNATURE_LENGTH, find_candidate_links
from tierwise.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    Arrays,
    join_sparse_findings,
    select_key_and_text,
    apply_arrow_udf,
    expand_struct,
)
from tierwise.llm.neighbourhoods import compute_exact_links
from tierwise.llm.shingles import minhash_signatures, compute_shingles
from tierwise.llm.tiles import SimilarityConfig
from tierwise.operators.components import connected_components
from tierwise.operators.joins import salted_join, split_by_bloom_filter
from tierwise.runtime import checkpoint

# A text is identified by two hashes, 96 bits in total.
_TEXT_KEY = ["digest", "variant"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity self-join.

    Two texts are linked if their sets of `shingle_words`-word shingles have a similarity of at least
    `threshold`. Each link is found with probability at least `recall`. `bucket_limit` and `block_texts`
    control the work per task and never cause data to be dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_limit: int = 256
    block_texts: int = 1024

    def __post_init__(self) -> None:
        if not (0.5 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be over 0.5 and at most 1, and the recall between 0 and 1"
            )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add `class_id` and `n_links` to each document.

    `n_links` counts the other rows that a row is linked to, including identical texts and duplicate
    rows. Each connected component forms a class, identified by its lowest id (null if all ids are null).
    Words must match exactly. A text shorter than a shingle counts as one shingle. Null, empty and blank
    texts have no links.
    """
    joined, result_col = join_sparse_findings(
        docs, _find_linked_documents(docs, settings)
    )
    min_id = coalesce(col(result_col)["first"]["ident"], col("doc_id").cast("bigint"))
    n_links = coalesce(col(result_col)["n_links"], lit(0))
    return joined.withColumns(
        {"class_id": when(min_id != NULL_ID_SENTINEL, min_id), "n_links": n_links}
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each of the `similarity_classes`.

    Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    joined, result_col = join_sparse_findings(
        docs, _find_linked_documents(docs, settings)
    )
    result = col(result_col)
    doc_key = struct(*(result[field].alias(field) for field in DOC_KEY))
    canonical = joined.where(result.isNull() | (result["first"] == doc_key))
    # Run dropDuplicates on duplicate rows only, to avoid shuffling the other texts a second time.
    is_duplicate = coalesce(result["rows"], lit(1)) > 1
    return (
        canonical.where(~is_duplicate)
        .unionByName(canonical.where(is_duplicate).dropDuplicates([result_col]))
        .drop(result_col)
    )


def _find_linked_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the row count (`rows`), `n_links` and lowest key in the class (`first`) for each linked `DOC_KEY`."""
    texts = select_key_and_text(docs).withColumn("digest", xxhash64("text"))
    signature = apply_arrow_udf(
        partial(_compute_signatures, width=settings.shingle_words),
        "signature array<int>",
        "text",
    )
    doc_signatures = checkpoint(
        expand_struct(texts, signature).drop("text").where(size("signature") > 0)
    )
    distinct_texts = checkpoint(
        doc_signatures.groupBy(*_TEXT_KEY)
        .agg(
            F.min("ident").alias("ident"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = distinct_texts.drop("signature")

    candidates = checkpoint(
        find_candidate_links(
            distinct_texts, settings.threshold, settings.recall, settings.bucket_limit
        )
    )
    neighbours = checkpoint(nodes.join(connected_components(candidates), "node"))
    candidate_texts, _ = split_by_bloom_filter(texts, neighbours, ["ident"])
    members = candidate_texts.join(
        neighbours.hint("shuffle_hash"), [*DOC_KEY, "digest"]
    )
    members = checkpoint(
        members.dropDuplicates([*DOC_KEY, "digest"]).select(
            "component", "node", "copies", "text"
        )
    )
    links = compute_exact_links(
        members,
        SimilarityConfig(
            settings.shingle_words, settings.threshold, settings.block_texts
        ),
    )
    return checkpoint(
        salted_join(
            doc_signatures.select(*DOC_KEY, "digest"),
            _assign_similarity_classes(nodes, links),
            _TEXT_KEY,
            "inner",
        )
        .groupBy(*DOC_KEY)
        .agg(
            count("*").alias("rows"),
            F.min("first").alias("first"),
            F.max("n_links").alias("n_links"),
        )
    )


def _assign_similarity_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and the lowest key in the class (`first`) for each text with a link or an exact duplicate."""
    components = connected_components(
        links.select(col("node").alias("a"), col("leader").alias("b"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = checkpoint(
        nodes.join(link_counts.join(components, "node"), "node", "left")
        .select(
            *DOC_KEY,
            "digest",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )
    canonical_keys = linked_nodes.groupBy("component").agg(
        F.min(struct(*DOC_KEY)).alias("first")
    )
    return salted_join(linked_nodes, canonical_keys, ["component"], "inner").select(
        *_TEXT_KEY, "first", "n_links"
    )


def _compute_signatures(texts: pa.Array, width: int) -> Arrays:
    return {
        "signature": minhash_signatures(
            compute_shingles(texts, width), SIGNATURE_LENGTH
        ).to_arrow()
    }
