"""Queries that run each operator on a full table. Each takes `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`. Where SQL can
express a result or its fixed columns, a DuckDB reference query is included and tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tierwise.llm.decontamination import flag_contamination
from tierwise.llm.frames import limit_arrow_batch_size
from tierwise.llm.jaccard_join import similarity_classes
from tierwise.llm.language_model import score_documents
from tierwise.llm.line_dedup import remove_shared_blocks
from tierwise.llm.main_text import extract_main_text
from tierwise.llm.packing import pack_along_curve
from tierwise.llm.personal_data import PII_ENTITY_TYPES
from tierwise.llm.quality import apply_quality_rules, learn_quality_rules
from tierwise.llm.sanitisation import sanitise
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tierwise.sources.tables import load_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_UPPER_TO_LOWER_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _load_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    limit_arrow_batch_size(spark)
    return load_table(spark, data_dir, table)


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences in Hilbert curve order, returning one row per piece."""
    pieces_df = pack_along_curve(_load_texts(spark, data_dir))
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans in each document that contain PII or terms that would disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    kinds = [entity_type.name for entity_type in PII_ENTITY_TYPES]
    return sanitise(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with numbers and names changed."""
    flagged_df = flag_contamination(
        _load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", "item_ids", "matched_words", "reparameterised"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    classified_df = classify_urls(
        load_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return classified_df.drop("url")


URL_RULE_MATCHES_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER_TO_LOWER_SQL}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(r.host || r.path) DESC) = 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = _load_texts(spark, data_dir)
    classified_df = apply_quality_rules(
        docs, learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


TEXT_STATISTICS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row, place, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM words QUALIFY len(run) = 8),
repeated AS (SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY row, run) > 1),
covered AS (SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY row)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with earlier documents."""
    return remove_shared_blocks(_load_texts(spark, data_dir).select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard similarity >= 0.8)."""
    return similarity_classes(_load_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six sevenths of the corpus."""
    return score_documents(
        _load_texts(spark, data_dir),
        held_out=crc32(col("doc_id").cast("string")) % 7 == 2,
    )


# DuckDB has no CRC-32, so this reads the split from a table `held_out_ids`.
UNIGRAM_SCORES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(doc_id IN (FROM held_out_ids), false) AS held_out, text
    FROM documents),
tokens AS (
    SELECT row, doc_id, held_out, translate(unnest(list_append({_WORDS_SQL}, ' ')), {_UPPER_TO_LOWER_SQL}) AS token
    FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, n
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping navigation, ads and other boilerplate."""
    return extract_main_text(_load_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        _load_texts(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING) AS run
    FROM words),
judged AS (SELECT row, place, word, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
kept AS (FROM judged QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING)),
rests AS (SELECT row, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY row)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (row)
"""

QUERIES = {
    query.__name__: query
    for query in (
        page_main_texts,
        url_verdicts,
        quality_verdicts,
        language_model_scores,
        aligned_line_dedup,
        repeated_passage_removal,
        near_duplicate_classes,
        benchmark_contamination,
        personal_data_spans,
        curve_packing,
    )
}
