"""Classify URLs against any number of allow and block rules using only native Spark expressions.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix.
Candidates are equi-joined to the rules on the first four bytes of their SHA-256 digests and verified
against the full digests, and the highest-precedence rule is kept. Only suffix and prefix lengths that
occur in the rules are generated, so a very long URL costs no more than a short one.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    try_url_decode,
    unhex,
    when,
)

from tierwise.llm.frames import temp_column_name
from tierwise.operators.joins import lookup_join
from tierwise.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (`verdict`, `host`, `path`) rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url`.

    The host follows the first `://` and is ASCII-lowercased; the path runs up to `?` or `#`.
    Both are empty for a null URL or one without `://`. A rule (`verdict`, `host`, `path`) matches its
    host and all subdomains by path prefix. The longest rule takes precedence, with ties broken by the
    longer host, then block over allow. Rules without a host or a known verdict are ignored, a null path
    is treated as empty, and duplicate rules or pages do not affect the classification.

    If no rule matches the raw URL, its canonical form is tried and the match is reported in
    `canonical_rule`. Canonicalization strips user info, port and leading or trailing host dots, decodes
    percent escapes, collapses repeated slashes, resolves dot segments and uses `/` for an empty path.
    If neither form matches, the verdict is `default`.
    """
    rule_index = checkpoint(_build_rule_index(rules, prefix_bytes))
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    label_counts, path_lengths = rule_index.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    addresses = pages.select(host.alias("host"), path.alias("path")).distinct()
    expressions = _with_digests(
        _generate_url_expressions(addresses, label_counts, path_lengths), prefix_bytes
    )

    join_key, rule_col, canonical_rule_col, verdict_col = (
        temp_column_name() for _ in range(4)
    )
    precedence = struct(length("rule"), "labels", "verdict", "rule")
    best_raw_match = F.max(when(col("as_written"), precedence))
    best_match = F.max(precedence)
    decisions = checkpoint(
        lookup_join(expressions.drop("expression"), rule_index, ["prefix"], "inner")
        .where(col("digest") == col("rule_digest"))
        .groupBy(col("address").alias(join_key))
        .agg(
            best_raw_match["rule"].alias(rule_col),
            when(best_raw_match.isNull(), best_match["rule"]).alias(canonical_rule_col),
            coalesce(best_raw_match, best_match)["verdict"].alias(verdict_col),
        )
    )
    classified = lookup_join(
        pages.withColumn(join_key, concat(host, path)), decisions, [join_key]
    )
    return classified.withColumns(
        {
            "host": host,
            "path": path,
            "rule": col(rule_col),
            "verdict": coalesce(verdict_col, lit(default)),
            "canonical_rule": col(canonical_rule_col),
        }
    ).drop(join_key, rule_col, canonical_rule_col, verdict_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("expression"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
        "verdict",
    )
    rule_index = _with_digests(valid_rules.distinct(), prefix_bytes)
    return rule_index.withColumnsRenamed(
        {"expression": "rule", "digest": "rule_digest"}
    )


def _with_digests(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = expressions.withColumn("digest", unhex(sha2("expression", 256)))
    return hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _generate_url_expressions(
    addresses: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate every `expression` for each `address`, in raw (`as_written`) and, if different, canonical form."""
    host, path = col("host"), col("path")
    canonical = struct(
        _canonicalize_host(host).alias("host"), _canonicalize_path(path).alias("path")
    )
    variants = array(struct(host, path), canonical)
    suffixes = array(
        *(substring_index(host, ".", -count) for count in label_counts)
    ).cast("array<string>")
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )
    return (
        addresses.select(
            concat(host, path).alias("address"), posexplode(array_distinct(variants))
        )
        .select("address", (col("pos") == 0).alias("as_written"), "col.*")
        .withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("length", explode(lengths))
        .select(
            "address",
            "as_written",
            concat("suffix", left(path, col("length"))).alias("expression"),
        )
    )


def _canonicalize_host(host: Column) -> Column:
    hostname = regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", "")
    return btrim(_ascii_lower(_percent_decode(hostname)), lit("."))


def _canonicalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        child = concat(acc, lit("/"), segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    decoded = _percent_decode(path)
    trailing_slash = when(
        substring_index(decoded, "/", -1).isin("", ".", ".."), "/"
    ).otherwise("")
    resolved = concat(
        aggregate(split(decoded, "/"), lit(""), resolve_segment), trailing_slash
    )
    return when(path.rlike(r"%|/[/.]|\A\z"), resolved).otherwise(path)


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs. Return the input unchanged if an escape is malformed."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
