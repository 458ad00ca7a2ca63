"""Redact protected entities and the terms that disclose them, using only native Spark expressions.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
An entity c has information content IC(c) = -log p(c), of which a term t reveals PMI(c; t) =
log(p(c, t) / (p(c) p(t))). The ratio PMI / IC is the term's *disclosure*: 0 if the term is independent
of the entity, 1 if it never occurs without it. Probabilities are relative document frequencies, and
c and t co-occur if t appears near a mention of c.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    format_string,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tierwise.llm.frames import temp_column_name, text_or_empty, expand_struct
from tierwise.llm.personal_data import PII_ENTITY_TYPES, EntityType, find_entities
from tierwise.llm.spans import find_match_spans, replace_spans
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
REDACTION_PLACEHOLDER = "[REMOVED]"

# Characters to scan on each side of a mention, per context term.
_CONTEXT_CHARS_PER_TERM = 32


def leading_characters(term: Column) -> Column:
    """Generalise a term to a short prefix, e.g. 1984 to 198*. Requires no taxonomy."""
    return concat(left(term, least(lit(3), length(term) - 1)), lit("*"))


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityType] = PII_ENTITY_TYPES,
    max_disclosure: float = 0.9,
    min_contexts: int = 1,
    context_terms: int = 12,
    generalise: Callable[[Column], Column] = leading_characters,
) -> DataFrame:
    """Add the `spans` (`kind`, `start`, `end`, `replacement`) to redact in each text, and the `sanitised` text.

    Every mention of an entity type in `kinds` becomes a span. If a term appears within `context_terms`
    of a mention and its disclosure of that entity exceeds `max_disclosure`, all its occurrences in that
    document become spans of kind `term`. It is replaced with `generalise(term)` if the generalised form
    is guaranteed to stay within the limit, and fully redacted otherwise. Terms are case-insensitive
    runs of letters and digits.

    As a result, a name that only ever appears next to one address is redacted along with it. To keep such
    rare words, raise `min_contexts`, the number of distinct contexts in which the two must co-occur.

    Documents without mentions are unchanged, and null text becomes empty. Offsets are zero-based code
    points with an exclusive end. Spans are sorted by start, then by the order of `kinds`. Ids are ignored;
    duplicate rows count as separate documents and get the same result.
    """
    mentions_col = temp_column_name()
    row_id_col = temp_column_name()
    replacements_col = temp_column_name()
    annotated_df = expand_struct(
        docs, struct(find_entities(text_or_empty(), kinds).alias(mentions_col))
    )
    pii_docs_df = checkpoint(
        annotated_df.where(size(mentions_col) > 0).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )

    mentions_df = pii_docs_df.select(
        col(row_id_col).alias("row"),
        text_or_empty().alias("text"),
        inline(mentions_col),
    )
    contexts_df = checkpoint(_extract_contexts(mentions_df, context_terms))
    cooccurrences_df = contexts_df.select(
        "row", "entity", "context", explode("terms").alias("term")
    )
    disclosing_terms_df = _find_disclosing_terms(
        docs, contexts_df, cooccurrences_df, max_disclosure, min_contexts, generalise
    )
    replacements_df = (
        salted_join(cooccurrences_df, disclosing_terms_df, ["entity", "term"], "inner")
        .groupBy("row", "term")
        .agg(
            when(bool_and("safe_when_broader"), generalise(col("term")))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("by")
        )
        .groupBy(col("row").alias(row_id_col))
        .agg(
            map_from_entries(collect_list(struct("term", "by"))).alias(replacements_col)
        )
    )

    # Only documents with a mention are shuffled.
    all_docs_df = pii_docs_df.join(replacements_df, row_id_col, "left").unionByName(
        annotated_df.where(size(mentions_col) == 0), allowMissingColumns=True
    )
    spans = _build_redaction_spans(
        text_or_empty(),
        col(mentions_col),
        col(replacements_col),
        rank_of_terms=len(kinds),
    )
    with_spans_df = expand_struct(all_docs_df, struct(spans.alias("spans"))).drop(
        mentions_col, row_id_col, replacements_col
    )
    return with_spans_df.withColumn(
        "sanitised", replace_spans(text_or_empty(), col("spans"))
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _extract_contexts(mentions_df: DataFrame, context_terms: int) -> DataFrame:
    """Return the `terms` near the mentions of each `entity` per document (`row`), and their hash as `context`."""
    window_chars = lit(_CONTEXT_CHARS_PER_TERM * context_terms)
    window_start = greatest(col("start") - window_chars, lit(0))
    terms_before = reverse(
        _extract_terms(substring("text", window_start + 1, col("start") - window_start))
    )
    terms_after = _extract_terms(substring("text", col("end") + 1, window_chars))
    nearby_terms = concat(
        F.slice(terms_before, 1, context_terms), F.slice(terms_after, 1, context_terms)
    )
    return (
        mentions_df.select("row", "entity", nearby_terms.alias("near"))
        .groupBy("row", "entity")
        .agg(sort_array(array_distinct(flatten(collect_list("near")))).alias("terms"))
        .withColumn("context", xxhash64("terms"))
    )


def _find_disclosing_terms(
    docs: DataFrame,
    contexts_df: DataFrame,
    cooccurrences_df: DataFrame,
    max_disclosure: float,
    min_contexts: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return (`entity`, `term`) pairs above `max_disclosure`, and whether generalising is safe (`safe_when_broader`)."""
    n_docs = float(docs.count())
    terms_df = docs.select(
        explode_outer(array_distinct(_extract_terms(text_or_empty()))).alias("term")
    )
    term_counts_df = checkpoint(
        terms_df.groupBy("term").agg(count("term").alias("with_term"))
    )
    # A generalised form's document frequency is at least that of the most frequent term it covers.
    generalised_term = generalise(col("term")).alias("broader")
    generalised_counts_df = (
        term_counts_df.groupBy(generalised_term)
        .agg(F.max("with_term").alias("with_broader"))
        .dropna()
    )
    entity_counts_df = contexts_df.groupBy("entity").agg(
        count("*").alias("with_entity")
    )

    pairs_df = (
        cooccurrences_df.groupBy("entity", "term")
        .agg(count("*").alias("together"), count_distinct("context").alias("contexts"))
        .where(col("contexts") >= min_contexts)
        .withColumn("broader", generalised_term)
    )
    for counts_df, join_key in (
        (entity_counts_df, "entity"),
        (term_counts_df, "term"),
        (generalised_counts_df, "broader"),
    ):
        pairs_df = salted_join(checkpoint(pairs_df), counts_df, [join_key])

    def is_within_limit(joint_count_col: str, term_count_col: str) -> Column:
        information_content = log(n_docs / col("with_entity"))
        return (
            information_content + log(col(joint_count_col) / col(term_count_col))
            <= max_disclosure * information_content
        )

    # Assume the worst case: the generalised form co-occurs with every mention of the entity.
    can_generalise = coalesce(
        is_within_limit("with_entity", "with_broader"), lit(False)
    )
    over_limit_df = pairs_df.where(~is_within_limit("together", "with_term"))
    return checkpoint(
        over_limit_df.select(
            "entity", "term", can_generalise.alias("safe_when_broader")
        )
    )


def _build_redaction_spans(
    text: Column, mentions: Column, replacements: Column, rank_of_terms: int
) -> Column:
    def build_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
            "replacement": replacement,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def build_mention_span(mention: Column) -> Column:
        return build_span(
            mention,
            mention["rank"],
            mention["kind"],
            format_string("[%s]", upper(mention["kind"])),
        )

    def build_term_span(term: Column) -> Column:
        return build_span(
            term,
            lit(rank_of_terms),
            lit("term"),
            try_element_at(replacements, lower(term["value"])),
        )

    candidate_spans = transform(
        find_match_spans(
            when(replacements.isNotNull(), text).otherwise(""), TERM_PATTERN
        ),
        build_term_span,
    )
    term_spans = F.filter(candidate_spans, lambda term: term["replacement"].isNotNull())
    return transform(
        sort_array(concat(transform(mentions, build_mention_span), term_spans)),
        lambda span: struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        ),
    )
