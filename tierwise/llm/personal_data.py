"""Regex patterns and validators for detecting personally identifiable information (PII) in text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tierwise.llm.spans import find_match_spans


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of protected entity.

    Mentions are the leftmost, non-overlapping matches of the Java regex `pattern` that pass `valid`.
    `identity` normalises a mention, and mentions with the same normalised value are the same entity.
    `sign` is a prefilter: texts that do not contain this substring are skipped.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower
    sign: str = ""


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs of
# letters or digits. A card number must span an entire run of digits, spaces and hyphens.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    EntityType(
        "card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        _passes_luhn,
        identity=_extract_digits,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
        "+",
    ),
)


def find_entities(
    text: Column, entity_types: Sequence[EntityType] = PII_ENTITY_TYPES
) -> Column:
    """Return the mentions in a non-null text as (`start`, `rank`, `end`, `kind`, `entity`), sorted by start and rank.

    Entity types are matched independently, so mentions of different types may overlap.
    """

    def find_mentions(rank: int, entity_type: EntityType) -> Column:
        def build_mention(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(entity_type.name).alias("kind"),
                xxhash64(
                    lit(entity_type.name), entity_type.identity(match["value"])
                ).alias("entity"),
            )

        search_text = (
            when(text.contains(entity_type.sign), text).otherwise("")
            if entity_type.sign
            else text
        )
        valid_matches = F.filter(
            find_match_spans(search_text, entity_type.pattern),
            lambda match: entity_type.valid(match["value"]),
        )
        return transform(valid_matches, build_mention)

    return sort_array(
        concat(
            *(
                find_mentions(rank, entity_type)
                for rank, entity_type in enumerate(entity_types)
            )
        )
    )
