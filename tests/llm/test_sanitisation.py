"""Test detection and redaction of PII and correlated terms. All addresses, numbers and diagnoses are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql.functions import when

from tests.llm.corpus import create_docs_df, generated, generate_text, write_tables
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tierwise.llm.personal_data import EntityType
from tierwise.llm.queries import personal_data_spans
from tierwise.llm.sanitisation import sanitise


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def compute_reference_summary(text):
    spans = sorted(
        (match.start(), rank, entity_type, match.end())
        for rank, (entity_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialised_spans = ",".join(
        f"{entity_type}:{start}:{end}" for start, _, entity_type, end in spans
    )
    return (
        *(serialised_spans.count(entity_type) for entity_type in REFERENCE_PATTERNS),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
    )


def test_detected_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a@.+- (0)_😀\n",
        "00",
        "255",
        "256",
        "1.2.",
        "0000000",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+44 20",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "0" * 13,
        "0" * 20,
        "0" * 30 + "1.1.1.1",
        "é 1.1.1.1" * 700,
    ]
    texts += [text for text, in generated("documents", "text")]
    result = personal_data_spans(
        spark, write_tables(tmp_path, {"documents": list(enumerate(texts))})
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert collect_sorted_rows(result.drop("spans")) == [
        (doc_id, *compute_reference_summary(text)) for doc_id, text in enumerate(texts)
    ]


def test_terms_that_disclose_an_entity_are_generalised_or_removed(spark):
    background_texts = [
        f"the clinic said {generate_text(seed, 3)} marble" for seed in range(60)
    ]
    disclosing_texts = [
        f"😀 {word}: the Marzipan clinic, Qwxyz, kim@example.org. QWXYZ"
        for word in ("one", "two", "six")
    ]
    duplicate_texts = ["Plugh said lee@example.org"] * 3
    texts_without_pii = ["Marzipan alone", None]
    docs = create_docs_df(
        spark,
        [*disclosing_texts, *duplicate_texts, *texts_without_pii, *background_texts],
    )
    assert collect_sorted_rows(sanitise(docs).where("doc_id = 3"), "sanitised") == [
        ("[REMOVED] said [EMAIL]",)
    ]

    result = (
        sanitise(docs, max_disclosure=0.7, min_contexts=3).orderBy("doc_id").collect()
    )
    assert (
        result[0]["sanitised"]
        == "😀 one: the mar* clinic, [REMOVED], [EMAIL]. [REMOVED]"
    )
    assert [span[:3] for span in result[0]["spans"]] == [
        ("term", 11, 19),
        ("term", 28, 33),
        ("email", 35, 50),
        ("term", 52, 57),
    ]
    assert [row["sanitised"] for row in result[3:]] == ["Plugh said [EMAIL]"] * 3 + [
        "Marzipan alone",
        "",
        *background_texts,
    ]


def test_max_disclosure_is_a_fraction_of_entity_information_content(spark):
    # The entity occurs in 4 of 64 documents, so it carries 4 bits. A term that co-occurs with it in all 4
    # discloses 3 bits if its document frequency is 8, or 2 bits if it is 16.
    texts = [f"case{i} rare common Zeditis" for i in range(4)]
    texts += ["rare common"] * 4 + ["common"] * 8 + ["filler"] * 48
    entity_types = [EntityType("diagnosis", "Zeditis")]
    for max_disclosure, expected in (
        (0.76, "rare common"),
        (0.74, "? common"),
        (0.49, "? ?"),
    ):
        result = sanitise(
            create_docs_df(spark, texts),
            entity_types,
            max_disclosure,
            3,
            generalise=lambda term: when(term != "", "?"),
        )
        assert collect_sorted_rows(result.where("doc_id = 0"), "sanitised") == [
            (f"case0 {expected} [DIAGNOSIS]",)
        ]


def test_overlapping_spans_are_fully_redacted(spark):
    texts = ["a 1.2.3.4@example.org b", "+0000 0000 0000 00 c"]
    result = sanitise(create_docs_df(spark, texts), min_contexts=3)
    assert collect_sorted_rows(result, "sanitised") == sort_rows(
        [("a [EMAIL] b",), ("[PHONE] c",)]
    )
