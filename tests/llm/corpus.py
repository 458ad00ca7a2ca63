"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, get_data_dir, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SYLLABLES = "ba ko mi tu ré lan sor vi ßen do qua né".split()


def words(seed: object, count: int) -> list[str]:
    """Generate `count` random words. Different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    """Generate a single line of `count` random words."""
    return " ".join(words(seed, count))


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_docs_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from texts with ids assigned from 0."""
    pairs = rows if rows and isinstance(rows[0], tuple) else list(enumerate(rows))
    return create_df(spark, pairs, "doc_id bigint, text string").coalesce(2)


def generated(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a generated table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{get_data_dir(scale)}/{table}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


# Covers nulls, blanks, duplicate rows, a duplicate id, whitespace variants, special characters and very long texts.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "alone"),
    (5, generate_text("twice", 60)),
    (5, generate_text("twice", 60)),
    (6, generate_text("one id", 50)),
    (6, generate_text("same id", 50)),
    (None, generate_text("no id", 45)),
    (None, generate_text("twice", 60)),
    (None, None),
    (
        -7,
        "\n\n".join(
            [
                "Tab\tand\vform\ffeed\r",
                "no\u00a0break \u2003 em",
                "Tab\tand\vform\ffeed\r",
            ]
        ),
    ),
    (
        8,
        "İstanbul ΟΔΟΣ e\u0301 J\u030c 😀😀, it's 3.14... <|endoftext|> A. x, \x00 #*$%&|<> 日本語。",
    ),
    (9, "\n".join(generate_text(("long", line), 12) for line in range(2500))),
    (10, "z" * 70_000 + " " + "7" * 70_000),
    (2**62, "la " * 200),
]
EDGE_CASE_TABLES = {
    "documents": [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ],
    "labels": [
        (5, 1, 0),
        (5, 0, None),
        (6, None, 0),
        (None, 0, 0),
        (9, 1, 0),
        (404, 0, 1),
    ],
    "benchmark": [
        (1, None),
        (2, ""),
        (3, "too short"),
        *[(None, generate_text("one id", 20))] * 2,
    ],
    "pages": [
        (1, None, None),
        (2, "", ""),
        (None, "no scheme.net/", "<"),
        *[(4, "HTTP://WWW.Example.NET/en/x?y#z", "<p>same")] * 2,
        (
            5,
            "x://" + "a." * 20_000 + "org/fr/" + "b/" * 20_000,
            "<div>" * 20_000 + "deep",
        ),
    ],
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all four tables as Parquet. Any missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
