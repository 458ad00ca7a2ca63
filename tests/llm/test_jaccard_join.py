"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col, count_if

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_docs_df,
    generated,
    generate_text,
    split,
    words,
)
from tests.support import create_df, sort_rows, collect_sorted_rows
from tierwise.llm import neighbourhoods
from tierwise.llm.chosen_path import runs_for_recall
from tierwise.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_classes,
)
from tierwise.llm.tiles import SimilarityConfig, compare_in_tiles


def brute_force_similarity_classes(docs):
    """Return (id, class id, link count) for each document by comparing all pairs."""
    shingle_sets = []
    for _, text in docs:
        tokens = split(text)
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    rows = []
    for start, (doc_id, _) in enumerate(docs):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {j for i in frontier for j in neighbours[i]} - visited
        rows.append(
            (
                doc_id,
                min({docs[i][0] for i in visited} - {None}, default=None),
                len(neighbours[start]),
            )
        )
    return sort_rows(rows)


def make_duplicate_heavy_corpus():
    """Build a corpus with many near and exact duplicates, a chain, pairs around the threshold and a common passage."""
    rng = random.Random(0)
    original = words("original", 120)
    chain = words("chain", 200)

    def make_variant(num_edits):
        replacements = {
            rng.randrange(120): f"edit{rng.randrange(50)}" for _ in range(num_edits)
        }
        return " ".join(
            replacements.get(position, word) for position, word in enumerate(original)
        )

    texts = [make_variant(rng.randint(0, 3)) for _ in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        generate_text(seed, size)
        for seed, sizes in (("at", (104, 84)), ("under", (104, 83)))
        for size in sizes
    ]
    texts += [
        f"{generate_text('passage', 40)} {generate_text(seed, rng.randint(1, 150))}"
        for seed in range(150)
    ]
    texts += ["two words", "two\nwords ", "Two words"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_template_pages(count):
    """Build pages that are two-thirds boilerplate, followed by a near duplicate of every tenth page."""
    pages = [
        f"{generate_text('template', 80)} page{i} {generate_text(i, 40)}"
        for i in range(count)
    ]
    return pages + [f"{page} again" for page in pages[::10]]


def make_numbered_forms(num_words, count):
    """Build `count` texts of `num_words` words that differ only in an embedded serial number."""
    form = words(("form", num_words), num_words)
    return [
        " ".join([*form[:20], f"no{serial}", *form[21:]]) for serial in range(count)
    ]


def make_templated_corpus():
    """Build template pages, plus forms that are clearly linked, borderline, linked only via a blank form, or unlinked."""
    forms = [
        text for size in (120, 49, 48, 30) for text in make_numbered_forms(size, 25)
    ]
    letters = [
        generate_text("letter", 34),
        *(
            f"{generate_text('letter', 34)} by{i} {generate_text(i, 5)}"
            for i in range(25)
        ),
    ]
    return [*make_template_pages(60), *forms, *letters]


def make_revision_chain(count):
    """Build revisions as a sliding window over one text, so that only nearby revisions are linked."""
    all_words = words("history", 100 + 4 * count)
    return [
        " ".join(all_words[4 * revision : 4 * revision + 100])
        for revision in range(count)
    ]


@pytest.mark.parametrize(
    "case",
    [
        "generated",
        "odd",
        "crowded",
        "crowded, in small buckets and tiles",
        "templated, in small buckets",
        "revised, in small buckets",
    ],
)
def test_classes_and_link_counts_match_brute_force(request, side_by_side, case):
    def check(spark, case):
        docs = {
            "generated": generated("documents", "doc_id", "text"),
            "odd": EDGE_CASE_DOCUMENTS,
            "crowded": make_duplicate_heavy_corpus(),
            "templated": list(
                enumerate(make_templated_corpus() + make_templated_corpus()[::7])
            ),
            "revised": list(
                enumerate(
                    make_revision_chain(200)
                    + make_revision_chain(200)[::9]
                    + make_numbered_forms(49, 100)
                )
            ),
        }[case.split(",")[0]]
        settings = (
            JoinSettings(bucket_limit=4, block_texts=16)
            if "small" in case
            else JoinSettings()
        )
        assert collect_sorted_rows(
            similarity_classes(create_docs_df(spark, docs), settings).drop("text")
        ) == brute_force_similarity_classes(docs)

    side_by_side(request.node, check)


def test_sparse_neighbourhood_finds_all_links_with_few_comparisons(spark, monkeypatch):
    pairs_compared = []

    def compare_in_tiles_spy(members_df, *args):
        counts_df = members_df.groupBy("component").agg(
            count_if("core"), count_if(~col("core"))
        )
        pairs_compared.extend(
            core * outer + math.comb(outer, 2)
            for _, core, outer in collect_sorted_rows(counts_df)
        )
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(neighbourhoods, "compare_in_tiles", compare_in_tiles_spy)
    forms = make_numbered_forms(48, 200) + make_numbered_forms(49, 200)
    texts = sorted(
        {
            *make_template_pages(400),
            *make_revision_chain(400),
            *forms,
            *make_templated_corpus(),
            *(text for _, text in make_duplicate_heavy_corpus()),
        }
    )
    rows = [(0, node, 1, text) for node, text in enumerate(texts)]
    members_df = create_df(
        spark, rows, "component bigint, node bigint, copies bigint, text string"
    )

    links_df = neighbourhoods.compute_exact_links(
        members_df, SimilarityConfig(width=5, threshold=0.8, block_texts=16)
    )
    expected = [
        (node, count)
        for node, _, count in brute_force_similarity_classes(list(enumerate(texts)))
        if count
    ]
    assert collect_sorted_rows(links_df.groupBy("node").sum("links")) == expected
    assert sum(pairs_compared) < 25 * len(texts)


def test_pairs_at_threshold_meet_target_recall(spark):
    docs = create_docs_df(
        spark, [generate_text(pair, size) for pair in range(600) for size in (54, 44)]
    )
    observed_recall = (
        similarity_classes(docs, JoinSettings(recall=0.85)).where("n_links = 1").count()
        / 1200
    )
    assert 0.85 <= observed_recall < 1
    assert (
        runs_for_recall(0.8, 0.9)
        < runs_for_recall(0.8, 0.9999)
        < runs_for_recall(0.6, 0.9999)
    )


def test_deduplication_keeps_one_row_per_class(spark):
    docs = [
        *[(3, generate_text(1, 50))] * 3,
        (4, generate_text(1, 49)),
        (None, generate_text(1, 50)),
        (5, generate_text(2, 50)),
        (6, ""),
        (7, ""),
    ]
    assert collect_sorted_rows(drop_near_duplicates(create_docs_df(spark, docs))) == [
        docs[0],
        *docs[-3:],
    ]
