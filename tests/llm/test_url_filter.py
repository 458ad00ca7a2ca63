"""Test URL filtering against a brute-force comparison of every URL with every rule. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows
from tierwise.llm.queries import URL_RULES
from tierwise.llm.url_filter import classify_urls, create_rule_table

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow", None),
    "example.net/": ("", "", None, "allow", None),
    "HTTP://Ä.Example.NET/en/a?b": (
        "Ä.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
        None,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
    "http://example.net/en#/": ("example.net", "/en", "net/", "block", None),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block", None),
    "http://planet/": ("planet", "/", None, "allow", None),
    "http://a.org/fr/?next=http://b.net/": ("a.org", "/fr/", "org/fr/", "allow", None),
    "http://a.net?x=/": ("a.net", "", None, "block", "net/"),
    "http://me@a.net.:8080/": ("me@a.net.:8080", "/", None, "block", "net/"),
    "http://example.com//x/../%64e/.": (
        "example.com",
        "//x/../%64e/.",
        None,
        "block",
        "example.com/de/",
    ),
    "http://example.com/%zz/": ("example.com", "/%zz/", None, "allow", None),
}


def test_rules_match_whole_domain_labels_and_normalised_urls(spark):
    result = classify_urls(
        create_df(spark, [(url,) for url in EXPECTED_VERDICTS] * 2, "url string"),
        create_rule_table(spark, URL_RULES),
    )
    assert collect_sorted_rows(result) == sort_rows(
        [(url, *expected) for url, expected in EXPECTED_VERDICTS.items()] * 2
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_selects_longest_matching_rule_despite_hash_prefix_collisions(
    spark, no_broadcast
):
    rng = random.Random(0)

    def generate_host_and_path(num_labels):
        return ".".join(rng.choices("abcd", k=num_labels)), "/" + "/".join(
            rng.choices(["x", "xy"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(rng.randint(2, 3)))
        for _ in range(300)
    ]
    urls = [generate_host_and_path(rng.randint(1, 4)) for _ in range(500)]

    def brute_force_classify(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matches, default=(0, 0, "block", None))[2:]

    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("allow", None, "/"),
        ("allow", "", None),
    ]
    rule_table = create_df(
        spark, rules + invalid_rules, "verdict string, host string, path string"
    )
    pages = create_df(
        spark, [(f"s://{host}{path}",) for host, path in urls], "url string"
    )
    result = classify_urls(pages, rule_table, default="block", prefix_bytes=1)
    assert collect_sorted_rows(result, "host", "path", "verdict", "rule") == sort_rows(
        brute_force_classify(*url) for url in urls
    )


def test_empty_rule_table_returns_default_verdict(spark):
    result = classify_urls(
        create_df(spark, [("a://b.net/",)], "url string"), create_rule_table(spark, [])
    )
    assert collect_sorted_rows(result, "rule", "verdict") == [(None, "allow")]
