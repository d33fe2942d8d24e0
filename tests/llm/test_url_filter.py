"""Tests for the glob automaton against equivalent regexes, and for site rules against hand-computed results."""

import random
import re

import pyarrow as pa
import pytest

from marginbook.llm.globs import GlobAutomaton
from marginbook.llm.queries import SITE_RULES
from marginbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    glob_rule,
    apply_url_rules,
    site_rule,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "é": "é",
    "😀": "😀",
    r"\*": r"\*",
    "?": "[^/]",
    "*b": "[^/]*b",
    "**a": ".*a",
}


def test_multiword_automaton_matches_regexes_for_hundreds_of_patterns():
    rng = random.Random(0)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randint(3, 7)) for _ in range(300)
    ] + [["a"] * 150, []]
    texts = [
        "".join(rng.choices("aabb/é😀*", k=rng.randrange(10))) for _ in range(3000)
    ] + ["a" * 150]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, pattern)))
        for pattern in reversed(patterns)
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(pattern) for pattern in reversed(patterns)])
    assert automaton.first_matches(pa.array(texts)).tolist() == expected
    assert len(set(expected)) > 50


def run_url_filter(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        make_df(spark, "page_id int, url string", list(enumerate(urls))),
        "host",
        "outcome",
    )
    result = apply_url_rules(pages, rules, **options)
    assert "outcome" in result.columns
    return [
        row[1:]
        for row in collect_sorted_rows(
            result.select("page_id", "host", "path", "rule", "verdict")
        )
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 20_000
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            ("www.example.net", "/en/a", "example.net/en/", ALLOW),
        ),
        (
            f"http://example.net{long_path}",
            ("example.net", long_path, "example.net/en/", ALLOW),
        ),
        ("http://myexample.net/en/", ("myexample.net", "/en/", "net/", BLOCK)),
        ("http://example.net/EN/", ("example.net", "/EN/", "net/", BLOCK)),
        *[("http://net/", ("net", "/", "net/", BLOCK))] * 2,
        ("http://example.net?to=/en/", ("example.net", "", None, ALLOW)),
        ("http://a.org/b.net/", ("a.org", "/b.net/", None, ALLOW)),
        (
            "http://É.org/fr/\n://example.com/de/",
            ("É.org", "/fr/\n://example.com/de/", "org/fr/", ALLOW),
        ),
        *((url, ("", "", None, ALLOW)) for url in ("example.net/", "://", "", None)),
    ]
    assert run_url_filter(spark, [url for url, _ in cases], SITE_RULES) == [
        expected for _, expected in cases
    ]


def test_wildcards_ties_defaults_and_empty_inputs(spark):
    rules = [
        glob_rule(ALLOW, "cdn?.*/**.js"),
        site_rule(BLOCK, "*.io"),
        site_rule(ALLOW, "*.io"),
    ]
    urls = ["x://cdn1.a.io/b/c.js", "x://a.io/", "x://*.io/"]
    verdicts = [row[2:] for row in run_url_filter(spark, urls, rules, default=BLOCK)]
    assert verdicts == [("cdn?.*/**.js", ALLOW), (None, BLOCK), ("*.io/", BLOCK)]
    assert run_url_filter(spark, ["x://a/"], []) == [("a", "/", None, ALLOW)]
    assert run_url_filter(spark, [], SITE_RULES) == []
    with pytest.raises(ValueError, match="verdict"):
        glob_rule("maybe", "**")
