"""Test quality metrics against a brute-force reference, and boilerplate removal against hand-computed results."""

import random
from collections import Counter
from itertools import zip_longest

import pytest

from marginbook.llm.quality import (
    QUALITY_METRICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, settings


def brute_force_quality_metrics(value):
    tokens = words(value)
    lines = [line for line in (value or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in value or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "A\n", "é ", "😀", "\n", " ", "\r", "#|", "<c> "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "a a a a",
        text(1, 49),
        text(1, 50),
        text(0, 150_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "host", "frequent", "found", "kept", "n_words"
    )
    for row, value in zip(
        collect_sorted_by_id(apply_quality_rules(docs)), texts, strict=True
    ):
        expected = brute_force_quality_metrics(value)
        assert tuple(row[name] for name in QUALITY_METRICS) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert row.kept == (not row.base_failed and not row.depleted)
        assert (row.host, row.found) == ("mine", "mine")


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_removes_per_host_boilerplate_and_rejects_depleted_documents(spark, plan):
    footer = text(99, 60)
    rows = [(n, f"Page {n} OF 9\n{text(n, 70)}\n\n {footer}", None) for n in range(3)]
    rows += [
        (3, f"page  3 of 9\n{text(3, 10)}\n{footer.upper()}", None),
        (4, f"{text(4, 10)}\n{footer}", "other"),
    ]
    rows += [(None, text(5, 70), "copies")] * 9
    with settings(spark, plan):
        actual = collect_sorted_by_id(
            apply_quality_rules(
                make_df(spark, DOCUMENT_SCHEMA, rows),
                QualityThresholds(line_documents=3),
            )
        )
    assert [(row.n_removed_lines, row.n_removed_words, row.kept) for row in actual] == [
        *[(0, 0, True)] * 9,
        *[(2, 64, True)] * 3,
        (2, 64, False),
        (0, 0, True),
    ]
    assert [actual[i].cleaned_text for i in (0, 9, 12)] == [
        text(5, 70),
        f"{text(0, 70)}\n",
        text(3, 10),
    ]


@pytest.mark.parametrize(("share", "removed"), [(0.4, 0), (0.39, 4)])
def test_removes_line_only_above_host_share_threshold(spark, share, removed):
    docs = documents(spark, [text(n, 5) + "\nmenu" * (n < 4) for n in range(10)])
    result = apply_quality_rules(
        docs, QualityThresholds(line_documents=1, line_share=share)
    )
    assert sum(row.n_removed_lines for row in result.collect()) == removed


def test_removes_large_host_boilerplate_regardless_of_share(spark, at_both_sizes):
    # Synthetic data: the footer appears in 201 of 25,000 pages and the quotation in 200, both under 1%.
    footer = text("footer", 60)
    quotation = text("quotation", 60)
    bodies = [text(n, 70 if n < 100 else 10) for n in range(25_000)]
    suffixes = [f"\n{footer}"] * 201 + [f"\n{quotation}"] * 200
    texts = [
        body + suffix for body, suffix in zip_longest(bodies, suffixes, fillvalue="")
    ]
    actual = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [
        (row.n_removed_lines, row.n_removed_words, row.depleted, row.kept)
        for row in actual[:401]
    ] == [
        *[(1, 60, False, True)] * 100,
        *[(1, 60, True, False)] * 101,
        *[(0, 0, False, True)] * 200,
    ]
    assert [row.cleaned_text for row in actual] == bodies[:201] + texts[201:]


def test_zero_share_threshold_removes_lines_per_row_with_duplicate_or_null_ids(
    spark, at_both_sizes
):
    rows = [
        (1, "a\nmenu\nMENU", "web"),
        (1, "b\nmenu\nlegal", "web"),
        (None, "c\nlegal", "web"),
    ] * 4
    rows += [(1, "b\nmenu\nlegal", "other"), (None, None, "web")]
    result = apply_quality_rules(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        QualityThresholds(line_documents=1, line_share=0),
    )
    assert Counter(
        (row.cleaned_text, row.n_removed_lines) for row in result.collect()
    ) == {
        ("a", 2): 4,
        ("b", 2): 4,
        ("c", 1): 4,
        ("b\nmenu\nlegal", 0): 1,
        (None, 0): 1,
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert [
        (row.cleaned_text, row.kept)
        for row in collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    ] == [(None, False) for _ in texts]
