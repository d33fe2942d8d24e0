"""Test license scanning against a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest

from marginbook.llm.license_notices import STANDARD_TEMPLATES, Template
from marginbook.llm.licenses import TemplateIndex, min_bands_for_recall, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_words,
    text,
    with_conflicting_columns,
)


def shingles(value):
    words = re.findall(r"[^\W_]+", value.lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_licenses(value):
    doc_shingles, containments = shingles(value), {}
    for template_id, template in enumerate(STANDARD_TEMPLATES):
        template_shingles, window_size = (
            set(shingles(template.text)),
            len(shingles(template.text)) * 5 // 4,
        )
        max_overlap = max(
            (
                len(template_shingles.intersection(doc_shingles[i : i + window_size]))
                for i in range(len(doc_shingles))
            ),
            default=0,
        )
        if 5 * max_overlap >= 4 * len(template_shingles):
            containments[template_id] = max_overlap / len(template_shingles)
    return containments


def test_detects_full_truncated_and_edited_notices_at_any_offset():
    rng, texts = random.Random(0), []
    for seed in range(560):
        notice = rng.choice(STANDARD_TEMPLATES).text.split()[rng.choice([0, 0, 1, 3]) :]
        if seed % 3 == 0:
            notice.insert(rng.randint(0, len(notice)), "indeed")
        texts.append(
            " ".join(
                [
                    *generate_random_words(seed, rng.randrange(70)),
                    *notice,
                    *generate_random_words(-seed, rng.randrange(9)),
                ]
            )
        )
    actual = (
        TemplateIndex(STANDARD_TEMPLATES, 0.8, 0.9999, 3)
        .scan(pa.array(texts))
        .to_pylist()
    )
    expected = [brute_force_licenses(value) for value in texts]
    assert [
        {match["template"]: match["containment"] for match in matches}
        for matches in actual
    ] == expected
    assert (
        sum(0 < min(containments.values(), default=0) < 1 for containments in expected)
        > 50
    )
    assert expected.count({}) > 50


def test_detects_full_length_license_with_missing_passage():
    terms = [f"term{i}" for i in range(6002)]
    texts = [
        " ".join([*generate_random_words(0, 50), *terms[:3000], *terms[gap_end:]])
        for gap_end in (3000, 3598, 4500)
    ]
    actual = (
        TemplateIndex([Template("Long", " ".join(terms))], 0.8, 0.9999, 3)
        .scan(pa.array(texts))
        .to_pylist()
    )
    assert [[match["containment"] for match in matches] for matches in actual] == [
        [1.0],
        [0.9],
        [],
    ]


def test_spdx_tag_matches_only_its_own_license():
    tags = {
        "MIT": ["MIT"],
        "LGPL-3.0-or-later": ["LGPL-3.0"],
        "BSD-2-Clause": ["BSD-2-Clause"],
        "GPL-1.0": [],
    }
    texts = pa.array(
        [f"// SPDX-License-Identifier: {tag}\n{text(0, 20)}" for tag in tags]
    )
    actual = TemplateIndex(STANDARD_TEMPLATES, 0.8, 0.9999, 3).scan(texts).to_pylist()
    assert [[match["license"] for match in matches] for matches in actual] == list(
        tags.values()
    )


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_band_count_is_minimal_for_target_recall(similarity):
    bands = min_bands_for_recall(similarity, 0.9999)
    band_miss_prob = 1 - similarity**2
    assert band_miss_prob**bands <= 0.0001 < band_miss_prob ** (bands - 1)


def test_reports_spans_at_end_of_long_text_and_handles_edge_cases(spark):
    long_text = (
        f"😀 İ {text(0, 100_000)} Licensed under CC BY-NC 4.0.\nALL RIGHTS\n reserved!"
    )
    texts = [
        long_text,
        "all rights",
        "reserved",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-SA 4.0",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            with_conflicting_columns(
                documents(spark, texts).coalesce(1), "matches", "licenses"
            )
        )
    )
    assert [long_text[match.start : match.end] for match in rows[0].matches] == [
        "CC BY-NC 4.0",
        "ALL RIGHTS\n reserved",
    ]
    assert [row.licenses for row in rows[:5]] == [
        ["CC-BY-NC-4.0", "Proprietary"],
        [],
        [],
        *[["CC-BY-NC-SA-4.0"]] * 2,
    ]
    assert not any(row.matches for row in rows[5:])


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, ["all rights reserved", None]), [])
        .first()
        .matches
        == []
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [Template("MIT", "MIT License")])
