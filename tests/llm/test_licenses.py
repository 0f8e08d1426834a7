"""Test the license scanner on notices embedded in synthetic text."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aulario.llm.license_texts import TEMPLATES
from aulario.llm.licenses import LicenseScanner, align, scan_licenses
from aulario.llm.queries import document_licenses
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan, read_rows

SCANNER = LicenseScanner()
GPL = "the GNU General Public License, version 2"


def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@given(st.text("abc", min_size=1, max_size=4), st.text("abc", min_size=1, max_size=6))
def test_align_finds_span_with_minimum_edit_distance(template, block):
    start, end, differences = align(list(template), list(block))
    spans = (block[a:b] for a in range(len(block)) for b in range(a, len(block) + 1))
    min_distance = min(edit_distance(template, span) for span in spans)
    assert len(differences) == edit_distance(template, block[start:end]) == min_distance


def test_detects_every_template_regardless_of_surrounding_text():
    for license_id, template in TEMPLATES:
        for seed in range(10):
            text = f"{prose(seed, 50, 'fr')}\n{template}\n{prose(-seed, 50)}"
            notices = SCANNER.scan(text)
            assert {(notice.license, notice.confirmed) for notice in notices} == {
                (license_id, True)
            }
            assert all(
                text[notice.start : notice.end] in template for notice in notices
            )


def test_scan_tolerates_comment_markers_case_and_minor_edits():
    grant = next(
        template for _, template in TEMPLATES if template.startswith("Permission is")
    )
    text = (
        "/* " + grant.replace("associated", "related").replace(", ", ",\n * ").upper()
    )
    (notice,) = SCANNER.scan(text)
    assert (notice.license, notice.confirmed) == ("MIT", True)
    assert notice.differences == [("associated", "related")]


@pytest.mark.parametrize(
    ("text", "difference"),
    [
        ("Licensed under the Apache License, Version 1.1", ("2.0", "1.1")),
        (
            "This is not free and unencumbered software released into the public domain",
            (None, "not"),
        ),
    ],
)
def test_significant_difference_leaves_best_match_unconfirmed(text, difference):
    (notice,) = SCANNER.scan(text)
    assert not notice.confirmed and notice.differences == [difference]


@pytest.mark.parametrize(
    ("text", "name", "word"),
    [
        ("available under the MIT License", "MIT", "available"),
        ("provided under the Apache License, Version 2.0", "Apache-2.0", "provided"),
        (
            "This is free and unencumbered software distributed into the public domain",
            "Unlicense",
            "distributed",
        ),
    ],
)
def test_scan_tolerates_single_word_substitution(text, name, word):
    for seed in range(10):
        (notice,) = SCANNER.scan(f"{prose(seed, 50)} {text}. {prose(-seed, 50)}")
        assert (notice.license, [actual for _, actual in notice.differences]) == (
            name,
            [word],
        )


def test_detects_adjacent_notices():
    text = (
        "License: "
        + "Released under the MIT License. " * 2
        + "Offered under the MIT License."
    )
    assert [notice.confirmed for notice in SCANNER.scan(text)] == [True, True, False]


def test_ignores_legal_terms_in_ordinary_text():
    assert not SCANNER.scan(
        "The licensed pilot was released, and reserved a table by permission."
    )


@pytest.mark.parametrize(
    ("text", "name", "confirmed"),
    [
        ("This file is not licensed under the MIT License", "MIT", False),
        ("It isn't currently\n# released under the MIT License", "MIT", False),
        ("Do not sell. Licensed under the MIT License", "MIT", True),
        (f"Licensed under {GPL} or later", "GPL-2.0-or-later", True),
        (
            f"Licensed under {GPL} or (at your option) any later version",
            "GPL-2.0",
            False,
        ),
        ("SPDX-License-Identifier: GPL-2.0+", "GPL-2.0", False),
        ("// SPDX-License-Identifier: MIT", "MIT", True),
        ("Licensed under the terms of the MIT License", "MIT", True),
        (dict(TEMPLATES)["MIT"].replace("Permission", "Permision"), "MIT", True),
        (dict(TEMPLATES)["MPL-2.0"].replace("License", "Licence"), "MPL-2.0", True),
        (
            dict(TEMPLATES)["BSD-3-Clause"].replace("copyright holder", "X"),
            "BSD-3-Clause",
            True,
        ),
    ],
)
def test_confirmation_depends_on_notice_text_and_context(text, name, confirmed):
    assert SCANNER.has_candidates([text]) == [True]
    assert [(notice.license, notice.confirmed) for notice in SCANNER.scan(text)] == [
        (name, confirmed)
    ]


def test_block_pruning_matches_exhaustive_scan():
    class ExhaustiveScanner(LicenseScanner):
        def candidate_blocks(self, words):
            return set(product(range(len(TEMPLATES)), range(len(words) // 4 + 1)))

    exhaustive_scanner = ExhaustiveScanner()
    rng = random.Random(0)
    n_matched = 0
    for seed, (_, template) in enumerate([*TEMPLATES[::9], *TEMPLATES[-16:]] * 2):
        words = template.split()
        for _ in range(rng.randint(1, len(words) // 3 + 1)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[], ["other"], [words[index], "the"]]
            )
        text = f"{prose(seed, seed % 17)} {' '.join(words)} {prose(-seed, 5)}"
        notices = exhaustive_scanner.scan(text)
        assert (
            SCANNER.scan(text) if SCANNER.has_candidates([text])[0] else []
        ) == notices
        n_matched += bool(notices)
    assert n_matched > 50


def test_supports_custom_templates_and_breaks_ties_alphabetically():
    scanner = LicenseScanner(
        [("Own-B", "Do as you please"), ("Own-A", "Do as you please")]
    )
    assert [notice.license for notice in scanner.scan("Well: do as you please!")] == [
        "Own-A"
    ]


def test_scan_handles_edge_case_rows_without_shuffle(spark):
    two_notices = "Released under the MIT License. All rights reserved."
    rows = [(None, two_notices), (1, None), (2, ""), (3, two_notices), (3, two_notices)]
    rows += [(4, f"{prose(0, 150_000)} All rights reserved.")]
    result_df = scan_licenses(with_clashing_columns(documents(spark, rows)), SCANNER)
    names = ["LicenseRef-All-Rights-Reserved", "MIT"]
    expected = [(None, names), (1, []), (2, []), (3, names), (3, names), (4, names[:1])]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    assert "Exchange" not in get_executed_plan(result_df)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scan_matches_substring_search_on_sample_data(spark, sample_dir):
    def find_licenses(text):
        return sorted(
            {name for name, template in TEMPLATES if template.lower() in text.lower()}
        )

    rows = read_rows(sample_dir, "documents")
    expected = [(row["doc_id"], find_licenses(row["text"])) for row in rows]
    assert_same_rows(
        document_licenses(spark, sample_dir).select("doc_id", "licenses"), expected
    )
