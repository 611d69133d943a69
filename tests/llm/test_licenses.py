"""Test alignment against a dynamic programming reference, and license detection on notices in synthetic text."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm.license_templates import (
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from pressbox.llm.licenses import (
    find_longest_increasing_subsequence,
    patience_align,
    scan_licenses,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_text, sample_rows
from tests.support import to_sorted_tuples

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
NOTICE_VARIANTS = {
    "released UNDER\n * the mit licence": "MIT",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
    "under the GNU General Public License, version 2": "GPL-2.0",
    "under the terms of the GNU Lesser General Public License (LGPL), version 3": "LGPL-3.0",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    MIT_GRANT.replace("this software", "Widget")
    .replace(", merge", "")
    .replace("person", "living person", 1): "MIT",
    BSD_GRANT: "BSD-2-Clause",
    f"{BSD_GRANT} 3. {BSD_THIRD_CLAUSE.replace('the copyright holder', 'Example Ltd')}": "BSD-3-Clause",
    "She studied at MIT under the best teachers.": None,
    "The Apache helicopter, version 2, has reserved seats.": None,
    MIT_GRANT[250:]: None,
    " ".join(reversed(MIT_GRANT.split())): None,
}


@settings(deadline=None, database=None)
@given(st.permutations(range(12)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    lis_lengths = []
    for value in values:
        lis_lengths.append(
            1
            + max(
                (
                    length
                    for length, previous in zip(lis_lengths, values)
                    if previous < value
                ),
                default=0,
            )
        )
    assert len(find_longest_increasing_subsequence(list(enumerate(values)))) == max(
        lis_lengths
    )
    assert len(patience_align(values, sorted(values))) == max(lis_lengths)


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[i] == right[j] for i, j in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert len(patience_align(left, left)) == len(left)


def test_aligns_repeated_words_that_are_unique_within_a_gap():
    assert patience_align("xAxB", "-x-A-x-B") == [(0, 1), (1, 3), (2, 5), (3, 7)]


def test_distinguishes_similar_licenses_without_false_positives(corpus):
    cases = (
        LICENSE_NOTICES
        | NOTICE_VARIANTS
        | {template.wording: template.license for template in LICENSE_TEMPLATES}
    )
    rows = [
        (i, f"{generate_text(i, 90)}\n{notice}\n{generate_text(-i, 90)}")
        for i, notice in enumerate(cases)
    ]
    results = scan_licenses(corpus(rows)).orderBy("doc_id").collect()
    assert dict(
        zip(cases, ([notice.license for notice in row.notices] for row in results))
    ) == {
        notice: [license_id] if license_id else []
        for notice, license_id in cases.items()
    }


def test_reports_all_notice_spans_and_most_restrictive_category(corpus):
    text = f"\U0001f600 Under the MIT License. {LONG_TEXT} All rights reserved. All rights reserved."
    (row,) = scan_licenses(corpus([(None, text)])).collect()
    assert (row.category, row.coverage) == ("proprietary", 1.0)
    spans = [text[notice.start : notice.end] for notice in row.notices]
    assert spans == ["Under the MIT License", *["All rights reserved"] * 2]


@pytest.mark.parametrize("empty", [False, True])
def test_assigns_license_only_to_documents_with_a_notice(corpus, landings, empty):
    rows = (
        []
        if empty
        else EDGE_CASE_ROWS
        + sample_rows(landings["sf0.01"], "documents", "doc_id", "text")
    )
    expected = [
        (
            row[0],
            next(
                (
                    LICENSE_NOTICES[notice]
                    for notice in LICENSE_NOTICES
                    if notice in (row[1] or "")
                ),
                None,
            ),
        )
        for row in rows
    ]
    assert Counter(
        to_sorted_tuples(scan_licenses(corpus(rows)).select("doc_id", "license"))
    ) == Counter(expected)


def test_rejects_template_missing_its_keywords(corpus):
    with pytest.raises(ValueError, match="keys"):
        scan_licenses(
            corpus([]),
            [LicenseTemplate("Own", "permissive", "absent", "do as you like")],
        )
