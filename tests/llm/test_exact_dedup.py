"""Test exact deduplication against an in-memory grouping by whitespace-normalized text."""

import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import substring

from pressbox.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pressbox.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, id_order
from tests.support import executed_plan, to_sorted_tuples

WHITESPACE_VARIANT_ROWS = [
    (20, "a b"),
    (21, "a \t\n\x0b\x0c\rb"),
    (22, "a\nb"),
    (23, "a b "),
    (24, "a b"),
    (25, "A b"),
    (26, "\n"),
]


def first_letter(text):
    return substring(text, 1, 1)


def assert_duplicate_groups(result_df, rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, min(ids, key=id_order), len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(sorted(ids, key=id_order))
    ]
    assert Counter(
        to_sorted_tuples(result_df.select("doc_id", "keep_id", "group_size", "kept"))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + WHITESPACE_VARIANT_ROWS, []], ids=["odd", "empty"]
)
def test_keeps_smallest_id_per_duplicate_group(corpus, rows):
    assert_duplicate_groups(find_exact_duplicates(corpus(rows)), rows)


@pytest.mark.parametrize(("fan_in", "merges"), [(2, 4), (4, 2), (16, 1)])
def test_tree_merge_uses_sort_aggregates_without_python_udfs(corpus, fan_in, merges):
    rows = [(i, "hot" if i % 3 == 0 else str(i % 50)) for i in range(300)]
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(executed_plan(df))
        return materialize(df)

    with patch("pressbox.llm.exact_dedup.materialize", capture_plan_and_materialize):
        result_df = find_exact_duplicates(corpus(rows, partitions=11), fan_in)
    plan = "".join([*plans, executed_plan(result_df)])
    assert plan.count("SortAggregate") == 2 * merges and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert_duplicate_groups(result_df, rows)


def test_digest_collisions_do_not_merge_distinct_texts(corpus):
    rows = [(1, "ab"), (2, "ac"), (3, "ab"), (4, "abc")]
    assert_duplicate_groups(
        find_exact_duplicates(corpus(rows), digest=first_letter, compare_texts=False),
        rows,
    )


def test_byte_comparison_resolves_digest_length_and_checksum_collisions(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        *WHITESPACE_VARIANT_ROWS,
        *((100 + i, f"a{i % 7}{' ' * (1 + i % 2)}") for i in range(40)),
    ]
    result_df = find_exact_duplicates(
        corpus(rows, partitions=5), fan_in=2, digest=first_letter, checksum=first_letter
    )
    assert_duplicate_groups(result_df, rows)


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_text(corpus):
    docs = corpus(EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert (
        deduplicated_df.schema == docs.schema
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    assert [
        doc_id for doc_id, in to_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [None, -7, 1, 3, 4, 5, 6, 6, 2**62]
