"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pressbox.llm.simhash import (
    assign_bounded_buckets,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.brute_force import clusters
from tests.llm.support import EDGE_CASE_ROWS, id_order, generate_text, sample_rows
from tests.support import to_sorted_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def assert_simhash_groups(actual_df, rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    expected = []
    for cluster in clusters(
        (a, b)
        for a in distinct_fingerprints
        for b in distinct_fingerprints
        if (a ^ b).bit_count() <= 2
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in cluster
        ]
        expected += [
            (*member, min((doc_id for doc_id, _ in members), key=id_order))
            for member in members
        ]
    rows = to_sorted_tuples(actual_df.select("doc_id", "fingerprint", "component_id"))
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ) == Counter(expected)


def make_near_duplicate_chain(count):
    """Yield documents that each differ from the previous one by a word, so the first and last are dissimilar."""
    words = generate_text("drift", 600).split()
    for i in range(count):
        words[i * 7 % len(words)] = f"changed{i}"
        yield 100 + i, " ".join(words)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *make_near_duplicate_chain(80)], []],
    ids=["odd", "empty"],
)
def test_clusters_match_brute_force(corpus, rows):
    assert_simhash_groups(find_near_duplicates(corpus(rows)), rows)


def test_sample_clusters_match_brute_force_with_small_buckets(corpus, landings):
    rows = sample_rows(landings["sf0.01"], "documents", "doc_id", "text")
    rows += [(-doc_id, text) for doc_id, text in make_near_duplicate_chain(80)]
    assert_simhash_groups(find_near_duplicates(corpus(rows), bucket_rows=4), rows)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("width", [64, 27, 12, 5, 4])
def test_masks_are_nonzero_and_cover_all_bit_flips_within_distance(distance, width):
    masks = build_covering_masks(range(width), distance)
    assert len(masks) == 2 ** (distance + 1) - 1 and all(masks)
    for flipped_bits in combinations(range(width), distance):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_near_duplicate_pairs(spark):
    rng = random.Random(5)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(30), rng.randrange(4)))
        for _ in range(900)
    }
    assignments = to_sorted_tuples(
        assign_bounded_buckets(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), 2, 16
        )
    )
    assert max(Counter(bucket for bucket, _ in set(assignments)).values()) <= 16
    buckets = {fingerprint: set() for fingerprint in fingerprints}
    for bucket, fingerprint in assignments:
        buckets[fingerprint].add(bucket)
    assert all(
        buckets[a] & buckets[b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 2
    )


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(corpus):
    docs_df = corpus(EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.schema == docs_df.schema
        and deduplicated_df.exceptAll(docs_df).isEmpty()
    )
    assert [
        doc_id for doc_id, in to_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [None, -7, 1, 4, 5, 6, 6, 2**62]
