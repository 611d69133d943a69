"""Test paragraph clustering against brute-force Jaccard similarity, and span removal on synthetic duplicates."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pressbox.llm.paragraphs import DedupConfig
from pressbox.llm.similar_paragraphs import build_unmatched_tiles, build_verified_edges
from pressbox.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from tests.brute_force import clusters
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import to_sorted_tuples


def jaccard(left, right):
    return len(left & right) / len(left | right)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_banding_meets_target_recall_with_max_rows_per_band():
    assert DedupConfig().banding() == (11, 4)
    assert 1 - (1 - 0.8**4) ** 11 >= 0.995 > 1 - (1 - 0.8**4) ** 10
    with pytest.raises(ValueError, match="recall"):
        DedupConfig(max_hashes=2).banding()


def test_clusters_match_connected_components_of_similar_pairs(corpus):
    rng, texts = random.Random(4), []
    for group_id in range(12):
        for _ in range(12):
            words = generate_text(f"family{group_id}", 100).split()
            for position in rng.sample(range(100), rng.randrange(5)):
                words[position] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    shingle_sets = list(map(shingles, texts))
    expected = clusters(
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )

    actual = defaultdict(list)
    spans_df = find_duplicate_spans(corpus(enumerate(texts)), tile_rows=3).where(
        "end - start = 100"
    )
    for doc_id, first_doc_id, removed in to_sorted_tuples(
        spans_df.select("doc_id", "first_doc_id", "removed")
    ):
        actual[first_doc_id].append(doc_id)
        assert removed == (doc_id != first_doc_id)
    assert sorted(actual.values()) == expected


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_large_bucket_links_similar_members_that_do_not_match_pivot(spark, tile_rows):
    rng = random.Random(6)
    shingle_sets = [
        {
            *range(40),
            *rng.sample(range(40, 75), rng.randrange(16)),
            *range(100 * i, 100 * i + i % 13),
        }
        for i in range(1, 121)
    ]
    members_df = spark.createDataFrame(
        [(0, digest, 0) for digest in range(120)],
        "bucket long, digest long, pivot long",
    )
    shingles_df = spark.createDataFrame(
        enumerate(map(sorted, shingle_sets)), "digest long, shingles array<long>"
    )
    expected = clusters(
        (a, b)
        for a, b in combinations(range(120), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    assert (
        clusters(
            to_sorted_tuples(
                build_verified_edges(members_df, shingles_df, 0.8, tile_rows)
            )
        )
        == expected
    )


def test_templates_with_varying_unique_shingle_counts_cluster_correctly(spark):
    rng, shingle_sets, expected = random.Random(8), [], []
    for bucket in range(60):
        templates = [
            {*range(30), *rng.sample(range(30, 42), rng.randrange(9))} for _ in range(4)
        ]
        digests = range(12 * bucket, 12 * bucket + 12)
        shingle_sets += [
            {
                *rng.choice(templates),
                *range(100 * (n + 1), 100 * (n + 1) + rng.randrange(10)),
            }
            for n in digests
        ]
        expected += [
            (a, b)
            for a, b in combinations(digests, 2)
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ]
    rows = [
        (digest // 12, digest, digest - digest % 12)
        for digest in range(len(shingle_sets))
    ]
    members_df = spark.createDataFrame(rows, "bucket long, digest long, pivot long")
    shingles_df = spark.createDataFrame(
        enumerate(map(sorted, shingle_sets)), "digest long, shingles array<long>"
    )
    assert clusters(
        to_sorted_tuples(
            build_verified_edges(members_df, shingles_df, 0.8, tile_rows=1)
        )
    ) == clusters(expected)


def test_tiling_scales_linearly_for_templated_paragraphs(spark):
    # Instances of the first template meet the similarity threshold; those of the second fall just below it.
    templates = [(range(50), 5), (range(4, 50), 10)] * 1000
    shingle_sets = [
        [*shared, *range(100 * i, 100 * i + n_unique)]
        for i, (shared, n_unique) in enumerate(templates, 1)
    ]
    shingles_df = spark.createDataFrame(
        enumerate(shingle_sets), "digest long, shingles array<long>"
    )
    unmatched_df = shingles_df.selectExpr("0L AS bucket", "digest", "true AS stray")
    assert (
        len(shingle_sets)
        <= build_unmatched_tiles(unmatched_df, shingles_df, 0.8, tile_rows=10).count()
        < 2 * len(shingle_sets)
    )


def test_removes_fifty_word_duplicate_at_any_offset_and_keeps_first_occurrence(corpus):
    rows = []
    for i in range(40):
        passage = generate_text(f"passage{i}", 50)
        rows.append(
            (i, f"{generate_text(f'a{i}', i)} {passage} {generate_text(f'b{i}', 70)}")
        )
        quoted = passage.upper().replace(". ", ".\n")
        rows.append((100 + i, f"{generate_text(f'c{i}', 90)} quote: {quoted} end"))
        rows.append(
            (
                200 + i,
                f"{generate_text(f'd{i}', 90)} {' '.join(passage.split()[:25])} {generate_text(i, 9)}",
            )
        )
    docs_df, texts = corpus(rows), dict(rows)
    for doc_id, text, n_spans, n_words, n_repeated_words in to_sorted_tuples(
        remove_duplicate_spans(docs_df, find_duplicate_spans(docs_df))
    ):
        assert (n_repeated_words >= 32) == (doc_id < 200)
        if 100 <= doc_id < 200:
            assert (text, n_spans, n_words) == (
                f"{generate_text(f'c{doc_id - 100}', 90)} quote: end",
                1,
                50,
            )
        else:
            assert (text, n_spans, n_words) == (texts[doc_id], 0, 0)


def test_span_removal_preserves_surrounding_lines(corpus):
    passage_a = generate_text("one", 40)
    passage_b = generate_text("two", 40)
    cases = {
        f"{passage_a}\nbetween\n{passage_b}\n{passage_a}": f"{passage_a}\nbetween\n{passage_b}",
        f"é first  line\n\n{passage_a}\nlast line ": "é first  line\n\nlast line ",
        f"{passage_b}\n{passage_a}": "",
        f"{passage_b}\nonly this": "only this",
    }
    docs_df = corpus(enumerate(cases))
    assert to_sorted_tuples(
        remove_duplicate_spans(docs_df, find_duplicate_spans(docs_df)).select(
            "doc_id", "text"
        )
    ) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (2**62 + 1, LONG_TEXT.split("\n")[-1])], []],
    ids=["odd", "empty"],
)
def test_removes_duplicate_text_only_from_later_documents(corpus, rows):
    docs_df = corpus(rows)
    later_duplicates = [(None, generate_text("twice", 80)), *rows[-1:]]
    expected = [
        (doc_id, "" if (doc_id, text) in later_duplicates else text or "")
        for doc_id, text in rows
    ]
    assert Counter(
        to_sorted_tuples(
            remove_duplicate_spans(docs_df, find_duplicate_spans(docs_df)).select(
                "doc_id", "text"
            )
        )
    ) == Counter(expected)
