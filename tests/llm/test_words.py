"""Test vectorised word splitting and hashing against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm.batches import (
    map_group_batches,
    split_ranges_by_size,
    split_at_boundaries,
)
from pressbox.llm.words import (
    ALPHANUMERIC_BYTES,
    compute_ngram_hashes,
    split_lowercase_words,
    mix_bits,
)
from pressbox.runtime import session_settings
from tests.support import to_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB1 \n.é\U0001f600\x00", max_size=12), min_size=1, max_size=5))
def test_words_do_not_cross_text_boundaries(texts):
    words = split_lowercase_words(pa.array(["skipped", *texts])[1:], ALPHANUMERIC_BYTES)
    actual = [
        words.vocabulary.take(codes).to_pylist()
        for codes in split_at_boundaries(words.codes, words.bounds)
    ]
    assert actual == [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 9))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(words, ngram_size):
    hashes = compute_ngram_hashes(
        mix_bits(np.array(words, np.uint64)), ngram_size
    ).tolist()
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_oversized_item_gets_its_own_range():
    assert list(split_ranges_by_size(np.array([2, 2, 9, 0, 3, 2]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_groups_are_not_split_across_batches(spark):
    def compute_group_sizes(batch, bounds):
        return pa.record_batch(
            {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_sorted_tuples(
            map_group_batches(df, "key", compute_group_sizes, "key long, size long")
        ) == [(n, 2 * n + 1) for n in range(20)]
