"""Test token IDs against the ``tokenizers`` library, and packed sequences against their source documents."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm.batches import split_at_boundaries
from pressbox.llm.packing import (
    pack_best_fit,
    pack_documents,
    pack_items,
    build_packed_sequences,
)
from pressbox.llm.tokens import DocumentEncoder
from tests.llm.support import EDGE_CASE_ROWS, sample_rows, token_ids, get_tokenizer_path
from tests.support import to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"aJsΣİ1 \n\t.,!'<|̸̌ \x1c\x85",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "'S",
    "the",
]


@cache
def encoder(name):
    return DocumentEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))


def sequence_sizes(packed_df, capacity):
    """Return the sequence sizes, asserting that each sequence is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return [sum(chunks[-1]) for chunks in sequences.values()]


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        for chunk_index, start in enumerate(range(0, len(token_ids(text)), capacity)):
            yield doc_id, chunk_index, start, tuple(
                token_ids(text)[start : start + capacity]
            )


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(name, wordwise, texts):
    assert encoder(name).wordwise == wordwise
    actual = [
        ids.tolist()
        for ids in split_at_boundaries(*encoder(name).encode(pa.array(texts)))
    ]
    assert actual == [token_ids(text, name) for text in texts]


def test_encoder_cache_stays_bounded_for_text_without_spaces(monkeypatch):
    monkeypatch.setattr("pressbox.llm.tokens.REMEMBERED_BYTES", 20_000)
    for i in range(30):
        text = "字" * (500 + i)
        assert encoder("word_bpe_49k.json").encode(pa.array([text]))[
            0
        ].tolist() == token_ids(text)
    assert len(encoder("word_bpe_49k.json").known) < 6


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bins, offsets = pack_best_fit([7, 6, 3, 3, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 9])


@pytest.mark.parametrize("table", ["odd", "sample", "empty"])
def test_packs_every_token_once_with_near_optimal_sequence_count(
    corpus, landings, table
):
    sample = sample_rows(landings["sf0.01"], "documents", "doc_id", "text")
    rows = {"odd": EDGE_CASE_ROWS, "sample": sample, "empty": []}[table]
    packed_df = pack_documents(corpus(rows))
    expected = [
        (*chunk_key, len(ids), crc32(np.array(ids, "<u4")))
        for *chunk_key, ids in reference_chunks(rows, 4096)
    ]
    assert Counter(
        to_sorted_tuples(packed_df.drop("sequence_id", "offset"))
    ) == Counter(expected)
    sizes = sequence_sizes(packed_df, 4096)
    assert len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


def test_sequences_contain_token_ids_of_their_chunks(corpus):
    rows = [*EDGE_CASE_ROWS[:-1], (30, "a " * 63), (31, "a " * 64)]
    actual = [
        (doc_id, tuple(sequence.ids[start:end]))
        for sequence in build_packed_sequences(corpus(rows), 64).collect()
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, len(sequence.ids)])
        )
    ]
    assert Counter(actual) == Counter(
        (doc_id, ids) for doc_id, _, _, ids in reference_chunks(rows, 64)
    )


def test_tree_merge_combines_underfilled_bins_across_groups(spark):
    rng = random.Random(2)
    lengths = [rng.randrange(1, 60) for _ in range(2000)]
    items_df = spark.createDataFrame(enumerate(lengths), "item long, length long")
    packed_df = pack_items(items_df, 1000, group_items=40, fan_in=4)
    assert to_sorted_tuples(packed_df.select("item", "length")) == list(
        enumerate(lengths)
    )
    unmerged_df = pack_items(items_df, 1000, group_items=40, fan_in=4, full_share=0)
    sizes = sorted(sequence_sizes(packed_df, 1000))
    assert sizes[0] + sizes[1] > 1000 and len(sizes) < 0.8 * len(
        sequence_sizes(unmerged_df, 1000)
    )
