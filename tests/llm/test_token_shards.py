"""Test wavelet matrices against NumPy arrays, and token shards against their input token IDs."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm.token_shards import Shard, TokenShards, write_token_shards
from pressbox.llm.wavelet import WaveletMatrix
from pressbox.runtime import session_settings
from tests.llm.support import EDGE_CASE_ROWS, id_order, generate_text, token_ids
from tests.support import to_sorted_tuples


@settings(deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.sampled_from([1, 2, 3, 256, 257, 100_000]),
    st.integers(0, 9),
)
def test_access_rank_and_select_match_numpy(size, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=size).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.ids().tolist() == matrix.access(np.arange(size)).tolist() == ids.tolist()
    )
    for token_id in [*ids[:3], vocab_size]:
        assert (
            matrix.places(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )
        for end in (0, size // 2, size, None):
            assert matrix.count(token_id, end) == np.count_nonzero(
                ids[:end] == token_id
            )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_documents_round_trip_in_id_order(spark, corpus, tmp_path, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_rows = (
            write_token_shards(corpus(rows), f"{tmp_path}/shards")
            .documents()
            .orderBy("start")
            .collect()
        )
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(token_ids(text))) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )


def test_queries_span_multiple_shards_after_directory_is_moved(spark, corpus, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(30)]
    write_token_shards(corpus(rows), f"{tmp_path}/written", shard_tokens=300)
    shards = TokenShards(
        spark, str((tmp_path / "written").rename(tmp_path / "moved here"))
    )
    tokens = [
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate(token_ids(text))
    ]
    counts = Counter(token for _, _, token in tokens)
    target_id = token_ids("the")[0]

    assert shards.manifest().count() > 5
    assert to_sorted_tuples(shards.count([1, target_id, 49_000])) == [
        (1, 30),
        (target_id, counts[target_id]),
        (49_000, 0),
    ]
    assert to_sorted_tuples(shards.occurrences(target_id)) == [
        (pos, *token[:2]) for pos, token in enumerate(tokens) if token[2] == target_id
    ]
    assert to_sorted_tuples(shards.tokens(250, 900)) == [
        (pos, tokens[pos][0], tokens[pos][2]) for pos in range(250, 900)
    ]


def test_rejects_overwrite_and_detects_corruption(corpus, tmp_path):
    docs_df = corpus([(1, generate_text(1, 500))])
    write_token_shards(docs_df, f"{tmp_path}/shards")
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, f"{tmp_path}/shards")

    (shard_path,) = tmp_path.glob("shards/*.wavelet")
    # Flip one bit to simulate corruption.
    content = bytearray(shard_path.read_bytes())
    content[len(content) // 2] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(str(shard_path))
