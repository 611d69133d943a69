"""Pack documents into training sequences with hierarchical best-fit bin packing (based on Ding et al., ICML 2024)."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pressbox.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    to_list_array,
    concat_ranges,
    split_at_boundaries,
    text_slices,
)
from pressbox.llm.documents import select_keyed_texts
from pressbox.llm.tokens import EOS_TOKEN_ID, broadcast_encoder
from pressbox.operators.joins import join_lookup
from pressbox.runtime import session_defaults
from pressbox.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACEMENT_SCHEMA = "sequence_id long, offset long, underfull long"


def pack_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Assign documents to sequences of at most ``capacity`` tokens, splitting only documents that exceed it.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (within the document),
    ``length``, ``ids_crc32`` (of the token IDs as little-endian 32-bit integers), ``sequence_id`` and ``offset``.

    All rows are packed, including duplicates and rows with null IDs. A null or empty text encodes to just the
    EOS token. A long text is split into chunks of ``capacity`` tokens plus a shorter remainder. Extra columns
    are ignored, and empty input returns an empty DataFrame.
    """
    return pack_items(
        _chunk_documents(docs, capacity, tokenizer_path, eos_token_id, with_ids=False),
        capacity,
    ).drop("item")


def build_packed_sequences(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents as in ``pack_documents`` and return the assembled token sequences.

    Each row has ``sequence_id``, its token ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks, which
    a trainer can use to mask cross-document attention.
    """
    chunks_df = _chunk_documents(
        docs, capacity, tokenizer_path, eos_token_id, with_ids=True
    )
    packed_df = chunks_df.join(
        pack_items(chunks_df.select("item", "length"), capacity), "item"
    )
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        flatten(sorted_chunks["ids"]).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def pack_items(
    items: DataFrame,
    capacity: int,
    group_items: int = 20_000,
    fan_in: int = 16,
    full_share: float = 0.98,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a unique numeric ``item`` and a ``length`` up to ``capacity``.

    Items are hash-partitioned into groups of about ``group_items``, and each group is packed with best-fit
    decreasing. Bins filled to at least ``full_share`` of capacity are final. The underfull bins of ``fan_in``
    groups become the items of a parent group and are packed again, repeating up to the root of the tree.

    Each group promotes at most ``group_items // fan_in`` bins, emptiest first, so task size is independent of
    input size. The remaining bins are finalized unchanged: best fit leaves at most one bin per group half
    empty, so the emptiest bins are the ones that can still be merged.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must be between 2 and group_items")
    limits = capacity, math.ceil(full_share * capacity), group_items // fan_in
    num_groups = max(1, math.ceil(items.count() / group_items))
    levels = [
        _pack_groups(
            items.withColumn("group", pmod(xxhash64("item"), lit(num_groups))), *limits
        )
    ]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / fan_in)
        underfull_df = levels[-1].where(col("underfull").isNotNull())
        parent_group = (col("group") % num_groups).alias("group")
        levels.append(
            _pack_groups(
                underfull_df.select(
                    "item", col("underfull").alias("length"), parent_group
                ),
                *limits,
            )
        )

    packed_df = levels.pop()
    for level_df in reversed(levels):
        merged_bins_df = packed_df.where(col("offset") > 0).select(
            "item", "sequence_id", "offset"
        )
        packed_df = join_lookup(
            level_df,
            merged_bins_df.toDF("sequence_id", "merged_id", "shift"),
            ["sequence_id"],
        ).withColumns(
            {
                "sequence_id": coalesce("merged_id", "sequence_id"),
                "offset": col("offset") + zeroifnull("shift"),
            }
        )
    return packed_df.select(*items.columns, "sequence_id", "offset")


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item in order to the fullest bin it fits. Return each item's bin ID (the bin's first item) and offset."""
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        index = bisect_left(open_bins, (length, 0))
        free_space, first_item = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, item)
        )
        bin_ids.append(first_item)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, first_item))
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _pack_groups(
    items: DataFrame, capacity: int, min_full_length: int, max_promoted_bins: int
) -> DataFrame:
    """Pack each group. A bin is identified by its first item, whose ``underfull`` holds the bin's length if it is promoted."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_lengths = np.bincount(bin_ids, lengths, len(group)).astype(np.int64)
        underfull_bins = np.flatnonzero(
            (bin_lengths > 0) & (bin_lengths < min_full_length)
        )
        is_final = np.ones(len(group), bool)
        is_final[
            underfull_bins[
                np.argsort(bin_lengths[underfull_bins], kind="stable")[
                    :max_promoted_bins
                ]
            ]
        ] = False
        return (
            group.append_column("sequence_id", group["item"].take(bin_ids))
            .append_column("offset", pa.array(offsets))
            .append_column("underfull", pa.array(bin_lengths, mask=is_final))
        )

    schema = StructType(
        [*items.schema.toNullable(), *StructType.fromDDL(PLACEMENT_SCHEMA)]
    )
    return materialize(items.groupBy("group").applyInArrow(pack_group, schema))


def _chunk_documents(
    docs: DataFrame,
    capacity: int,
    tokenizer_path: str | None,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_token_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, doc_bounds = get_encoder().encode(batch["text"])
            chunk_counts = -(-np.diff(doc_bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_bounds = np.append(
                doc_bounds[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_bounds),
                "ids_crc32": pa.array(
                    map(
                        crc32,
                        split_at_boundaries(
                            token_ids.astype("<u4", copy=False), chunk_bounds
                        ),
                    ),
                    pa.int64(),
                ),
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(token_ids.view(np.int32), chunk_bounds)}
                    if with_ids
                    else {}
                )
            )

    schema = f"{CHUNK_SCHEMA}, ids array<int>" if with_ids else CHUNK_SCHEMA
    chunks_df = (
        select_keyed_texts(docs).drop("text_hash").mapInArrow(chunk_batches, schema)
    )
    # Materialize so that texts are tokenized only once and item IDs stay stable across task retries.
    with session_defaults(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        return materialize(chunks_df.withColumn("item", monotonically_increasing_id()))
