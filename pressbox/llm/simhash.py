"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016)."""

from collections.abc import Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, xxhash64
from xxhash import xxh64_digest

from pressbox.llm.batches import map_group_batches, map_text_batches
from pressbox.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    build_document_key,
    keep_documents,
    select_keyed_texts,
)
from pressbox.operators.components import find_component_roots, connected_components
from pressbox.operators.joins import join_lookup
from pressbox.runtime import union_all
from pressbox.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Largest batch of shingles that cannot overflow a uint16 counter.
SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer),
    ``component_id`` (the smallest id in the component), ``kept`` and ``text_hash``.

    Fingerprints are deduplicated first, then hashed into one table per mask from ``build_covering_masks``,
    which guarantees no false negatives. Buckets larger than ``bucket_rows`` are split recursively on their
    unmasked bits, which preserves that guarantee. Tasks compare fingerprints within each bucket and return
    only a spanning forest of the matches.

    Null texts and texts without words have fingerprint zero and are matched like any other. Long texts are
    not truncated. Rows with the same id and text get the same result; ``text_hash`` breaks ties between
    different texts with the same id. A null id is kept only if its component has no non-null id. Other
    columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 6 or bucket_rows < 2**max_distance:
        raise ValueError(
            "shingles need a word, max_distance is 0 to 6, and bucket_rows at least 2 ** max_distance"
        )
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    fingerprints = materialize(
        map_text_batches(
            select_keyed_texts(docs),
            fingerprint_fn,
            f"{DOCUMENT_KEY_SCHEMA}, fingerprint long",
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(build_document_key()).alias("first")
        )
    )

    members = assign_bounded_buckets(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_rows
    )
    edges = map_group_batches(
        members,
        "bucket",
        partial(_build_spanning_forest, max_distance=max_distance),
        "left long, right long",
    )
    labels = connected_components(edges).toDF("fingerprint", "component")

    labelled = join_lookup(distinct_fingerprints, labels, ["fingerprint"])
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = join_lookup(
        labelled, representatives, ["component"], "inner"
    ).select("fingerprint", "leader")
    return join_lookup(
        fingerprints, representative_lookup, ["fingerprint"], "inner"
    ).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (build_document_key() == col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return keep_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance).where("kept")
    )


def build_covering_masks(free_bits: Sequence[int], max_distance: int) -> list[int]:
    """Build masks over ``free_bits`` such that any ``max_distance`` of those bits are all excluded by some mask.

    Each bit is assigned a nonzero binary vector of length ``max_distance + 1``. The mask for a nonzero vector
    ``v`` contains the bits whose vector has an odd dot product with ``v``. Since ``max_distance`` vectors cannot
    span the space, some ``v`` is orthogonal to all of them. Vectors are assigned round-robin to balance mask sizes.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    if len(free_bits) < len(vectors):
        # Too few bits to use every vector. Unit vectors still span the space, so no mask is empty.
        bit_vectors = [
            (bit, 1 << i % (max_distance + 1)) for i, bit in enumerate(free_bits)
        ]
    return [
        sum(1 << bit for bit, vector in bit_vectors if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as 8 big-endian bytes. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(bit_votes > 0).tobytes()


def _fingerprint_batch(docs: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    fingerprints = b"".join(
        compute_simhash(text, shingle_words)
        for text in docs["text"].cast(pa.large_binary()).to_pylist()
    )
    return docs.select(DOCUMENT_KEY_COLUMNS).append_column(
        "fingerprint", pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))
    )


def assign_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets of at most ``bucket_rows`` rows.

    Every pair within ``max_distance`` shares at least one bucket.
    """
    members = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    bounded_dfs = []
    while masks:
        members = members.withColumn(
            "mask", explode(_refine_masks(masks, max_distance))
        )
        members = members.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        oversized_buckets = materialize(
            members.groupBy("mask", "bucket").count().where(col("count") > bucket_rows)
        )
        # Safe to collect: the possible masks per level depend only on the distance, not on the number of oversized buckets.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        bounded_dfs.append(
            members.join(oversized_buckets, ["mask", "bucket"], "anti")
            if masks
            else members
        )
        members = members.join(oversized_buckets, ["mask", "bucket"], "semi")
    return union_all(bounded_dfs).select("bucket", "fingerprint")


def _refine_masks(masks: Sequence[int], max_distance: int) -> Column:
    """Return an array of the row's ``mask`` (one of ``masks``) ORed with each covering mask of its free bits."""
    map_entries = []
    for mask in masks:
        free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        refined_masks = (
            np.array(build_covering_masks(free_bits, max_distance), np.uint64).view(
                np.int64
            )
            | mask
        )
        map_entries += [
            lit(mask).cast("long"),
            lit(refined_masks.tolist()).cast("array<long>"),
        ]
    return create_map(*map_entries)[col("mask")]


def _build_spanning_forest(
    members: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges linking each fingerprint to the root of its connected component within its bucket."""
    fingerprints = members["fingerprint"].to_numpy()
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    row_indices = np.arange(len(fingerprints))
    left = []
    right = []
    for offset in range(1, np.diff(bounds).max() + 1):
        row_indices = row_indices[row_indices + offset < bucket_ends[row_indices]]
        matches = row_indices[
            np.bitwise_count(
                (fingerprints[row_indices] ^ fingerprints[row_indices + offset]).view(
                    np.uint64
                )
            )
            <= max_distance
        ]
        left.append(matches)
        right.append(matches + offset)
    roots = find_component_roots(
        np.concatenate(left), np.concatenate(right), len(fingerprints)
    )
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"left": fingerprints[roots[is_non_root]], "right": fingerprints[is_non_root]}
    )
