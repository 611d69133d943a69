"""Exact Jaccard verification of MinHash LSH candidate paragraphs, without materializing every pair in a bucket."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pressbox.llm.batches import map_group_batches
from pressbox.operators.joins import join_lookup
from pressbox.runtime import union_all
from pressbox.sources.scratch import materialize

# Approximate number of paragraphs on each side of a comparison tile.
TILE_ROWS = 200


def find_lsh_candidates(paragraphs: DataFrame) -> DataFrame:
    """Return ``bucket``, ``digest`` and ``pivot`` for each member of an LSH bucket with multiple distinct paragraphs.

    Buckets come from the ``bands`` column. The pivot is the most frequent paragraph in the bucket, with ties
    going to the shortest, because it is the most likely source of the others.
    """
    pivot_score = count("*") + 1 / first(col("end") - col("start"))
    distinct_paragraphs = paragraphs.groupBy("digest").agg(
        first("bands").alias("bands"), pivot_score.alias("claim")
    )
    bucketed = distinct_paragraphs.select(
        explode("bands").alias("bucket"), "digest", "claim"
    )
    buckets = bucketed.groupBy("bucket").agg(
        count("*").alias("n"), max_by("digest", "claim").alias("pivot")
    )
    return join_lookup(
        bucketed.drop("claim"), buckets.where("n > 1").drop("n"), ["bucket"], "inner"
    )


def build_verified_edges(
    candidates: DataFrame,
    shingles: DataFrame,
    similarity: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Build edges (``left``, ``right``) connecting candidates in a bucket whose Jaccard similarity meets the threshold.

    Each candidate is first compared with its bucket's pivot, which resolves pairs and large groups of near
    duplicates in linear time. Candidates that do not match the pivot are flagged ``stray`` and compared further
    in the bounded-size tiles from ``build_unmatched_tiles``, each of which returns only a spanning forest.
    """
    candidates = candidates.where(col("digest") != col("pivot"))
    pairs = join_lookup(
        candidates.select("digest", "pivot").distinct(), shingles, ["digest"], "inner"
    )
    pairs = join_lookup(pairs, shingles.toDF("pivot", "theirs"), ["pivot"], "inner")
    intersection_size = F.size(array_intersect("shingles", "theirs"))
    is_similar = (
        intersection_size / (F.size("shingles") + F.size("theirs") - intersection_size)
        >= similarity
    )
    flagged_candidates = join_lookup(
        candidates,
        pairs.select("digest", "pivot", (~is_similar).alias("stray")),
        ["digest", "pivot"],
        "inner",
    )
    flagged_candidates = materialize(flagged_candidates)

    tiles = join_lookup(
        build_unmatched_tiles(flagged_candidates, shingles, similarity, tile_rows),
        shingles,
        ["digest"],
        "inner",
    )
    tile_edges = map_group_batches(
        tiles,
        "tile",
        partial(_build_spanning_forests, similarity=similarity),
        "left long, right long",
    )
    pivot_edges = flagged_candidates.where(~col("stray")).select(
        col("pivot").alias("left"), col("digest").alias("right")
    )
    return pivot_edges.union(tile_edges).distinct()


def build_unmatched_tiles(
    flagged_candidates: DataFrame,
    shingles: DataFrame,
    similarity: float,
    tile_rows: int,
) -> DataFrame:
    """Build the comparison tiles needed for candidates that did not match their bucket's pivot.

    Returns ``digest``, ``tile`` and ``probes``, which is true for rows on the probe side.

    A shingle unique to one paragraph can only lower its similarity to others. Among paragraphs that differ
    only in unique shingles, such as instances of one template, the shortest is therefore the best match for
    any other paragraph. Also, the shorter of two similar paragraphs has few enough unique shingles that it
    would match a same-sized instance of its own template. A paragraph that meets both conditions is an anchor.
    Any two similar members are connected through anchors, so members are compared only with anchors. Each
    template has at most one anchor per bucket, however many instances it has.
    """
    size, common = col("size"), col("common")
    eligible_profiles = _compute_shingle_profiles(shingles).where(
        common / size >= similarity
    )
    members = materialize(
        join_lookup(
            flagged_candidates.select("bucket", "digest", "stray"),
            eligible_profiles,
            ["digest"],
            "inner",
        )
    )
    by_template = members.where(common / (2 * size - common) >= similarity).groupBy(
        "bucket", "form"
    )
    shortest = F.min(struct("size", "digest", "stray")).alias("anchor")
    anchors = materialize(
        by_template.agg(shortest).select("bucket", "anchor.digest", "anchor.stray")
    )

    def assign_to_grid(rows: DataFrame, grid_index: int, is_probe: bool) -> DataFrame:
        return rows.select(
            "digest",
            xxhash64("bucket", lit(grid_index)).alias("grid"),
            lit(is_probe).alias("probes"),
        )

    # Skip pairs where both members match the pivot, since they are already connected through it.
    grid_assignments = [
        assign_to_grid(anchors.where("stray"), 0, True),
        assign_to_grid(members, 0, False),
    ]
    grid_assignments += [
        assign_to_grid(members.where("stray"), 1, True),
        assign_to_grid(anchors.where("NOT stray"), 1, False),
    ]
    return _split_grids_into_tiles(union_all(grid_assignments), tile_rows)


def _compute_shingle_profiles(shingles: DataFrame) -> DataFrame:
    """Compute each paragraph's shingle count (``size``), shared shingle count (``common``) and shared shingle hash (``form``)."""
    exploded = shingles.select("digest", explode("shingles").alias("shingle"))
    shingle_counts = exploded.groupBy("shingle").agg(
        count("*").alias("n"), F.max("digest").alias("digest")
    )
    # Add shingles unique to one paragraph again with a negative sign, so they cancel out of the sum and the XOR hash.
    signed = union_all(
        [
            exploded.withColumn("sign", lit(1)),
            shingle_counts.where("n = 1").withColumn("sign", lit(-1)),
        ]
    )
    return signed.groupBy("digest").agg(
        count_if(col("sign") > 0).alias("size"),
        F.sum("sign").alias("common"),
        bit_xor(xxhash64("shingle")).alias("form"),
    )


def _split_grids_into_tiles(grid_assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each ``grid`` into tiles, with probe blocks as rows and non-probe blocks as columns."""
    grid_sizes = grid_assignments.groupBy("grid").agg(
        ceil(count_if("probes") / tile_rows).alias("n_rows"),
        ceil(count_if(~col("probes")) / tile_rows).alias("n_columns"),
        (F.min("digest") != F.max("digest")).alias("several"),
    )
    with_grid_sizes = join_lookup(
        grid_assignments,
        grid_sizes.where("n_rows > 0 AND n_columns > 0 AND several"),
        ["grid"],
        "inner",
    )
    replication_factor = when(col("probes"), col("n_columns")).otherwise(col("n_rows"))
    replicated = with_grid_sizes.withColumn(
        "block", explode(sequence(lit(0).cast("long"), replication_factor - 1))
    )
    probe_tile = xxhash64("grid", pmod("digest", "n_rows"), "block")
    non_probe_tile = xxhash64("grid", "block", pmod("digest", "n_columns"))
    return replicated.select(
        "digest",
        when(col("probes"), probe_tile).otherwise(non_probe_tile).alias("tile"),
        "probes",
    )


def _build_spanning_forests(
    rows: pa.RecordBatch, bounds: np.ndarray, similarity: float
) -> pa.RecordBatch:
    digests = rows["digest"].to_numpy()
    is_probe = rows["probes"].to_numpy(zero_copy_only=False)
    shingles = rows["shingles"].values.to_numpy()
    offsets = rows["shingles"].offsets.to_numpy()
    roots = np.arange(len(rows))
    for start, end in pairwise(bounds.tolist()):
        distinct_shingles, codes = np.unique(
            shingles[offsets[start] : offsets[end]], return_inverse=True
        )
        tile_offsets = offsets[start : end + 1] - offsets[start]
        tile_roots = roots[start:end]
        sizes = np.diff(tile_offsets)
        for probe in np.flatnonzero(is_probe[start:end]):
            in_probe = np.zeros(len(distinct_shingles), np.int32)
            in_probe[codes[tile_offsets[probe] : tile_offsets[probe + 1]]] = 1
            intersection_sizes = np.add.reduceat(in_probe[codes], tile_offsets[:-1])
            matched_roots = tile_roots[
                intersection_sizes / (sizes + sizes[probe] - intersection_sizes)
                >= similarity
            ]
            tile_roots[np.isin(tile_roots, matched_roots)] = matched_roots.min()
    is_non_root = digests[roots] != digests
    return pa.record_batch(
        {"left": digests[roots[is_non_root]], "right": digests[is_non_root]}
    )
