"""An exact similarity join for strings within edit distance 2, without comparing all pairs in a block.

Each string is split into five segments. Two edits affect at most two of them, so the other three appear
unchanged, at nearly the same offsets, in every matching string. Each side hashes its possible segment
triples into signatures, which serve as the join key, so edit distance is only computed for pairs that
already share three fifths of their text. This extends the pigeonhole filter of Pass-Join (Li et al., VLDB 2011).
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5

# The indexes of the two edited segments, then the offsets of the text between them and of the text after them.
EditPattern = tuple[int, int, int, int]


def find_fuzzy_matches(
    probes: DataFrame, reference: DataFrame, block_col: str, text_col: str
) -> DataFrame:
    """Return the distinct pairs of probe and reference strings with the same blocking key and at most two edits.

    The output has ``block_col``, ``text_col`` (from the probe), ``match`` and ``edits``, counted in code points.
    Null blocking keys and null or empty strings never match.
    """
    unshifted_patterns = [
        (first, second, 0, 0) for first, second in combinations(range(NUM_SEGMENTS), 2)
    ]
    probe_signatures = _build_signatures(
        probes, block_col, text_col, _enumerate_edit_patterns()
    )
    ref_signatures = _build_signatures(
        reference, block_col, text_col, unshifted_patterns
    ).withColumnRenamed(text_col, "match")
    # Force a sort-merge join: the planner's size estimate ignores the signature explosion and could pick a broadcast.
    candidates = probe_signatures.join(
        ref_signatures.hint("merge"), ["signature", block_col]
    )
    distances = candidates.select(
        block_col,
        text_col,
        "match",
        levenshtein(text_col, "match", MAX_EDIT_DISTANCE).alias("edits"),
    )
    return distances.where(col("edits") >= 0).distinct()


def _enumerate_edit_patterns() -> list[EditPattern]:
    """List all edit patterns: both edits within two adjacent segments, or one in each of two non-adjacent segments."""
    patterns = []
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            patterns += [
                (first, second, 0, delta)
                for delta in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
            ]
        else:
            patterns += [
                (first, second, delta1, delta1 + delta2)
                for delta1, delta2 in product((-1, 0, 1), repeat=2)
            ]
    return patterns


def _build_signatures(
    df: DataFrame, block_col: str, text_col: str, patterns: Sequence[EditPattern]
) -> DataFrame:
    texts = (
        df.where(col(block_col).isNotNull() & (col(text_col) != ""))
        .select(block_col, text_col)
        .distinct()
    )
    # An explicit partition count stops Spark from coalescing partitions based on their small size before the explode.
    texts = texts.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        text_col,
        block_col,
    )
    pattern_array = expr(f"array({', '.join(map(str, patterns))})")
    exploded = texts.select(
        "*", inline(pattern_array).alias("first", "second", "shift", "growth")
    )
    first, second, shift, length_delta = map(
        col, ("first", "second", "shift", "growth")
    )
    ref_length = length(text_col) - length_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * ref_length / NUM_SEGMENTS).cast("int")

    unedited_parts = (
        substr(text_col, lit(1), segment_start(first)),
        substr(
            text_col,
            segment_start(first + 1) + shift + 1,
            segment_start(second) - segment_start(first + 1),
        ),
        substr(text_col, segment_start(second + 1) + length_delta + 1),
    )
    return exploded.select(
        block_col,
        text_col,
        xxhash64(ref_length, first, second, *unedited_parts).alias("signature"),
    )
