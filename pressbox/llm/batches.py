"""Helpers for processing partitions as Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Intermediate arrays take about 30 times the size of the input text, so this keeps worker memory near 100 MB.
MAX_SLICE_BYTES = 2 << 20
# By default Spark sends batches of up to 64 MB, and both the JVM and the Python worker hold several copies.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7900k"}


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose item sizes sum to at most ``max_size``. An oversized item gets its own range."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_ranges(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of whole texts totalling at most ``max_bytes``. An oversized text gets its own range."""
    return split_ranges_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice each batch into the ranges that ``iter_text_ranges`` yields for its ``text`` column."""
    for batch in batches:
        for start, end in iter_text_ranges(batch["text"], max_bytes):
            yield batch[start:end]


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Split every partition with ``text_slices`` and apply ``func`` to each slice."""
    return df.mapInArrow(lambda batches: map(func, text_slices(batches)), schema)


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the row offsets of the group boundaries.

    Intended for millions of small groups, where the overhead of one call per group would dominate. The
    key must be numeric, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            boundaries = find_run_boundaries(batch[key].to_numpy())
            pending = [batch[boundaries[-2] :]]
            if len(boundaries) > 2:
                yield func(batch[: boundaries[-2]], boundaries[:-1])
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def split_at_boundaries(values: np.ndarray, boundaries: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into the slices between consecutive boundaries."""
    return [values[start:end] for start, end in pairwise(boundaries.tolist())]


def to_list_array(
    values: np.ndarray | pa.Array, boundaries: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from the slices of ``values`` between consecutive boundaries."""
    return pa.ListArray.from_arrays(pa.array(boundaries, pa.int32()), values)
