"""Deterministic deduplication that keeps one whole row per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from pressbox.functions.values import count_non_null, named
from pressbox.operators.columns import get_existing_columns
from pressbox.operators.joins import join_lookup
from pressbox.runtime import COUNTING_SETTINGS, session_defaults
from pressbox.sources.scratch import materialize

RECORD_ID_COLUMN = "record_id"
# The Bloom filter has at most 2^20 64-bit words, which bounds its broadcast size. Each key sets three bits in one word.
WORD_BITS, PLACE_BITS, PLACES = 20, 6, 3


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task therefore emits
    at most one row per key, so a key with billions of duplicates costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def build_duplicate_key_filter(
    rows: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once. Only key hashes are shuffled."""
    duplicate_hashes = (
        rows.groupBy(_hash_key(key).alias("hash")).count().where(col("count") > 1)
    )
    word_index, bit_mask = _bloom_filter_position(col("hash"))
    return duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[Column | str], bloom_filter: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and duplicate candidates, without shuffling either.

    All rows of a key end up in the same output. The candidates include a few false positives, and more as tens of
    millions of duplicate keys saturate the filter. The input is read several times, so it must be deterministic.

    Args:
        bloom_filter: The result of ``build_duplicate_key_filter`` for these rows. By default it is computed
            eagerly, once for all uses of the outputs.
    """
    if bloom_filter is None:
        with session_defaults(rows.sparkSession, COUNTING_SETTINGS):
            bloom_filter = materialize(build_duplicate_key_filter(rows, key))
    word_index, bit_mask = _bloom_filter_position(_hash_key(key))
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.where(~is_candidate).drop("_word", "_bits"), probed.where(
        is_candidate
    ).drop("_word", "_bits")


def _hash_key(key: Sequence[Column | str]) -> Column:
    return shiftrightunsigned(xxhash64(*key), 64 - WORD_BITS - PLACES * PLACE_BITS)


def _bloom_filter_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key hash."""
    bit_mask = lit(0).cast("long")
    for i in range(PLACES):
        bit_index = shiftright(key_hash, i * PLACE_BITS).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return shiftright(key_hash, PLACES * PLACE_BITS), bit_mask


def latest_first_order(rows: DataFrame) -> Column:
    """Return a sort expression that orders records from latest to oldest.

    Extracts without ``record_id`` have no arrival order. They are sorted by row hash instead, so that
    the checks, the write and any retried task all keep the same row.
    """
    return _row_hash(rows).desc()


def with_record_id(rows: DataFrame) -> DataFrame:
    """Add the ``record_id`` that ``latest_first_order`` sorts by, if the column is missing."""
    return rows.withColumn(RECORD_ID_COLUMN, _row_hash(rows))


def _row_hash(rows: DataFrame) -> Column:
    if RECORD_ID_COLUMN in rows.columns:
        return col(RECORD_ID_COLUMN)
    return xxhash64(to_json(struct(*map(named, rows.columns))))


def deduplicate_latest(
    rows: DataFrame, key: Sequence[str], wide: bool = False
) -> DataFrame:
    """Return the latest record for each key.

    Set ``wide`` when keeping many columns. It runs an extra job over the keys first, so that only
    duplicate candidates are sorted and shuffled.
    """
    if wide:
        unique_rows, duplicate_candidates = split_duplicate_candidates(rows, key)
        return unique_rows.union(deduplicate_latest(duplicate_candidates, key))
    return keep_first_per_key(rows, key, [latest_first_order(rows)])


def deduplicate_most_complete(
    rows: DataFrame, key: Sequence[str], scored: Iterable[str]
) -> DataFrame:
    """Return the row with the most non-null ``scored`` columns for each key. Ties go to the latest record."""
    return keep_first_per_key(
        rows,
        key,
        [
            count_non_null(get_existing_columns(rows, scored)).desc(),
            latest_first_order(rows),
        ],
    )


def drop_duplicate_deliveries(rows: DataFrame, wide: bool = False) -> DataFrame:
    """Drop redelivered records. Rows of a season that share a ``record_id`` are assumed to be identical.

    Without ``record_id``, rows are compared on all columns. See ``deduplicate_latest`` for ``wide``.
    """
    return (
        deduplicate_latest(rows, ["season", RECORD_ID_COLUMN], wide)
        if RECORD_ID_COLUMN in rows.columns
        else rows.distinct()
    )


def filter_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is non-null and duplicated. Only the key columns are read to find duplicates."""
    duplicate_keys = rows.groupBy(*key).count().where(col("count") > 1)
    return join_lookup(rows, duplicate_keys.drop("count"), key, "semi")
