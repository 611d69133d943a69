"""Utilities for working with a caller's Spark session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock, RLock
from typing import TypeVar
from weakref import WeakValueDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# In a sort or a hash table, rows take over ten times their Parquet size. Spark's default split size is 128 MB.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
# Counting by key holds nearly every row of a task in a hash table, on both sides of the shuffle.
COUNTING_SETTINGS = SMALL_SPLIT_SETTINGS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"
}
_SETTINGS_LOCKS = WeakValueDictionary()
_REGISTRY_LOCK = Lock()
# Number of active ``with`` blocks using each applied default, keyed by session ID and config key.
_DEFAULT_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_DEFAULTS_LOCK = Lock()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle.

    Results are returned in the order of ``items``. The threads inherit the caller's job group and tags.
    """
    items = list(items)
    if len(items) == 1:
        return [func(items[0])]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _get_settings_lock(spark: SparkSession) -> RLock:
    """Return the session's settings lock, keyed by UUID because several Python objects can wrap one session."""
    with _REGISTRY_LOCK:
        return _SETTINGS_LOCKS.setdefault(spark._jsparkSession.sessionUUID(), RLock())


@contextmanager
def session_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block, then restore their previous values.

    The block holds a per-session lock, so that no thread mistakes another's override for the value to restore.
    """
    with _get_settings_lock(spark):
        previous_values = {key: spark.conf.get(key, None) for key in changed}
        try:
            for key, value in changed.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset session settings for the duration of a ``with`` block.

    Blocks can run concurrently. Each default is reference-counted and stays set until the last block using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    try:
        with _DEFAULTS_LOCK:
            for key, value in defaults.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif (session_id, key) not in _DEFAULT_REF_COUNTS:
                    continue
                _DEFAULT_REF_COUNTS[session_id, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired_keys:
                _DEFAULT_REF_COUNTS[session_id, key] -= 1
                if not _DEFAULT_REF_COUNTS[session_id, key]:
                    del _DEFAULT_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


@contextmanager
def assured_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``session_defaults`` under the settings lock, isolated from other threads' ``session_settings``."""
    with _get_settings_lock(spark), session_defaults(spark, defaults):
        yield


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow to avoid running Python workers."""
    spark_schema = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, spark_schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=spark_schema.names), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``. The limit lets the optimizer prune it from unions and joins."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
