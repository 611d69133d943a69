"""The shared Parquet writer used by all jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pressbox.runtime import SMALL_SPLIT_SETTINGS, session_defaults

# Whole-stage codegen generates one method per stage. For rows as wide as plays, the JVM takes longer to compile
# it than to copy a million rows. Above this many columns, execution is just as fast without it.
PARQUET_WRITE_SETTINGS = {"spark.sql.codegen.maxFields": "30"}
# By default a task sorts all its rows by partition before writing. Concurrent writers, one per partition, avoid
# that sort. A task only falls back to sorting the rest of its split if it has more partitions than writers.
PARTITIONED_WRITE_SETTINGS = (
    PARQUET_WRITE_SETTINGS
    | SMALL_SPLIT_SETTINGS
    | {"spark.sql.maxConcurrentOutputFileWriters": "16"}
)
# Parquet v2 delta-encodes IDs and timestamps, which shrinks a table of plays by about 20%.
PARTITIONED_WRITE_SETTINGS |= {"parquet.writer.version": "v2"}
# Each open file buffers a row group on the heap, and readers cannot split row groups. Parquet's default is 128 MB.
PARTITIONED_WRITE_SETTINGS |= {"parquet.block.size": str(32 * 2**20)}
# For intermediate data that only the job itself reads.
ZSTD_OPTIONS = {"compression": "zstd"}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **options: str
) -> None:
    """Write a DataFrame as Parquet, Snappy-compressed by default. Session settings are restored afterwards."""
    with session_defaults(
        df.sparkSession,
        PARTITIONED_WRITE_SETTINGS if partition_by else PARQUET_WRITE_SETTINGS,
    ):
        df.write.option("compression", "snappy").options(**options).parquet(
            path, mode, list(partition_by)
        )
