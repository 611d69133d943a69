"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pressbox.errors import PressboxError
from pressbox.runtime import session_defaults
from pressbox.sources import files
from pressbox.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a table is materialized, but by default they remain until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise PressboxError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pressbox-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit, and return its path."""
    path = f"{get_shared_folder(spark)}/pressbox-{label}-{uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a temporary table and read it back. ``options`` are passed to the Parquet writer.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size
    statistics for deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    with session_defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
        write_parquet(df, f"{folder}/table", **options)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/table")
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _TABLE_FOLDERS.pop(df))
