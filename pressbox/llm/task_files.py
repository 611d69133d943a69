"""Direct file I/O from Spark tasks, on any shared filesystem that Arrow supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pressbox.sources.files import exists, make_folder, qualify_path


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create a directory that must not already exist, and return its fully qualified path for use in tasks."""
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    make_folder(spark, output_dir)
    return qualify_path(spark, output_dir)


def repartition_file_listing(listing: DataFrame) -> DataFrame:
    """Repartition a file listing by ``path``. Spark would otherwise size tasks by the tiny rows, not the files."""
    return listing.repartition(
        int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", address):
        return fs.LocalFileSystem(), local_match[1]
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", address))
