"""File operations through the Hadoop FileSystem API, so that paths work on any storage that Spark can read."""

from pyspark.sql import SparkSession

from pressbox.errors import MissingTableError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return a table's path or glob pattern, raising ``MissingTableError`` if nothing matches it."""
    fs, pattern = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(pattern):
        raise MissingTableError(f"there is no table at {path}")
    return path


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names directly under a folder that start with ``prefix``. Empty if the folder does not exist."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/{prefix}*")
    return [status.getPath().getName() for status in fs.globStatus(pattern)]


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numbers that follow ``prefix`` in a folder's entries, ascending, e.g. 2024 for ``season=2024``."""
    suffixes = (name.removeprefix(prefix) for name in list_names(spark, folder, prefix))
    return sorted({int(suffix) for suffix in suffixes if suffix.isdigit()})


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the relative path of the first data file found recursively, or None. Hidden entries are skipped."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if "=" not in name and name.startswith(("_", ".")):
            continue
        if status.isFile():
            return name
        if nested_path := find_first_data_file(spark, f"{folder}/{name}"):
            return f"{name}/{nested_path}"
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application created with ``make_temporary_folder``. Any other path is ignored."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
