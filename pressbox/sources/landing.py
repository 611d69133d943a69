"""Readers for the landing area: one file or folder of raw records per dataset, named ``<dataset>.<format>``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pressbox.sources import files
from pressbox.sources.seasons import select_seasons

RAW_TEXT = "raw_text"
SOURCE_FILE = "source_file"

# Reader options for CSV (with a header and quotes escaped by doubling) and JSON Lines. Without
# charToEscapeQuoteEscaping, the CSV reader uses the NUL character for it and strips NULs from quoted text.
TEXT_FORMATS = {
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "enforceSchema": False,
    },
    "json": {},
}


def read_extract(
    spark: SparkSession, landing: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read a landed Parquet table exactly as stored.

    The schema is inferred from one file. With ``all_columns``, every file is opened and the schemas are merged.
    The path's ``.parquet`` suffix is optional, so the bronze layer of a lake can serve as a landing folder.
    """
    path = f"{landing}/{name}"
    if not files.exists(spark, path):
        path = files.require_path(spark, f"{path}.parquet")
    return spark.read.parquet(path, mergeSchema=all_columns)


def read_landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a landed Parquet table with ``season`` cast to int."""
    return select_seasons(read_extract(spark, landing, name))


def read_text(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Read CSV or JSON Lines with an explicit schema, adding the columns ``raw_text`` and ``source_file``.

    ``raw_text`` holds the original text of a malformed record and is null otherwise. In CSV, an unquoted
    empty field is null and a quoted one is an empty string. CSV fields may contain line breaks, so each
    file is read by one task; pass ``multiLine="false"`` to split large files without embedded line breaks.
    """
    return (
        spark.read.format(file_format)
        .schema(StructType.fromDDL(schema).add(RAW_TEXT, "string"))
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_TEXT)
        # Spark reads fields equal to nullValue (by default the empty string) as null. A random UUID matches no field.
        .options(nullValue=uuid4().hex)
        .options(**{**TEXT_FORMATS[file_format], **options})
        .load(files.require_path(spark, path))
        .withColumn(SOURCE_FILE, col("_metadata.file_path"))
    )
