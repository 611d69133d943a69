"""The document schema shared by the operators, and helpers for filtering documents by key.

A document is a row with an integer ``doc_id`` and a ``text``. No operator reads another column, so other
columns may have any name and value. Null text is treated as empty. Ids may be null or duplicated, so operator
results identify a document by the composite key (``doc_id``, ``text_hash``). Null ids always sort last.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pressbox.functions.values import named

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"


def sanitize_text(column_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the sanitized ``text`` for every row."""
    return docs.select(*_get_key_columns(), sanitize_text().alias("text"))


def build_document_key() -> Column:
    """Build a null-safe struct join key that sorts documents by id, with nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY_COLUMNS)


def keep_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``keys_to_keep``, preserving all columns.

    Rows with duplicate keys are pruned before the shuffle, and the join reuses that partitioning.
    """
    key_column = f"key_{uuid4().hex}"
    rank_column = f"place_{uuid4().hex}"
    tiebreaker = to_json(
        struct(lit(0), *(named(name) for name in docs.columns if name != "text"))
    )
    keyed = docs.withColumn(key_column, _serialize_key(*_get_key_columns()))
    deduplicated = keyed.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
    ).where(f"{rank_column} = 1")
    return deduplicated.join(
        keys_to_keep.select(_serialize_key(*DOCUMENT_KEY_COLUMNS).alias(key_column)),
        key_column,
        "semi",
    ).drop(key_column, rank_column)


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys_to_drop``, preserving all columns."""
    key_column = f"key_{uuid4().hex}"
    keyed = docs.withColumn(key_column, _serialize_key(*_get_key_columns()))
    return keyed.join(
        keys_to_drop.select(_serialize_key(*DOCUMENT_KEY_COLUMNS).alias(key_column)),
        key_column,
        "anti",
    ).drop(key_column)


def _get_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ]


def _serialize_key(*fields: Column | str) -> Column:
    """Serialize the key as a string. Spark would cast a struct join key, causing a second shuffle."""
    return concat_ws(":", *fields)
