"""Download extracts on the executors through a provider's Python client."""

import json
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pressbox.sources.scratch import materialize

Request = TypeVar("Request")

BATCH_ROWS = 10_000


def fetch_extract(
    spark: SparkSession,
    fetch: Callable[[Request], object],
    requests: Iterable[Request],
    schema: str | None = None,
) -> DataFrame:
    """Call ``fetch`` once per request, each in its own task, and combine the responses into one extract.

    A request identifies what the provider returns in one call, such as a season or a page. A response is
    any table that Arrow can read: a pandas, Polars or Arrow table, or a dict of columns. It is cast to
    ``schema``, and a missing schema column is an error. Without a schema, the first request is fetched
    one extra time to infer it.

    The responses are materialized before they are returned, so the checks and the load see the same data.
    """
    request_list = list(requests)
    spark_schema = (
        StructType.fromDDL(schema)
        if schema
        else _infer_response_schema(spark, fetch, request_list[0])
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                response = pa.table(fetch(request_list[index])).select(
                    arrow_schema.names
                )
                yield from response.cast(arrow_schema).to_batches(BATCH_ROWS)

    return materialize(
        spark.range(
            len(request_list), numPartitions=max(len(request_list), 1)
        ).mapInArrow(download, spark_schema)
    )


def _infer_response_schema(
    spark: SparkSession, fetch: Callable[[Request], object], request: Request
) -> StructType:
    def fetch_schema(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Polars exports strings as Arrow string_view, which has no Spark equivalent.
        raw_schema = pa.table(fetch(request)).schema
        arrow_schema = pa.schema(
            field.with_type(pa.string()) if field.type == pa.string_view() else field
            for field in raw_schema
        )
        yield pa.record_batch(
            {
                "fields": [
                    from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True).json()
                ]
            }
        )

    (schema_row,) = (
        spark.range(1, numPartitions=1)
        .mapInArrow(fetch_schema, "fields string")
        .collect()
    )
    return StructType.fromJson(json.loads(schema_row.fields))
