"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pressbox.runtime import run_concurrently
from pressbox.statements import CLEANED_FEEDS_SQL_PATH, get_job_sql


def run_sql(sql: str, landing_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in a landing directory."""
    with duckdb.connect() as connection:
        for file in Path(landing_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def sql_rows(query: str, landing_dir: str) -> list[tuple]:
    """Return the sorted rows of a query, which may reference the library's cleaned feed views."""
    return to_sorted_tuples(
        run_sql(CLEANED_FEEDS_SQL_PATH.read_text("utf-8") + query, landing_dir)
    )


def sort_table(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by all columns, nulls first. Floats are the last sort keys, so rounding error rarely affects the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    renamed_table = table.rename_columns(list(map(str, range(table.num_columns))))
    sort_fields = sorted(
        renamed_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = renamed_table.sort_by(
        [(field.name, "ascending") for field in sort_fields], null_placement="at_start"
    )
    return sorted_table.rename_columns(table.column_names)


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, ordered by ``sort_table``."""
    return list(zip(*(column.to_pylist() for column in sort_table(table).columns)))


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual = sort_table(actual)
    expected = sort_table(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_column, expected_column in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not actual_column.equals(expected_column):
            for row_index, values in enumerate(
                zip(actual_column.to_pylist(), expected_column.to_pylist())
            ):
                assert _values_equal(
                    *values
                ), f"{name} should be {values[1]!r} in {actual.slice(row_index, 1).to_pylist()}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def data_file_mtimes(directory: str) -> dict[str, int]:
    """Map each Parquet data file under a directory to its modification time."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("part-*.parquet")
    }


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df: DataFrame, column: str = "") -> list[int]:
    """Execute the DataFrame and return the rows written per shuffle, optionally only for shuffles with ``column``."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_matching_shuffle = (
            node.nodeName() == "Exchange" and column in node.output().toString()
        )
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if is_matching_shuffle
            else []
        )
        return node_counts + [
            count for child in children for count in collect_counts(child)
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, landings: Mapping[str, str]
) -> None:
    """Assert that a job matches its reference SQL on the sample, edge-case and empty tables."""

    def compare_results(landing_name: str) -> None:
        expected = run_sql(get_job_sql(job), landings[landing_name])
        assert expected.num_rows > 0 or landing_name == "empty"
        assert_tables_equal(job(spark.newSession(), landings[landing_name]), expected)

    run_concurrently(spark, compare_results, ["sf0.01", "odd", "empty"])
