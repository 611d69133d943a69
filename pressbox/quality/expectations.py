"""Data quality tests for output tables: key uniqueness, row-level conditions and referential integrity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from pressbox.functions.values import any_null, sum_or_zero
from pressbox.operators.columns import drop_nulls
from pressbox.operators.dedup import (
    build_duplicate_key_filter,
    split_duplicate_candidates,
)
from pressbox.operators.joins import join_lookup
from pressbox.runtime import union_all


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for one table.

    Attributes:
        key: Primary key columns, which must be unique together and non-null. A violation is an error.
        conditions: Named SQL conditions that must not be false for any row. A violation is an error.
        parents: Dimension tables that should contain every foreign key in this table. The feeds are known
            to reference unknown games and players, so a violation is only a warning.
    """

    key: Sequence[str]
    conditions: Mapping[str, str] = field(default_factory=dict)
    parents: Sequence[str] = ()


def check_tables(
    tables: Mapping[str, DataFrame], expectations: Mapping[str, Expectations]
) -> DataFrame:
    """Return one row per table and test, with table_name, test_name, severity, failing_rows and passed."""
    results = []
    for name, df in tables.items():
        results.append(_run_table_tests(name, df, expectations[name]))
        if children := {
            child: tables[child]
            for child in tables
            if name in expectations[child].parents
        }:
            results.append(
                _run_foreign_key_tests(
                    name, df.select(*expectations[name].key), children
                )
            )
    passed = (col("failing_rows") == 0).alias("passed")
    return union_all(results).select(
        "table_name", "test_name", "severity", "failing_rows", passed
    )


def _run_table_tests(
    table_name: str, df: DataFrame, expectations: Expectations
) -> DataFrame:
    """Run the row-level and primary key tests. Only key hashes and candidate duplicate keys are shuffled."""
    violations = {
        name: ~expr(condition) for name, condition in expectations.conditions.items()
    }
    violations["key_not_null"] = any_null(expectations.key)
    failures_df = df.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in violations.items())
    )
    keys_df = df.select(*expectations.key)
    _, candidates_df = split_duplicate_candidates(
        keys_df, keys_df.columns, build_duplicate_key_filter(keys_df, keys_df.columns)
    )
    duplicates_df = (
        candidates_df.groupBy(*keys_df.columns)
        .agg((count("*") - 1).alias("key_unique"))
        .select("key_unique")
    )
    counts_df = union_all([duplicates_df, failures_df]).agg(
        *(sum_or_zero(name).alias(name) for name in ("key_unique", *violations))
    )
    labels = {"table_name": lit(table_name), "severity": lit("error")}
    return counts_df.unpivot([], None, "test_name", "failing_rows").withColumns(labels)


def _run_foreign_key_tests(
    parent_name: str, parent_keys_df: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphaned rows per child table. Children are pre-aggregated by key and share one anti join to the parent."""
    key_cols = parent_keys_df.columns
    foreign_keys_df = union_all(
        df.select(lit(name).alias("child"), *key_cols) for name, df in children.items()
    )
    orphans_df = join_lookup(
        drop_nulls(foreign_keys_df, *key_cols).groupBy("child", *key_cols).count(),
        parent_keys_df,
        key_cols,
        "anti",
    )
    counts_df = orphans_df.agg(
        *(sum_or_zero("count", col("child") == name).alias(name) for name in children)
    )
    labels = {"test_name": lit(f"known_in_{parent_name}"), "severity": lit("warning")}
    return counts_df.unpivot([], None, "table_name", "failing_rows").withColumns(labels)
