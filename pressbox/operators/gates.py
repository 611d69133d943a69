"""Per-season data quality checks, evaluated in a single pass over the columns they reference."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from pressbox.functions.values import any_null
from pressbox.runtime import create_small_df, union_all


@dataclass(frozen=True)
class Check:
    """A data quality check that counts a season's matching rows and validates the count.

    Attributes:
        name: The check name shown in reports.
        status: The status assigned to a season that fails the check.
        counts: The predicate selecting the rows to count. None skips the check.
        passes: The pass condition, given the observed count and the season's total row count.
    """

    name: str
    status: str
    counts: Column | None
    passes: Callable[[Column, Column], Column] = lambda observed, rows: observed == 0


def no_nulls(column: str) -> Check:
    """Check that a key column has no nulls. NaN and empty strings count as non-null."""
    return Check(f"null_{column}", "null_key", col(column).isNull())


def min_rows(min_count: int) -> Check:
    """Check that a season has at least ``min_count`` rows, so that an empty load is not reported as a success."""
    return Check(
        "min_rows", "no_rows", lit(True), lambda observed, rows: observed >= min_count
    )


def max_null_rate(df: DataFrame, column: str, max_rate: float) -> Check:
    """Check that a column's null rate is at most ``max_rate``. Skipped if the column is missing."""
    is_null = col(column).isNull() if column in df.columns else None
    return Check(column, "null_rate", is_null, _rate_at_most(max_rate))


def max_keyless_rate(key: Sequence[str], max_rate: float) -> Check:
    """Check that the fraction of rows with a null in any key column is at most ``max_rate``."""
    return Check("keyless_rate", "null_key", any_null(key), _rate_at_most(max_rate))


def _rate_at_most(max_rate: float) -> Callable[[Column, Column], Column]:
    return lambda observed, rows: observed / greatest(rows, lit(1)) <= max_rate


def gate_report(
    rows: DataFrame, checks: Sequence[Check], seasons: Sequence[int] = ()
) -> DataFrame:
    """Return one result row per season and check, covering the seasons in ``rows`` and those in ``seasons``.

    The columns are season, row_count, check_name, status, observed, passed and first_failure. For a
    skipped check, observed and passed are null.
    """
    checks_by_flag = {f"_hit_{index}": check for index, check in enumerate(checks)}
    predicates = {
        name: check.counts
        for name, check in checks_by_flag.items()
        if check.counts is not None
    }
    flags = rows.select(
        "season",
        lit(True).alias("_row"),
        *(expr.alias(name) for name, expr in predicates.items()),
    )
    if seasons:
        expected_seasons = create_small_df(
            rows.sparkSession, [(season,) for season in seasons], "season int"
        )
        flags = union_all([flags, expected_seasons])
    counts = flags.groupBy("season").agg(
        count("_row").alias("row_count"),
        *(count_if(name).alias(name) for name in predicates),
    )

    check_results, failed_earlier = [], lit(False)
    for name, check in checks_by_flag.items():
        observed = col(name) if name in predicates else lit(None).cast("bigint")
        passed = check.passes(observed, col("row_count"))
        failed = passed.eqNullSafe(False)
        check_results.append(
            struct(
                lit(check.name).alias("check_name"),
                lit(check.status).alias("status"),
                observed.alias("observed"),
                passed.alias("passed"),
                (failed & ~failed_earlier).alias("first_failure"),
            )
        )
        failed_earlier |= failed
    return counts.select("season", "row_count", inline(array(*check_results)))
