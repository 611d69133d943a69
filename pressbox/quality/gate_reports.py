"""Dry-run reports that evaluate the quality gates against landed data without loading it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pressbox.datasets import CORE_DATASETS, Dataset
from pressbox.errors import MissingColumnsError
from pressbox.operators.columns import require_columns
from pressbox.operators.gates import gate_report, max_null_rate
from pressbox.plans.bronze import bronze_checks, list_landed_seasons
from pressbox.quality.per_dataset import build_dataset_report
from pressbox.runtime import create_small_df

# Null rates that are monitored in landed data but do not block a season. Not every provider sends these columns.
MONITORED_NULL_RATE_LIMITS = {"rosters": {"depth_position": 0.10}}


def required_columns_report(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    datasets: Sequence[Dataset] = CORE_DATASETS,
) -> DataFrame:
    """Report the missing required columns for each dataset and named extract. No rows are read."""

    def find_missing(dataset: Dataset, extract_df: DataFrame) -> str:
        try:
            require_columns(
                dataset.require_table(extract_df), dataset.required_keys, dataset.name
            )
        except MissingColumnsError as error:
            return ",".join(error.columns)
        return ""

    rows = [
        (dataset.name, name, find_missing(dataset, extracts[name]))
        for dataset in datasets
        for name in extracts
    ]
    report_df = create_small_df(
        spark, rows, "dataset string, extract_name string, missing_columns string"
    )
    return report_df.withColumn("passed", col("missing_columns") == "")


def null_rate_report(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Report the null rate and verdict per season and column: passed, failed, or skipped if the column is absent."""
    report_df = gate_report(
        df, [max_null_rate(df, column, limit) for column, limit in limits.items()]
    )
    return report_df.select(
        "season",
        col("check_name").alias("column_name"),
        "row_count",
        col("observed").alias("null_count"),
        (col("observed") / col("row_count")).alias("null_rate"),
        when(col("passed"), "passed")
        .when(~col("passed"), "failed")
        .otherwise("skipped")
        .alias("verdict"),
    )


def bronze_gate_report(spark: SparkSession, landing: str) -> DataFrame:
    """Run all bronze checks on schedules, plays and rosters, for each landed season and the upcoming season."""
    landed_seasons = list_landed_seasons(spark, landing, CORE_DATASETS)
    seasons = [*landed_seasons, landed_seasons[-1] + 1] if landed_seasons else []
    report_df = build_dataset_report(
        spark,
        landing,
        lambda dataset, df: gate_report(df, bronze_checks(dataset), seasons),
    )
    return report_df.select(
        "dataset", "season", "check_name", "observed", "passed", "first_failure"
    )


def null_rate_gate_report(spark: SparkSession, landing: str) -> DataFrame:
    """Apply the silver null-rate limits to the raw landed rows, as an early warning before a load is rejected."""

    def check_null_rates(dataset: Dataset, df: DataFrame) -> DataFrame:
        return null_rate_report(
            df,
            {
                **dataset.max_null_rates,
                **MONITORED_NULL_RATE_LIMITS.get(dataset.name, {}),
            },
        )

    return build_dataset_report(spark, landing, check_null_rates)
