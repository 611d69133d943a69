"""Silver cleaning: cast, standardize and deduplicate bronze data, and publish the seasons that pass validation."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pressbox.datasets.spec import Dataset
from pressbox.operators.columns import BAD_CAST_COLUMN, require_columns
from pressbox.operators.gates import Check, max_null_rate, min_rows
from pressbox.plans.bronze import bronze_table
from pressbox.plans.loads import (
    ValidatedBatch,
    LoadReport,
    validate_seasons,
    write_valid_seasons,
)
from pressbox.quality.rules import filter_valid_rows, quarantine_rows
from pressbox.runtime import run_concurrently
from pressbox.sources.seasons import Seasons, select_seasons
from pressbox.sources.tables import BY_SEASON, LOADED_AT, Lake, Table


def silver_table(
    lake: Lake, dataset: Dataset, partition_by: Sequence[str] | None = BY_SEASON
) -> Table:
    """Return the silver table that holds a dataset's cleaned rows."""
    return lake.table("silver", dataset.table_name("silver"), partition_by)


def silver_checks(dataset: Dataset, cleaned_df: DataFrame) -> list[Check]:
    """Return the checks a cleaned season must pass to be published, in failure reporting order."""
    cast_checks = (
        [Check("int_casts", "bad_cast", col(BAD_CAST_COLUMN))]
        if BAD_CAST_COLUMN in cleaned_df.columns
        else []
    )
    null_rate_checks = [
        max_null_rate(cleaned_df, column, threshold)
        for column, threshold in dataset.max_null_rates.items()
    ]
    return [min_rows(1), *cast_checks, *null_rate_checks]


def silver_schema(dataset: Dataset, extract: DataFrame) -> StructType:
    """Return the silver schema for an extract, excluding the load timestamp column."""
    return (
        dataset.transform(select_seasons(extract).limit(0)).drop(BAD_CAST_COLUMN).schema
    )


def clean_silver(
    lake: Lake,
    dataset: Dataset,
    seasons: Seasons | None = None,
    *,
    partition_by: Sequence[str] | None = BY_SEASON,
    loaded_at: str | None = LOADED_AT,
    rules: Mapping[str, str] | None = None,
    bronze_schema: StructType | None = None,
) -> LoadReport:
    """Clean the given bronze seasons (all by default) into silver. A failed season keeps its existing silver rows.

    The checks read only the keys and the columns they reference, which is much cheaper than caching the
    cleaned rows for the write. Seasons with different schemas are cleaned separately, so a check on a
    column that a season never had is skipped instead of treating the column as all null.

    Args:
        loaded_at: The name of the load timestamp column; None omits it.
        rules: Row-level rules, such as ``PLAY_RULES``. Bronze rows that violate a rule are quarantined
            first, so they are excluded from the checks and do not supersede an older version of their key.
        bronze_schema: The schema shared by those seasons, for a caller that has just written them.

    Raises:
        MissingSeasonError: If bronze lacks a requested season.
        MissingColumnsError: If a season lacks a required key. Nothing is written in either case.
    """
    batches = clean_and_validate_bronze(lake, dataset, seasons, rules, bronze_schema)
    return write_valid_seasons(
        silver_table(lake, dataset, partition_by), batches, loaded_at
    )


def clean_and_validate_bronze(
    lake: Lake,
    dataset: Dataset,
    seasons: Seasons | None = None,
    rules: Mapping[str, str] | None = None,
    bronze_schema: StructType | None = None,
) -> list[ValidatedBatch]:
    """Clean and validate bronze seasons like ``clean_silver``, but write only the rows quarantined by ``rules``."""

    def clean_and_validate_group(
        group_seasons: list[int], df: DataFrame
    ) -> ValidatedBatch:
        cleaned_df = (filter_valid_rows(df, rules) if rules else df).transform(
            dataset.transform
        )
        results = validate_seasons(
            cleaned_df, silver_checks(dataset, cleaned_df), group_seasons
        )
        if rules:
            quarantined_df = quarantine_rows(
                lake, dataset.table_name("bronze"), df, group_seasons, rules
            )
            quarantine_counts = dict(quarantined_df.groupBy("season").count().collect())
            results = [
                replace(result, quarantined=quarantine_counts.get(result.season, 0))
                for result in results
            ]
        return ValidatedBatch(cleaned_df.drop(BAD_CAST_COLUMN), results)

    bronze = bronze_table(lake, dataset)
    schema_groups = bronze.read_by_schema(
        bronze.seasons() if seasons is None else seasons, bronze_schema
    )
    for _, df in schema_groups:
        require_columns(df, [*dataset.required_keys, *dataset.loose_keys], dataset.name)
    return run_concurrently(
        lake.spark, lambda group: clean_and_validate_group(*group), schema_groups
    )
