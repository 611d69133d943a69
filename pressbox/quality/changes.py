"""Diff two versions of a table and count the changes by season and column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asc, col, count_if, inline, lit, struct, when

from pressbox.datasets.pbp import PLAY_KEY, cast_plays
from pressbox.datasets.spec import Dataset
from pressbox.functions.values import named
from pressbox.operators.columns import drop_nulls, get_existing_columns
from pressbox.operators.dedup import (
    RECORD_ID_COLUMN,
    keep_first_per_key,
    deduplicate_latest,
    filter_duplicate_keys,
)
from pressbox.plans.bronze import bronze_table
from pressbox.plans.silver import silver_table
from pressbox.runtime import union_all
from pressbox.sources.landing import read_landed
from pressbox.sources.scratch import materialize
from pressbox.sources.seasons import Seasons
from pressbox.sources.tables import LOADED_AT, Lake

# Excluded from diffs because they differ between any two deliveries or loads, even if the data is unchanged.
METADATA_COLUMNS = (RECORD_ID_COLUMN, "received_at", LOADED_AT)


def count_column_changes(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count the values filled (was null), emptied (now null) or altered, per season and changed column.

    Both inputs must be unique on ``key_columns``, which must include ``season``. Columns present in only one
    input are ignored. Inserted rows are counted as filled key columns, and deleted rows as emptied ones.
    """
    compared_columns = [
        name
        for name in get_existing_columns(before_df, after_df.columns)
        if name not in ("season", *METADATA_COLUMNS)
    ]

    def diff_column(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        change_struct = struct(
            lit(name).alias("column_name"),
            old.isNull().alias("filled"),
            new.isNull().alias("emptied"),
        )
        return when(~old.eqNullSafe(new), change_struct)

    row_struct = struct(*map(named, compared_columns))
    joined_df = before_df.select(*key_columns, row_struct.alias("old")).join(
        after_df.select(*key_columns, row_struct.alias("new")),
        list(key_columns),
        "full",
    )
    changes_df = joined_df.where("NOT old <=> new").select(
        "season", inline(array(*map(diff_column, compared_columns)))
    )
    grouped_changes = drop_nulls(changes_df, "column_name").groupBy(
        "season", "column_name"
    )
    return grouped_changes.agg(
        count_if("filled").alias("filled"),
        count_if("emptied").alias("emptied"),
        count_if(~col("filled") & ~col("emptied")).alias("altered"),
    )


def dry_run_clean(
    lake: Lake, dataset: Dataset, key_columns: Sequence[str], seasons: Seasons
) -> DataFrame:
    """Report how reprocessing bronze would change the published silver seasons, without writing anything."""
    schema_groups = bronze_table(lake, dataset).read_by_schema(seasons)
    cleaned_df = union_all(df.transform(dataset.transform) for _, df in schema_groups)
    return count_column_changes(
        silver_table(lake, dataset).read_seasons(seasons), cleaned_df, key_columns
    )


def pbp_correction_impact(spark: SparkSession, landing: str) -> DataFrame:
    """Compare each play's first and latest versions to show which columns are prone to later correction."""
    duplicates_df = materialize(
        filter_duplicate_keys(cast_plays(read_landed(spark, landing, "pbp")), PLAY_KEY)
    )
    return count_column_changes(
        keep_first_per_key(duplicates_df, PLAY_KEY, [asc(RECORD_ID_COLUMN)]),
        deduplicate_latest(duplicates_df, PLAY_KEY),
        PLAY_KEY,
    )
