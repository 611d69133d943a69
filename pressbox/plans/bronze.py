"""Bronze ingestion: store raw extracts by season, rejecting seasons that fail key or row count checks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, md5

from pressbox.datasets.spec import Dataset
from pressbox.errors import MissingColumnsError
from pressbox.functions.values import to_int
from pressbox.operators.columns import require_columns
from pressbox.operators.gates import Check, max_keyless_rate, min_rows, no_nulls
from pressbox.plans.loads import (
    ValidatedBatch,
    LoadReport,
    SeasonLoadResult,
    validate_seasons,
    write_valid_seasons,
)
from pressbox.runtime import run_concurrently, union_all
from pressbox.sources.landing import RAW_TEXT, SOURCE_FILE, read_text
from pressbox.sources.scratch import materialize
from pressbox.sources.seasons import (
    Seasons,
    group_by_schema,
    normalize_seasons,
    collect_seasons,
    select_seasons,
)
from pressbox.sources.tables import BY_SEASON, Lake, Table, with_load_time

SEASON_PLACEHOLDER = "{season}"
SOURCE_ID = "source_id"
SEASON_MISMATCH = "_wrong_season"


def bronze_table(
    lake: Lake, dataset: Dataset, partition_by: Sequence[str] | None = BY_SEASON
) -> Table:
    """Return the bronze table that holds a dataset's raw rows."""
    return lake.table("bronze", dataset.table_name("bronze"), partition_by)


def bronze_checks(dataset: Dataset) -> list[Check]:
    """Return the checks a season must pass to be written to bronze, in failure reporting order."""
    loose_key_checks = (
        [max_keyless_rate(dataset.loose_keys, dataset.max_keyless_rate)]
        if dataset.loose_keys
        else []
    )
    return [
        *map(no_nulls, dataset.required_keys),
        *loose_key_checks,
        min_rows(dataset.min_rows),
    ]


def list_landed_seasons(
    spark: SparkSession, landing: str, datasets: Sequence[Dataset]
) -> list[int]:
    """Return the seasons present in the landing folder for any of the datasets."""
    return collect_seasons(
        *run_concurrently(spark, lambda dataset: dataset.load(spark, landing), datasets)
    )


def ingest_bronze(
    lake: Lake,
    dataset: Dataset,
    extract: DataFrame,
    seasons: Seasons | None = None,
    *,
    partition_by: Sequence[str] | None = BY_SEASON,
) -> LoadReport:
    """Ingest the given seasons of an extract (all by default), unchanged except for casting ``season`` to int.

    Takes one scan of the key columns and one shuffle-free write, regardless of the number of seasons.
    """
    requested_seasons = None if seasons is None else normalize_seasons(seasons)
    df = select_seasons(dataset.require_table(extract), requested_seasons)
    batch = _validate_bronze_rows(
        dataset, df.withColumn(SEASON_MISMATCH, isnull("season")), requested_seasons
    )
    return write_valid_seasons(bronze_table(lake, dataset, partition_by), [batch])


def ingest_each_season(
    lake: Lake,
    dataset: Dataset,
    loader: Callable[[int], DataFrame],
    seasons: Seasons,
    *,
    partition_by: Sequence[str] | None = BY_SEASON,
) -> LoadReport:
    """Ingest from a source that provides one extract per season. The loader is called from multiple threads.

    An extract without a ``season`` column is assigned the requested season. An extract containing rows from
    another season is rejected, since they would overwrite that season. A season is also rejected if the
    loader raises ``FileNotFoundError``. Schemas may differ; extracts with the same schema share one job.
    """

    def try_load_extract(season: int) -> DataFrame | None:
        try:
            return dataset.require_table(loader(season))
        except FileNotFoundError:
            return None

    requested_seasons = normalize_seasons(seasons)
    loaded = zip(
        requested_seasons,
        run_concurrently(lake.spark, try_load_extract, requested_seasons),
    )
    extracts = {season: extract for season, extract in loaded if extract is not None}
    missing_results = [
        SeasonLoadResult(season, "no_rows", 0, "extract_exists", 0)
        for season in requested_seasons
        if season not in extracts
    ]

    def validate_group(group_seasons: list[int]) -> ValidatedBatch:
        return _validate_bronze_rows(
            dataset,
            union_all(
                _assign_season(extracts[season], season) for season in group_seasons
            ),
            group_seasons,
        )

    batches = run_concurrently(lake.spark, validate_group, group_by_schema(extracts))
    return write_valid_seasons(
        bronze_table(lake, dataset, partition_by), batches, absent=missing_results
    )


def ingest_landed(
    lake: Lake,
    dataset: Dataset,
    landing: str,
    seasons: Seasons | None = None,
    *,
    partition_by: Sequence[str] | None = BY_SEASON,
) -> LoadReport:
    """Ingest a dataset from a landing folder. A path containing ``{season}`` expands to one folder per season."""
    if SEASON_PLACEHOLDER not in landing:
        return ingest_bronze(
            lake,
            dataset,
            dataset.load(lake.spark, landing),
            seasons,
            partition_by=partition_by,
        )
    if seasons is None:
        raise ValueError(f"name the seasons to load from {landing}")

    def load_season(season: int) -> DataFrame:
        return dataset.load(
            lake.spark, landing.replace(SEASON_PLACEHOLDER, str(season))
        )

    return ingest_each_season(
        lake, dataset, load_season, seasons, partition_by=partition_by
    )


def ingest_text(
    lake: Lake,
    dataset: Dataset,
    path: str,
    file_format: str,
    schema: str,
    seasons: Seasons | None = None,
    *,
    partition_by: Sequence[str] | None = BY_SEASON,
    **options: str,
) -> LoadReport:
    """Ingest CSV or JSON Lines files with an explicit schema, quarantining malformed records.

    ``options`` are passed to Spark's reader. With ``multiLine="false"``, a large CSV file is split across tasks.
    """
    valid_df = quarantine_malformed_records(
        lake, dataset, read_text(lake.spark, path, file_format, schema, **options)
    )
    return ingest_bronze(lake, dataset, valid_df, seasons, partition_by=partition_by)


def quarantine_malformed_records(
    lake: Lake, dataset: Dataset, records: DataFrame
) -> DataFrame:
    """Write records that do not match their schema to ``quarantine/<table>_unfit`` and return the valid ones.

    The quarantine table is partitioned by a hash of the source file path, so reloading a file replaces
    its previously quarantined records, even if the file has since been fixed.

    ``records`` must come from ``read_text``. It is materialized once, both to avoid reparsing and because
    Spark only detects a malformed field when a query reads that field.
    """
    parsed_df = materialize(records)
    # The letter prefix stops partition type inference from treating a hash as a number.
    source_id = concat(lit("f"), md5(SOURCE_FILE)).alias(SOURCE_ID)
    quarantine_table = lake.table(
        "quarantine", f"{dataset.table_name('bronze')}_unfit", [SOURCE_ID]
    )
    malformed_df = parsed_df.where(col(RAW_TEXT).isNotNull()).select(
        SOURCE_FILE, RAW_TEXT, source_id
    )
    source_ids = [
        row[0]
        for row in parsed_df.select(SOURCE_FILE).distinct().select(source_id).collect()
    ]
    quarantine_table.replace(
        with_load_time(malformed_df, "quarantined_at"),
        SOURCE_ID,
        source_ids,
        rebalance=True,
    )
    return parsed_df.where(col(RAW_TEXT).isNull()).drop(SOURCE_FILE, RAW_TEXT)


def ingest_unvalidated(lake: Lake, dataset: Dataset, extract: DataFrame) -> Table:
    """Write an extract to bronze by season without checks, for historical data validated elsewhere."""
    table = bronze_table(lake, dataset)
    table.write(select_seasons(extract))
    return table


def _assign_season(extract: DataFrame, season: int) -> DataFrame:
    is_mismatch = (
        ~to_int("season").eqNullSafe(season)
        if "season" in extract.columns
        else lit(False)
    )
    return extract.withColumns({"season": lit(season), SEASON_MISMATCH: is_mismatch})


def _validate_bronze_rows(
    dataset: Dataset, df: DataFrame, seasons: list[int] | None
) -> ValidatedBatch:
    try:
        require_columns(df, [*dataset.required_keys, *dataset.loose_keys], dataset.name)
    except MissingColumnsError as error:
        rejected_seasons = (
            (collect_seasons(df) or [None]) if seasons is None else seasons
        )
        results = [
            SeasonLoadResult(
                season, "missing_columns", 0, str(error), len(error.columns)
            )
            for season in rejected_seasons
        ]
    else:
        checks = [
            *bronze_checks(dataset),
            Check("season", "wrong_season", col(SEASON_MISMATCH)),
        ]
        results = validate_seasons(df, checks, seasons or ())
    return ValidatedBatch(df.drop(SEASON_MISMATCH), results)
