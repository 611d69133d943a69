"""End-to-end pipeline from landing to silver for one dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit
from pyspark.sql.types import StructType

from pressbox.datasets.spec import Dataset
from pressbox.plans.bronze import ingest_landed
from pressbox.plans.loads import LoadReport
from pressbox.plans.silver import clean_silver
from pressbox.runtime import create_small_df, union_all
from pressbox.sources.seasons import Seasons
from pressbox.sources.tables import BY_SEASON, Lake

LAYERS = ("bronze", "silver")


def bronze_to_silver(
    lake: Lake,
    dataset: Dataset,
    landing: str,
    seasons: Seasons | None = None,
    *,
    partition_by: Sequence[str] | None = BY_SEASON,
    rules: Mapping[str, str] | None = None,
) -> tuple[LoadReport, LoadReport]:
    """Ingest the seasons into bronze, clean the accepted ones into silver, and return both load reports."""
    bronze_report = ingest_landed(
        lake, dataset, landing, seasons, partition_by=partition_by
    )
    return bronze_report, clean_silver(
        lake,
        dataset,
        bronze_report.published_seasons,
        partition_by=partition_by,
        rules=rules,
        bronze_schema=bronze_report.schema,
    )


def season_outcomes(
    lake: Lake, dataset: Dataset, bronze_report: LoadReport, silver_report: LoadReport
) -> DataFrame:
    """Return each season's final status, landed row count and current row count in each layer."""
    silver_statuses = {result.season: result.status for result in silver_report.loads}
    rows = [
        (result.season, silver_statuses.get(result.season, result.status), result.rows)
        for result in bronze_report.loads
    ]
    outcomes_df = create_small_df(
        lake.spark, rows, "season int, status string, landed_rows bigint"
    )
    return with_stored_row_counts(outcomes_df, lake, dataset)


def with_stored_row_counts(
    seasons_df: DataFrame, lake: Lake, dataset: Dataset
) -> DataFrame:
    """Add ``bronze_rows`` and ``silver_rows`` counts from the stored tables, without reading any data columns."""
    season_schema = StructType().add("season", "integer")
    stored_df = union_all(
        lake.table(layer, dataset.table_name(layer))
        .read(season_schema)
        .withColumn("layer", lit(layer))
        for layer in LAYERS
    )
    count_exprs = {f"{layer}_rows": count_if(col("layer") == layer) for layer in LAYERS}
    counts_df = stored_df.groupBy("season").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return seasons_df.join(broadcast(counts_df), "season", "left").fillna(
        0, list(count_exprs)
    )
