"""Ingest and clean jobs for each dataset, run over every season in a landing folder.

Each job takes a Spark session, the landing folder and an optional lake root to write to. Without a
root, it writes temporary tables that are removed when the application ends.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pressbox import datasets
from pressbox.datasets import Dataset
from pressbox.datasets.prospects import MEASUREMENT_COLUMNS, PROSPECT_KEY
from pressbox.plans.bronze import ingest_unvalidated, bronze_table, ingest_bronze
from pressbox.plans.refine import bronze_to_silver, season_outcomes
from pressbox.plans.silver import clean_silver, silver_schema, silver_table
from pressbox.quality.rules import PLAY_RULES
from pressbox.sources.seasons import select_seasons
from pressbox.sources.tables import Lake


def _run_bronze_ingest(lake: Lake, dataset: Dataset, landing: str) -> DataFrame:
    extract = dataset.load(lake.spark, landing)
    ingest_bronze(lake, dataset, extract)
    return bronze_table(lake, dataset).read(select_seasons(extract).schema)


def _run_unvalidated_ingest_and_clean(
    lake: Lake, dataset: Dataset, landing: str, rules: Mapping[str, str] | None = None
) -> DataFrame:
    extract = dataset.load(lake.spark, landing)
    ingest_unvalidated(lake, dataset, extract)
    clean_silver(
        lake, dataset, rules=rules, bronze_schema=select_seasons(extract).schema
    )
    return silver_table(lake, dataset).read(silver_schema(dataset, extract))


def _run_season_outcomes(lake: Lake, dataset: Dataset, landing: str) -> DataFrame:
    return season_outcomes(lake, dataset, *bronze_to_silver(lake, dataset, landing))


def _run_bronze_to_silver(lake: Lake, dataset: Dataset, landing: str) -> DataFrame:
    bronze_to_silver(lake, dataset, landing)
    return silver_table(lake, dataset).read(
        silver_schema(dataset, dataset.load(lake.spark, landing))
    )


def schedules_bronze_ingest(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load schedules into bronze, rejecting seasons with a null game id, and return bronze."""
    return _run_bronze_ingest(Lake.at(spark, lake_root), datasets.SCHEDULES, landing)


def pbp_bronze_ingest(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load plays into bronze, rejecting seasons with a null game or play id, and return bronze."""
    return _run_bronze_ingest(Lake.at(spark, lake_root), datasets.PBP, landing)


def rosters_bronze_ingest(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load rosters into bronze, rejecting seasons with a null player id, and return bronze."""
    return _run_bronze_ingest(Lake.at(spark, lake_root), datasets.ROSTERS, landing)


def schedules_silver_clean(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load schedules into bronze unvalidated, clean and deduplicate to one row per game, and return silver."""
    return _run_unvalidated_ingest_and_clean(
        Lake.at(spark, lake_root), datasets.SCHEDULES, landing
    )


def pbp_silver_clean(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load plays into bronze unvalidated, clean and deduplicate to one row per play, and return silver."""
    return _run_unvalidated_ingest_and_clean(
        Lake.at(spark, lake_root), datasets.PBP, landing
    )


def pbp_rules_to_silver(
    spark: SparkSession,
    landing: str,
    lake_root: str | None = None,
    rules: Mapping[str, str] = PLAY_RULES,
) -> DataFrame:
    """Clean plays and return silver, quarantining rows that violate ``rules`` so they do not fail their season."""
    return _run_unvalidated_ingest_and_clean(
        Lake.at(spark, lake_root), datasets.PBP, landing, rules
    )


def rosters_silver_clean(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load rosters into bronze unvalidated, keep the most complete row per player and season, and return silver."""
    return _run_unvalidated_ingest_and_clean(
        Lake.at(spark, lake_root), datasets.ROSTERS, landing
    )


def schedules_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean schedules, and return each season's status and row counts."""
    return _run_season_outcomes(Lake.at(spark, lake_root), datasets.SCHEDULES, landing)


def pbp_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean plays, and return each season's status and row counts."""
    return _run_season_outcomes(Lake.at(spark, lake_root), datasets.PBP, landing)


def rosters_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean rosters, and return each season's status and row counts."""
    return _run_season_outcomes(Lake.at(spark, lake_root), datasets.ROSTERS, landing)


def weekly_stats_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean weekly stats, and return silver: the latest stats per player and week."""
    return _run_bronze_to_silver(
        Lake.at(spark, lake_root), datasets.WEEKLY_STATS, landing
    )


def officials_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean officials, and return silver: the latest assignment per game and role."""
    return _run_bronze_to_silver(Lake.at(spark, lake_root), datasets.OFFICIALS, landing)


def combine_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean combine results, and return each prospect's most complete workout from silver."""
    silver_df = _run_bronze_to_silver(
        Lake.at(spark, lake_root), datasets.COMBINE_RESULTS, landing
    )
    return silver_df.select(
        *PROSPECT_KEY,
        "record_id",
        "player_name",
        "position",
        "height_inches",
        *MEASUREMENT_COLUMNS
    )


def betting_lines_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean betting quotes, and return silver: the valid quotes, deduplicated."""
    return _run_bronze_to_silver(
        Lake.at(spark, lake_root), datasets.BETTING_LINES, landing
    )


def win_totals_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean win totals, and return silver: the latest line per sportsbook and team."""
    return _run_bronze_to_silver(
        Lake.at(spark, lake_root), datasets.WIN_TOTALS, landing
    )


def draft_picks_bronze_to_silver(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest and clean draft picks, and return silver: one row per pick, with its final owner."""
    return _run_bronze_to_silver(
        Lake.at(spark, lake_root), datasets.DRAFT_PICKS, landing
    )
