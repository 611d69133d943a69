"""Map provider ids and codes to canonical ones, and publish only seasons with an acceptable unmapped rate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, isnull, lit, when

from pressbox.datasets.schedules import GAME_KEY, GAME_TEAM_COLUMNS, read_landed_games
from pressbox.functions.values import code
from pressbox.operators.columns import drop_nulls
from pressbox.operators.dedup import drop_duplicate_deliveries
from pressbox.operators.joins import join_lookup
from pressbox.runtime import create_small_df
from pressbox.sources.landing import read_extract, read_landed
from pressbox.sources.scratch import materialize
from pressbox.sources.tables import Lake, Table

log = logging.getLogger(__name__)

MAX_UNMAPPED_RATE = 0.10


@dataclass(frozen=True)
class StandardizationResult:
    """The output of a standardization run.

    Attributes:
        stored: The published table, read back from storage.
        seasons: The seasons present in the table.
        judged: Rows from all landed seasons with ``unmapped_rate`` and ``season_passed``, for debugging failures.
    """

    stored: DataFrame
    seasons: list[int]
    judged: DataFrame


def with_player_ids(
    df: DataFrame, links: DataFrame, source: str, id_column: str
) -> DataFrame:
    """Add the roster ``player_id`` and a ``mapping`` status, using direct links from the source's ids.

    An id is mapped if it links to exactly one roster id. Ambiguous and unmapped ids pass through unchanged.
    """

    def select_roster_links(source_prefix: str, roster_prefix: str) -> DataFrame:
        roster_links = links.where(
            (col(f"{source_prefix}_source") == source)
            & (col(f"{roster_prefix}_source") == "gsis")
        )
        return roster_links.select(
            col(f"{source_prefix}_id").alias(id_column),
            col(f"{roster_prefix}_id").alias("target"),
        )

    targets = _resolve_unique_targets(
        select_roster_links("from", "to").union(select_roster_links("to", "from")),
        id_column,
    )
    joined = join_lookup(df, targets.withColumn("linked", lit(True)), [id_column])
    mapping_status = (
        when(col("target").isNotNull(), "mapped")
        .when(col("linked"), "ambiguous")
        .otherwise("unmapped")
    )
    mapped = joined.withColumns(
        {"player_id": coalesce("target", id_column), "mapping": mapping_status}
    )
    return mapped.drop("target", "linked")


def with_current_teams(
    df: DataFrame, aliases: DataFrame, team_columns: Sequence[str] = GAME_TEAM_COLUMNS
) -> DataFrame:
    """Replace unambiguous aliases in ``team_columns`` with current codes, and count the rest in ``unmapped_sides``."""
    targets = _resolve_unique_targets(
        aliases.select(code("alias_code").alias("alias"), code("team").alias("target")),
        "alias",
    )
    df = df.withColumn("unmapped_sides", lit(0))
    for column in team_columns:
        joined = join_lookup(df, targets.withColumnRenamed("alias", column), [column])
        unmapped_count = col("unmapped_sides") + isnull("target").cast("int")
        df = joined.withColumns(
            {column: coalesce("target", column), "unmapped_sides": unmapped_count}
        ).drop("target")
    return df


def publish_mapped_seasons(
    table: Table,
    df: DataFrame,
    unmapped_fraction: Column,
    max_rate: float = MAX_UNMAPPED_RATE,
) -> StandardizationResult:
    """Write the seasons whose mean per-row ``unmapped_fraction`` is at most ``max_rate``, and log the rejected ones."""
    df = materialize(df)
    rates = dict(df.groupBy("season").agg(avg(unmapped_fraction)).collect())
    passed_seasons = sorted(
        season for season, rate in rates.items() if rate <= max_rate
    )
    for season in sorted(rates.keys() - passed_seasons):
        log.warning(
            "%s: season %s refused, %.1f%% unmapped",
            table.path,
            season,
            100 * rates[season],
        )
    table.replace_seasons(df, passed_seasons, rebalance=True)

    status_rows = [
        (season, rate, season in passed_seasons) for season, rate in rates.items()
    ]
    season_status = create_small_df(
        table.spark,
        status_rows,
        "season int, unmapped_rate double, season_passed boolean",
    )
    return StandardizationResult(
        table.read(df.schema),
        table.seasons(),
        df.join(broadcast(season_status), "season"),
    )


def standardize_weekly_stats(lake: Lake, landing: str) -> StandardizationResult:
    """Drop duplicate deliveries of the weekly stats and publish the result with roster player ids."""
    stats = drop_duplicate_deliveries(read_landed(lake.spark, landing, "weekly_stats"))
    mapped = with_player_ids(
        stats, read_extract(lake.spark, landing, "player_id_links"), "stats", "stats_id"
    )
    unmapped_flag = (col("mapping") != "mapped").cast("int")
    return publish_mapped_seasons(
        lake.table("silver", "weekly_stats_standardized"), mapped, unmapped_flag
    )


def standardize_games(lake: Lake, landing: str) -> StandardizationResult:
    """Publish each game's week and teams, using current team codes."""
    games = read_landed_games(lake.spark, landing).select(
        *GAME_KEY, "week", *GAME_TEAM_COLUMNS
    )
    mapped = with_current_teams(
        games, read_extract(lake.spark, landing, "team_aliases")
    )
    unmapped_fraction = col("unmapped_sides") / len(GAME_TEAM_COLUMNS)
    return publish_mapped_seasons(
        lake.table("silver", "game_teams_standardized"), mapped, unmapped_fraction
    )


def _resolve_unique_targets(mappings: DataFrame, key: str) -> DataFrame:
    """Return one row per key that has a non-null target, with ``target`` set to null if the key is ambiguous."""
    min_target = F.min("target")
    max_target = F.max("target")
    return (
        drop_nulls(mappings, "target")
        .groupBy(key)
        .agg(when(min_target == max_target, min_target).alias("target"))
    )


def player_id_standardize(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Map weekly stats to roster player ids, publish the passing seasons and return each row's mapping status."""
    return standardize_weekly_stats(Lake.at(spark, lake_root), landing).judged.select(
        "record_id",
        "season",
        "week",
        "stats_id",
        "player_id",
        "mapping",
        "unmapped_rate",
        "season_passed",
    )


def team_code_standardize(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Map games to current team codes, publish the passing seasons and return each game's mapping status."""
    return standardize_games(Lake.at(spark, lake_root), landing).judged.drop("week")
