"""The star schema: two dimensions and four facts, built together from the seasons that passed validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pressbox.datasets import CORE_DATASETS, PBP, ROSTERS, SCHEDULES
from pressbox.datasets.pbp import PLAY_KEY
from pressbox.datasets.rosters import PLAYER_KEY, normalize_rosters
from pressbox.datasets.schedules import GAME_KEY, GAME_TEAM_COLUMNS, get_game_results
from pressbox.errors import MissingSeasonError
from pressbox.functions.values import code
from pressbox.gold import dimensions, facts
from pressbox.operators.columns import transform_columns, get_existing_columns
from pressbox.operators.dedup import deduplicate_latest, with_record_id
from pressbox.plans.bronze import bronze_table
from pressbox.plans.refine import bronze_to_silver
from pressbox.plans.silver import clean_and_validate_bronze, silver_table
from pressbox.quality.expectations import Expectations
from pressbox.runtime import (
    run_concurrently,
    create_small_df,
    session_defaults,
    union_all,
)
from pressbox.sources.seasons import Seasons, normalize_seasons
from pressbox.sources.tables import BY_SEASON, UNPARTITIONED, Lake, Table

log = logging.getLogger(__name__)

STAR_SCHEMA_EXPECTATIONS = {
    "dim_player": Expectations(
        ("player_id",), {"seasons_in_order": "first_season <= last_season"}
    ),
    "dim_game": Expectations(
        GAME_KEY, {"known_outcome": "outcome IN ('home', 'away', 'tie', 'unplayed')"}
    ),
    "fact_play": Expectations(PLAY_KEY, parents=("dim_game", "dim_player")),
    "fact_drive": Expectations(
        (*GAME_KEY, "drive"), {"has_plays": "plays > 0"}, ("dim_game",)
    ),
    "fact_team_game": Expectations(
        (*GAME_KEY, "team"), {"two_teams": "team <> opponent"}, ("dim_game",)
    ),
    "fact_player_game": Expectations(
        (*GAME_KEY, "player_id"),
        {"receptions_within_targets": "receptions <= targets"},
        ("dim_game", "dim_player"),
    ),
}
# Aggregation leaves these tables evenly partitioned, and they are too large to reshuffle just to get larger files.
AGGREGATE_FACT_TABLES = ("fact_drive", "fact_player_game")


@dataclass(frozen=True)
class StarInputs:
    """Input data for building the star schema.

    Attributes:
        seasons: The seasons to build.
        plays: One row per play in those seasons.
        games: One row per game in those seasons, with normalized team codes.
        snapshots: Roster rows for all seasons, since the player dimension spans them.
    """

    seasons: list[int]
    plays: DataFrame
    games: DataFrame
    snapshots: DataFrame

    @classmethod
    def silver(cls, lake: Lake, seasons: Seasons) -> "StarInputs":
        """Read the validated inputs for the given seasons. Plays and games are already deduplicated in silver."""
        seasons, rosters = normalize_seasons(seasons), silver_table(lake, ROSTERS)
        if missing := sorted(set(seasons) - set(rosters.seasons())):
            raise MissingSeasonError(rosters.path, missing)
        readers = [
            lambda: silver_table(lake, PBP).read_seasons(seasons),
            lambda: transform_columns(
                silver_table(lake, SCHEDULES).read_seasons(seasons),
                code,
                *GAME_TEAM_COLUMNS,
            ),
            lambda: read_accepted_roster_snapshots(lake),
        ]
        return cls(
            seasons, *run_concurrently(lake.spark, lambda reader: reader(), readers)
        )


def read_accepted_roster_snapshots(lake: Lake) -> DataFrame:
    """Read the roster rows for the seasons present in silver.

    Silver keeps each player's most complete row, but gold needs the latest values, so rows are read from bronze.
    Falls back to the silver rows where bronze has since ingested an extract that fails validation.
    """
    bronze = bronze_table(lake, ROSTERS)
    silver = silver_table(lake, ROSTERS)
    silver_seasons = set(silver.seasons())
    validation_results = clean_and_validate_bronze(
        lake, ROSTERS, silver_seasons.intersection(bronze.seasons())
    )
    dfs = [
        normalize_rosters(bronze.scan(result.passing))
        for result in validation_results
        if result.passing
    ]
    dfs += [
        df
        for _, df in silver.read_by_schema(
            silver_seasons.difference(
                *(result.passing for result in validation_results)
            )
        )
    ]
    return union_all(map(with_record_id, dfs))


def get_star_table(lake: Lake, name: str) -> Table:
    """Return the gold table for a dimension or fact, partitioned by season if its key includes the season."""
    return lake.table(
        "gold",
        name,
        BY_SEASON if "season" in STAR_SCHEMA_EXPECTATIONS[name].key else UNPARTITIONED,
    )


def build_star_schema(lake: Lake, inputs: StarInputs) -> dict[str, DataFrame]:
    """Write the dimensions and facts to gold, and return the full tables as read back from storage.

    Partitions for the input seasons are overwritten; other seasons are left unchanged.
    """
    tables = {
        "fact_play": facts.fact_play(
            inputs.plays, inputs.games, deduplicate_latest(inputs.snapshots, PLAYER_KEY)
        ),
        "fact_drive": facts.fact_drive(inputs.plays),
        "fact_team_game": facts.fact_team_game(
            inputs.plays, get_game_results(inputs.games)
        ),
        "fact_player_game": facts.fact_player_game(inputs.plays),
        "dim_player": dimensions.dim_player(inputs.snapshots),
        "dim_game": dimensions.dim_game(inputs.games),
    }

    def write_table(name: str) -> DataFrame:
        table = get_star_table(lake, name)
        df = tables[name]
        if not table.partition_by:
            return table.publish(df)
        if name == "fact_play":
            # The play facts produce large enough files without the rebalance that smaller tables need.
            table.replace_seasons(df.sortWithinPartitions(*PLAY_KEY), inputs.seasons)
        else:
            table.replace_seasons(
                df, inputs.seasons, rebalance=name not in AGGREGATE_FACT_TABLES
            )
        return table.read(df.schema)

    # Write fact_play first and on its own, since its Spark config would shrink the other tables' files.
    with session_defaults(lake.spark, facts.FACT_PLAY_SPARK_CONF):
        written = {"fact_play": write_table("fact_play")}
    remaining = [name for name in tables if name not in written]
    return written | dict(
        zip(remaining, run_concurrently(lake.spark, write_table, remaining))
    )


def get_complete_seasons(lake: Lake) -> list[int]:
    """Return the seasons that have schedules, plays and rosters in silver."""
    return sorted(
        set.intersection(
            *(set(silver_table(lake, dataset).seasons()) for dataset in CORE_DATASETS)
        )
    )


def load_star_schema(
    lake: Lake, landing: str
) -> tuple[list[int], dict[str, DataFrame]]:
    """Load the landed schedules, plays and rosters into silver, and build gold for the seasons that changed.

    A season is built only once all three of its datasets are in silver; skipped seasons are logged. Returns the
    built seasons and the full gold tables, or an empty dict of tables if no season was built.
    """
    reports = run_concurrently(
        lake.spark,
        lambda dataset: bronze_to_silver(lake, dataset, landing),
        CORE_DATASETS,
    )
    changed_seasons = {
        dataset.name: silver_report.published_seasons
        for dataset, (_, silver_report) in zip(CORE_DATASETS, reports)
    }
    seasons = sorted(
        set().union(*changed_seasons.values()).intersection(get_complete_seasons(lake))
    )
    for season in sorted(
        {load.season for bronze_report, _ in reports for load in bronze_report.loads}
        - {None, *seasons}
    ):
        missing_datasets = [
            name
            for name, published in changed_seasons.items()
            if season not in published
        ]
        log.warning(
            "season %s kept out of gold: no %s reached silver",
            season,
            " or ".join(missing_datasets),
        )
    return seasons, (
        build_star_schema(lake, StarInputs.silver(lake, seasons)) if seasons else {}
    )


def landing_to_gold(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Load schedules, plays and rosters from landing to gold, and return gold row counts by table and season.

    The player dimension spans all seasons, so its season is null. The result is empty if no season was built.
    """
    seasons, tables = load_star_schema(Lake.at(spark, lake_root), landing)
    if not seasons:
        return create_small_df(
            spark, [], "table_name string, season int, row_count bigint"
        )
    combined = union_all(
        df.select(lit(name).alias("table_name"), *get_existing_columns(df, BY_SEASON))
        for name, df in tables.items()
    )
    return combined.groupBy("table_name", "season").agg(count("*").alias("row_count"))
