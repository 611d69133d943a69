"""Player marts that combine data from several providers using the standardized IDs in silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    when,
    zeroifnull,
)

from pressbox.datasets.pbp import read_landed_plays
from pressbox.datasets.prospects import clean_draft_picks
from pressbox.datasets.rosters import normalize_rosters
from pressbox.datasets.schedules import GAME_KEY, GAME_TEAM_COLUMNS, read_landed_games
from pressbox.functions.values import code, finite_or_null, is_finite
from pressbox.gold.dimensions import dim_player
from pressbox.gold.facts import fact_player_game
from pressbox.identity.matching import player_identity_clusters
from pressbox.identity.standardize import (
    StandardizationResult,
    standardize_games,
    standardize_weekly_stats,
    with_current_teams,
)
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import deduplicate_latest
from pressbox.operators.joins import join_lookup
from pressbox.runtime import run_concurrently
from pressbox.sources.landing import read_extract, read_landed
from pressbox.sources.tables import Lake

PLAYER_WEEK_KEY = ("season", "week", "player_id")
YARDAGE_COLUMNS = ("pass_yards", "rush_yards", "receiving_yards")
IDENTITY_KEY = ("cluster_source", "cluster_id")


def get_latest_player_weeks(stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the latest standardized stats for each mapped player and week, with current team codes."""
    latest = deduplicate_latest(
        drop_nulls(stats.where(col("mapping") == "mapped"), "week"), PLAYER_WEEK_KEY
    )
    player_weeks = latest.select(
        *PLAYER_WEEK_KEY, code("team").alias("team"), "snaps", "fantasy_points"
    )
    return with_current_teams(
        transform_columns(player_weeks, finite_or_null, "fantasy_points"),
        aliases,
        ["team"],
    )


def with_weekly_yards(
    player_weeks: DataFrame, player_games: DataFrame, games: DataFrame
) -> DataFrame:
    """Add each player's yardage totals across all games of the week, regardless of team."""
    with_week = join_lookup(
        player_games, games.select(*GAME_KEY, "week"), GAME_KEY, "inner"
    )
    weekly_yards = with_week.groupBy(*PLAYER_WEEK_KEY).agg(
        *(F.sum(name).alias(name) for name in YARDAGE_COLUMNS)
    )
    return join_lookup(player_weeks, weekly_yards, PLAYER_WEEK_KEY).fillna(
        0, list(YARDAGE_COLUMNS)
    )


def with_team_game_count(
    player_weeks: DataFrame, games: StandardizationResult
) -> DataFrame:
    """Add the team's game count for the week; null if the team is null or the season's team codes were rejected."""
    join_key = ("season", "week", "team")
    team_games = games.stored.select(
        "season",
        "week",
        explode(array_distinct(array(*GAME_TEAM_COLUMNS))).alias("team"),
    )
    with_counts = join_lookup(
        player_weeks,
        team_games.groupBy(*join_key).agg(count("*").alias("team_games")),
        join_key,
    )
    has_schedule = col("team").isNotNull() & col("season").isin(games.seasons)
    return with_counts.withColumn(
        "team_games", when(has_schedule, zeroifnull("team_games"))
    )


def build_draft_careers(
    picks: DataFrame, crosswalk: DataFrame, players: DataFrame, weekly_stats: DataFrame
) -> DataFrame:
    """Add each pick's roster mapping status and, if it maps to exactly one player, that player's career totals."""
    unambiguous_players = crosswalk.where("source = 'gsis' AND roster_ids = 1")
    unambiguous_players = unambiguous_players.select(
        *IDENTITY_KEY, col("source_id").alias("player_id")
    )

    def get_id_mapping(source: str) -> DataFrame:
        ids = join_lookup(
            crosswalk.where(col("source") == source), unambiguous_players, IDENTITY_KEY
        )
        return ids.select(
            col("source_id").alias(f"{source}_id"), "player_id", "roster_ids"
        )

    mapped_stats = join_lookup(
        drop_nulls(weekly_stats, "week"),
        drop_nulls(get_id_mapping("stats"), "player_id"),
        ["stats_id"],
        "inner",
    )
    valid_weeks = deduplicate_latest(mapped_stats, PLAYER_WEEK_KEY).where(
        is_finite("fantasy_points")
    )
    careers = valid_weeks.groupBy("player_id").agg(
        count("*").alias("weeks_played"), F.sum("fantasy_points").alias("career_points")
    )
    roster_players = players.select(
        "player_id", "full_name", col("seasons").alias("roster_seasons")
    )
    enriched = join_lookup(picks, get_id_mapping("scout"), ["scout_id"])
    enriched = join_lookup(
        join_lookup(enriched, roster_players, ["player_id"]), careers, ["player_id"]
    )

    is_mapped = col("roster_ids") == 1
    mapping_status = (
        when(is_mapped, "mapped")
        .when(col("roster_ids") > 1, "ambiguous")
        .otherwise("unmapped")
    )
    career_columns = ("roster_seasons", "weeks_played", "career_points")
    career_exprs = (
        when(is_mapped, zeroifnull(name)).alias(name) for name in career_columns
    )
    return enriched.select(
        *picks.columns,
        mapping_status.alias("mapping"),
        "player_id",
        "full_name",
        *career_exprs,
    ).drop("scout_id")


def _read_landed_players(spark: SparkSession, landing: str) -> DataFrame:
    return dim_player(normalize_rosters(read_landed(spark, landing, "rosters")))


def gold_player_week_mart(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/player_week``: the second provider's weekly stats joined with play-by-play yardage."""
    lake = Lake.at(spark, lake_root)
    stats, games = run_concurrently(
        spark,
        lambda job: job(lake, landing),
        [standardize_weekly_stats, standardize_games],
    )
    player_weeks = get_latest_player_weeks(
        stats.stored, read_extract(spark, landing, "team_aliases")
    )
    player_weeks = with_weekly_yards(
        player_weeks,
        fact_player_game(read_landed_plays(spark, landing)),
        read_landed_games(spark, landing),
    )
    player_weeks = join_lookup(
        player_weeks,
        _read_landed_players(spark, landing).select("player_id", "full_name"),
        ["player_id"],
    )
    columns = (
        *PLAYER_WEEK_KEY,
        "full_name",
        "team",
        "snaps",
        "fantasy_points",
        *YARDAGE_COLUMNS,
        "team_games",
    )
    return lake.table("gold", "player_week").publish(
        with_team_game_count(player_weeks, games).select(*columns)
    )


def gold_draft_career_mart(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/draft_career``: each pick's chart value and the drafted player's career totals."""
    lake = Lake.at(spark, lake_root)
    picks = clean_draft_picks(read_landed(spark, landing, "draft_picks"))
    picks = with_current_teams(
        picks, read_extract(spark, landing, "team_aliases"), ["team"]
    )
    picks = join_lookup(picks, read_extract(spark, landing, "draft_values"), ["pick"])
    mart = build_draft_careers(
        picks.select("season", "league", "pick", "team", "chart_points", "scout_id"),
        player_identity_clusters(spark, landing, lake.root),
        _read_landed_players(spark, landing),
        read_landed(spark, landing, "weekly_stats"),
    )
    return lake.table("gold", "draft_career").publish(mart)
