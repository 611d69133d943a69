"""Fact tables at play, drive, team-game and player-game grain.

Throughout, null flags are treated as false and empty sums return 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pressbox.datasets.pbp import (
    DRIVE_PLAY_TYPES,
    PLAY_KEY,
    SNAP_PLAY_TYPES,
    read_landed_plays,
    get_play_slice_id,
)
from pressbox.datasets.rosters import PLAYER_KEY, get_latest_players
from pressbox.datasets.schedules import (
    GAME_KEY,
    get_game_results,
    read_landed_games,
    unpivot_team_results,
)
from pressbox.functions.values import code, is_true, sum_or_zero
from pressbox.operators.columns import drop_nulls
from pressbox.operators.joins import join_lookup
from pressbox.runtime import session_defaults
from pressbox.sources.landing import read_landed
from pressbox.sources.tables import Lake

# Maps each role in a play to its player ID column.
ROLE_ID_COLUMNS = {
    "passing": "passer_player_id",
    "rushing": "rusher_player_id",
    "receiving": "receiver_player_id",
}
# Each task sorts its play facts twice, for the join and for the write. Spark's default of 64 MB would spill.
FACT_PLAY_SPARK_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def fact_play(plays: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Join each play to its game and its rusher, falling back to the receiver. Unmatched games or players yield nulls."""
    plays = plays.select(
        *PLAY_KEY,
        code("posteam").alias("posteam"),
        "play_type",
        "down",
        "yards_gained",
        coalesce("rusher_player_id", "receiver_player_id").alias("player_id"),
    )
    with_game = join_lookup(
        plays, games.select(*GAME_KEY, "kickoff_at", "roof", "home_team"), GAME_KEY
    )
    with_home_flag = with_game.withColumn("is_home", col("posteam") == col("home_team"))
    # About 30% of plays have a null player_id. They never match, so salt them to avoid skewing the join.
    # The salt keeps a game's plays together, because their shared column values then compress very well.
    salted = with_home_flag.withColumn(
        "salt",
        when(isnull("player_id"), F.hash("game_id", get_play_slice_id())).otherwise(0),
    )
    player_lookup = players.select(
        *PLAYER_KEY, lit(0).alias("salt"), "full_name", "position"
    )
    with_player = join_lookup(salted, player_lookup, (*PLAYER_KEY, "salt"))
    return with_player.select(
        *PLAY_KEY,
        "posteam",
        "play_type",
        "down",
        "yards_gained",
        "kickoff_at",
        "roof",
        "is_home",
        "player_id",
        "full_name",
        "position",
    )


def write_fact_play(lake: Lake, fact: DataFrame) -> DataFrame:
    """Write the play facts sorted by key. They produce large enough files without the rebalance smaller tables need."""
    with session_defaults(lake.spark, FACT_PLAY_SPARK_CONF):
        return lake.table("gold", "fact_play").publish(
            fact.sortWithinPartitions(*PLAY_KEY), rebalance=False
        )


def fact_drive(plays: DataFrame) -> DataFrame:
    """Build one row per drive, with its first play's team and field position, its totals and its last play's outcome."""
    is_field_goal_attempt = col("play_type") == "field_goal"
    ending = (
        when(col("interception") | col("fumble_lost"), "turnover")
        .when(col("touchdown"), "touchdown")
        .when(is_field_goal_attempt & (col("kick_result") == "made"), "field_goal")
        .when(is_field_goal_attempt, "missed_field_goal")
        .when(col("play_type") == "punt", "punt")
        .when((col("down") == 4) & ~is_true("first_down"), "downs")
        .otherwise("other")
    )
    drive_plays = drop_nulls(plays, "drive").where(
        col("play_type").isin(*DRIVE_PLAY_TYPES)
    )
    return drive_plays.groupBy(*GAME_KEY, "drive").agg(
        min_by(code("posteam"), "play_id").alias("posteam"),
        min_by("yardline_100", "play_id").alias("start_yardline"),
        count("*").alias("plays"),
        sum_or_zero("yards_gained").alias("yards"),
        count_if("first_down").alias("first_downs"),
        max_by(ending, "play_id").alias("ending"),
    )


def fact_team_game(plays: DataFrame, results: DataFrame) -> DataFrame:
    """Build one row per team and game result, with the team's points and offensive box score."""
    is_third_down = col("down") == 3
    measures = {
        "snaps": count("*"),
        "pass_yards": sum_or_zero("yards_gained", col("play_type") == "pass"),
        "rush_yards": sum_or_zero("yards_gained", col("play_type") == "run"),
        "turnovers": count_if(col("interception") | col("fumble_lost")),
        "third_downs": count_if(is_third_down),
        "third_down_conversions": count_if(is_third_down & col("first_down")),
    }
    by_team_game = plays.where(col("play_type").isin(*SNAP_PLAY_TYPES)).groupBy(
        *GAME_KEY, code("posteam").alias("team")
    )
    box_scores = by_team_game.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    team_results = unpivot_team_results(results).select(
        *GAME_KEY, "team", "opponent", "is_home", "points_for", "points_against"
    )
    return team_results.join(box_scores, [*GAME_KEY, "team"], "left").fillna(
        0, list(measures)
    )


def unpivot_player_roles(plays: DataFrame) -> DataFrame:
    """Unpivot each play into one row per non-null passer, rusher and receiver, adding ``role`` and ``player_id``."""
    roles = (
        struct(lit(role).alias("role"), col(id_column).alias("player_id"))
        for role, id_column in ROLE_ID_COLUMNS.items()
    )
    return drop_nulls(plays.select("*", inline(array(*roles))), "player_id")


def fact_player_game(plays: DataFrame) -> DataFrame:
    """Aggregate passing, rushing and receiving stats per player and game."""
    is_passer, is_rusher, is_receiver = (
        col("role") == role for role in ("passing", "rushing", "receiving")
    )
    is_completion = is_passer & col("complete_pass")
    is_reception = is_receiver & col("complete_pass")
    by_player_game = unpivot_player_roles(plays).groupBy(*GAME_KEY, "player_id")
    return by_player_game.agg(
        count_if(is_passer & ~is_true("sack")).alias("attempts"),
        count_if(is_completion).alias("completions"),
        sum_or_zero("yards_gained", is_completion).alias("pass_yards"),
        count_if(is_rusher).alias("carries"),
        sum_or_zero("yards_gained", is_rusher).alias("rush_yards"),
        count_if(is_receiver).alias("targets"),
        count_if(is_reception).alias("receptions"),
        sum_or_zero("yards_gained", is_reception).alias("receiving_yards"),
        count_if((is_rusher | is_reception) & col("touchdown")).alias("touchdowns"),
    )


def gold_fact_play(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/fact_play``: every play with its game and ball carrier."""
    players = get_latest_players(read_landed(spark, landing, "rosters"))
    fact = fact_play(
        read_landed_plays(spark, landing), read_landed_games(spark, landing), players
    )
    return write_fact_play(Lake.at(spark, lake_root), fact)


def gold_fact_drive(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/fact_drive``: each drive's starting position, yardage and outcome."""
    fact = fact_drive(read_landed_plays(spark, landing))
    return Lake.at(spark, lake_root).table("gold", "fact_drive").publish(fact)


def gold_fact_team_game(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/fact_team_game``: each team's box score in each completed game."""
    fact = fact_team_game(
        read_landed_plays(spark, landing),
        get_game_results(read_landed_games(spark, landing)),
    )
    return Lake.at(spark, lake_root).table("gold", "fact_team_game").publish(fact)


def gold_fact_player_game(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/fact_player_game``: each player's stats in each game."""
    fact = fact_player_game(read_landed_plays(spark, landing))
    return Lake.at(spark, lake_root).table("gold", "fact_player_game").publish(fact)
