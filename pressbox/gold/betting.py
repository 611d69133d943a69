"""Betting data marts: closing lines, records against the spread and win-total settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    struct,
    when,
)

from pressbox.datasets.betting import get_latest_win_totals
from pressbox.datasets.schedules import (
    GAME_KEY,
    TEAM_KEY,
    get_game_results,
    read_landed_games,
    filter_regular_season,
    unpivot_team_results,
)
from pressbox.functions.values import finite_or_null, is_finite
from pressbox.operators.columns import drop_nulls
from pressbox.operators.joins import join_lookup
from pressbox.sources.landing import read_landed
from pressbox.sources.tables import Lake

QUOTE_ORDER_COLUMNS = ("quoted_at", "record_id")


def get_pregame_quotes(betting_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Return pre-kickoff quotes with a finite spread, joined to their games."""
    valid_df = drop_nulls(betting_lines, "game_id").where(is_finite("spread_line"))
    quotes = valid_df.select(
        *GAME_KEY, "book", "spread_line", "total_line", *QUOTE_ORDER_COLUMNS
    )
    return join_lookup(quotes, games, GAME_KEY, "inner").where(
        col("quoted_at") < col("kickoff_at")
    )


def get_opening_and_closing_lines(
    betting_lines: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the first and last pre-kickoff lines per game and sportsbook."""
    quotes = get_pregame_quotes(
        drop_nulls(betting_lines, "book"), games.select(*GAME_KEY, "kickoff_at")
    )
    sort_key = struct(*QUOTE_ORDER_COLUMNS)
    return quotes.groupBy(*GAME_KEY, "book").agg(
        count_distinct("record_id").alias("quotes"),
        min_by("spread_line", sort_key).alias("opening_spread"),
        max_by("spread_line", sort_key).alias("closing_spread"),
        max_by("total_line", sort_key).alias("closing_total"),
        F.max("quoted_at").alias("closed_at"),
    )


def compute_spread_records(betting_lines: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each team's season record and mean margin against the last pre-kickoff spread from any sportsbook."""
    quotes = get_pregame_quotes(betting_lines, results.select(*GAME_KEY, "kickoff_at"))
    closing_spreads = quotes.groupBy(*GAME_KEY).agg(
        max_by("spread_line", struct(*QUOTE_ORDER_COLUMNS)).alias("line")
    )
    cover_margin = col("margin") - when(col("is_home"), col("line")).otherwise(
        -col("line")
    )
    grouped_by_team = unpivot_team_results(
        results.join(closing_spreads, list(GAME_KEY))
    ).groupBy(*TEAM_KEY)
    return grouped_by_team.agg(
        count("*").alias("games"),
        count_if(cover_margin > 0).alias("covers"),
        count_if(cover_margin == 0).alias("pushes"),
        count_if(cover_margin < 0).alias("misses"),
        avg(cover_margin).alias("mean_edge"),
    )


def settle_win_totals(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Settle each line against the team's wins as over, push or under, or void if it has no games or finite line."""
    grouped_by_team = unpivot_team_results(results).groupBy(*TEAM_KEY)
    team_records = grouped_by_team.agg(
        count("*").alias("games"), count_if(col("margin") > 0).alias("wins")
    )
    joined_df = join_lookup(
        lines.select(*TEAM_KEY, "book", "win_line"), team_records, TEAM_KEY
    ).fillna(0, ["games", "wins"])
    outcome = (
        when((col("games") == 0) | finite_or_null("win_line").isNull(), "void")
        .when(col("wins") > col("win_line"), "over")
        .when(col("wins") < col("win_line"), "under")
        .otherwise("push")
    )
    return joined_df.withColumn("outcome", outcome)


def closing_lines(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write the opening and closing lines per game and sportsbook to gold and return them."""
    games = read_landed_games(spark, landing)
    lines = get_opening_and_closing_lines(
        read_landed(spark, landing, "betting_lines"), games
    )
    return Lake.at(spark, lake_root).table("gold", "closing_lines").publish(lines)


def team_spread_records(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each team's season record against the closing spread."""
    results = get_game_results(read_landed_games(spark, landing))
    return compute_spread_records(read_landed(spark, landing, "betting_lines"), results)


def win_totals_settlement(spark: SparkSession, landing: str) -> DataFrame:
    """Settle each sportsbook's latest win-total lines against regular-season results."""
    results = filter_regular_season(get_game_results(read_landed_games(spark, landing)))
    return settle_win_totals(
        get_latest_win_totals(read_landed(spark, landing, "win_totals")), results
    )
