"""Team marts: standings and draft capital."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    isnull,
    shiftright,
    struct,
    try_divide,
)

from pressbox.datasets.prospects import clean_draft_picks
from pressbox.datasets.schedules import (
    TEAM_KEY,
    get_game_results,
    read_landed_games,
    filter_regular_season,
    unpivot_team_results,
)
from pressbox.functions.values import sum_or_zero
from pressbox.operators.columns import drop_nulls
from pressbox.operators.joins import join_lookup
from pressbox.operators.windows import SlicedWindow
from pressbox.sources.landing import read_extract, read_landed
from pressbox.sources.scratch import materialize
from pressbox.sources.tables import Lake


def compute_team_records(results: DataFrame) -> DataFrame:
    """Compute each team's win-loss-tie record, points and longest winning streak per season.

    Streaks use gaps and islands: each loss or tie starts a new run, so a running count of them gives
    the run ID, and the wins within a run form one streak.
    """
    margin = col("margin")
    team_window = SlicedWindow(TEAM_KEY, [asc_nulls_last("kickoff_at"), "game_id"])
    team_results = unpivot_team_results(results).select(
        *TEAM_KEY, "kickoff_at", "game_id", "points_for", "points_against", "margin"
    )
    with_run_id = team_window.running_sum(
        team_window.cut(team_results), (margin <= 0).cast("int"), "run"
    )
    measures = {
        "wins": count_if(margin > 0),
        "losses": count_if(margin < 0),
        "ties": count_if(margin == 0),
        "points_for": F.sum("points_for"),
        "points_against": F.sum("points_against"),
    }
    run_totals = with_run_id.groupBy(*TEAM_KEY, "run").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    wins = F.sum("wins")
    losses = F.sum("losses")
    ties = F.sum("ties")
    return run_totals.groupBy(*TEAM_KEY).agg(
        *(F.sum(name).alias(name) for name in measures),
        ((wins + ties / 2) / (wins + losses + ties)).alias("win_pct"),
        F.max("wins").cast("int").alias("longest_win_streak"),
    )


def with_season_rank(records: DataFrame) -> DataFrame:
    """Rank each season's teams by win percentage, then point differential. Tied teams share a rank.

    Ranks come from a running sum of team counts per distinct rank key, so no task sorts a whole season.
    """
    rank_key = ("season", "win_pct", "difference")
    records = records.withColumn(
        "difference", col("points_for") - col("points_against")
    )
    team_counts = records.groupBy(*rank_key).agg(count("*").alias("teams"))
    rank_window = SlicedWindow(["season"], [desc("win_pct"), desc("difference")])
    sliced = rank_window.cut(
        team_counts, by=struct("win_pct", shiftright("difference", 16))
    )
    rank = (col("at_or_above") - col("teams") + 1).cast("int")
    ranks = rank_window.running_sum(sliced, col("teams"), "at_or_above").select(
        *rank_key, rank.alias("season_rank")
    )
    return join_lookup(records, ranks, rank_key).drop("difference")


def compute_draft_capital(picks: DataFrame, value_chart: DataFrame) -> DataFrame:
    """Compute each team's pick count, chart value and share of the total draft value per season and league."""
    draft_key = ("season", "league")
    valued_picks = join_lookup(drop_nulls(picks, "team"), value_chart, ["pick"])
    team_totals = valued_picks.groupBy(*draft_key, "team").agg(
        count("*").alias("picks"),
        count_if(isnull("chart_points")).alias("unvalued_picks"),
        sum_or_zero("chart_points").alias("chart_points"),
    )
    draft_totals = valued_picks.groupBy(*draft_key).agg(
        sum_or_zero("chart_points").alias("draft_points")
    )
    shares = join_lookup(team_totals, draft_totals, draft_key).withColumn(
        "draft_share", try_divide("chart_points", "draft_points")
    )
    return shares.drop("draft_points")


def team_standings(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the regular-season standings."""
    records = compute_team_records(
        filter_regular_season(get_game_results(read_landed_games(spark, landing)))
    )
    return (
        Lake.at(spark, lake_root)
        .table("gold", "standings")
        .publish(with_season_rank(materialize(records)))
    )


def draft_capital_by_team(spark: SparkSession, landing: str) -> DataFrame:
    """Return the value of each team's draft picks, attributing traded picks to their final owner."""
    picks = clean_draft_picks(read_landed(spark, landing, "draft_picks"))
    return compute_draft_capital(picks, read_extract(spark, landing, "draft_values"))
