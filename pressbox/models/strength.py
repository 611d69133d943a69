"""Team ratings from scoring margins, adjusted for strength of schedule.

For every team, rating * (games + 2) equals the sum over its games of margin + the opponent's rating.
The 2 is a prior of two tied games against an average team. It shrinks the ratings of teams with few
games toward zero and guarantees a unique solution.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from pressbox.datasets.schedules import (
    TEAM_KEY,
    get_game_results,
    read_landed_games,
    unpivot_team_results,
)
from pressbox.operators.equations import solve_mean_equations

PRIOR_GAMES = 2
CONVERGENCE_TOLERANCE = 1e-7


def compute_strength_ratings(results: DataFrame) -> DataFrame:
    """Compute the game count, mean margin, rating and mean opponent rating per team and season.

    Games are pre-aggregated by team pair, and all seasons are solved together.
    """
    team = struct(*TEAM_KEY)
    opponent = struct("season", col("opponent").alias("team"))
    by_pair = unpivot_team_results(results).groupBy(
        team.alias("node"), opponent.alias("source")
    )
    terms = by_pair.agg(count("*").alias("weight"), F.sum("margin").alias("constant"))
    solution = solve_mean_equations(terms, CONVERGENCE_TOLERANCE, PRIOR_GAMES).toDF(
        "node", "games", "margin", "rating"
    )

    games = col("games")
    margin = col("margin")
    rating = col("rating")
    # Derive the sum of opponent ratings from the team's own equation to avoid a join.
    schedule_strength = (rating * (games + PRIOR_GAMES) - margin) / games
    return solution.select(
        "node.*",
        games,
        (margin / games).alias("mean_margin"),
        rating,
        schedule_strength.alias("schedule_strength"),
    )


def team_strength_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Rate each season's teams in points above an average opponent."""
    return compute_strength_ratings(get_game_results(read_landed_games(spark, landing)))
