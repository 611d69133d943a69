"""Precomputed aggregates that let dashboards avoid scanning the play-by-play data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from pressbox.datasets.pbp import PLAYER_ID_COLUMNS, SNAP_PLAY_TYPES, read_landed_plays
from pressbox.functions.values import any_null, code, to_int
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.sources.landing import read_landed
from pressbox.sources.tables import UNPARTITIONED, Lake

CUBE_DIMENSIONS = ("season", "team", "down", "field_zone")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1000
# 2**15 registers make a sketch of at most 32 KB with a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def build_play_cube(plays: DataFrame) -> DataFrame:
    """Aggregate play-calling and efficiency metrics for every subset of season, team, down and field zone.

    ``rollup_mask`` has a bit set for each rolled-up dimension, from 8 for season down to 1 for field zone.
    Plays are pre-aggregated to the finest grain, so the cube expands those aggregates instead of every play.
    """
    yardline = col("yardline_100")
    zone = when(yardline <= 20, "red").when(yardline <= 50, "opponent").otherwise("own")
    snaps = _filter_snaps(plays, "down", "yardline_100").withColumn("field_zone", zone)
    pre_aggregated = snaps.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("plays"),
        count_if(col("play_type") == "pass").alias("passes"),
        count_if("first_down").alias("first_downs"),
        F.sum("yards_gained").alias("yards"),
        count("yards_gained").alias("measured"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rollup_mask"),
        F.sum("plays").alias("plays"),
        (F.sum("passes") / F.sum("plays")).alias("pass_rate"),
        (F.sum("first_downs") / F.sum("plays")).alias("first_down_rate"),
        try_divide(F.sum("yards"), F.sum("measured")).alias("mean_yards"),
    )
    return cube.select(
        "rollup_mask",
        *CUBE_DIMENSIONS,
        "plays",
        "pass_rate",
        "first_down_rate",
        "mean_yards"
    )


def compute_yardage_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate quantiles of yards gained per season, team and play type, using sketches that merge across tasks."""
    estimates = percentile_approx(
        "yards_gained", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = _filter_snaps(plays, "yards_gained").groupBy(
        "season", "team", "play_type"
    )
    return grouped.agg(
        count("*").alias("plays"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def _filter_snaps(plays: DataFrame, *required_columns: str) -> DataFrame:
    snaps = drop_nulls(plays, "posteam", *required_columns).where(
        col("play_type").isin(*SNAP_PLAY_TYPES)
    )
    return snaps.withColumn("team", code("posteam"))


def build_key_sketches(pbp: DataFrame) -> DataFrame:
    """Build per-season HyperLogLog sketches of the game, play and player keys in a single scan."""

    def build_sketch(*key_columns: str) -> Column:
        return hll_sketch_agg(
            when(~any_null(key_columns), xxhash64(*key_columns)), HLL_LG_CONFIG_K
        )

    by_season = transform_columns(pbp, to_int, "play_id").groupBy("season")
    sketches = by_season.agg(
        build_sketch("game_id").alias("games"),
        build_sketch("game_id", "play_id").alias("plays"),
        reduce(hll_union, map(build_sketch, PLAYER_ID_COLUMNS)).alias("players"),
    )
    return sketches.unpivot("season", None, "measure", "sketch")


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from the sketches for each season, and across seasons under the scope ``all``."""
    scoped = sketches.withColumn(
        "scope", explode(array(col("season").cast("string"), lit("all")))
    )
    merged = hll_union_agg("sketch")
    # Self-union for determinism: an unmerged sketch's estimate depends on update order, a union's only on its content.
    return scoped.groupBy("scope", "measure").agg(
        hll_sketch_estimate(hll_union(merged, merged)).alias("estimate")
    )


def situational_play_cube(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the cube of pass rate, first-down rate and mean yards by situation."""
    cube = build_play_cube(read_landed_plays(spark, landing))
    return (
        Lake.at(spark, lake_root)
        .table("gold", "situational_cube", UNPARTITIONED)
        .publish(cube)
    )


def approx_yardage_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the distribution of yards gained on passes and runs for each team and season."""
    return compute_yardage_quantiles(read_landed_plays(spark, landing))


def approx_key_cardinality(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write sketches for the landed seasons, then estimate distinct games, plays and players from all stored sketches."""
    sketches = build_key_sketches(read_landed(spark, landing, "pbp"))
    return estimate_distinct_keys(
        Lake.at(spark, lake_root).table("gold", "key_sketches").publish(sketches)
    )
