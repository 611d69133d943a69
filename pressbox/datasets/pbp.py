"""Play-by-play feed: one row per received play record, including duplicates and late-arriving corrections."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright, upper

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import to_int
from pressbox.operators.columns import (
    transform_columns,
    cast_to_int_checked,
    drop_nulls,
)
from pressbox.operators.dedup import deduplicate_latest
from pressbox.sources.landing import read_landed

PLAY_KEY = ("season", "game_id", "play_id")
PLAY_TEAM_COLUMNS = ("posteam", "defteam")
SCORE_COLUMNS = ("total_home_score", "total_away_score")
# Integer columns that the feed sends as doubles.
INTEGER_COLUMNS = ("play_id", "week", "qtr", "down", "ydstogo", "yardline_100")
PLAYER_ID_COLUMNS = (
    "passer_player_id",
    "receiver_player_id",
    "rusher_player_id",
    "kicker_player_id",
)
# Play types in which the offense tries to gain yards, followed by all play types that count toward a drive.
SNAP_PLAY_TYPES = ("pass", "run")
DRIVE_PLAY_TYPES = (*SNAP_PLAY_TYPES, "punt", "field_goal")


def clean_pbp(bronze: DataFrame) -> DataFrame:
    """Return the latest record per play, with integer columns cast and team codes uppercased but not trimmed.

    ``play_id`` is truncated before deduplication, so a correction with ID 1.2 replaces play 1.0.
    Rows whose ID cannot be cast share a null ID, and the surviving row flags its season as invalid.
    """
    typed_df = cast_to_int_checked(
        drop_nulls(bronze, "game_id", "play_id"), *INTEGER_COLUMNS
    )
    return transform_columns(
        deduplicate_latest(typed_df, PLAY_KEY, wide=True), upper, *PLAY_TEAM_COLUMNS
    )


def cast_plays(pbp: DataFrame) -> DataFrame:
    """Cast plays to the silver types and drop rows without a valid key. Values that fail the cast become null."""
    valid_df = drop_nulls(
        transform_columns(pbp, to_int, *INTEGER_COLUMNS), "game_id", "play_id"
    )
    return transform_columns(valid_df, upper, *PLAY_TEAM_COLUMNS)


def latest_plays(pbp: DataFrame, wide: bool = False) -> DataFrame:
    """Return the latest record per valid play key, without applying quality gates. See ``deduplicate_latest``."""
    return deduplicate_latest(cast_plays(pbp), PLAY_KEY, wide)


def read_landed_plays(spark: SparkSession, landing: str) -> DataFrame:
    """Read plays from the landing directory and deduplicate them with ``latest_plays``."""
    return latest_plays(read_landed(spark, landing, "pbp"))


def get_play_slice_id() -> Column:
    """Return the slice ID that a ``SlicedWindow`` uses to split a game.

    Play IDs are distinct integers, so a slice has at most 65,536 plays.
    """
    return shiftright("play_id", 16)


PBP = Dataset(
    "pbp", ("game_id", "play_id"), clean_pbp, dict.fromkeys(PLAY_TEAM_COLUMNS, 0.10)
)
# For historical seasons that will never be corrected: invalid numbers become null and null rates are not checked.
PBP_LENIENT = replace(
    PBP, transform=partial(latest_plays, wide=True), max_null_rates={}
)
