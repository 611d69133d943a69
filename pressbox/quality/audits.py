"""Audits that reconcile landed rows and check consistency across feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from pressbox.datasets.pbp import (
    PLAYER_ID_COLUMNS,
    PLAY_KEY,
    SCORE_COLUMNS,
    read_landed_plays,
    get_play_slice_id,
)
from pressbox.datasets.rosters import (
    CODE_COLUMNS,
    NAME_COLUMNS,
    PLAYER_KEY,
    normalize_rosters,
    with_completeness,
)
from pressbox.datasets.schedules import GAME_KEY, read_landed_games
from pressbox.functions.values import any_null, named, to_int, sum_or_zero
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import drop_duplicate_deliveries, filter_duplicate_keys
from pressbox.operators.joins import join_lookup
from pressbox.operators.windows import SlicedWindow, with_salted_ranks
from pressbox.quality.per_dataset import build_dataset_report
from pressbox.runtime import COUNTING_SETTINGS, session_defaults, union_all
from pressbox.sources.landing import read_landed
from pressbox.sources.scratch import materialize


def find_duplicate_plays(pbp: DataFrame) -> DataFrame:
    """Return duplicated plays with their counts of rows, distinct deliveries, raw ids and content versions.

    Most plays are unique, so duplicates are found by counting keys first and only their content is compared.
    """
    content_columns = [
        named(name)
        for name in pbp.columns
        if name not in (*PLAY_KEY, "record_id", "received_at")
    ]
    typed_df = transform_columns(
        pbp.withColumn("raw_play_id", col("play_id")), to_int, "play_id"
    )
    grouped_duplicates = filter_duplicate_keys(
        drop_nulls(typed_df, "game_id", "play_id"), PLAY_KEY
    ).groupBy(*PLAY_KEY)
    counts_df = grouped_duplicates.agg(
        count("*").alias("copies"),
        count_distinct("record_id").alias("deliveries"),
        count_distinct("raw_play_id").alias("raw_play_ids"),
        count_distinct(struct(*content_columns)).alias("versions"),
    )
    return counts_df.withColumn("conflicting", col("versions") > 1)


def rank_roster_rows(rosters: DataFrame) -> DataFrame:
    """Rank distinct roster rows by completeness score within each player and season.

    Rows with equal completeness share a ``score_rank``. ``place`` is a row number that breaks ties by
    latest record, so ``place`` 1 is the row that silver keeps.
    """
    output_columns = (
        "record_id",
        *PLAYER_KEY,
        *CODE_COLUMNS,
        *NAME_COLUMNS,
        "completeness",
    )
    scored_df = with_completeness(normalize_rosters(rosters)).select(*output_columns)
    ranked_df = with_salted_ranks(
        drop_duplicate_deliveries(scored_df), PLAYER_KEY, "completeness", "record_id"
    )
    return ranked_df.select(
        *output_columns,
        col("rank").cast("int").alias("score_rank"),
        col("place").cast("int"),
    )


def reconcile_row_counts(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Break down each season's row count into null-key, replayed, superseded and retained rows."""
    key_counts_df = df.groupBy("season", *key_columns).agg(
        count("*").alias("copies"), count_distinct("record_id").alias("deliveries")
    )
    has_key = ~any_null(key_columns)
    return key_counts_df.groupBy("season").agg(
        sum_or_zero("copies").alias("landed_rows"),
        sum_or_zero("copies", ~has_key).alias("bad_key_rows"),
        (sum_or_zero("copies", has_key) - sum_or_zero("deliveries", has_key)).alias(
            "replayed_rows"
        ),
        (sum_or_zero("deliveries", has_key) - count_if(has_key)).alias(
            "collapsed_rows"
        ),
        count_if(has_key).alias("kept_rows"),
    )


def find_orphan_ids(
    pbp: DataFrame, schedules: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return game and player ids that appear in one feed but are missing from another in the same season."""
    player_refs_df = pbp.withColumn("gsis_id", explode(array(*PLAYER_ID_COLUMNS)))
    return union_all(
        [
            _find_unmatched_ids("unknown_game", pbp, schedules, "game_id"),
            _find_unmatched_ids(
                "game_without_plays",
                drop_nulls(schedules, "home_score"),
                pbp,
                "game_id",
            ),
            _find_unmatched_ids("unknown_player", player_refs_df, rosters, "gsis_id"),
        ]
    )


def _find_unmatched_ids(
    issue: str, source_df: DataFrame, reference_df: DataFrame, id_column: str
) -> DataFrame:
    join_key = ("season", id_column)
    unmatched_df = join_lookup(
        drop_nulls(source_df, id_column),
        reference_df.select(*join_key).distinct(),
        join_key,
        "anti",
    )
    counts_df = unmatched_df.groupBy(*join_key).agg(
        count_distinct("record_id").alias("records")
    )
    return counts_df.select(
        lit(issue).alias("issue"),
        "season",
        col(id_column).alias("entity_id"),
        "records",
    )


def compare_final_scores(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each completed game's final score with the score after its last play, adding a ``verdict`` column."""
    plays_with_scores_df = drop_nulls(plays, *SCORE_COLUMNS)
    last_plays_df = plays_with_scores_df.groupBy(*GAME_KEY).agg(
        F.max("play_id").alias("last_play_id"),
        max_by("total_home_score", "play_id").alias("feed_home_score"),
        max_by("total_away_score", "play_id").alias("feed_away_score"),
    )
    completed_games_df = drop_nulls(games, "home_score", "away_score").select(
        *GAME_KEY, "home_score", "away_score"
    )
    scores_match = (col("home_score") == col("feed_home_score")) & (
        col("away_score") == col("feed_away_score")
    )
    verdict = (
        when(isnull("last_play_id"), "no_plays")
        .when(scores_match, "match")
        .otherwise("mismatch")
    )
    return completed_games_df.join(last_plays_df, list(GAME_KEY), "left").withColumn(
        "verdict", verdict
    )


def audit_play_order(plays: DataFrame) -> DataFrame:
    """Count out-of-order quarter, clock and score values in each game, and find its longest game clock gap.

    Each value is compared with the previous non-null value, so nulls in between cannot mask a violation.
    """
    clock = col("game_seconds_remaining")
    tracked_exprs = {f"last_{name}": col(name) for name in ("qtr", *SCORE_COLUMNS)}
    tracked_exprs["last_clock"] = when(
        clock.isNotNull(), struct("qtr", clock.cast("bigint").alias("seconds"))
    )
    game_window = SlicedWindow(GAME_KEY, ["play_id"])
    lagged_df = game_window.last_known(
        game_window.cut(
            plays.select(*PLAY_KEY, "qtr", clock, *SCORE_COLUMNS),
            by=get_play_slice_id(),
        ),
        tracked_exprs,
    )

    quarter_decreased, home_score_decreased, away_score_decreased = (
        col(name) < col(f"last_{name}") for name in ("qtr", *SCORE_COLUMNS)
    )
    elapsed_seconds = col("last_clock.seconds") - clock
    return lagged_df.groupBy(*GAME_KEY).agg(
        count("*").alias("plays"),
        count_if(quarter_decreased).alias("quarter_falls"),
        # The clock resets in overtime, so only count increases within the same quarter.
        count_if((col("qtr") == col("last_clock.qtr")) & (elapsed_seconds < 0)).alias(
            "clock_rises"
        ),
        count_if(home_score_decreased | away_score_decreased).alias("score_falls"),
        F.max(elapsed_seconds).alias("longest_gap_seconds"),
    )


def duplicate_key_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Report plays with duplicate keys, distinguishing harmless replays from conflicting versions."""
    return find_duplicate_plays(read_landed(spark, landing, "pbp"))


def roster_completeness_ranking(spark: SparkSession, landing: str) -> DataFrame:
    """Report each roster row's completeness and rank per player and season, to explain which row silver keeps."""
    return rank_roster_rows(read_landed(spark, landing, "rosters"))


def layer_row_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Reconcile landed schedule, play and roster row counts using the silver keys, ignoring quality gates."""
    reconciliation_df = build_dataset_report(
        spark,
        landing,
        lambda dataset, df: reconcile_row_counts(
            transform_columns(df, to_int, "play_id"), dataset.required_keys
        ),
    )
    with session_defaults(spark, COUNTING_SETTINGS):
        return materialize(reconciliation_df)


def reference_integrity_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Report plays without a game, completed games without plays, and players missing from the season's roster."""
    return find_orphan_ids(
        *(read_landed(spark, landing, name) for name in ("pbp", "schedules", "rosters"))
    )


def final_score_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Check each game's final score against its play-by-play feed to detect truncated feeds."""
    return compare_final_scores(
        read_landed_plays(spark, landing), read_landed_games(spark, landing)
    )


def play_sequence_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Check each game's play sequence: out-of-order values suggest misplaced plays, and gaps suggest missing ones."""
    return audit_play_order(read_landed_plays(spark, landing))
