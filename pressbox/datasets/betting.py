"""Betting feeds: sportsbook quotes for games and season win-total lines for teams."""

from pyspark.sql import DataFrame

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import code, finite_or_null
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import drop_duplicate_deliveries, deduplicate_latest


def clean_betting_lines(bronze: DataFrame) -> DataFrame:
    """Drop quotes without a game ID or timestamp, deduplicate the rest, and set non-finite lines to null."""
    quotes = drop_duplicate_deliveries(drop_nulls(bronze, "game_id", "quoted_at"))
    return transform_columns(quotes, finite_or_null, "spread_line", "total_line")


def get_latest_win_totals(win_totals: DataFrame) -> DataFrame:
    """Return the latest line per season, team and sportsbook. Team codes are normalized before deduplication."""
    lines = transform_columns(drop_nulls(win_totals, "team", "book"), code, "team")
    return deduplicate_latest(lines, ("season", "team", "book"))


def clean_win_totals(bronze: DataFrame) -> DataFrame:
    """Return the latest win-total lines, with non-finite values set to null."""
    return transform_columns(get_latest_win_totals(bronze), finite_or_null, "win_line")


# Every season, sportsbooks send some rows without a game or team and never resend them. Bronze therefore
# only enforces a maximum null-key rate, and silver drops those rows.
BETTING_LINES = Dataset(
    "betting_lines",
    (),
    clean_betting_lines,
    {"book": 0.10, "spread_line": 0.10},
    loose_keys=("game_id", "quoted_at"),
)
WIN_TOTALS = Dataset(
    "win_totals", (), clean_win_totals, {"win_line": 0.10}, loose_keys=("team", "book")
)
