"""Row-level validation between bronze and silver, which quarantines invalid rows instead of rejecting their season."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pressbox.functions.values import concat_matching_names
from pressbox.operators.dedup import drop_duplicate_deliveries
from pressbox.runtime import run_concurrently
from pressbox.sources.landing import read_landed
from pressbox.sources.seasons import collect_seasons
from pressbox.sources.tables import Lake

# Maps each rule name to the Spark SQL condition under which a raw play violates it. A condition that
# evaluates to null is not a violation, and NaN is outside every range.
PLAY_RULES = {
    "key": "game_id IS NULL OR play_id IS NULL OR isnan(play_id) OR abs(play_id) = double('inf')",
    "down": "down NOT BETWEEN 1 AND 4",
    "distance": "ydstogo NOT BETWEEN 0 AND 99",
    "yardline": "yardline_100 NOT BETWEEN 1 AND 99",
    "teams": """play_type IN ('pass', 'run')
        AND (posteam IS NULL OR defteam IS NULL OR upper(trim(posteam)) = upper(trim(defteam)))""",
}


def filter_valid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that violate no rule."""
    return df.where(_violated_rules(rules) == "")


def quarantine_rows(
    lake: Lake, name: str, df: DataFrame, seasons: list[int], rules: Mapping[str, str]
) -> DataFrame:
    """Overwrite the given seasons of ``quarantine/<name>`` with their deduplicated invalid rows, and read them back.

    All columns are preserved, and ``reasons`` lists the violated rules.
    """
    invalid_df = drop_duplicate_deliveries(
        df.withColumn("reasons", _violated_rules(rules)).where(col("reasons") != "")
    )
    quarantine_table = lake.table("quarantine", name)
    quarantine_table.replace_seasons(invalid_df, seasons)
    return quarantine_table.read(invalid_df.schema).where(col("season").isin(seasons))


def validate_and_route_rows(
    lake: Lake, name: str, df: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Route deduplicated rows to ``screened/<name>`` or ``quarantine/<name>``, and return the quarantined rows.

    The seasons in ``df`` are overwritten in both tables, so that no row remains in the wrong table when
    the rules change. Other seasons are left untouched.
    """
    seasons = collect_seasons(df)
    valid_df = filter_valid_rows(df, rules)
    writers = [
        lambda: quarantine_rows(lake, name, df, seasons, rules),
        lambda: lake.table("screened", name).replace_seasons(
            drop_duplicate_deliveries(valid_df, wide=True), seasons
        ),
    ]
    return run_concurrently(lake.spark, lambda write: write(), writers)[0]


def _violated_rules(rules: Mapping[str, str]) -> Column:
    return concat_matching_names(
        {rule: expr(condition) for rule, condition in rules.items()}
    )


def pbp_rule_quarantine(
    spark: SparkSession,
    landing: str,
    lake_root: str | None = None,
    rules: Mapping[str, str] = PLAY_RULES,
) -> DataFrame:
    """Validate the landed plays against the rules, and return the quarantined plays with their reasons."""
    quarantined_df = validate_and_route_rows(
        Lake.at(spark, lake_root), "pbp", read_landed(spark, landing, "pbp"), rules
    )
    return quarantined_df.select("record_id", "season", "game_id", "play_id", "reasons")
