"""Publish tables with custom partition layouts and compare the effects of write modes."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from pressbox.datasets.pbp import latest_plays
from pressbox.runtime import run_concurrently, union_all
from pressbox.sources.landing import read_landed
from pressbox.sources.seasons import collect_seasons
from pressbox.sources.tables import BY_SEASON, UNPARTITIONED, Lake, with_load_time

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite", "ignore", "error")
LAYOUTS = {"season": BY_SEASON, "flat": UNPARTITIONED}


def publish_plays(
    lake: Lake,
    table_name: str,
    pbp: DataFrame,
    partition_by: Sequence[str],
    loaded_at: str | None,
) -> DataFrame:
    """Write the latest version of each play to silver with the given partition columns, and read it back.

    Only the seasons in ``pbp`` are replaced. ``loaded_at`` names the load timestamp column; None omits it.
    """
    plays_df = with_load_time(latest_plays(pbp, wide=True), loaded_at)
    table = lake.table("silver", table_name, partition_by)
    table.replace_seasons(plays_df, collect_seasons(pbp), rebalance=True)
    return table.read(plays_df.schema)


def silver_weekly_layout(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Publish plays partitioned by season and week, for single-week queries, and summarize each partition."""
    pbp = read_landed(spark, landing, "pbp")
    published_df = publish_plays(
        Lake.at(spark, lake_root),
        "pbp_by_week",
        pbp,
        ("season", "week"),
        "published_at",
    )
    game_counts_df = published_df.groupBy(
        "season", "week", "game_id", "published_at"
    ).agg(count("*").alias("plays"), count("published_at").alias("stamped_rows"))
    return game_counts_df.groupBy("season", "week").agg(
        F.sum("plays").alias("plays"),
        count_distinct("game_id").alias("games"),
        F.sum("stamped_rows").alias("stamped_rows"),
        count_distinct("published_at").alias("load_times"),
    )


def dry_run_write_modes(
    lake: Lake, existing_df: DataFrame, batch_df: DataFrame, *aggregations: Column
) -> DataFrame:
    """Preview the result of writing a batch to a table under each partition layout and write mode.

    Each combination runs against a copy of ``existing_df`` under ``<lake>/rehearsal``. Returns the
    ``row_count`` and any extra ``aggregations`` of the resulting table per layout, write mode and season.
    """

    def simulate_write(scenario: tuple[str, str]) -> DataFrame:
        layout, mode = scenario
        table = lake.table("rehearsal", f"{layout}_{mode}", LAYOUTS[layout])
        table.write(existing_df, "rebuild")
        try:
            table.write(batch_df, mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            log.info("%s exists, so mode %s refused the batch", table.path, mode)
        return table.read(existing_df.schema).withColumns(
            {"layout": lit(layout), "write_mode": lit(mode)}
        )

    results_df = union_all(
        run_concurrently(lake.spark, simulate_write, product(LAYOUTS, WRITE_MODES))
    )
    return results_df.groupBy("layout", "write_mode", "season").agg(
        count("*").alias("row_count"), *aggregations
    )
