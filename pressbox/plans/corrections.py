"""Incrementally upsert play corrections into silver without reloading whole seasons from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.datasets.pbp import PLAY_KEY, cast_plays
from pressbox.operators.dedup import latest_first_order
from pressbox.sources import files
from pressbox.sources.landing import read_landed
from pressbox.sources.merged import MergedTable
from pressbox.sources.parquet import ZSTD_OPTIONS, write_parquet
from pressbox.sources.scratch import create_scratch_folder
from pressbox.sources.tables import LOADED_AT, Lake


def pbp_corrections_upsert(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert landed plays into ``silver/pbp_current``, one batch per year received, and return the table.

    A stored play is replaced in full, and only by a row with a higher ``record_id``. Each batch rewrites
    only the affected buckets. The landing folder may contain the full history or only new deliveries.
    """
    updates_df = cast_plays(read_landed(spark, landing, "pbp"))
    lake = Lake.at(spark, lake_root)
    order_by = [latest_first_order(updates_df)]
    table = MergedTable(
        lake, "pbp_current", updates_df.schema, PLAY_KEY, order_by, "game_id"
    )

    # Landed rows are unordered, so partition them by year once to avoid a full scan for every year.
    staging_dir = create_scratch_folder(spark, "batches")
    write_parquet(
        updates_df.withColumn("year", F.year("received_at")),
        f"{staging_dir}/plays",
        ["year"],
        **ZSTD_OPTIONS,
    )
    for year in files.list_numeric_suffixes(spark, f"{staging_dir}/plays", "year="):
        table.merge(
            spark.read.schema(updates_df.schema).parquet(
                f"{staging_dir}/plays/year={year}"
            )
        )
    files.remove_temporary_folder(spark, staging_dir)
    return table.read().drop(LOADED_AT)
