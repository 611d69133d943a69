"""Replay landed tables as feeds to test a streaming job on historical data before deploying it."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pressbox.runtime import session_settings
from pressbox.sources import files
from pressbox.sources.landing import read_extract
from pressbox.sources.parquet import ZSTD_OPTIONS, write_parquet
from pressbox.sources.scratch import create_scratch_folder
from pressbox.streaming.feeds import FILES_PER_BATCH, read_feed

# The deliveries that arrive before each run of the job. The job stops and restarts between runs.
DELIVERIES_BY_RUN = ((0, 1), (2,))
NUM_DELIVERIES = sum(map(len, DELIVERIES_BY_RUN))
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class ReplayedFeed:
    """A landed table split into several deliveries and exposed as the streaming DataFrame ``stream``.

    Rows are assigned round-robin by row index, so updates and duplicates of a record arrive separately
    and out of order. ``columns`` limits the replay to the columns the job reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        name: str,
        columns: Sequence[str] = ("*",),
    ):
        scratch_dir = create_scratch_folder(spark, "replay")
        self._spark = spark
        self._waiting = f"{scratch_dir}/waiting"
        self._arrived = f"{scratch_dir}/{name}"
        delivery_col = (col("_metadata.row_index") % NUM_DELIVERIES).alias("delivery")
        deliveries_df = read_extract(spark, landing, name).select(
            *columns, delivery_col
        )
        write_parquet(deliveries_df, self._waiting, ["delivery"], **ZSTD_OPTIONS)
        files.make_folder(spark, self._arrived)

        file_count = len(
            files.list_names(spark, f"{self._waiting}/delivery=*", "part-")
        )
        self.files_per_batch = min(
            max(math.ceil(file_count / NUM_DELIVERIES), 1), FILES_PER_BATCH
        )
        self.stream = read_feed(spark, scratch_dir, name, self.files_per_batch).select(
            *columns
        )

    def deliver(self, delivery_id: int) -> None:
        """Move one delivery into the stream's source directory. Very small tables leave some deliveries empty."""
        staging_path = f"{self._waiting}/delivery={delivery_id}"
        if files.exists(self._spark, staging_path):
            files.move(
                self._spark, staging_path, f"{self._arrived}/delivery-{delivery_id}"
            )


def replay_with_restart(
    start_query: Callable[[], StreamingQuery], *feeds: ReplayedFeed
) -> None:
    """Run a streaming query over all of the feeds' deliveries, restarting it once partway through.

    Spark never coalesces state store partitions, and each one writes files in every micro-batch. Shuffle
    partitions are therefore capped at the cluster's core count or the files per batch, whichever is larger.
    """
    spark = feeds[0].stream.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(feed.files_per_batch for feed in feeds),
    )
    num_partitions = min(max_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    for delivery_ids in DELIVERIES_BY_RUN:
        for delivery_id in delivery_ids:
            for feed in feeds:
                feed.deliver(delivery_id)
        with session_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
            query = start_query()
        query.awaitTermination()
