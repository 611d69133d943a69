"""Helpers for reading feeds as streams and starting streaming queries on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pressbox.operators.dedup import keep_first_per_key
from pressbox.runtime import SMALL_SPLIT_SETTINGS, assured_defaults
from pressbox.sources.parquet import PARQUET_WRITE_SETTINGS
from pressbox.sources.schemas import FEED_SCHEMAS
from pressbox.sources.seasons import select_seasons
from pressbox.sources.tables import Lake, Table

BATCH_ID = "batch_id"
FILES_PER_BATCH = 1000

# Defaults that the session can override. RocksDB keeps state on executor disks instead of the JVM heap,
# and changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    feed_root: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``<feed_root>/<name>`` using the feed's declared schema.

    Files must appear atomically, so write them elsewhere and move them into the directory.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files modified more than a week before the newest file it has seen.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return select_seasons(reader.parquet(f"{feed_root}/{name}"))


def start(
    lake: Lake, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    """Start the named query or resume it from its checkpoint, leaving the session config unchanged."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query plans every micro-batch with the config it was started with. Input files are split before
    # the batch reaches the writer, so setting the split size in the writer would be too late.
    with assured_defaults(
        lake.spark, STATE_STORE_SETTINGS | PARQUET_WRITE_SETTINGS | SMALL_SPLIT_SETTINGS
    ):
        return (
            writer.option("checkpointLocation", lake.path("checkpoints", name))
            .trigger(**trigger)
            .start()
        )


def write_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to a table partitioned by ``batch_id``. A retry overwrites its own partition."""
    # Use a string literal: Spark inlines numeric literals in generated code, forcing a recompile for every batch.
    table.write(batch_df.withColumn(BATCH_ID, lit(str(batch_id))))


def publish_updates(
    lake: Lake, name: str, aggregated_df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Run a streaming aggregation, appending each micro-batch's updated rows to ``<lake>/live/<name>``."""
    table = lake.table("live", name, [BATCH_ID])
    writer = aggregated_df.writeStream.outputMode("update")
    return start(
        lake,
        name,
        writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(table, batch_df, batch_id)
        ),
        interval,
    )


def read_latest_updates(
    lake: Lake, name: str, schema: StructType, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return the latest row for each key across the batches in ``<lake>/live/<name>``."""
    updates_df = lake.table("live", name, [BATCH_ID]).read(
        StructType(list(schema)).add(BATCH_ID, "long")
    )
    return keep_first_per_key(updates_df, key_columns, [desc(BATCH_ID)]).drop(BATCH_ID)
