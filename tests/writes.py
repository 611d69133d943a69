"""Test helpers for capturing shuffle, sort and partition size metrics from a job's writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha512
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

NUM_PLAYS = 9000


@dataclass(frozen=True)
class WriteMetrics:
    """Metrics for one write: full-width play rows shuffled, whether it sorted by partition, and task size settings."""

    shuffled_plays: int
    sorts: bool
    split: str | None
    shuffle_read: str | None
    path: str
    rebalances: bool


@contextmanager
def watched_writes() -> Iterator[list[WriteMetrics]]:
    """Yield a list that collects ``WriteMetrics`` for each Parquet write made within the context."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, mode, partition_by, **options):
        conf = writer._df.sparkSession.conf
        sorts = (
            bool(partition_by)
            and conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        split_size = conf.get("spark.sql.files.maxPartitionBytes", None)
        advisory_size = conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", None
        )
        rebalances = (
            "RebalancePartitions"
            in writer._df._jdf.queryExecution().analyzed().toString()
        )
        writes.append(
            WriteMetrics(
                _count_shuffled_plays(writer._df),
                sorts,
                split_size,
                advisory_size,
                path,
                rebalances,
            )
        )
        original_parquet(writer, path, mode, partition_by, **options)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield writes


def _count_shuffled_plays(df: DataFrame) -> int:
    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_full_rows = (
            name == "Exchange" and "play_desc" in node.output().toString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_full_rows
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    if "play_desc" not in df.columns:
        return 0
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return count_in_subtree(execution.executedPlan())


def make_season_tables() -> dict[str, list[dict]]:
    """Build synthetic tables with ``NUM_PLAYS`` plays: 1% are duplicated and another 1% are corrected the next year."""
    plays = [
        {
            "record_id": index,
            "game_id": f"g{index % 2}",
            "play_id": float(index),
            "week": float(index % 2),
            "posteam": "A",
            "defteam": "B",
            "play_desc": sha512(str(index).encode()).hexdigest(),
            "rusher_player_id": "p",
        }
        for index in range(NUM_PLAYS)
    ]
    late_arrival = {"received_at": datetime(2025, 1, 1)}
    corrections = [
        play | late_arrival | {"record_id": NUM_PLAYS + play["record_id"]}
        for play in plays[1::100]
    ]
    return {
        "pbp": plays + plays[::100] + corrections,
        "schedules": [{"game_id": "g0", "home_team": "A", "away_team": "B"}],
        "rosters": [{"gsis_id": "p", "team": "A", "position": "RB"}],
    }


def assert_efficient_writes(
    spark: SparkSession, job: Callable, landing: str, max_shuffles_per_play: float
) -> DataFrame:
    """Run the job, assert that no write sorts by partition and mean shuffles per play are within the limit, and return its result."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    with watched_writes() as writes:
        result_df = job(session, landing)
    assert writes and not any(write.sorts for write in writes)
    assert (
        sum(write.shuffled_plays for write in writes)
        <= max_shuffles_per_play * NUM_PLAYS
    )
    return result_df


def assert_counts_in_small_tasks(
    spark: SparkSession, job: Callable, landing: str
) -> None:
    """Assert that the job detects duplicate keys using small input splits and small shuffle partitions."""
    with watched_writes() as writes:
        job(spark, landing)
    assert {
        (write.split, write.shuffle_read)
        for write in writes
        if "/pressbox-rows-" in write.path
    } == {("32m", "8m")}
