"""Shared fixtures for the Spark session and landing directories."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pressbox import Lake
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving exposes code that treats the feeds' UTC timestamps as local time.
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def landings(tmp_path_factory):
    """Return landing directories by name: sample data at three scale factors, an edge-case copy and empty tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    landing_dirs = {
        scale_factor: data_dir / scale_factor
        for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
    }
    landing_dirs["odd"] = write_edge_case_tables(
        landing_dirs["sf0.01"], tmp_path_factory.mktemp("odd")
    )
    landing_dirs["empty"] = write_empty_tables(
        landing_dirs["sf0.01"], tmp_path_factory.mktemp("empty")
    )
    return {name: str(landing_dir) for name, landing_dir in landing_dirs.items()}


@pytest.fixture
def land(landings, tmp_path_factory):
    """Return a factory that writes row dicts, by table, to a new landing directory whose other tables are empty.

    By default rows get season 2024, an increasing ``record_id``, a fixed ``received_at`` and nulls in all other columns.
    """

    def write_landing(**tables):
        landing_dir = write_empty_tables(
            Path(landings["empty"]), tmp_path_factory.mktemp("landing")
        )
        for name, rows in tables.items():
            defaults = {"season": 2024, "received_at": datetime(2024, 9, 1)}
            records = [
                {"record_id": record_id, **defaults, **row}
                for record_id, row in enumerate(rows, 1)
            ]
            path = landing_dir / f"{name}.parquet"
            pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)
        return str(landing_dir)

    return write_landing
