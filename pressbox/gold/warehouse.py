"""Run data quality tests on gold tables before publishing them to the warehouse that feeds the dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from pressbox.errors import DataQualityError
from pressbox.gold.star import STAR_SCHEMA_EXPECTATIONS, load_star_schema
from pressbox.operators.columns import get_existing_columns
from pressbox.quality.expectations import Expectations, check_tables
from pressbox.runtime import (
    COUNTING_SETTINGS,
    run_concurrently,
    create_small_df,
    session_defaults,
)
from pressbox.sources.tables import BY_SEASON, UNPARTITIONED, Lake

TEST_RESULTS_TABLE = "test_results"
TEST_RESULT_SCHEMA = "table_name string, test_name string, severity string, failing_rows bigint, passed boolean"
RELEASES_TABLE = "releases"
RELEASE_SCHEMA = "table_name string, season int, release_id bigint"


@dataclass(frozen=True)
class Warehouse:
    """A sink defined by a Spark data source format, such as ``jdbc`` or ``parquet``, and its options.

    ``{table}`` in an option value is a placeholder for the table name.

    Writes are append-only, and each row is tagged with its ``release_id``. A release commits by appending one row
    per table and season to the ``releases`` table, and readers select the latest release listed there for each
    season, as ``read`` does. This makes releases atomic: one that fails partway is never visible to readers.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self):
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "one warehouse option must hold {table}, or the tables would run into each other"
            )

    def release(self, tables: Mapping[str, DataFrame], seasons: Sequence[int]) -> None:
        """Publish the tables as a new release of the given seasons. Tables with no season column are replaced in full."""
        spark = next(iter(tables.values())).sparkSession
        release_id = time_ns()
        versioned_tables = {
            name: df.withColumn("release_id", lit(release_id))
            for name, df in tables.items()
        }
        run_concurrently(
            spark,
            lambda name: self._append(name, versioned_tables[name]),
            versioned_tables,
        )
        manifest_rows = [
            (name, season, release_id)
            for name, df in tables.items()
            for season in (seasons if "season" in df.columns else [None])
        ]
        # Coalesce to one task so that the commit is a single file or transaction.
        self._append(
            RELEASES_TABLE,
            create_small_df(spark, manifest_rows, RELEASE_SCHEMA).coalesce(1),
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, keeping only the latest committed release of each season."""
        df, releases = (
            spark.read.load(format=self.format, **self._options(name))
            for name in (table, RELEASES_TABLE)
        )
        table_releases = releases.where(col("table_name") == table)
        latest_releases = table_releases.groupBy("season").agg(
            F.max("release_id").alias("release_id")
        )
        current_df = df.join(
            broadcast(latest_releases),
            ["release_id", *get_existing_columns(df, BY_SEASON)],
            "semi",
        )
        return current_df.select(df.drop("release_id").columns)

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.format(self.format).options(**self._options(table)).mode(
            "append"
        ).save()

    def _options(self, table: str) -> dict[str, str]:
        return {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }


def publish_tables(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    seasons: Sequence[int],
    expectations: Mapping[str, Expectations],
    warehouse: Warehouse,
) -> DataFrame:
    """Test the given seasons of the tables, publish them along with the test results, and return the results.

    Raises:
        DataQualityError: If a test with severity ``error`` fails. The warehouse is left unchanged.
    """
    season_filter = col("season").isin(list(seasons))
    tables = {
        name: df.where(season_filter) if "season" in df.columns else df
        for name, df in tables.items()
    }
    with session_defaults(lake.spark, COUNTING_SETTINGS):
        results = lake.table("gold", TEST_RESULTS_TABLE, UNPARTITIONED).publish(
            check_tables(tables, expectations)
        )
    errors = results.where("severity = 'error' AND NOT passed").collect()
    if errors:
        failed_tests = ", ".join(
            f"{row.table_name}.{row.test_name} ({row.failing_rows} rows)"
            for row in errors
        )
        raise DataQualityError(
            f"nothing was published, because these tests failed: {failed_tests}"
        )
    warehouse.release(tables | {TEST_RESULTS_TABLE: results}, seasons)
    return results


def gold_warehouse_publish(
    spark: SparkSession,
    landing: str,
    lake_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate and load landed data into gold, publish the seasons that changed, and return the test results.

    If no ``warehouse`` is given, the tables are exported as Parquet under ``<lake>/warehouse``, ready for a bulk load.
    """
    lake = Lake.at(spark, lake_root)
    seasons, tables = load_star_schema(lake, landing)
    if not seasons:
        return create_small_df(spark, [], TEST_RESULT_SCHEMA)
    warehouse = warehouse or Warehouse(
        "parquet", {"path": lake.path("warehouse", "{table}")}
    )
    return publish_tables(lake, tables, seasons, STAR_SCHEMA_EXPECTATIONS, warehouse)
