"""Lake tables: Snappy-compressed Parquet under ``<root>/<layer>/<name>``, partitioned by season by default."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id
from pyspark.sql.types import StructType

from pressbox.errors import TableLayoutError, MissingSeasonError
from pressbox.functions.values import named
from pressbox.runtime import (
    SMALL_SPLIT_SETTINGS,
    run_concurrently,
    create_empty_df,
    session_defaults,
    union_all,
)
from pressbox.sources import files
from pressbox.sources.parquet import write_parquet
from pressbox.sources.scratch import (
    release_materialized,
    materialize,
    create_scratch_folder,
)
from pressbox.sources.seasons import (
    Seasons,
    group_by_schema,
    normalize_seasons,
    collect_seasons,
)

BY_SEASON = ("season",)
UNPARTITIONED = ()
LOADED_AT = "silver_loaded_at"
# Below this average row count per file, opening the files costs more than a shuffle to compact them.
MIN_FILE_ROWS = 1000


def with_load_time(
    df: DataFrame, column_name: str | None, load_time: datetime | None = None
) -> DataFrame:
    """Add a load timestamp column, defaulting to the current time. Without ``column_name``, ``df`` is unchanged."""
    return (
        df.withColumn(column_name, lit(load_time or datetime.now(timezone.utc)))
        if column_name
        else df
    )


def _would_write_small_files(df: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether writing without a rebalance would produce small files. Only the partition columns are selected."""
    file_counts_df = df.groupBy(spark_partition_id(), *map(named, partition_cols)).agg(
        count("*").alias("_rows")
    )
    with session_defaults(df.sparkSession, SMALL_SPLIT_SETTINGS):
        return (file_counts_df.agg(avg("_rows")).collect()[0][0] or 0) < MIN_FILE_ROWS


@dataclass(frozen=True)
class Table:
    """A Parquet table and its partition columns."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = BY_SEASON

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        *,
        loaded_at: str | None = None,
        rebalance: bool = False,
        **options: str,
    ) -> None:
        """Write a DataFrame to the table.

        Args:
            mode: ``overwrite`` is a dynamic partition overwrite: it replaces only the partitions in ``df``,
                once the job has succeeded. ``rebuild`` truncates the whole table first, as does ``overwrite``
                on an unpartitioned table. ``append``, ``ignore`` and ``error`` are the standard Spark save modes.
            loaded_at: The name of a column to add with the timestamp of this write.
            rebalance: Shuffle the rows into well-sized files first; Spark splits partitions that are
                too large for one task. Otherwise every task writes one file per partition in its input.
            options: Passed to the Parquet writer.
        """
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        mode, overwrite_mode = (
            ("overwrite", "static") if mode == "rebuild" else (mode, "dynamic")
        )
        df = with_load_time(df, loaded_at)
        write_parquet(
            df,
            self.path,
            self.partition_by,
            mode,
            partitionOverwriteMode=overwrite_mode,
            **options,
        )

    def replace_seasons(
        self, df: DataFrame, seasons: Sequence[int], rebalance: bool = False
    ) -> None:
        """Fully overwrite the given seasons with their rows in ``df``. See ``replace``."""
        self.replace(
            df.where(col("season").isin(list(seasons))), "season", seasons, rebalance
        )

    def replace(
        self, df: DataFrame, column: str, values: Sequence, rebalance: bool = False
    ) -> None:
        """Replace all stored rows where ``column`` is in ``values`` with ``df``.

        The column can be at any partition level. One job overwrites the partitions in ``df``, once it has
        succeeded. Stale partitions of those values that received no rows, such as a week whose games were all
        rescheduled, are then overwritten with empty data. No other files are modified.
        With multiple partition columns, the rows are also rebalanced if they would otherwise produce small files.

        Raises:
            TableLayoutError: If the table needs a rebuild, because it is not partitioned by the column or its
                partition columns have changed, and it contains other values that would be lost. Nothing is written.
        """
        partition_cols = tuple(self.partition_by)
        stored_cols = self.stored_layout()
        if stored_cols is not None and (
            partition_cols != stored_cols or column not in partition_cols
        ):
            self._rebuild(df, column, values)
            return
        patterns = (
            "/".join(
                [
                    self.path,
                    *(
                        f"{name}={value if name == column else '*'}"
                        for name in partition_cols
                    ),
                ]
            )
            for value in (values if stored_cols else ())
        )
        partitions = [
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, pattern)
        ]
        old_files = {
            partition: files.find_first_data_file(self.spark, partition)
            for partition in partitions
        }
        self.write(
            df,
            rebalance=rebalance
            or (
                len(partition_cols) > 1 and _would_write_small_files(df, partition_cols)
            ),
        )

        stale_paths = [
            path
            for path, file in old_files.items()
            if file and files.exists(self.spark, f"{path}/{file}")
        ]
        empty_df = create_empty_df(self.spark, df.drop(*partition_cols).schema)
        run_concurrently(
            self.spark,
            lambda path: write_parquet(empty_df, path, mode="overwrite"),
            stale_paths,
        )

    def _rebuild(self, df: DataFrame, column: str, values: Sequence) -> None:
        stored_values = {
            row[0] for row in self.read().select(column).distinct().collect()
        }
        if lost_values := sorted(stored_values - set(values), key=str):
            raise TableLayoutError(self.path, lost_values)
        # Materialize first, because the table is truncated before the write begins.
        materialized_df = materialize(df)
        self.write(materialized_df, "rebuild", rebalance=bool(self.partition_by))
        release_materialized(materialized_df)

    def stored_layout(self) -> tuple[str, ...] | None:
        """Infer the partition columns from the folders, ignoring ``partition_by``. None if nothing is stored."""
        file = files.find_first_data_file(self.spark, self.path)
        return (
            None
            if file is None
            else tuple(folder.partition("=")[0] for folder in file.split("/")[:-1])
        )

    def publish(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Write a derived table, rebalanced into well-sized files by default, and read it back."""
        self.write(df, rebalance=rebalance)
        return self.read(df.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the whole table, merging the schemas of all seasons.

        Passing a ``schema`` skips schema inference, and a table that was never written then reads as
        an empty DataFrame.
        """
        if schema is None:
            if self._season_parents() and (seasons := self.seasons()):
                return self.read_seasons(seasons)
            return self.spark.read.parquet(files.require_path(self.spark, self.path))
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(list(map(named, schema.names)))
        )

    def seasons(self) -> list[int]:
        """List the stored seasons, using the folder names if the table is partitioned by season."""
        if parent_glob := self._season_parents():
            return files.list_numeric_suffixes(self.spark, parent_glob, "season=")
        return [] if self.stored_layout() is None else collect_seasons(self.read())

    def season_path(self, season: int) -> str:
        """Return the partition path of a season. Assumes that ``season`` is the first partition column."""
        return f"{self.path}/season={season}"

    def _season_parents(self) -> str | None:
        """Return a glob for the parent folders of the season partitions, or None if there are no such partitions."""
        partition_cols = self.stored_layout() or ()
        return (
            self.path + "/*=*" * partition_cols.index("season")
            if "season" in partition_cols
            else None
        )

    def read_seasons(self, seasons: Seasons) -> DataFrame:
        """Read one or more seasons, including the ``season`` column, without listing other seasons' files."""
        return union_all(df for _, df in self.read_by_schema(seasons))

    def read_by_schema(
        self, seasons: Seasons, schema: StructType | None = None
    ) -> list[tuple[list[int], DataFrame]]:
        """Group the seasons by stored schema, and return each group's seasons with its DataFrame.

        One file per season is opened to infer its schema, unless all seasons are known to have ``schema``.

        Raises:
            MissingSeasonError: If any requested season is not stored. The error lists all missing seasons.
        """
        requested = normalize_seasons(seasons)
        missing = sorted(set(requested) - set(self.seasons()))
        if missing:
            raise MissingSeasonError(self.path, missing)
        if requested and schema is not None:
            return [(requested, self.scan(requested, schema))]
        season_dfs = dict(
            zip(
                requested,
                run_concurrently(
                    self.spark, lambda season: self.scan([season]), requested
                ),
            )
        )
        return [
            (group, self.scan(group, season_dfs[group[0]].schema))
            for group in group_by_schema(season_dfs)
        ]

    def scan(
        self, seasons: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read seasons that are known to exist and to share a schema."""
        reader = self.spark.read.option("basePath", self.path)
        if parent_glob := self._season_parents():
            return reader.load(
                [f"{parent_glob}/season={season}" for season in seasons],
                "parquet",
                schema,
            )
        return reader.load(self.path, "parquet", schema).where(
            col("season").isin(list(seasons))
        )


@dataclass(frozen=True)
class Lake:
    """The tables under one storage root."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at ``root``. Without a root, create an empty trial lake, deleted on application exit."""
        return cls(
            spark, root.rstrip("/") if root else create_scratch_folder(spark, "lake")
        )

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table, model or streaming checkpoint."""
        return f"{self.root}/{layer}/{name}"

    def table(
        self, layer: str, name: str, partition_by: Sequence[str] | None = BY_SEASON
    ) -> Table:
        """Return a handle to a table in this lake, whether or not it exists yet."""
        return Table(
            self.spark, self.path(layer, name), tuple(partition_by or UNPARTITIONED)
        )
