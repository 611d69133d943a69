"""Dataset specification that drives the shared ingest and clean jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pressbox.sources.landing import read_extract


@dataclass(frozen=True)
class Dataset:
    """Configuration for loading one feed from landing through bronze to silver.

    Attributes:
        name: Name of the landed extract and the default base name of its tables.
        required_keys: Raw columns that must exist and be non-null for a season to be loaded into bronze.
        transform: Transforms bronze rows into silver rows. It may receive several seasons at once, so its
            keys must include ``season``. It is evaluated twice, so it must be deterministic.
        max_null_rates: Maximum null rate allowed per season for each listed silver column.
        min_rows: Minimum row count required to overwrite a season in bronze.
        loader: Custom reader that takes the Spark session and the landing directory. By default, the
            extract is read from ``<landing>/<name>.parquet``.
        bronze_name: Bronze table name. Defaults to ``<name>``.
        silver_name: Silver table name. Defaults to ``<name>_clean``.
        loose_keys: Raw key columns that must exist but may contain nulls. The transform drops rows with null keys.
        max_keyless_rate: Maximum fraction of such rows allowed for a season to be loaded into bronze.
    """

    name: str
    required_keys: Sequence[str]
    transform: Callable[[DataFrame], DataFrame]
    max_null_rates: Mapping[str, float] = field(default_factory=dict)
    min_rows: int = 1
    loader: Callable[[SparkSession, str], DataFrame] | None = None
    bronze_name: str | None = None
    silver_name: str | None = None
    loose_keys: Sequence[str] = ()
    max_keyless_rate: float = 0.10

    def table_name(self, layer: str) -> str:
        """Return the dataset's table name in the bronze or silver layer."""
        return {
            "bronze": self.bronze_name or self.name,
            "silver": self.silver_name or f"{self.name}_clean",
        }[layer]

    def load(self, spark: SparkSession, landing: str) -> DataFrame:
        """Read the raw extract with the custom loader if set, otherwise by merging the schemas of its files."""
        if self.loader is None:
            return read_extract(spark, landing, self.name, all_columns=True)
        return self.require_table(self.loader(spark, landing))

    def require_table(self, extract: object) -> DataFrame:
        """Return the extract if it is a Spark DataFrame; raise ``TypeError`` otherwise, e.g. for a list or pandas."""
        if not isinstance(extract, DataFrame):
            raise TypeError(
                f"the {self.name} extract must be a Spark DataFrame, not {type(extract)}"
            )
        return extract
