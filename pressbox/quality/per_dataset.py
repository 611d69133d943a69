"""Helper for running one report across multiple datasets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pressbox.datasets import CORE_DATASETS, Dataset
from pressbox.runtime import run_concurrently, union_all
from pressbox.sources.seasons import select_seasons


def build_dataset_report(
    spark: SparkSession,
    landing: str,
    report_fn: Callable[[Dataset, DataFrame], DataFrame],
    datasets: Sequence[Dataset] = CORE_DATASETS,
) -> DataFrame:
    """Run ``report_fn`` on each dataset's landed rows and union the results, with a leading ``dataset`` column."""

    def run_report(dataset: Dataset) -> DataFrame:
        df = select_seasons(dataset.load(spark, landing))
        return report_fn(dataset, df).select(lit(dataset.name).alias("dataset"), "*")

    return union_all(run_concurrently(spark, run_report, datasets))
