"""Resumable backfill of multiple datasets and seasons."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pressbox.datasets import CORE_DATASETS, Dataset
from pressbox.plans.bronze import ingest_landed, list_landed_seasons
from pressbox.plans.loads import LoadReport, SeasonLoadResult
from pressbox.plans.refine import LAYERS, with_stored_row_counts
from pressbox.plans.silver import clean_silver
from pressbox.runtime import run_concurrently, create_small_df, union_all
from pressbox.sources.tables import UNPARTITIONED, Lake, Table

LEDGER_SCHEMA = "layer string, season int, status string, row_count bigint, failed_check string, observed bigint"


@dataclass(frozen=True)
class Backfill:
    """A named backfill that tracks its progress in the tables ``<lake>/ledger/<name>/<dataset>``.

    A result is recorded in the ledger only after its data is committed. An interruption in between causes
    that load to be rerun, which fully overwrites its seasons. Rejections are recorded too: to retry rejected
    seasons after fixing the source, start a backfill under a new name.
    """

    lake: Lake
    landing: str
    seasons: Sequence[int]
    name: str = "backfill"

    def run(
        self, datasets: Sequence[Dataset], layers: Sequence[str] = LAYERS
    ) -> list[LoadReport]:
        """Run the loads not yet in the ledger, processing datasets concurrently, and return their reports."""
        reports = run_concurrently(
            self.lake.spark, lambda dataset: self._resume(dataset, layers), datasets
        )
        return [report for dataset_reports in reports for report in dataset_reports]

    def reports(
        self, datasets: Sequence[Dataset], layers: Sequence[str] = LAYERS
    ) -> list[LoadReport]:
        """Return a report per dataset with each season's result in the last requested layer it reached, in any run.

        A season rejected in bronze goes no further, and is reported as rejected regardless of ``layers``.
        """
        return [
            LoadReport(
                self._ledger(dataset).path, tuple(self._last_loads(dataset, layers))
            )
            for dataset in datasets
        ]

    def outcomes(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Return the status in the last layer reached and each layer's row count, per dataset and season."""
        return union_all(run_concurrently(self.lake.spark, self._outcomes_of, datasets))

    def _resume(self, dataset: Dataset, layers: Sequence[str]) -> list[LoadReport]:
        finished = self._finished(dataset)
        reports = []
        for layer in sorted(layers, key=LAYERS.index):
            rejected_seasons = [
                season
                for season, load in finished["bronze"].items()
                if not load.published
            ]
            pending_seasons = sorted(
                set(self.seasons).difference(finished[layer], rejected_seasons)
            )
            if pending_seasons:
                report = self._load(dataset, layer, pending_seasons)
                self._record(dataset, layer, report)
                finished[layer].update((load.season, load) for load in report.loads)
                reports.append(report)
        return reports

    def _load(self, dataset: Dataset, layer: str, seasons: list[int]) -> LoadReport:
        if layer == "bronze":
            return ingest_landed(self.lake, dataset, self.landing, seasons)
        return clean_silver(self.lake, dataset, seasons)

    def _ledger(self, dataset: Dataset) -> Table:
        return self.lake.table("ledger", f"{self.name}/{dataset.name}", UNPARTITIONED)

    def _record(self, dataset: Dataset, layer: str, report: LoadReport) -> None:
        entries = [
            (
                layer,
                load.season,
                load.status,
                load.rows,
                load.failed_check,
                load.observed,
            )
            for load in report.loads
        ]
        entries_df = create_small_df(self.lake.spark, entries, LEDGER_SCHEMA).coalesce(
            1
        )
        self._ledger(dataset).write(entries_df, "append", loaded_at="finished_at")

    def _finished(self, dataset: Dataset) -> dict[str, dict[int, SeasonLoadResult]]:
        """Read the load results from the ledger, keyed by layer and season."""
        finished = {layer: {} for layer in LAYERS}
        for layer, season, *outcome in (
            self._ledger(dataset).read(StructType.fromDDL(LEDGER_SCHEMA)).collect()
        ):
            finished[layer][season] = SeasonLoadResult(season, *outcome)
        return finished

    def _last_loads(
        self, dataset: Dataset, layers: Sequence[str]
    ) -> list[SeasonLoadResult]:
        finished = self._finished(dataset)
        last_loads = finished["bronze"] | (
            finished["silver"] if "silver" in layers else {}
        )
        return [
            last_loads[season]
            for season in sorted(last_loads)
            if season in self.seasons
        ]

    def _outcomes_of(self, dataset: Dataset) -> DataFrame:
        final_statuses = [
            (load.season, load.status) for load in self._last_loads(dataset, LAYERS)
        ]
        status_df = create_small_df(
            self.lake.spark, final_statuses, "season int, status string"
        )
        return with_stored_row_counts(status_df, self.lake, dataset).select(
            lit(dataset.name).alias("dataset"), "*"
        )


def backfill_resume_after_stop(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill schedules, plays and rosters in two runs, stopping the first after one bronze load.

    The second run resumes using only the ledger. Returns the outcome for every season.
    """
    lake = Lake.at(spark, lake_root)
    seasons = list_landed_seasons(spark, landing, CORE_DATASETS)
    Backfill(lake, landing, seasons).run(CORE_DATASETS[:1], ["bronze"])
    restarted = Backfill(lake, landing, seasons)
    restarted.run(CORE_DATASETS)
    return restarted.outcomes(CORE_DATASETS)
