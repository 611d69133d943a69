"""Shared bronze and silver load logic: validate each season, write those that pass and report the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from pressbox.errors import DataQualityError
from pressbox.operators.gates import Check, gate_report
from pressbox.runtime import (
    SMALL_SPLIT_SETTINGS,
    run_concurrently,
    session_defaults,
    union_all,
)
from pressbox.sources.tables import Table, with_load_time

log = logging.getLogger(__name__)

PUBLISHED = "published"


@dataclass(frozen=True)
class SeasonLoadResult:
    """The result of loading one season into one layer.

    Attributes:
        season: The season, or None for extract rows with a missing or invalid season.
        status: ``published``, or the rejection reason: ``missing_columns``, ``null_key``, ``no_rows``,
            ``wrong_season``, ``bad_cast`` or ``null_rate``.
        rows: The number of rows validated. Either all of them were written or none were.
        failed_check: The first check that the season failed.
        observed: The count observed by the failed check.
        skipped_checks: The checks skipped because the season lacks their columns.
        quarantined: The number of rows quarantined by row-level rules before the checks; None if no rules applied.
    """

    season: int | None
    status: str
    rows: int
    failed_check: str | None = None
    observed: int | None = None
    skipped_checks: tuple[str, ...] = ()
    quarantined: int | None = None

    @property
    def published(self) -> bool:
        return self.status == PUBLISHED

    def __str__(self) -> str:
        quarantine_suffix = (
            "" if self.quarantined is None else f", {self.quarantined} quarantined"
        )
        if not self.published:
            return f"season {self.season} refused as {self.status} ({self._finding()}){quarantine_suffix}"
        skipped_suffix = (
            f" (no column to check: {', '.join(self.skipped_checks)})"
            if self.skipped_checks
            else ""
        )
        return f"season {self.season} written, {self.rows} rows{quarantine_suffix}{skipped_suffix}"

    def _finding(self) -> str:
        if self.status == "missing_columns":
            return self.failed_check
        if self.status == "no_rows":
            return f"{self.failed_check}: {self.rows} rows"
        return f"{self.failed_check}: {self.observed} of {self.rows} rows, {self.observed / self.rows:.1%}"


@dataclass(frozen=True)
class ValidatedBatch:
    """Rows from seasons that share a schema, with the validation result for each season."""

    rows: DataFrame
    loads: Sequence[SeasonLoadResult]

    @property
    def passing(self) -> list[int]:
        return [result.season for result in self.loads if result.published]


@dataclass(frozen=True)
class LoadReport:
    """The per-season results of one job on one table.

    Attributes:
        schema: The schema of the written seasons, if they all share one.
    """

    path: str
    loads: tuple[SeasonLoadResult, ...]
    schema: StructType | None = field(default=None, repr=False)

    @property
    def published_seasons(self) -> list[int]:
        return [result.season for result in self.loads if result.published]

    @property
    def refused(self) -> list[SeasonLoadResult]:
        return [result for result in self.loads if not result.published]

    @property
    def succeeded(self) -> bool:
        """Whether every season was written. False if the load found no seasons."""
        return bool(self.loads) and not self.refused

    def raise_if_refused(self) -> "LoadReport":
        """Raise ``DataQualityError`` if any season was rejected or the load was empty; otherwise return self."""
        if not self.succeeded:
            raise DataQualityError(
                f"{self.path}: {'; '.join(map(str, self.refused)) or 'no season to load'}"
            )
        return self


def validate_seasons(
    df: DataFrame, checks: Sequence[Check], seasons: Sequence[int]
) -> list[SeasonLoadResult]:
    """Run the checks in one job and return a result per season, including listed seasons that have no rows."""
    # Use small splits: an upstream deduplication sorts an entire split if all of its keys are duplicated.
    with session_defaults(df.sparkSession, SMALL_SPLIT_SETTINGS):
        report = gate_report(df, checks, seasons).collect()
    rows_by_season: dict[int | None, list[Row]] = {}
    for row in report:
        rows_by_season.setdefault(row.season, []).append(row)
    return [
        _build_season_result(season, check_rows)
        for season, check_rows in rows_by_season.items()
    ]


def _build_season_result(
    season: int | None, check_rows: Sequence[Row]
) -> SeasonLoadResult:
    skipped = tuple(row.check_name for row in check_rows if row.passed is None)
    for row in check_rows:
        if row.first_failure:
            return SeasonLoadResult(
                season, row.status, row.row_count, row.check_name, row.observed, skipped
            )
    return SeasonLoadResult(
        season, PUBLISHED, check_rows[0].row_count, skipped_checks=skipped
    )


def write_valid_seasons(
    table: Table,
    batches: Sequence[ValidatedBatch],
    loaded_at: str | None = None,
    absent: Sequence[SeasonLoadResult] = (),
) -> LoadReport:
    """Overwrite the seasons that passed, then log and return the results for all seasons, including ``absent``.

    Nothing is written if no season passed. Each batch keeps its own schema, unless the table is not
    partitioned by season or its layout is changing, which requires a full rewrite. All batches get the
    same load timestamp.
    """
    batch_results = [result for batch in batches for result in batch.loads]
    valid_batches = [batch for batch in batches if batch.passing]
    partition_columns = tuple(table.partition_by)
    if len(valid_batches) > 1 and (
        "season" not in partition_columns
        or table.stored_layout() not in (None, partition_columns)
    ):
        valid_batches = [
            ValidatedBatch(
                union_all(batch.rows for batch in valid_batches), batch_results
            )
        ]
    now = datetime.now(timezone.utc)
    valid_batches = [
        ValidatedBatch(with_load_time(batch.rows, loaded_at, now), batch.loads)
        for batch in valid_batches
    ]
    run_concurrently(
        table.spark,
        lambda batch: table.replace_seasons(batch.rows, batch.passing),
        valid_batches,
    )

    results = sorted([*batch_results, *absent], key=lambda result: result.season or 0)
    for result in results:
        log.log(
            logging.INFO if result.published else logging.WARNING,
            "%s: %s",
            table.path,
            result,
        )
    if not results:
        log.warning("%s: found no season to load", table.path)
    schema = valid_batches[0].rows.schema if len(valid_batches) == 1 else None
    return LoadReport(table.path, tuple(results), schema)
