"""PySpark bronze, silver and gold pipelines with data quality gates for American football data feeds."""

from pressbox.datasets import DATASETS, Dataset
from pressbox.plans.backfill import Backfill
from pressbox.plans.bronze import ingest_bronze, ingest_each_season, ingest_landed
from pressbox.plans.refine import bronze_to_silver
from pressbox.plans.silver import clean_silver
from pressbox.sources.tables import Lake, Table

__all__ = [
    "DATASETS",
    "Backfill",
    "Dataset",
    "Lake",
    "Table",
    "bronze_to_silver",
    "clean_silver",
    "ingest_bronze",
    "ingest_each_season",
    "ingest_landed",
]
