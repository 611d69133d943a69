"""Dataset definitions: the keys, cleaning transform and data quality thresholds for each feed."""

from pressbox.datasets.betting import BETTING_LINES, WIN_TOTALS
from pressbox.datasets.officials import OFFICIALS
from pressbox.datasets.pbp import PBP
from pressbox.datasets.prospects import COMBINE_RESULTS, DRAFT_PICKS
from pressbox.datasets.rosters import ROSTERS
from pressbox.datasets.schedules import SCHEDULES
from pressbox.datasets.spec import Dataset
from pressbox.datasets.weekly_stats import WEEKLY_STATS

CORE_DATASETS = (SCHEDULES, PBP, ROSTERS)
ADDITIONAL_DATASETS = (
    WEEKLY_STATS,
    OFFICIALS,
    BETTING_LINES,
    WIN_TOTALS,
    DRAFT_PICKS,
    COMBINE_RESULTS,
)
DATASETS: dict[str, Dataset] = {
    dataset.name: dataset for dataset in CORE_DATASETS + ADDITIONAL_DATASETS
}
