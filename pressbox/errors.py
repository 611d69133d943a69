"""Custom exceptions raised by pressbox jobs."""

from collections.abc import Sequence


class PressboxError(Exception):
    """Base class for all pressbox exceptions."""


class MissingColumnsError(PressboxError, ValueError):
    """Raised when an extract is missing columns that its dataset requires."""

    def __init__(self, dataset: str, columns: Sequence[str]):
        super().__init__(f"the {dataset} extract lacks {', '.join(columns)}")
        self.columns = tuple(columns)


class MissingTableError(PressboxError, FileNotFoundError):
    """Raised when no extract or table exists at a path."""


class MissingSeasonError(PressboxError, FileNotFoundError):
    """Raised when a requested season does not exist in a table."""

    def __init__(self, path: str, seasons: Sequence[int]):
        super().__init__(f"{path} holds no season {', '.join(map(str, seasons))}")
        self.seasons = tuple(seasons)


class TableLayoutError(PressboxError, ValueError):
    """Raised when a load requires a full table overwrite that would delete seasons not included in the load."""

    def __init__(self, path: str, seasons: Sequence):
        super().__init__(
            f"writing {path} would lose {', '.join(map(str, seasons))}: "
            "load those too, or keep to the stored partition columns, with season among them"
        )


class DataQualityError(PressboxError, ValueError):
    """Raised when data fails a quality check and is not written."""
