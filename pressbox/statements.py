"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its reference query.

A job's reference query is the file ``sql/<function name>.sql`` in the job's package. It reads the landed
tables by name, and the views that ``datasets/sql/cleaned_feeds.sql`` defines on them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

CLEANED_FEEDS_SQL_PATH = (
    Path(__file__).parent / "datasets" / "sql" / "cleaned_feeds.sql"
)


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as a single query, or None if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    return f"{CLEANED_FEEDS_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
