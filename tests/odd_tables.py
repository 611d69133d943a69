"""Generate copies of the sample tables with edge-case values for each column type."""

import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pressbox import DATASETS

TABLES = (*DATASETS, "player_id_links", "team_aliases", "draft_values")
LANDING_METADATA_COLUMNS = ("record_id", "season", "received_at")

# Synthetic test values, including deliberately malformed text.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\tx\t",
    " é ",
    "É",
    "\\N",
    'a,"b"\\',
    "a\r\nb\n",
    "\r",
    "null",
    "74\n",
    "𝒳",
    "￮",
    "0",
]
# SAFE_VALUES pass every data quality check; UNSAFE_VALUES can cause a season to be rejected.
SAFE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): [0.0, -0.5, 1.9, 2147483647.5, -2147483648.5],
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.int64(): [0, -1, 2**31 - 1],
    pa.bool_(): [True, False, None],
    pa.date32(): [date(1, 1, 1), date(2000, 1, 1)],
    # The second and third timestamps fall in New York's daylight saving time gap and overlap, respectively.
    pa.timestamp("us"): [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 55),
        datetime(2023, 11, 5, 2, 5),
        datetime(1500, 1, 1, 0, 0, 0, 1),
        datetime(9999, 12, 31, 23, 55),
    ],
}
UNSAFE_VALUES = {
    pa.float64(): [math.nan, math.inf, -math.inf, 3e9],
    pa.int64(): [2**63 - 1, -(2**63)],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> Path:
    """Write the sample tables with edge-case values, duplicates and updates. Even seasons get only safe values."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name != "draft_values":
            rows = (
                _with_duplicates_and_updates(rows, rng)
                if "record_id" in table.column_names
                else rows
            )
            rows = [_corrupt_row(row, table.schema, rng) for row in rows]
            rows += rng.choices(rows, k=len(rows) // 10)
            rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def write_empty_tables(sample_dir: Path, output_dir: Path) -> Path:
    """Write empty tables with the same schemas as the sample tables."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(sample_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _with_duplicates_and_updates(rows: list[dict], rng: random.Random) -> list[dict]:
    unique_rows = list({row["record_id"]: row for row in rows}.values())
    resent_rows = rng.choices(unique_rows, k=len(unique_rows) // 5)
    return unique_rows + [
        {**row, "record_id": 2**62 + index} for index, row in enumerate(resent_rows)
    ]


def _corrupt_row(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    allow_unsafe = row.get("season", 1) % 2 == 1
    corrupted_row = dict(row)
    for name in row:
        if name not in LANDING_METADATA_COLUMNS and rng.random() < 0.03:
            data_type = schema.field(name).type
            corrupted_row[name] = rng.choice(
                SAFE_VALUES[data_type]
                + (
                    [None, None, *UNSAFE_VALUES.get(data_type, [])]
                    if allow_unsafe
                    else []
                )
            )
    return corrupted_row
