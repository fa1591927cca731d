"""Helpers for writing directories of source extracts that cover edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanlake.sources.feeds import (
    FEEDS,
    MONTHLY_UPLOADS_TABLE,
    REQUESTS_TABLE,
    RESTATEMENTS_TABLE,
    RULES_TABLE,
    UPLOADS_TABLE,
)

KEYED_TABLES = (*(feed.table for feed in FEEDS), RESTATEMENTS_TABLE)
TABLES = (
    *KEYED_TABLES,
    UPLOADS_TABLE,
    MONTHLY_UPLOADS_TABLE,
    RULES_TABLE,
    REQUESTS_TABLE,
)

_ID_COLUMNS = ("loan_id", "customer_id")


def write_rows(target: Path, rules=(), requests=(), uploads=(), **feeds) -> str:
    """Write extracts with only the given rows: dicts for feeds, passed by feed name, and tuples for other tables."""

    def write_table(name: str, schema: dict, rows) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), target / f"{name}.parquet"
        )

    int64, string = pa.int64(), pa.string()
    for feed in FEEDS:
        write_table(
            feed.table, dict.fromkeys(feed.columns, string), feeds.get(feed.name, ())
        )
    write_table(
        RULES_TABLE,
        {"rule_id": int64, "min_dpd": pa.int32(), "label_mob": pa.int32()},
        rules,
    )
    write_table(
        REQUESTS_TABLE,
        {"request_id": int64, "start_date": string, "end_date": string},
        requests,
    )
    files = [
        (file_id, feed, "upload.csv", body)
        for file_id, (feed, body) in enumerate(uploads)
    ]
    write_table(
        UPLOADS_TABLE,
        {"file_id": int64, "feed": string, "file_name": string, "body": string},
        files,
    )
    return str(target)


def write_empty(source: str, target: Path) -> str:
    """Write empty tables with the same schemas as those in ``source``."""
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{source}/{table}.parquet").empty_table(),
            target / f"{table}.parquet",
        )
    return str(target)


def write_edge_cases(source: str, target: Path) -> str:
    """Copy the ``source`` tables, adding duplicates, key conflicts, nulls and a hot key with a third of the rows."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        if name in KEYED_TABLES:
            rows += _make_edge_case_rows(rows, rng)
            rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _make_edge_case_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    id_columns = [name for name in _ID_COLUMNS if name in rows[0]]
    sample_size = len(rows) // 10

    def make_conflict(row: dict) -> dict:
        return rng.choice(rows) | {
            name: row[name] for name in (*id_columns, "snapshot_date")
        }

    def inject_missing(row: dict) -> dict:
        columns_to_clear = [
            name
            for name, cell in row.items()
            if isinstance(cell, str) and rng.random() < 0.25
        ]
        return row | {name: rng.choice([None, ""]) for name in columns_to_clear}

    new_rows = [
        *map(make_conflict, rng.sample(rows, sample_size)),
        *map(inject_missing, rng.sample(rows, sample_size)),
    ]
    new_rows += [
        row | dict.fromkeys(id_columns, "HOT")
        for row in rng.sample(rows, 6 * sample_size)
    ]
    new_rows += [row | {"customer_id": "HOT"} for row in rng.sample(rows, sample_size)]
    if "restatement_id" in rows[0]:
        next_id = 1 + max(row["restatement_id"] for row in rows)
        new_rows = [
            row | {"restatement_id": restatement_id}
            for restatement_id, row in enumerate(new_rows, next_id)
        ]
    return new_rows + rng.sample(rows, sample_size)
