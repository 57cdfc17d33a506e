"""Helpers for building small input tables and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from duewatch.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

FAILED_AUTO_DEBIT = {"txn_type": "auto_debit", "status": "failed"}


def day(days: float, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


def make_txn(
    txn_id: str,
    time: datetime,
    amount: str = "10.00",
    code: str | None = "5411",
    **fields: object,
) -> dict:
    """Build a settled card payment for customer `c1`, with `fields` overriding the defaults."""
    defaults = {
        "customer_id": "c1",
        "account_id": "a1",
        "txn_type": "Card",
        "direction": "debit",
        "status": "success",
    }
    values = {
        "txn_id": txn_id,
        "txn_timestamp": time,
        "amount": Decimal(amount),
        "merchant_category_code": code,
    }
    return {**defaults, **values, **fields}


def make_message(offset: int, payload: str | None) -> dict:
    return {
        "log_offset": offset,
        "msg_value": payload,
        "received_at": day(0, seconds=offset),
    }


def payment(
    offset: int, time: datetime, customer: str = "c1", **fields: object
) -> dict:
    """Build a payment message for the transaction topic."""
    payload = {
        "customer_id": customer,
        "amount": 10,
        "txn_timestamp": time.isoformat(),
        **fields,
    }
    return {**make_message(offset, json.dumps(payload)), "msg_key": customer}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema. Missing columns are null."""
    fields = []
    for column, data_type in map(
        str.split, " ".join(SCHEMAS[table_name].split()).split(", ")
    ):
        precision_and_scale = (
            data_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        fields.append(
            (
                column,
                ARROW_TYPES.get(data_type)
                or pa.decimal128(*map(int, precision_and_scale)),
            )
        )
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, if any: the constant named after it in its package's `sql` module."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_timestamp(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    rows = zip(
        *[
            map(normalize_timestamp, table[name].to_pylist())
            for name in columns or table.column_names
        ],
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert actual.columns == (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _agree(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
