"""Helpers for building small test tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ledgerlake.functions.names import ATTRIBUTES
from ledgerlake.schema import (
    BRONZE,
    DIM_INSTRUMENT,
    EXPORT_ARCHIVE,
    HEADERS,
    LABELS,
    MARKET_PRICES,
    RULES,
    STAGING,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}

SNAPSHOT_TABLES = {
    "export_files": EXPORT_ARCHIVE.types,
    "bronze_transactions": BRONZE.types,
    "stg_transactions": STAGING.types,
    "dim_instrument": {
        column: dtype
        for column, dtype in DIM_INSTRUMENT.types.items()
        if column not in ATTRIBUTES
    },
    "instrument_rules": RULES.types,
    "instrument_labels": LABELS.types,
    "market_prices": MARKET_PRICES.types,
}


def make_arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def make_df(spark, schema: dict[str, str], rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        ", ".join(f"{column} {dtype}" for column, dtype in schema.items()),
    )


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SNAPSHOT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def staged(*transactions: dict) -> list[dict]:
    """Build staging rows from partial transactions, filling in defaults. Numbers and dates may be plain literals."""
    rows = []
    for row_id, transaction in enumerate(transactions, 1):
        row = {
            "stg_transaction_id": row_id,
            "bronze_raw_id": row_id,
            "account": "A",
            "transaction_currency": "SEK",
            "instrument_currency": "SEK",
            "source_file": "a.csv",
            "loaded_at": datetime(2025, 1, 1),
        } | transaction
        for column in ("price", "amount", "fee", "result"):
            if row.get(column) is not None:
                row[column] = Decimal(str(row[column]))
        if isinstance(row.get("transaction_date"), str):
            row["transaction_date"] = date.fromisoformat(row["transaction_date"])
        rows.append(row)
    return rows


def make_export_csv(*records: str, headers: list[str] = HEADERS) -> bytes:
    return "\n".join([";".join(headers), *records, ""]).encode()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SNAPSHOT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding differences."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        column
        for row in actual
        for column, value in row.items()
        if isinstance(value, float)
    }
    exact_columns = [column for column in expected[0] if column not in float_columns]

    def sort_key(row: dict) -> list:
        return [(row[column] is None, row[column]) for column in exact_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            column: expected_row[column]
            for column in float_columns
            if None not in (actual_row[column], expected_row[column])
            and math.isclose(
                actual_row[column], expected_row[column], rel_tol=1e-9, abs_tol=1e-9
            )
        }
        assert actual_row | within_tolerance == expected_row
