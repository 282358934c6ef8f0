"""Shared test helpers for building small tables and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.facts import facts_from_typed
from riskloom.sources.tables import SCHEMAS, schema_of, create_local_df


def make_table(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling omitted columns with null."""
    row_values = [[row.get(column) for column in SCHEMAS[table]] for row in rows]
    return create_local_df(spark, row_values, schema_of(table))


def make_facts(spark: SparkSession, applications: Iterable[Mapping]) -> DataFrame:
    """Build a facts DataFrame from typed application rows."""
    return facts_from_typed(make_table(spark, "applications", applications))


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Mapping]
) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        df = make_table(spark, table, tables.get(table, ()))
        pq.write_table(df.toArrow(), data_dir / f"{table}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    assert _columns(actual_table) == _columns(expected)
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order, with nulls first."""
    return _sorted_rows(df.toArrow())


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read a CSV report's rows in file order, as a non-Spark consumer would."""
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_documents(directory: Path) -> list[dict]:
    """Recursively read all JSON Lines documents under a directory."""
    paths = sorted(directory.rglob("*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by non-float columns first so rounding differences cannot misalign the compared rows.
    sort_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_order]
    )


def _is_close(found, expected) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
