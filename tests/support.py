"""Helpers for building input tables and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from demarca.sources.tables import COORDS, SCHEMAS
from demarca.statements import build_standalone_query

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "COORDS": pa.list_(
        pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    ),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-31 00:00 UTC."""
    return datetime(2025, 1, 31, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema, padding short rows with nulls."""
    fields = map(str.split, SCHEMAS[name].replace(COORDS, "COORDS").split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def query_relation(
    data_dir: str, name: str, **overrides: Iterable[tuple]
) -> list[dict]:
    """Return the rows of an input table or of one of the library's SQL statements."""
    return duckdb_rows(
        data_dir, build_standalone_query(f"SELECT * FROM {name}"), **overrides
    )


def duckdb_rows(data_dir: str, query: str, **overrides: Iterable[tuple]) -> list[dict]:
    """Run a DuckDB query over the input tables, replacing any given in ``overrides``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if table in overrides:
                connection.register(table, arrow_table(table, overrides[table]))
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_rows_equal(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order."""

    def normalize(value):
        if isinstance(value, float):
            return f"{round(value, 12) + 0.0:.11g}"
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    def count_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple((name, normalize(v)) for name, v in row.items()) for row in rows
        )

    actual_counts = count_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


def read_csv_parts(folder: str) -> list[list[list[str]]]:
    """Read the rows of each part file of a published log with Python's ``csv`` module."""
    parts = []
    for path in sorted(Path(folder.removeprefix("file:")).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def scanned_tables(df: DataFrame) -> list[str]:
    """Return the file or directory name of each scan in the optimized plan of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        leaf.relation().location().rootPaths().head().getName()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
