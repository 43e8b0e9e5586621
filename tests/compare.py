"""Helpers for comparing Spark results with their SQL definitions and with each other."""

import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from shelflift import definitions
from shelflift.sources.schemas import INPUT_SCHEMAS


class ExpectedResults:
    """Expected rows of each SQL definition for one input directory, computed once by DuckDB."""

    def __init__(self, input_dir):
        self.database = duckdb.connect()
        for table in INPUT_SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )

    def __getitem__(self, name: str) -> list[dict]:
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> list[dict]:
        """Run SQL over the inputs and the named definitions."""
        for name in dependencies:
            for table in definitions.resolve_dependencies(name):
                select_sql = definitions.render_sql(table)
                self.database.execute(
                    f"CREATE TABLE IF NOT EXISTS {table} AS {select_sql}"
                )
        result = self.database.execute(sql)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def to_records(rows: DataFrame | list[dict]) -> list[dict]:
    """Return the rows as plain dictionaries."""
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else rows
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = to_records(actual), to_records(expected)
    columns = sorted((expected or actual or [{}])[0])
    assert all(sorted(rows[0]) == columns for rows in (actual, expected) if rows)
    actual_rows, expected_rows = (
        _sort_rows(tuple(row[name] for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not differences, f"{differences} in {dict(zip(columns, expected_row))}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.9e}") if isinstance(v, float) else v)
            for v in row
        ]

    normalized = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(normalized, key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b
