"""Compare tables as multisets of rows, using a tolerance for doubles and exact equality otherwise."""

import math
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plans.statements import duckdb_statement
from tests.support.tables import SCHEMAS


def run_reference_query(job_name: str, data_dir: str) -> pa.Table:
    """Run the job's DuckDB reference query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(duckdb_statement(job_name)).to_arrow_table()


def get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring decimal precision and timestamp time zones."""
    return [
        (field.name, re.sub(r"(?<=\()\d+|(?<=tz=).*", "", str(field.type)))
        for field in table.schema
    ]


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = _as_arrow(table)
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(collect_rows(table, *columns), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
