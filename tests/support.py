"""Helpers for building inputs and comparing results."""

import itertools
import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from lessontally.schemas import INPUT_TABLE_SCHEMAS

_file_numbers = itertools.count()
_FIRST_FILE_TIME = time.time() - 24 * 60 * 60


def march(day, hour=None):
    """Return a date in March 2024, or a datetime if ``hour`` is given."""
    return date(2024, 3, day) if hour is None else datetime(2024, 3, day, hour)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_table_file(data_dir, table_name, rows):
    """Append a Parquet file to a table, with a later modification time than previously appended files."""
    file_number = next(_file_numbers)
    path = Path(data_dir, f"{table_name}.parquet", f"part-{file_number}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(INPUT_TABLE_SCHEMAS[table_name], rows), path)
    os.utime(path, (_FIRST_FILE_TIME + file_number,) * 2)


def write_tables(data_dir, **tables):
    """Write every input table and return the directory path. Unspecified tables are written empty."""
    for table_name in INPUT_TABLE_SCHEMAS:
        rows = tables.get(table_name, [])
        append_table_file(data_dir, table_name, rows[::2])
        if rows[1::2]:
            append_table_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir, sql):
    return _to_tuples(query_duckdb(data_dir, sql))


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        _to_tuples(df.toArrow()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match DuckDB, ignoring row order and rounding doubles to nine places."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _to_multiset(actual) == _to_multiset(expected)


def list_files_recursive(directory):
    """Return the sorted relative paths of all files under a directory, including hidden files."""
    return sorted(
        str(path.relative_to(directory))
        for path in Path(directory).rglob("*")
        if path.is_file()
    )


def count_rows_per_file(directory):
    """Return the row count of each Parquet file under a directory."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def stopping_at(owner, method, *, after=False):
    """Inject a failure at, or just after, the first call to a method and assert that the job raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(table):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in _to_tuples(table)
    )
