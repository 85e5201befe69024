"""Helpers for building small test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trendlake.schemas import INPUT_SCHEMAS
from trendlake.sql_text import with_shared_relations


class Stop(Exception):
    """Raised to simulate an interrupted run."""


def stop(*_):
    raise Stop


def utc_timestamp(day, hour=0, minute=0):
    return datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def make_statistics_row(**overrides):
    """Build a raw statistics row from valid defaults and optional column overrides."""
    return {
        "video_id": "aaaaaaaaaaa",
        "trending_date": "24.05.01",
        "title": "A title",
        "channel_title": "A channel",
        "category_id": 1,
        "publish_time": "2024-01-03T09:05:00.000Z",
        "tags": '"one"|"two"',
        "views": 1000,
        "likes": 100,
        "dislikes": 10,
        "comment_count": 1,
        "thumbnail_link": "https://img.example/a.jpg",
        "comments_disabled": False,
        "ratings_disabled": False,
        "video_error_or_removed": False,
        "description": "A description",
        "region": "ca",
        "source_file": "first.csv",
        "arrived_at": utc_timestamp(6),
    } | overrides


def make_category_object(name, body, modified_at=utc_timestamp(1)):
    """Build a ``category_objects`` row with a key under the reference data prefix."""
    key = f"raw_statistics_reference_data/{name}"
    return {
        "object_key": key,
        "bucket_name": "raw",
        "modified_at": modified_at,
        "body": body,
    }


def make_input_df(spark, table, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[table])


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    existing_tables = {path.stem for path in Path(data_dir).glob("*.parquet")}
    for table in {*INPUT_SCHEMAS, *existing_tables}:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement)


def query_shared_relation(data_dir, name):
    """Return the rows of a named relation shared by the plain SQL queries."""
    statement = with_shared_relations(f"-- uses: {name}\nFROM {name}")
    return run_sql(data_dir, statement).to_arrow_table().to_pylist()


def data_files(location):
    """Map the relative path of each non-hidden file under ``location`` to its modification time."""
    root = Path(location.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    }


def partitions(spark, table):
    return {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {table.qualified_name}").collect()
    }


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates.

    Floats are compared with a relative tolerance.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        for x, y in zip(actual_row, expected_row):
            both_floats = isinstance(x, float) and isinstance(y, float)
            is_equal = (
                math.isclose(x, y, rel_tol=tolerance, abs_tol=1e-12)
                if both_floats
                else x == y
            )
            assert is_equal, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows):
    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        return repr([value for value in row if type(value) is not float]), repr(row)

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)
