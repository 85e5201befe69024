"""Check that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import importlib
from pathlib import Path

import pytest

import trendlake
from tests.support import assert_same_rows, run_sql
from trendlake.sql_text import get_standalone_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}

# The optional text operators read other tables and are checked against their SQL separately.
SQL_FILES = [
    path
    for path in sorted(Path(trendlake.__file__).parent.glob("*/*.sql"))
    if path.parent.name not in ("shared_sql", "llm")
]


def discover_sql_queries():
    for path in SQL_FILES:
        for module_path in path.parent.glob("[a-z]*.py"):
            module = importlib.import_module(
                f"trendlake.{path.parent.name}.{module_path.stem}"
            )
            query = getattr(module, path.stem, None)
            if getattr(query, "__module__", None) == module.__name__:
                yield query


def test_every_sql_file_has_a_matching_query():
    names = sorted(path.stem for path in SQL_FILES)
    assert names == sorted(query.__name__ for query in discover_sql_queries())


@pytest.mark.parametrize(
    "query", list(discover_sql_queries()), ids=lambda query: query.__name__
)
def test_query_matches_its_sql(spark, data_dir, query):
    expected = run_sql(data_dir, get_standalone_sql(query))
    result_df = query(spark, data_dir)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())
