"""Expose the raw statistics as a table that can be queried correctly with plain SQL.

Landed files have mixed encodings, mixed line endings and incomplete records, none of which CSV
table options can handle. The table is therefore registered over a normalized copy of the complete
records, stored next to the landing folder. The landed files are left unchanged.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trendlake.catalog import Table, register_table
from trendlake.lake import Lake
from trendlake.plans.landing import land_files
from trendlake.schemas import CATEGORY_COLUMNS, CLEAN_STATISTICS_SCHEMA
from trendlake.sinks.tables import recreate_table, replace_table
from trendlake.sources.inputs import read_input, read_listed_categories
from trendlake.sources.raw_statistics import read_statistics_csv

# RFC 4180 options for Spark's CSV reader and writer. By default, they trim values, rewrite line
# endings inside quotes, and treat NUL as an escape character.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CATEGORY_MATCHES_SQL = r"""
    SELECT chart.*, coalesce(category.matches, 0) AS category_matches
    FROM IDENTIFIER(:raw) AS chart
    LEFT JOIN (
        SELECT CAST(try_cast(id AS BIGINT) AS STRING) AS number, count(*) AS matches
        FROM IDENTIFIER(:categories)
        WHERE id RLIKE r'^[0-9]+\z'
        GROUP BY number
    ) AS category ON chart.category_id = CAST(category.number AS BIGINT)
"""


def store_raw_records(records: DataFrame, raw_table: Table) -> None:
    """Write the ``records`` parsed from ``raw_table``'s files and register them under its name."""
    recreate_table(records, _get_normalized_table(raw_table), "csv", CSV_OPTIONS)


def refresh_raw_table(spark: SparkSession, raw_table: Table) -> None:
    """Rebuild and register the typed, normalized copy of ``raw_table`` from all its CSV files."""
    store_raw_records(read_statistics_csv(spark, raw_table.location), raw_table)


def register_raw_table(spark: SparkSession, raw_table: Table) -> None:
    """Register the table last written by :func:`refresh_raw_table` in a new session."""
    register_table(
        spark,
        _get_normalized_table(raw_table),
        CLEAN_STATISTICS_SCHEMA,
        "csv",
        CSV_OPTIONS,
    )


def _get_normalized_table(raw_table: Table) -> Table:
    return replace(raw_table, location=raw_table.beside("records").location)


def query_raw_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and register the downloads, then query each record with its category match count."""
    lake = Lake.scratch(spark)
    raw_table = lake.raw_statistics
    category_table = lake.clean_categories
    land_files(read_input(spark, data_dir, "download_files"), lake.raw_zone)
    refresh_raw_table(spark, raw_table)
    replace_table(
        read_listed_categories(spark, data_dir).select(*CATEGORY_COLUMNS),
        category_table,
    )
    sql_params = {
        "raw": raw_table.qualified_name,
        "categories": category_table.qualified_name,
    }
    return spark.sql(_CATEGORY_MATCHES_SQL, sql_params)
