"""Quarantine CSV records that fail schema validation, with their source location and reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table
from trendlake.functions.text import cast_text
from trendlake.lake import Lake
from trendlake.schemas import STATISTICS_SCHEMA, STATISTICS_COLUMNS, TEXT
from trendlake.session import limit_python_batch_size
from trendlake.sinks.tables import clustered, replace_table
from trendlake.sources.downloads import (
    read_csv_records,
    field_text,
    has_all_fields,
    is_header,
    cast_records,
)
from trendlake.sources.inputs import read_input
from trendlake.storage import stage

ERROR_COLUMNS = (
    "file_path",
    "record_no",
    "region",
    "field_count",
    "reason",
    "bad_column",
)


def validate_records(files: DataFrame) -> DataFrame:
    """Return all data records, with a ``reason`` if invalid and the first ``bad_column`` if any."""
    cast_failures = [
        F.when(cast_text(text, field.dataType).isNull() & text.isNotNull(), field.name)
        for field, text in zip(STATISTICS_SCHEMA, map(field_text, STATISTICS_COLUMNS))
        if field.dataType != TEXT
    ]
    reason = (
        F.when(F.col("field_count") < len(STATISTICS_SCHEMA), "too_few_fields")
        .when(F.col("field_count") > len(STATISTICS_SCHEMA), "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value")
    )
    checks = {
        "field_count": F.size("fields"),
        "bad_column": F.when(has_all_fields(), F.coalesce(*cast_failures)),
    }
    return (
        read_csv_records(files)
        .filter(~is_header())
        .withColumns(checks)
        .withColumn("reason", reason)
    )


def run_quarantine_job(
    files: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Route each record to exactly one table.

    Valid records are cast to the schema. Invalid ones are quarantined as is, with error details.
    """
    with limit_python_batch_size(files.sparkSession):
        validated_df = stage(validate_records(files))
    is_valid = F.col("reason").isNull()
    replace_table(cast_records(validated_df.filter(is_valid)), valid_table)
    invalid_df = validated_df.filter(~is_valid).select(*ERROR_COLUMNS, "record")
    replace_table(clustered(invalid_df, quarantine_table), quarantine_table)


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the downloaded CSV files and list the quarantined records."""
    lake = Lake.scratch(spark)
    quarantine_table = lake.raw_table("quarantine", "region")
    files = read_input(spark, data_dir, "download_files")
    run_quarantine_job(files, lake.clean_statistics, quarantine_table)
    return read_table(spark, quarantine_table).select(*ERROR_COLUMNS)
