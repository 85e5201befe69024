"""Read raw zone statistics from a registered table or directly from files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import get_table_details, table_exists
from trendlake.functions.json_values import quote_numbers, scalar_text
from trendlake.functions.text import path_basename
from trendlake.operators.conform import apply_mapping
from trendlake.operators.parsing import with_parsed_json
from trendlake.operators.snapshots import filter_regions
from trendlake.operators.tuning import with_column_computed_once
from trendlake.schemas import (
    CLEAN_COLUMNS,
    CLEAN_STATISTICS_SCHEMA,
    REGIONS,
    STATISTICS_COLUMNS,
)
from trendlake.sources.csv_pieces import read_records
from trendlake.sources.downloads import cast_records
from trendlake.sources.folders import list_files, relative_path, stream_files

# Non-UTF-8 raw files declare their charset in the file name: ``<name>.charset-windows-1251.csv``.
CHARSET_MARKER = ".charset-"


def read_raw_statistics(
    spark: SparkSession,
    table_name: str,
    path: str,
    regions: Sequence[str] = REGIONS,
    file_format: str = "csv",
) -> DataFrame:
    """Read typed statistics for ``regions`` from a registered non-CSV table, falling back to files."""
    if file_format not in FILE_READERS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FILE_READERS)}."
        )
    if not table_exists(spark, table_name):
        return FILE_READERS[file_format](spark, path, regions)
    if get_table_details(spark, table_name).get("Provider", "").lower() == "csv":
        # A CSV table is a snapshot of the landed records and may be missing newer files.
        return read_statistics_csv(spark, path, regions)
    return filter_regions(
        apply_mapping(spark.table(table_name), CLEAN_STATISTICS_SCHEMA), regions
    )


def read_statistics_csv(
    spark: SparkSession,
    path: str,
    regions: Sequence[str] = REGIONS,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Read typed rows from the CSV files in the ``region=<cc>`` partitions of ``path``.

    Records with the wrong field count are dropped, and values that fail to cast become null. Only
    the requested partitions are listed, and large files are split across tasks.
    """
    partitions = sorted({f"region={region.lower()}" for region in regions})
    return cast_records(
        read_records(
            _prepare_landed_files(list_files(spark, path, partitions)), piece_bytes
        )
    )


def stream_statistics_csv(
    spark: SparkSession, path: str, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Stream typed rows from the regional CSV files under ``path``, reading each file once."""
    return cast_records(
        read_records(
            filter_regions(_prepare_landed_files(stream_files(spark, path)), regions)
        )
    )


def _prepare_landed_files(files: DataFrame) -> DataFrame:
    """Add ``region`` and ``charset_name``, skipping hidden files (partial copies or metadata)."""
    file_name = path_basename("file_path")
    charset = F.substring_index(
        F.substring_index(file_name, CHARSET_MARKER, -1), ".", 1
    )
    return files.filter(~F.col("file_path").rlike("(^|/)[._]")).withColumns(
        {
            "region": extract_partition_region(),
            "charset_name": F.when(file_name.contains(CHARSET_MARKER), charset),
        }
    )


def read_statistics_json(
    spark: SparkSession, path: str, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Recursively read typed rows from the JSON Lines files under ``path``."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        relative_path(spark, path).alias("file_path"), F.col("value").alias("json_text")
    )
    return filter_regions(parse_statistics_json_lines(lines), regions)


def parse_statistics_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed row, skipping lines that are not JSON objects.

    Values are cast from their text, so ``"12"`` is a valid count and ``2024`` a valid title. Arrays
    and objects become null. A missing region falls back to the file's partition value.
    """
    schema = "struct<" + ", ".join(f"{name}: variant" for name in CLEAN_COLUMNS) + ">"
    lines = with_column_computed_once(
        lines, "exact_text", quote_numbers(F.col("json_text"))
    )
    parsed = with_parsed_json(lines, "record", F.col("exact_text"), schema)
    region = F.coalesce(
        scalar_text(F.col("record.value.region")), extract_partition_region()
    )
    records = parsed.filter(F.col("record.value").isNotNull()).withColumn(
        "region", region
    )
    # Convert all fields as one array; per-column codegen exceeds the size that the JVM compiles.
    values = F.array(*(f"record.value.{name}" for name in STATISTICS_COLUMNS))
    records = with_column_computed_once(
        records, "texts", F.transform(values, scalar_text)
    )
    text_columns = {
        name: F.get("texts", position)
        for position, name in enumerate(STATISTICS_COLUMNS)
    }
    return apply_mapping(records.withColumns(text_columns), CLEAN_STATISTICS_SCHEMA)


def extract_partition_region(file_path: str = "file_path") -> Column:
    """Extract the first ``region=<value>`` partition value from a path, or null if there is none."""
    return F.nullif(F.regexp_extract(file_path, "(?:^|/)region=([^/]*)/", 1), F.lit(""))


FILE_READERS = {"csv": read_statistics_csv, "json": read_statistics_json}
