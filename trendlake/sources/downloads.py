"""List the files in the download folder and read the records of its regional CSV files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.text import REPLACEMENT_CHARACTER, path_basename
from trendlake.operators.conform import apply_mapping
from trendlake.schemas import (
    CLEAN_COLUMNS,
    CLEAN_STATISTICS_SCHEMA,
    REGIONS,
    STATISTICS_COLUMNS,
)
from trendlake.sources.csv_pieces import read_records
from trendlake.sources.folders import list_files
from trendlake.sources.inputs import read_input


def extract_csv_region(file_path: Column | str = "file_path") -> Column:
    """The region of a file named exactly like ``CAvideos.csv``, else null."""
    file_names = [f"{region.upper()}videos.csv" for region in REGIONS]
    return F.map_from_arrays(F.lit(file_names), F.lit(list(REGIONS)))[
        path_basename(file_path)
    ]


def read_download_folder(
    spark: SparkSession, folder: str, charsets: Mapping[str, str] | None = None
) -> DataFrame:
    """List a folder's files with ``charset_name``; ``charsets`` maps non-UTF-8 regions to charsets."""
    charset = F.lit(None).cast("string")
    for region, charset_name in (charsets or {}).items():
        charset = F.when(
            extract_csv_region() == region.lower(), charset_name
        ).otherwise(charset)
    return list_files(spark, folder).withColumn("charset_name", charset)


def read_csv_records(files: DataFrame) -> DataFrame:
    """Read one row per record from the regional CSV files, decoding each with its declared charset.

    Returns ``file_path``, ``region``, ``record_no`` (0 for the header), the raw ``record`` text
    and its parsed ``fields``.
    """
    return read_records(
        files.withColumn("region", extract_csv_region()).filter(
            F.col("region").isNotNull()
        )
    )


def is_header() -> Column:
    return F.col("record_no") == 0


def has_all_fields() -> Column:
    return F.size("fields") == len(STATISTICS_COLUMNS)


def field_text(name: str) -> Column:
    """Return the CSV field at the position of a statistics column, or null if empty or missing."""
    return F.nullif(F.get("fields", STATISTICS_COLUMNS.index(name)), F.lit(""))


def cast_records(
    records: DataFrame, schema: StructType = CLEAN_STATISTICS_SCHEMA
) -> DataFrame:
    """Cast complete records to ``schema``, which must list the CSV fields in order, then the region."""
    text_columns = {name: field_text(name) for name in STATISTICS_COLUMNS}
    complete_records = records.filter(~is_header() & has_all_fields()).withColumns(
        text_columns
    )
    return apply_mapping(
        complete_records, schema, dict(zip(schema.names, CLEAN_COLUMNS))
    )


def flag_decoding_errors(files: DataFrame) -> DataFrame:
    """Return the text columns of complete records, with a ``damaged`` flag for decoding errors."""
    text_columns = (
        "video_id",
        "trending_date",
        "title",
        "channel_title",
        "tags",
        "description",
    )
    complete_records = read_csv_records(files).filter(~is_header() & has_all_fields())
    return complete_records.select(
        "file_path",
        "region",
        *(field_text(name).alias(name) for name in text_columns),
        F.col("record").contains(REPLACEMENT_CHARACTER).alias("damaged"),
    )


def scan_csv_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each region's downloads with their declared charset and flag decoding errors."""
    return flag_decoding_errors(read_input(spark, data_dir, "download_files"))
