"""Read the input tables in a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from trendlake.operators.conform import flatten_structs
from trendlake.schemas import INPUT_SCHEMAS

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per category list item, with ``file_name`` and the clean category columns."""
    category_lists = read_input(spark, data_dir, "category_lists")
    return flatten_structs(category_lists.select("file_name", F.inline("items")))


def read_statistics_and_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw statistics and categories for reports that include category names."""
    return read_input(spark, data_dir, "raw_statistics"), read_listed_categories(
        spark, data_dir
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # Use a glob pattern so that the path can be either a single file or a folder.
    return build_file_stream_reader(spark, INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, f"{{{table_name}}}")
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int = 10_000
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age and splits a backlog into micro-batches."""
    return spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
