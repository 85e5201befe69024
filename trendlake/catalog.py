"""Idempotent helpers for registering databases and external tables in the Spark catalog."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from trendlake.session import scoped_settings
from trendlake.storage import Folder

PARQUET_OPTIONS = {"compression": "snappy"}


def quote_name(name: str) -> str:
    """Quote a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Quote and escape a string for Spark SQL clauses that do not support parameters."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column_definitions(columns: Iterable[StructField]) -> str:
    """Render columns as nullable DDL. Spark's renderer does not escape backslashes in comments."""
    definitions = []
    for column in columns:
        definition = StructType().add(column.name, column.dataType).toNullable().toDDL()
        if "comment" in column.metadata:
            definition += f" COMMENT {quote_string_literal(column.metadata['comment'])}"
        definitions.append(definition)
    return ", ".join(definitions)


@dataclass(frozen=True)
class Table:
    """The catalog name, storage location and partition columns of an external table."""

    database: str
    name: str
    location: str
    partition_by: tuple[str, ...] = ()
    database_location: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{quote_name(self.database)}.{quote_name(self.name)}"

    def beside(self, suffix: str, *partition_by: str) -> "Table":
        """Return a sibling table for job state, with ``suffix`` added to the name and location."""
        name = f"{self.name}_{suffix}"
        location = f"{self.location.rstrip('/')}_{suffix}"
        return replace(self, name=name, location=location, partition_by=partition_by)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the warehouse directory."""
    location_clause = f"LOCATION {quote_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} {location_clause}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table and its database exist. Other catalog errors propagate."""
    return spark.catalog.tableExists(name)


def declare_table(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] = PARQUET_OPTIONS,
) -> bool:
    """Register ``table``, its database and any existing partitions, unless the table exists.

    ``schema`` includes the partition columns. Data files are not modified. Returns whether the
    table was created. Raises ``ValueError`` if the name is registered at another location, since
    writes would go there.
    """
    folder = Folder(spark, table.location)
    if table_exists(spark, table.qualified_name):
        existing_location = get_table_details(spark, table.qualified_name).get(
            "Location", ""
        )
        if not existing_location or Folder(spark, existing_location).uri != folder.uri:
            raise ValueError(
                f"{table.qualified_name} is registered at {existing_location!r} already."
            )
        return False
    create_database(spark, table.database, table.database_location)
    folder_existed = folder.exists()
    if not folder_existed:
        folder.create()
    options_sql = ", ".join(
        f"{quote_string_literal(key)} {quote_string_literal(value)}"
        for key, value in options.items()
    )
    partition_columns = ", ".join(map(quote_name, table.partition_by))
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {table.qualified_name} ({column_definitions(schema)})",
        f"USING {file_format} OPTIONS ({options_sql})",
        f"PARTITIONED BY ({partition_columns})" if partition_columns else "",
        f"LOCATION {quote_string_literal(folder.uri)}",
    ]
    # Ignore any file sink metadata log, or Spark would discard the declared schema and partitioning.
    with scoped_settings(
        spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
    ):
        spark.sql(" ".join(clauses))
    if folder_existed:
        repair_partitions(spark, table)
    return True


def register_table(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] = PARQUET_OPTIONS,
) -> None:
    """Create the table if needed and register all partitions found at its location."""
    if not declare_table(spark, table, schema, file_format, options):
        repair_partitions(spark, table)


def redeclare_table(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] = PARQUET_OPTIONS,
) -> None:
    """Create or replace the external table definition, preserving all data files."""
    if table_exists(spark, table.qualified_name):
        if spark.catalog.getTable(table.qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table.qualified_name} exists and is not an external table."
            )
        spark.sql(f"DROP TABLE {table.qualified_name}")
    declare_table(spark, table, schema, file_format, options)


def repair_partitions(spark: SparkSession, table: Table) -> None:
    """Register the partition folders that were written outside the catalog."""
    if table.partition_by:
        spark.catalog.recoverPartitions(table.qualified_name)


def has_partitions(spark: SparkSession, table: Table) -> bool:
    """Return whether a partitioned table has partitions in the catalog, without listing files."""
    return not spark.sql(f"SHOW PARTITIONS {table.qualified_name}").isEmpty()


def has_streaming_metadata(spark: SparkSession, table: Table) -> bool:
    """Return whether a file sink metadata log exists. If so, Spark reads only the logged files."""
    return Folder(spark, table.location).is_marked("_spark_metadata")


def get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Provider`` and ``Location``."""
    details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row.col_name: row.data_type for row in details_df.collect()}


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table by name, refreshing it first to pick up writes from other sessions."""
    spark.catalog.refreshTable(table.qualified_name)
    return spark.table(table.qualified_name)
