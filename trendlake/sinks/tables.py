"""Writers for catalog tables. Each writer creates the database and the table if missing.

Partition metadata is kept in sync with the files, and existing rows are never deleted until their
replacements have been fully written.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trendlake.catalog import (
    PARQUET_OPTIONS,
    Table,
    has_streaming_metadata,
    column_definitions,
    declare_table,
    quote_name,
    quote_string_literal,
    redeclare_table,
    repair_partitions,
)
from trendlake.session import scoped_settings
from trendlake.storage import Folder

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"

# Commit markers. Readers skip names that start with an underscore.
_READY = "_READY"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"

# Overwrite scopes, stored as the prefix of a staging folder's name.
_TABLE = "table"
_BRANCH = "branch"
_PARTITIONS = "partitions"

# Spark sorts each task's rows by partition before writing, which can spill to disk. This setting
# defers the sort until a task encounters a second partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Make each scan task read exactly one whole file.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}

Layout = Callable[[DataFrame, Table], DataFrame]
Writer = Callable[[DataFrame, Folder], None]


def append_rows(rows: DataFrame, table: Table) -> None:
    """Append ``rows`` to the table without modifying existing files."""
    _prepare_and_align_rows(rows, table).write.insertInto(table.qualified_name)


def append_once(rows: DataFrame, table: Table, commit_folder: Folder) -> None:
    """Append ``rows`` exactly once per ``commit_folder``, resuming an interrupted attempt.

    Files are staged in ``commit_folder`` and then moved, so it must be on the table's file system.
    Once published, they are regular table files and can be compacted.
    """
    if is_appended(commit_folder):
        return
    rows = _prepare_and_align_rows(rows, table)

    def publish(attempt: Folder) -> None:
        _move_in(rows.sparkSession, attempt, table)
        commit_folder.mark(_PUBLISHED)

    if ready_attempts := [
        attempt for attempt in commit_folder.children() if attempt.is_marked(_READY)
    ]:
        publish(*ready_attempts)
        return
    with commit_folder.working_child("attempt") as attempt:
        _write_parquet(table, rows, attempt)
        attempt.mark(_READY)
        publish(attempt)


def is_appended(commit_folder: Folder) -> bool:
    return commit_folder.is_marked(_PUBLISHED)


def replace_table(rows: DataFrame, table: Table) -> None:
    """Overwrite the entire table with ``rows``, even if ``rows`` is empty."""
    replace_files(rows, table, partial(_write_parquet, table))


def replace_files(rows: DataFrame, table: Table, write_fn: Writer) -> None:
    """Like :func:`replace_table`, but use ``write_fn`` to write the files to the staging folder."""
    _stage_and_publish(_prepare_and_align_rows(rows, table), table, write_fn, _TABLE)


def recreate_table(
    rows: DataFrame,
    table: Table,
    file_format: str = "parquet",
    options: Mapping[str, str] = PARQUET_OPTIONS,
) -> None:
    """Like :func:`replace_table`, but also overwrite the table schema with that of ``rows``."""

    def write_and_declare(df: DataFrame, folder: Folder) -> None:
        df.write.save(
            folder.uri, file_format, "append", list(table.partition_by), **options
        )
        redeclare_table(df.sparkSession, table, df.schema, file_format, options)

    declare_table(rows.sparkSession, table, rows.schema, file_format, options)
    _prepare_table_for_write(rows, table)
    _stage_and_publish(rows, table, write_and_declare, _TABLE)


def replace_partitions(rows: DataFrame, table: Table) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(_prepare_and_align_rows(rows, table), table, "dynamic")


def rewrite_partitions(rows: DataFrame, table: Table) -> None:
    """Overwrite partitions with ``rows`` derived from them, one file per task and partition.

    A failure while swapping partitions could lose the only copy of the data, so the new rows are
    first fully staged next to the table, where :func:`recover_pending_rewrites` can find them.
    """
    _prepare_table_for_write(rows, table)
    _stage_and_publish(rows, table, partial(_write_parquet, table), _PARTITIONS)


def recover_pending_rewrites(spark: SparkSession, table: Table) -> None:
    """Publish fully staged data left by interrupted rewrites. Runs before every table write."""
    for staging_folder in _get_staging_folder(spark, table).children():
        if staging_folder.is_marked(_READY) and not staging_folder.is_marked(
            _PUBLISHED
        ):
            _publish_staged(spark, staging_folder, table)


def replace_top_level_partition(rows: DataFrame, table: Table, value: str) -> None:
    """Overwrite all data under one value of the first partition column.

    Unlike :func:`replace_partitions`, this also drops subpartitions that receive no rows.
    """
    partition_rows = _prepare_and_align_rows(rows, table).filter(
        F.col(table.partition_by[0]) == value
    )
    _stage_and_publish(
        partition_rows,
        table,
        partial(_write_parquet, table),
        f"{_BRANCH}-{value.encode().hex()}",
    )


WRITE_MODES = {
    "append": append_rows,
    "overwrite": replace_table,
    "overwrite_partitions": replace_partitions,
}


def write_batch(rows: DataFrame, table: Table, mode: str) -> None:
    """Write ``rows`` using one of ``WRITE_MODES``. An empty batch leaves existing rows intact."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}."
        )
    is_noop_if_empty = table.partition_by and mode != "overwrite"
    if not is_noop_if_empty and rows.isEmpty():
        declare_table(rows.sparkSession, table, rows.schema)
    else:
        WRITE_MODES[mode](rows, table)


def evolve_schema(rows: DataFrame, table: Table) -> list[str]:
    """Add any new columns in ``rows`` to the table and return their names.

    Existing files are not rewritten and return null for new columns. Type changes are rejected
    because the Parquet write would succeed but every subsequent read would fail.
    """
    spark = rows.sparkSession
    if declare_table(spark, table, rows.schema):
        return rows.columns
    new_fields = _find_new_fields(rows.schema, spark.table(table.qualified_name).schema)
    if new_fields:
        spark.sql(
            f"ALTER TABLE {table.qualified_name} ADD COLUMNS ({column_definitions(new_fields)})"
        )
    return [field.name for field in new_fields]


def clustered(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows by the partition columns to reduce the number of files per partition.

    Adaptive query execution coalesces small partitions and splits skewed ones across tasks.
    """
    return rows.hint("rebalance", *table.partition_by)


def _overwrite(rows: DataFrame, table: Table, mode: str) -> None:
    with scoped_settings(rows.sparkSession, {_OVERWRITE_MODE_KEY: mode}):
        rows.write.insertInto(table.qualified_name, overwrite=True)


def _write_parquet(table: Table, rows: DataFrame, folder: Folder) -> None:
    writer = rows.write.mode("append").partitionBy(*table.partition_by)
    writer.parquet(folder.uri, **PARQUET_OPTIONS)


def _get_staging_folder(spark: SparkSession, table: Table) -> Folder:
    """Return the staging root, a sibling of the table folder so overwrites do not delete it."""
    table_folder = Folder(spark, table.location)
    return table_folder.sibling(f"_pending_{table_folder.name}")


def _stage_and_publish(
    rows: DataFrame, table: Table, write_fn: Writer, scope: str
) -> None:
    with _get_staging_folder(rows.sparkSession, table).working_child(
        scope
    ) as staging_folder:
        write_fn(rows, staging_folder)
        staging_folder.mark(_READY)
        _publish_staged(rows.sparkSession, staging_folder, table)


def _publish_staged(spark: SparkSession, staging_folder: Folder, table: Table) -> None:
    """Publish fully staged data to the table. Safe to retry after a failure at any step."""
    scope, *hex_values, _ = staging_folder.name.split("-")
    schema = spark.table(table.qualified_name).schema
    if scope == _PARTITIONS:
        with scoped_settings(
            spark, _TASK_PER_FILE_SETTINGS | CONCURRENT_WRITER_SETTINGS
        ):
            _overwrite(
                spark.read.schema(schema).parquet(staging_folder.uri), table, "dynamic"
            )
    else:
        if (
            not staging_folder.is_marked(_CLEARED)
            and not Folder(spark, table.location).is_empty()
        ):
            partition_values = [bytes.fromhex(value).decode() for value in hex_values]
            _truncate_partitions(
                spark.range(0).select().to(schema), table, partition_values
            )
        staging_folder.mark(_CLEARED)
        _move_in(spark, staging_folder, table)
    staging_folder.mark(_PUBLISHED)


def _truncate_partitions(
    empty_df: DataFrame, table: Table, partition_values: list[str]
) -> None:
    """Truncate partitions matching the leading ``partition_values``, or the whole table if none."""
    static_spec = {
        name: f" = {quote_string_literal(value)}"
        for name, value in zip(table.partition_by, partition_values)
    }
    partition_spec = ", ".join(
        quote_name(name) + static_spec.get(name, "") for name in table.partition_by
    )
    target = (
        f"{table.qualified_name} PARTITION ({partition_spec})"
        if partition_values
        else table.qualified_name
    )
    target = target.replace("{", "{{").replace("}", "}}")
    with scoped_settings(empty_df.sparkSession, {_OVERWRITE_MODE_KEY: "static"}):
        statement = f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}"
        empty_df.sparkSession.sql(statement, rows=empty_df.drop(*static_spec))


def _move_in(spark: SparkSession, staging_folder: Folder, table: Table) -> None:
    if moved_partitions := staging_folder.move_data_to(Folder(spark, table.location)):
        registered_partitions = {
            row[0]
            for row in spark.sql(f"SHOW PARTITIONS {table.qualified_name}").collect()
        }
        if not moved_partitions <= registered_partitions:
            repair_partitions(spark, table)
    spark.catalog.refreshTable(table.qualified_name)


def _prepare_table_for_write(rows: DataFrame, table: Table) -> None:
    spark = rows.sparkSession
    if has_streaming_metadata(spark, table):
        raise ValueError(f"Only its stream may write to {table.qualified_name}.")
    declare_table(spark, table, rows.schema)
    recover_pending_rewrites(spark, table)


def _prepare_and_align_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Prepare the table and align ``rows`` to its schema, filling missing columns with nulls."""
    _prepare_table_for_write(rows, table)
    table_schema = rows.sparkSession.table(table.qualified_name).schema
    unknown_cols = [field.name for field in _find_new_fields(rows.schema, table_schema)]
    if unknown_cols:
        raise ValueError(
            f"{table.qualified_name} has no column {', '.join(unknown_cols)}."
        )
    return rows.to(table_schema)


def _find_new_fields(
    incoming_schema: StructType, table_schema: StructType
) -> list[StructField]:
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in table_schema
    }
    for field in incoming_schema:
        existing_type = existing_types.get(field.name.lower())
        incoming_type = field.dataType.simpleString()
        if existing_type not in (None, incoming_type):
            raise ValueError(
                f"Column {field.name} is stored as {existing_type} and cannot be {incoming_type}."
            )
    return [
        field for field in incoming_schema if field.name.lower() not in existing_types
    ]
