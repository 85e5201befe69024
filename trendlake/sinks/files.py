"""File compaction and single-file export for partitioned tables."""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.catalog import PARQUET_OPTIONS, Table, read_table, repair_partitions
from trendlake.operators.tuning import broadcast_if_small
from trendlake.session import scoped_settings, get_shuffle_partitions
from trendlake.sinks.parquet_join import concat_parquet_files
from trendlake.sinks.tables import (
    CONCURRENT_WRITER_SETTINGS,
    recover_pending_rewrites,
    replace_files,
    replace_table,
    rewrite_partitions,
)
from trendlake.sources.folders import data_files, percent_decode_path
from trendlake.storage import Folder, checkpoint
from trendlake.task_files import new_file

TARGET_FILE_BYTES = 128 * 2**20

# Each scan adds planning overhead, so partitions below this fraction of the target file size, and
# any beyond the scan limit, share a single scan.
_DEDICATED_SCAN_FRACTION = 1 / 16
_MAX_DEDICATED_SCANS = 64

# Spark's folder name for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_file_inventory(spark: SparkSession, table: Table) -> DataFrame:
    """Return ``file_count`` and ``byte_count`` per partition folder without opening any files."""
    schema = spark.table(table.qualified_name).schema

    def parse_partition_value(level: int, name: str) -> Column:
        encoded = F.substring_index(F.split("file_path", "/")[level], "=", -1)
        decoded = percent_decode_path(F.nullif(encoded, F.lit(_HIVE_DEFAULT_PARTITION)))
        return decoded.cast(schema[name].dataType).alias(name)

    partition_cols = [
        parse_partition_value(level, name)
        for level, name in enumerate(table.partition_by)
    ]
    return (
        data_files(spark, table.location)
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("file_count"), F.sum("size").alias("byte_count"))
    )


def compact_table(
    spark: SparkSession,
    table: Table,
    target_table: Table | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a partitioned table into files of up to ``file_bytes``; return its prior inventory.

    In-place compaction only rewrites partitions whose average file size is under half that size,
    and stages all of them before replacing any. With ``target_table``, all rows are written there
    and the source table is unchanged. Each output file is written by its own task. Large partitions
    are compacted without a shuffle; all remaining partitions share one scan and one shuffle.
    """
    recover_pending_rewrites(spark, table)
    repair_partitions(spark, table)
    inventory = checkpoint(get_file_inventory(spark, table))
    needs_compaction = F.col("file_count") > 1 + 2 * F.col("byte_count") / file_bytes

    size = F.col("byte_count")
    partitions_to_compact = (
        inventory if target_table else inventory.filter(needs_compaction)
    ).select(
        _partition(table).alias("_partition"),
        F.ceil(size / file_bytes).alias("_files"),
        size,
    )
    sorted_by_size = partitions_to_compact.filter(
        size >= file_bytes * _DEDICATED_SCAN_FRACTION
    ).orderBy(size.desc())
    large_partitions = [
        row["_partition"] for row in sorted_by_size.take(_MAX_DEDICATED_SCANS)
    ]
    remaining_partitions = partitions_to_compact.filter(
        ~F.col("_partition").isin(large_partitions)
    )

    source_df = read_table(spark, table)
    scans = [
        source_df.filter(_partition(table) == partition)
        for partition in large_partitions
    ]
    if not remaining_partitions.isEmpty():
        scans.append(
            _repartition_for_compaction(source_df, table, remaining_partitions)
        )
    # Make each scan task read enough input files to fill one output file.
    settings = {
        "spark.sql.files.maxPartitionBytes": str(file_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    with scoped_settings(spark, settings | CONCURRENT_WRITER_SETTINGS):
        if target_table:
            replace_table(reduce(DataFrame.union, scans or [source_df]), target_table)
        elif scans:
            rewrite_partitions(reduce(DataFrame.union, scans), table)
    return inventory


def _partition(table: Table) -> Column:
    return F.to_json(F.struct(*table.partition_by))


def _repartition_for_compaction(
    source_df: DataFrame, table: Table, partitions: DataFrame
) -> DataFrame:
    """Select the rows in ``partitions`` and repartition them into one task per output file."""
    file_count = F.col("_files")
    # The global window only processes one row per table partition.
    first_task_id = F.sum(file_count).over(Window.orderBy("_partition")) - file_count
    plan = broadcast_if_small(
        partitions.select("_partition", file_count, first_task_id.alias("_first"))
    )
    num_tasks = plan.agg(F.sum(file_count)).first()[0]
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    # The filter on the plan enables dynamic partition pruning of partitions that it does not list.
    joined_df = source_df.withColumn("_place", position_hash).join(
        plan.filter(file_count > 0), _partition(table) == F.col("_partition")
    )
    task_id = (F.col("_first") + F.pmod("_place", file_count)).cast("int")
    return joined_df.repartitionById(num_tasks or 1, task_id).select(source_df["*"])


def export_single_files(rows: DataFrame, table: Table) -> None:
    """Overwrite the table with exactly one file per partition, for tools that need a single file.

    Tasks encode rows to Parquet in parallel, without a shuffle. A single writer per output file
    then concatenates the encoded row groups, using constant memory regardless of file size.
    """
    spark = rows.sparkSession

    def write_single_files(df: DataFrame, folder: Folder) -> None:
        target_uri = folder.escaped_uri

        def concat_part_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for partition_path, part_uris in zip(*batch.to_pydict().values()):
                    with new_file(
                        f"{target_uri}/{quote(partition_path)}part-00000.snappy.parquet"
                    ) as file:
                        concat_parquet_files(sorted(part_uris), file)
                yield batch.select(["partition"])

        with folder.working_child("_parts") as parts_folder:
            writer = df.write.mode("append").partitionBy(*table.partition_by)
            writer.parquet(parts_folder.uri, **PARQUET_OPTIONS)
            partition_path = F.regexp_replace("file_path", "[^/]+$", "").alias(
                "partition"
            )
            files = data_files(spark, parts_folder.uri)
            files_by_partition = files.groupBy(partition_path).agg(
                F.collect_list("source_uri")
            )
            files_by_partition.repartition(get_shuffle_partitions(spark)).mapInArrow(
                concat_part_files, "partition string"
            ).count()

    replace_files(rows, table, write_single_files)
