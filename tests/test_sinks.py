"""Test write modes, schema evolution, merges, compaction and recovery from interrupted writes."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import Stop, assert_same_rows, data_files, partitions, stop
from trendlake.catalog import read_table
from trendlake.sinks import files, merge, tables
from trendlake.sinks.files import compact_table, export_single_files, get_file_inventory
from trendlake.sinks.tables import append_rows, evolve_schema, write_batch
from trendlake.storage import Folder

EXISTING_ROWS = [("a", 1, "ca"), ("b", 2, "ca"), ("c", 3, "gb")]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, n bigint, region string"
    )


@pytest.fixture
def table(lake, rows):
    seeded_table = lake.clean_table("counts", "region")
    append_rows(rows(*EXISTING_ROWS), seeded_table)
    return seeded_table


def files_per_partition(table):
    return Counter(path.split("/")[0] for path in data_files(table.location))


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        ("append", EXISTING_ROWS),
        ("overwrite", []),
        ("overwrite_partitions", EXISTING_ROWS[2:]),
    ],
)
def test_write_modes_retain_expected_rows_and_skip_empty_batches(
    spark, rows, table, mode, kept
):
    files_before = data_files(table.location)
    write_batch(rows(), table, mode)
    assert data_files(table.location) == files_before

    write_batch(rows(("d", 4, "ca")), table, mode)
    assert_same_rows(read_table(spark, table), [*kept, ("d", 4, "ca")])
    assert partitions(spark, table) == {
        "region=ca",
        *(f"region={row[2]}" for row in kept),
    }


def test_unknown_write_mode_is_rejected(rows, table):
    with pytest.raises(ValueError, match="Unknown write mode"):
        write_batch(rows(), table, "merge")


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, rows, table):
    files_before = data_files(table.location)
    evolved_df = rows(("d", 4, "ca")).drop("n").withColumn("note", F.lit("new"))
    with pytest.raises(ValueError, match="has no column note"):
        append_rows(evolved_df, table)
    with pytest.raises(ValueError, match="stored as bigint"):
        evolve_schema(evolved_df.withColumn("n", F.lit("four")), table)
    assert data_files(table.location) == files_before

    assert evolve_schema(evolved_df, table) == ["note"]
    append_rows(evolved_df, table)
    expected = [*((*row, None) for row in EXISTING_ROWS), ("d", None, "ca", "new")]
    assert_same_rows(
        read_table(spark, table).select("key", "n", "region", "note"), expected
    )
    assert files_before.items() <= data_files(table.location).items()


def test_upsert_rewrites_only_affected_partitions(spark, rows, table):
    gb_files_before = data_files(f"{table.location}/region=gb")
    merge.upsert(rows(("a", None, "ca"), ("x", 8, None)), table, ["key"])
    merge.upsert(rows(("y", 9, None)), table, ["key"])
    merge.upsert(rows(), table, ["key"])
    expected = [("a", None, "ca"), *EXISTING_ROWS[1:], ("x", 8, None), ("y", 9, None)]
    assert_same_rows(read_table(spark, table), expected)
    assert data_files(f"{table.location}/region=gb") == gb_files_before


@pytest.fixture
def half_merged(spark, rows, table, monkeypatch):
    """Return the table with one row missing after a merge failed during the partition swap."""
    original_overwrite = tables._overwrite

    def fail_after_partial_overwrite(merged_df, *args):
        original_overwrite(merged_df.filter("key = 'a'"), *args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(tables, "_overwrite", fail_after_partial_overwrite)
        merge.upsert(rows(("a", 10, "ca")), table, ["key"])
    assert read_table(spark, table).count() == 2
    return table


def test_retrying_interrupted_merge_loses_no_rows(spark, rows, half_merged):
    merge.upsert(rows(("a", 10, "ca")), half_merged, ["key"])
    assert_same_rows(
        read_table(spark, half_merged), [("a", 10, "ca"), *EXISTING_ROWS[1:]]
    )


def test_merge_recovery_preserves_later_writes(spark, rows, half_merged):
    append_rows(rows(("d", 4, "ca")), half_merged)
    merge.upsert(rows(("e", 5, "ca")), half_merged, ["key"])
    expected = [("a", 10, "ca"), *EXISTING_ROWS[1:], ("d", 4, "ca"), ("e", 5, "ca")]
    assert_same_rows(read_table(spark, half_merged), expected)


def replace_ca(rows, table):
    tables.replace_top_level_partition(rows, table, "ca")


@pytest.mark.parametrize(
    "replace", [tables.replace_table, tables.recreate_table, replace_ca]
)
def test_failed_overwrite_preserves_existing_rows(spark, rows, table, replace):
    failing_df = rows(("d", 0, "ca")).withColumn("n", F.expr("1 div n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace(failing_df, table)
    assert_same_rows(read_table(spark, table), EXISTING_ROWS)


def test_next_write_completes_overwrite_interrupted_during_publish(
    spark, rows, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(tables, "_move_in", stop)
        tables.replace_table(rows(("d", 4, "a b/c"), ("e", 5, None)), table)
    append_rows(rows(("f", 6, "ca")), table)
    assert_same_rows(
        read_table(spark, table), [("d", 4, "a b/c"), ("e", 5, None), ("f", 6, "ca")]
    )
    file_counts_df = get_file_inventory(spark, table).select("region", "file_count")
    assert_same_rows(file_counts_df, [("a b/c", 1), (None, 1), ("ca", 1)])


def test_interrupted_append_is_idempotent_across_compaction(
    spark, lake, rows, table, monkeypatch
):
    def fail_after_partial_move(_, staging_dir, *__):
        staging_dir.child("region=ca").move_data_to(
            Folder(spark, f"{table.location}/region=ca")
        )
        stop()

    new_rows = [("d", 4, "ca"), ("e", 5, "us")]
    progress_dir = Folder(spark, lake.progress_folder("load"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(tables, "_move_in", fail_after_partial_move)
        tables.append_once(rows(*new_rows), table, progress_dir)
    for _ in range(2):
        compact_table(spark, table)
        tables.append_once(rows(*new_rows), table, progress_dir)
    assert_same_rows(read_table(spark, table), EXISTING_ROWS + new_rows)


@pytest.fixture
def fragmented(spark, table):
    """Return the table with twelve small files appended to the ``us`` partition."""
    ids_df = spark.range(0, 6000, numPartitions=12)
    columns = (
        F.sha1((F.col("id") % 5000).cast("string")),
        F.nullif("id", F.lit(7)),
        F.lit("us"),
    )
    append_rows(ids_df.select(*columns).toDF("key", "n", "region"), table)
    return table


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, fragmented):
    expected = read_table(spark, fragmented).collect()
    gb_files_before = data_files(f"{fragmented.location}/region=gb")
    inventory_before_df = compact_table(spark, fragmented)
    assert_same_rows(
        inventory_before_df.select("region", "file_count"),
        [("ca", 2), ("gb", 1), ("us", 12)],
    )
    assert set(files_per_partition(fragmented).values()) == {1}
    assert_same_rows(read_table(spark, fragmented), expected)
    assert data_files(f"{fragmented.location}/region=gb") == gb_files_before


def test_compaction_splits_a_large_partition_by_size(spark, lake, fragmented):
    target = lake.clean_table("compacted", "region")
    source_files = data_files(fragmented.location)
    inventory_before_df = compact_table(spark, fragmented, target, file_bytes=100_000)
    estimated_files = (
        inventory_before_df.filter("region = 'us'").first().byte_count / 100_000
    )
    file_counts = files_per_partition(target)
    assert (
        1
        < estimated_files
        <= file_counts.pop("region=us")
        <= 1 + 2 * estimated_files
        < 12
    )
    assert file_counts == {"region=ca": 1, "region=gb": 1}
    assert_same_rows(read_table(spark, target), read_table(spark, fragmented))
    assert data_files(fragmented.location) == source_files


def test_compaction_scans_once_regardless_of_partition_count(spark, lake, monkeypatch):
    table = lake.clean_table("many", "part")
    captured_dfs = []
    append_rows(
        spark.range(0, 600, numPartitions=2).withColumn("part", F.col("id") % 300),
        table,
    )
    monkeypatch.setattr(
        files, "rewrite_partitions", lambda rows, *_: captured_dfs.append(rows)
    )
    assert compact_table(spark, table).filter("file_count = 2").count() == 300
    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan


def test_export_merges_task_outputs_into_one_file_per_partition(
    spark, lake, fragmented
):
    export_table = lake.clean_table("export", "region")
    source_df = read_table(spark, fragmented).select(F.array("key").alias("keys"), "*")
    for _ in range(2):
        export_single_files(source_df.repartition(20), export_table)
    assert files_per_partition(export_table) == {
        "region=ca": 1,
        "region=gb": 1,
        "region=us": 1,
    }
    assert all(
        path.endswith(".snappy.parquet") for path in data_files(export_table.location)
    )
    assert_same_rows(read_table(spark, export_table), source_df)
    assert_same_rows(
        read_table(spark, export_table).filter("n = 4321"), source_df.filter("n = 4321")
    )

    export_dir = export_table.location.removeprefix("file:")
    duckdb_result = duckdb.read_parquet(
        f"{export_dir}/*/*.parquet", hive_partitioning=True
    )
    assert_same_rows(duckdb_result.fetchall(), source_df)
    merged_file = pq.ParquetFile(f"{export_dir}/region=us/part-00000.snappy.parquet")
    assert (merged_file.num_row_groups, len(merged_file.read())) == (20, 6000)
    assert merged_file.metadata.row_group(19).column(1).compression == "SNAPPY"
