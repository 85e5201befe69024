"""Tests for declaring and registering catalog tables."""

from dataclasses import replace

import pytest
from pyspark.errors import ParseException

from tests.support import assert_same_rows, data_files, partitions
from trendlake import catalog
from trendlake.lake import Lake
from trendlake.sinks.tables import append_rows, replace_top_level_partition

ROW_SCHEMA = "views bigint, region string"


def test_register_table_recovers_externally_written_partitions(spark, lake):
    table = lake.clean_table("views", "region")
    initial_df, appended_df = (
        spark.createDataFrame([row], ROW_SCHEMA) for row in [(1, "ca"), (2, "de")]
    )
    initial_df.write.partitionBy("region").parquet(table.location)
    catalog.register_table(spark, table, initial_df.schema)
    appended_df.write.mode("append").partitionBy("region").parquet(table.location)
    files_before = data_files(table.location)
    assert_same_rows(catalog.read_table(spark, table), [(1, "ca")])

    for _ in range(2):
        catalog.register_table(spark, table, initial_df.schema)
        assert_same_rows(catalog.read_table(spark, table), [(1, "ca"), (2, "de")])
    assert partitions(spark, table) == {"region=ca", "region=de"}
    assert data_files(table.location) == files_before


def test_table_exists_returns_false_only_for_missing_table(spark):
    assert not catalog.table_exists(spark, "no_such_database.no_such_table")
    with pytest.raises(ParseException):
        catalog.table_exists(spark, "not a name")


def test_redeclare_table_does_not_drop_managed_table(spark, lake):
    table = lake.clean_table("managed")
    df = spark.createDataFrame([(1, "ca")], ROW_SCHEMA)
    catalog.create_database(spark, table.database, table.database_location)
    df.write.saveAsTable(table.qualified_name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.redeclare_table(spark, table, df.schema)
    assert_same_rows(catalog.read_table(spark, table), df)


def test_append_rejects_table_registered_at_different_location(spark, lake):
    table = lake.clean_table("views")
    df = spark.createDataFrame([(1, "ca")], ROW_SCHEMA)
    append_rows(df, table)
    with pytest.raises(ValueError, match="is registered at"):
        append_rows(df, replace(table, location=f"{lake.root}/elsewhere"))
    assert_same_rows(catalog.read_table(spark, table), df)


def test_escapes_special_characters_in_locations_and_partition_values(spark, lake):
    special_char_lake = Lake(f"{lake.root}/it's a lake", *[lake.clean_database] * 3)
    table = special_char_lake.clean_table("views", "region", "views")
    df = spark.createDataFrame([(1, "o'{x}", "kept")], f"{ROW_SCHEMA}, note string")
    for _ in range(2):
        replace_top_level_partition(df, table, "o'{x}")
    assert_same_rows(catalog.read_table(spark, table).select(df.columns), df)
