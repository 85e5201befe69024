"""Test that landing loads only a few megabytes of file content into Python at a time."""

from pyspark.sql import functions as F

from tests.support import data_files
from trendlake.plans import landing


def test_files_are_copied_in_small_batches(spark, lake, monkeypatch):
    original_copy_files = landing._copy_files

    def copy_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 8 * 2**20:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            yield from original_copy_files([batch])

    monkeypatch.setattr(landing, "_copy_files", copy_with_size_check)
    files_df = spark.range(100, numPartitions=1).select(
        F.format_string("%d/CAvideos.csv", "id").alias("file_path"),
        F.lit("UTF-8").alias("charset_name"),
        F.rpad(F.col("id").cast("string"), 2**18, "x").cast("binary").alias("content"),
    )
    landing.land_files(files_df, lake.raw_zone)
    assert len(data_files(lake.raw_zone)) == 100
