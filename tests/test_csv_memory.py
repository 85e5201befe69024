"""Test that only CSV files that need splitting are sent to Python workers."""

import codecs

from tests.support import assert_same_rows
from trendlake.sources import csv_pieces


def test_single_chunk_files_bypass_python_workers(spark, monkeypatch):
    def fail_on_nonempty_batch(_, batches):
        if any(len(batch) for batch in batches):
            raise ValueError("A file reached Python.")
        return iter(())

    monkeypatch.setattr(csv_pieces, "_cut_in_order", fail_on_nonempty_batch)
    content_with_bom = codecs.BOM_UTF8 + b"a\nb"
    rows = [
        ("1", "ca", None, content_with_bom),
        ("2", "ca", "ISO-8859-1", content_with_bom),
        ("3", "ca", None, b""),
    ]
    schema = "file_path string, region string, charset_name string, content binary"
    records_df = csv_pieces.read_records(
        spark.createDataFrame(rows, schema), len(content_with_bom)
    )
    expected = [("1", 0, "a"), ("1", 1, "b"), ("2", 0, "ï»¿a"), ("2", 1, "b")]
    assert_same_rows(records_df.select("file_path", "record_no", "record"), expected)
