"""Regions that share a source stream scan it only once and load each row exactly once."""

import json

import pytest

from tests import odd_data
from tests.costs import measured
from tests.support import (
    assert_same_rows,
    make_statistics_row,
    stop,
    make_category_object,
)
from trendlake.catalog import read_table
from trendlake.operators.snapshots import filter_regions
from trendlake.schemas import INPUT_SCHEMAS
from trendlake.sources.inputs import build_file_stream_reader
from trendlake.streaming import whole_lake
from trendlake.streaming.runs import StreamRun

REGIONS = ["ca", "de", "gb", "us"]


@pytest.fixture
def arrive(tmp_path):
    def write_statistics(day, rows):
        odd_data.write_table(
            tmp_path / "raw_statistics" / str(day), "raw_statistics", rows
        )

    return write_statistics


@pytest.fixture
def update(spark, lake, tmp_path):
    """Update the lake from a shared stream or one stream per region. Only category 1 is defined."""
    category_object = make_category_object(
        "a.json", json.dumps({"items": [{"id": 1, "snippet": {"title": "One"}}]})
    )
    odd_data.write_table(
        tmp_path / "category_objects" / "a", "category_objects", [category_object]
    )

    def read_stream(name):
        return build_file_stream_reader(spark, INPUT_SCHEMAS[name]).parquet(
            str(tmp_path / name)
        )

    def run_update(regions, separate_streams=False):
        def get_statistics_stream(region):
            stream_df = read_stream("raw_statistics")
            return (
                filter_regions(stream_df, [region]) if separate_streams else stream_df
            )

        whole_lake.run_lake_update(
            get_statistics_stream, read_stream("category_objects"), lake, regions
        )

    return run_update


def test_shared_stream_is_scanned_once_for_all_regions(spark, lake, arrive, update):
    arrive(1, [make_statistics_row()])
    update(REGIONS)
    rows = [
        make_statistics_row(region=region, views=n)
        for region in REGIONS
        for n in range(100)
    ]
    arrive(2, rows)
    with measured(spark) as metrics:
        update(REGIONS)
    assert read_table(spark, lake.analytics).count() == 1 + len(rows)
    assert len(rows) <= metrics["read_rows"] < 1.5 * len(rows)
    with pytest.raises(ValueError, match="must keep sharing"):
        update(REGIONS, separate_streams=True)
    with pytest.raises(ValueError, match="cannot contain"):
        update(["fr+in"])


def test_added_regions_load_edge_case_rows_exactly_once_after_failure(
    spark, lake, arrive, update, monkeypatch
):
    original_append_batch = StreamRun.append_batch

    def fail_before_clean_write(run_config, table, *args):
        (stop if table == lake.clean_statistics else original_append_batch)(
            run_config, table, *args
        )

    def make_rows(day):
        base_row = make_statistics_row(video_id=None, title=None, views=day)
        region_category_pairs = [
            (region, n) for region in [*REGIONS, "CA", None] for n in (1, 1, 2, None)
        ]
        return [
            base_row | {"region": region, "category_id": n}
            for region, n in region_category_pairs
        ]

    arrive(1, make_rows(1))
    update(["ca", "gb"], separate_streams=True)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(StreamRun, "append_batch", fail_before_clean_write)
        update(["US", "de", "us"])
    arrive(2, make_rows(2))
    update(["us"])
    for table, category_ids in [
        (lake.clean_statistics, (1, 1, 2, None)),
        (lake.analytics, (1, 1)),
    ]:
        actual_df = read_table(spark, table).select("region", "category_id", "views")
        assert_same_rows(
            actual_df,
            [(r, n, day) for r in REGIONS for n in category_ids for day in (1, 2)],
        )
