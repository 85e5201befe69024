"""Check that current statistics store each video's text about once and merges scan the table once."""

from tests import odd_data
from tests.costs import measured
from tests.long_rows import TEXT_BYTES, make_long_rows
from tests.support import (
    assert_same_rows,
    make_statistics_row,
    make_input_df,
    utc_timestamp,
)
from trendlake.catalog import read_table
from trendlake.plans.reloads import load_current_statistics, merge_resent_statistics
from trendlake.session import scoped_settings
from trendlake.sinks.files import get_file_inventory
from trendlake.sources.inputs import read_input


def test_video_rows_are_colocated_in_one_file_after_load_and_merge(spark, lake):
    table = lake.clean_table("current", "region")
    initial = [
        row
        for day in range(10, 22)
        for row in make_long_rows(100, trending_date=f"24.{day}.01")
    ]
    resent = make_long_rows(101, trending_date="24.10.01", arrived_at=utc_timestamp(25))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for write, rows in [
            (load_current_statistics, initial),
            (merge_resent_statistics, resent),
        ]:
            write(make_input_df(spark, "raw_statistics", rows), table)
            assert (
                get_file_inventory(spark, table).first().byte_count
                < 2 * 100 * TEXT_BYTES
            )
    outcomes_df = read_table(spark, table).groupBy("outcome").count()
    assert_same_rows(outcomes_df, [("kept", 1100), ("updated", 100), ("inserted", 1)])


def test_load_and_merge_avoid_sampling_scans(spark, lake, tmp_path):
    table = lake.clean_table("current", "region")
    initial = [
        make_statistics_row(video_id=str(n), region=region)
        for n in range(200)
        for region in ("ca", "gb")
    ]
    resent = [
        make_statistics_row(video_id=str(n), arrived_at=utc_timestamp(25))
        for n in range(10)
    ]
    tables = {"raw_statistics": initial, "resent_statistics": resent}
    data_dir = odd_data.write_tables(tmp_path, tables)
    with measured(spark) as load_metrics:
        load_current_statistics(read_input(spark, data_dir, "raw_statistics"), table)
    with measured(spark) as merge_metrics:
        merge_resent_statistics(read_input(spark, data_dir, "resent_statistics"), table)
    # The merge reads the affected region partition, then reads its staged copy to publish it.
    stored_count = staged_count = len(initial) // 2
    assert merge_metrics["read_rows"] == stored_count + staged_count + 2 * len(resent)
    assert load_metrics["read_rows"] == 2 * len(initial)


def test_merge_handles_nulls_ties_and_duplicates(spark, lake):
    def make_batch_df(*rows):
        columns = ("video_id", "arrived_at", "views")
        return make_input_df(
            spark,
            "raw_statistics",
            [make_statistics_row(**dict(zip(columns, row))) for row in rows],
        )

    table = lake.clean_table("current", "region")
    early = utc_timestamp(6)
    late = utc_timestamp(7)
    initial = [
        ("tie", early, 1),
        ("later", early, 1),
        ("timeless", None, 1),
        (None, early, 1),
    ]
    resent = [
        ("tie", early, 2),
        ("later", late, None),
        ("later", early, 9),
        ("timeless", late, 2),
    ]
    resent += [("new", early, None), ("new", early, 3), (None, late, 2)]
    load_current_statistics(make_batch_df(*initial, *initial), table)
    for batch in (resent + resent, []):
        merge_resent_statistics(make_batch_df(*batch), table)
    expected = [("tie", 1, "kept"), ("timeless", 1, "kept")]
    expected += [("later", None, "updated"), ("new", 3, "inserted")]
    assert_same_rows(
        read_table(spark, table).select("video_id", "views", "outcome"), expected
    )
