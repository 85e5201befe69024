"""Test the storage and catalog state produced by batch jobs, including after reruns.

The inline rows and malformed documents are synthetic test data.
"""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import plain_python as plain
from tests.support import (
    Stop,
    assert_same_rows,
    make_statistics_row,
    data_files,
    make_input_df,
    utc_timestamp,
    partitions,
    run_sql,
    stop,
    read_table_rows,
    make_category_object,
)
from trendlake.catalog import read_table
from trendlake.plans import categories, crawl, feeds, reloads, whole_lake
from trendlake.plans.analytics import refresh_regions, run_analytics_job
from trendlake.plans.dashboard import run_dashboard_job
from trendlake.plans.landing import land_files
from trendlake.plans.quarantine import run_quarantine_job
from trendlake.plans.reconciliation import reconcile_row_counts
from trendlake.plans.statistics import run_statistics_job
from trendlake.plans.upkeep import compact_small_files
from trendlake.plans.wide_categories import run_wide_category_job
from trendlake.reports import creators, dashboard
from trendlake.reports.audits import find_duplicate_files
from trendlake.reports.lookups import preview_table
from trendlake.schemas import CLEAN_COLUMNS, DEFAULT_REGIONS, REGIONS
from trendlake.sources.inputs import read_input, read_statistics_and_categories
from trendlake.sql_text import get_standalone_sql


def test_landing_copies_files_idempotently_and_reports_them(spark, lake, data_dir):
    folders = {
        f"{code.upper()}videos.csv": f"raw_statistics/region={code}/"
        for code in REGIONS
    }
    expected = []
    for file in read_table_rows(data_dir, "download_files"):
        name = file["file_path"].split("/")[-1]
        content = file["content"]
        folder = (
            "raw_statistics_reference_data/"
            if name.endswith(".json")
            else folders.get(name)
        )
        if folder:
            digest = hashlib.sha256(content).hexdigest()
            expected.append((file["file_path"], folder, len(content), digest))

    for _ in range(2):
        report_df = land_files(
            read_input(spark, data_dir, "download_files"), lake.raw_zone
        )
    assert_same_rows(report_df, expected)
    raw_dir = Path(lake.raw_zone.removeprefix("file:"))
    digests = [
        hashlib.sha256((raw_dir / path).read_bytes())
        for path in data_files(lake.raw_zone)
    ]
    assert sorted(digest.hexdigest() for digest in digests) == sorted(
        row[3] for row in expected
    )


def test_cleaning_returns_same_rows_with_and_without_raw_table(spark, lake, odd_dir):
    files_df = read_input(spark, odd_dir, "download_files")
    expected = plain.read_csv_statistics(odd_dir, ["ca", "ru"])
    land_files(files_df, lake.raw_zone)
    run_statistics_job(spark, lake.raw_statistics, lake.clean_statistics, ["CA", "ru"])
    assert_same_rows(read_table(spark, lake.clean_statistics), expected)

    crawl.crawl_statistics(files_df, lake.raw_statistics)
    run_statistics_job(spark, lake.raw_statistics, lake.clean_statistics, ["CA", "ru"])
    assert_same_rows(read_table(spark, lake.clean_statistics), expected)
    assert partitions(spark, lake.clean_statistics) == {"region=ca", "region=ru"}


def test_crawl_infers_string_when_types_conflict_across_regions(spark, lake):
    def make_download(name, first_value):
        header = ",".join(f"c{n}" for n in range(16))
        return (
            name,
            utc_timestamp(1),
            None,
            f"{header}\n{first_value},7,true{',x' * 13}\n".encode(),
        )

    downloads = [
        make_download("CAvideos.csv", "1"),
        make_download("USvideos.csv", "false"),
    ]
    files_df = make_input_df(spark, "download_files", downloads)
    land_files(files_df, lake.raw_zone)
    crawl.crawl_statistics(files_df, lake.raw_statistics)
    stored_df = read_table(spark, lake.raw_statistics).select(
        "c0", "c1", "c2", "region"
    )
    assert_same_rows(stored_df, [("1", 7, True, "ca"), ("false", 7, True, "us")])


def test_crawled_document_items_are_queryable(spark, lake):
    uploads = [
        make_category_object(
            "number.json", '{"items": [{"id": 1, "snippet": {"title": "One"}}]}'
        ),
        make_category_object("text.json", '{"items": [{"id": "x"}]}'),
        make_category_object("cut.json", "["),
    ]
    objects_df = make_input_df(spark, "category_objects", uploads)
    table = lake.raw_table("documents")
    crawl.crawl_documents(objects_df, table)
    items_df = (
        read_table(spark, table).select(F.inline("items")).select("id", "snippet.title")
    )
    assert_same_rows(items_df, [("1", "One"), ("x", None)])


def test_interrupted_lake_build_can_be_rerun(spark, lake, odd_dir, monkeypatch):
    files_df = read_input(spark, odd_dir, "download_files")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(whole_lake, "run_analytics_job", stop)
        whole_lake.run_lake_build(files_df, lake)
    whole_lake.run_lake_build(files_df, lake)

    documents = plain.read_downloaded_documents(odd_dir)
    items = [
        row for document in documents for row in plain.extract_category_rows(document)
    ]
    assert_same_rows(read_table(spark, lake.clean_categories), items)
    statistics = plain.read_csv_statistics(odd_dir, DEFAULT_REGIONS)
    assert_same_rows(read_table(spark, lake.clean_statistics), statistics)
    uninterrupted_df = whole_lake.build_lake(spark, odd_dir)
    assert_same_rows(
        read_table(spark, lake.analytics).select(uninterrupted_df.columns),
        uninterrupted_df,
    )
    assert not read_table(spark, lake.raw_statistics).isEmpty()
    assert (
        not read_table(spark, lake.raw_categories).select(F.inline("items")).isEmpty()
    )


def test_every_csv_record_is_either_accepted_or_quarantined(spark, lake, odd_dir):
    quarantine = lake.raw_table("quarantine", "region")
    files_df = read_input(spark, odd_dir, "download_files")
    run_quarantine_job(files_df, lake.clean_statistics, quarantine)
    counts = [
        read_table(spark, table).count()
        for table in (lake.clean_statistics, quarantine)
    ]
    assert sum(counts) == sum(
        len(records[1:]) for _, _, records in plain.read_csv_files(odd_dir)
    )


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_empty_documents_leave_category_table_unchanged(spark, lake, mode):
    valid_object = make_category_object("old.json", '{"items": [{"id": "1"}]}')
    empty_objects = [
        make_category_object(f"{n}.json", '{"items": []}', utc_timestamp(2, 0, n))
        for n in range(40)
    ]
    table = lake.clean_categories
    categories.run_category_job(
        make_input_df(spark, "category_objects", [valid_object, *empty_objects]),
        table,
        mode,
    )
    files_before = data_files(table.location)
    status_df = categories.run_category_job(
        make_input_df(spark, "category_objects", empty_objects), table, mode
    )
    assert_same_rows(status_df.select("status", "reason"), [("empty", "no_items")] * 40)
    assert_same_rows(read_table(spark, table).select("id"), [("1",)])
    assert data_files(table.location) == files_before


def test_notifications_and_backfill_together_load_every_document(spark, lake, odd_dir):
    events_df = read_input(spark, odd_dir, "arrival_events")
    objects_df = read_input(spark, odd_dir, "category_objects")
    categories.run_notification_job(events_df, objects_df, lake.clean_categories)
    backfilled_df = categories.run_backfill_job(
        events_df, objects_df, lake.clean_categories
    )

    deliveries = read_table_rows(odd_dir, "arrival_events")
    notification_counts = Counter(
        location
        for event in deliveries
        for location in plain.extract_object_locations(event)
    )
    load_counts = {
        row["object_key"]: notification_counts["raw", row["object_key"]]
        for row in plain.read_category_objects(odd_dir)
    }
    keys = [row["object_key"] for row in plain.documents(odd_dir)]
    unannounced_keys = [key for key in keys if not load_counts[key]]
    assert_same_rows(
        backfilled_df.select("object_key"), [(key,) for key in unannounced_keys]
    )
    load_counts |= dict.fromkeys(unannounced_keys, 1)
    expected = [
        item
        for row in plain.read_category_objects(odd_dir)
        for item in plain.extract_category_rows(row["document"])
        * load_counts[row["object_key"]]
    ]
    assert_same_rows(read_table(spark, lake.clean_categories), expected)
    assert categories.run_backfill_job(
        events_df, objects_df, lake.clean_categories
    ).isEmpty()
    assert_same_rows(read_table(spark, lake.clean_categories), expected)


def test_interrupted_backfill_recovers_and_loads_later_uploads(
    spark, lake, monkeypatch
):
    def run_backfill(count):
        uploads = [
            make_category_object(f"{n}.json", f'{{"items": [{{"id": {n}}}]}}')
            for n in range(count)
        ]
        events_df = make_input_df(spark, "arrival_events", [])
        objects_df = make_input_df(spark, "category_objects", uploads)
        return categories.run_backfill_job(
            events_df, objects_df, lake.clean_categories
        ).count()

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(categories, "append_once", stop)
        run_backfill(1)
    assert [run_backfill(count) for count in (2, 2, 3)] == [2, 0, 1]
    loaded_df = read_table(spark, lake.clean_categories).select("id")
    assert_same_rows(loaded_df, [("0",), ("1",), ("2",)])


def test_type_mismatch_fails_only_the_affected_document(spark, lake):
    table = lake.clean_table("wide")
    failures_table = lake.clean_table("failures")
    for values in (["1"], ["2", '"three"', "null"]):
        uploads = [
            make_category_object(f"{value}.json", f'{{"items": [{{"n": {value}}}]}}')
            for value in values
        ]
        run_wide_category_job(
            make_input_df(spark, "category_objects", uploads),
            table,
            "append",
            failures_table,
        )
    assert_same_rows(read_table(spark, table).select("n"), [(1,), (2,), (None,)])
    error = "n is stored as bigint and cannot be string"
    assert_same_rows(
        read_table(spark, failures_table), [(uploads[1]["object_key"], error)]
    )


def test_wide_table_schema_evolves_and_failed_documents_are_recorded(spark, lake):
    table = lake.clean_table("wide")
    failures_table = lake.clean_table("failures")
    batches = [
        [
            make_category_object("a.json", '{"items": [{"id": "x", "s": {"N": 1}}]}'),
            make_category_object("cut.json", "{"),
        ],
        [
            make_category_object(
                "b.json",
                '{"items": [{"id": 2, "fresh": true, "half \\ud800": "\\udc00"}]}',
            ),
            make_category_object(
                "clash.json", '{"items": [{"a": {"b": 1}}, {"a_b": 2}]}'
            ),
        ],
    ]
    for batch in batches:
        run_wide_category_job(
            make_input_df(spark, "category_objects", batch),
            table,
            "append",
            failures_table,
        )
    stored_df = read_table(spark, table).select("id", "s_n", "fresh")
    assert_same_rows(stored_df, [("x", 1, None), ("2", None, True)])
    errors = [
        (batches[0][1]["object_key"], "the body is not JSON"),
        (batches[1][1]["object_key"], "several fields flatten to a_b"),
    ]
    assert_same_rows(read_table(spark, failures_table), errors)


def test_feed_stores_mixed_types_as_structs_and_drops_all_null_fields(spark, lake):
    texts = ['{"n": 1, "t": "a", "never": null}', '{"n": "2"}', "{}"]
    lines = [
        ("feed.json", line_no, utc_timestamp(1), text)
        for line_no, text in enumerate(texts)
    ]
    table = lake.clean_table("feed")
    feeds.store_typed_records(
        make_input_df(spark, "statistics_json_lines", lines),
        table,
        without_null_fields=True,
    )
    stored_df = read_table(spark, table)
    assert "never" not in stored_df.columns
    expected = [(1, None, "a"), (None, "2", None), (None, None, None)]
    assert_same_rows(stored_df.select("n.long", "n.string", "t"), expected)


def test_refresh_drops_stale_partitions_and_preserves_other_regions(
    spark, lake, odd_dir
):
    statistics_df, categories_df = read_statistics_and_categories(spark, odd_dir)
    table = lake.analytics
    run_analytics_job(statistics_df, categories_df, table)
    assert "region=gb/category_id=2" in partitions(spark, table)
    ca_files_before = data_files(f"{table.location}/region=ca")

    resent_df = read_input(spark, odd_dir, "resent_statistics")
    assert refresh_regions(resent_df, categories_df, table) == ["gb"]
    first_run_rows = read_table(spark, table).collect()
    refresh_regions(resent_df, categories_df, table)
    assert_same_rows(read_table(spark, table), first_run_rows)
    folders = {path.rpartition("/")[0] for path in data_files(table.location)}
    assert partitions(spark, table) == folders
    assert (
        "region=gb/category_id=2" not in folders
        and "region=gb/category_id=9" in folders
    )
    assert data_files(f"{table.location}/region=ca") == ca_files_before


def test_merging_resent_statistics_is_idempotent(spark, lake, odd_dir):
    table = lake.clean_table("current", "region")
    resent_df = read_input(spark, odd_dir, "resent_statistics")
    reloads.load_current_statistics(read_input(spark, odd_dir, "raw_statistics"), table)
    ca_files_before = data_files(f"{table.location}/region=ca")
    reloads.merge_resent_statistics(resent_df, table)
    first_run_rows = read_table(spark, table).collect()
    reloads.merge_resent_statistics(resent_df, table)
    assert_same_rows(read_table(spark, table), first_run_rows)
    assert data_files(f"{table.location}/region=ca") == ca_files_before


def test_country_categories_do_not_depend_on_batch_order_or_replays(
    spark, lake, odd_dir
):
    table = lake.clean_table("country_categories", "country")
    objects_df = read_input(spark, odd_dir, "category_objects")
    is_new = F.col("modified_at") >= utc_timestamp(4)
    for batch_df in (
        objects_df.filter(is_new),
        objects_df.filter(~is_new),
        objects_df.filter(~is_new),
    ):
        categories.merge_country_categories(batch_df, table)
    latest = {
        observation[:2]: observation for observation in plain.read_observations(odd_dir)
    }
    columns = ("country", "category_id", "title", "object_key", "modified_at")
    assert_same_rows(read_table(spark, table).select(*columns), latest.values())


def test_each_dashboard_table_matches_its_report(spark, lake, odd_dir):
    for table in run_dashboard_job(
        *read_statistics_and_categories(spark, odd_dir), lake
    ):
        report = getattr(dashboard, table.name, None) or getattr(creators, table.name)
        assert_same_rows(
            read_table(spark, table),
            run_sql(odd_dir, get_standalone_sql(report)).fetchall(),
        )


def test_missing_and_duplicate_rows_do_not_cancel_out_in_reconciliation(spark):
    def make_statistics_df(*category_ids):
        return make_input_df(
            spark,
            "raw_statistics",
            [make_statistics_row(category_id=n) for n in category_ids],
        )

    categories_df = spark.createDataFrame(
        [("1", "One"), ("2", None)], "id string, snippet_title string"
    )
    raw_df = make_statistics_df(1, 2, 9, None)
    assert_same_rows(
        reconcile_row_counts(raw_df, raw_df, make_statistics_df(1, 2), categories_df),
        [("ca", 4, 4, 2, 1, 1, 0)],
    )
    assert_same_rows(
        reconcile_row_counts(raw_df, raw_df, make_statistics_df(1, 1), categories_df),
        [("ca", 4, 4, 2, 1, 1, 2)],
    )


def test_duplicate_files_must_have_same_multiset_of_rows(spark):
    row_a = {"views": 1, "likes": None}
    row_b = {"views": 2}
    swapped_row = {"views": None, "likes": 1}
    files = {
        "z": [row_a, row_b],
        "y": [row_b, row_a],
        "x": [row_a, row_b, row_b],
        "w": [swapped_row, row_b],
    }
    rows = [
        make_statistics_row(
            source_file=name, arrived_at=utc_timestamp(day), **overrides
        )
        for day, name in enumerate(files, start=1)
        for overrides in files[name]
    ]
    duplicates_df = find_duplicate_files(make_input_df(spark, "raw_statistics", rows))
    assert_same_rows(duplicates_df, [("y", utc_timestamp(2), 2, "z", utc_timestamp(1))])


def test_compaction_merges_daily_files_into_one_per_region(spark, data_dir):
    expected_sql = """
        SELECT region, count(DISTINCT epoch_us(arrived_at) // 86400000000), 1, count(*),
            coalesce(sum(views), 0)
        FROM raw_statistics GROUP BY region"""
    report_df = compact_small_files(spark, data_dir)
    assert_same_rows(
        report_df.drop("bytes_before"), run_sql(data_dir, expected_sql).fetchall()
    )


def test_preview_returns_up_to_ten_stored_rows(spark, data_dir):
    stored_rows = read_table_rows(data_dir, "raw_statistics")
    preview_counts = Counter(map(tuple, preview_table(spark, data_dir).collect()))
    assert preview_counts.total() == min(10, len(stored_rows))
    assert preview_counts <= Counter(
        tuple(map(row.get, CLEAN_COLUMNS)) for row in stored_rows
    )
