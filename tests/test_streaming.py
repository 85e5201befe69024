"""Streaming results match batch results regardless of batching, input order and restarts."""

import json
import random
import re
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests import odd_data
from tests import plain_python as plain
from tests.support import (
    Stop,
    assert_same_rows,
    make_statistics_row,
    data_files,
    partitions,
    run_sql,
    stop,
    read_table_rows,
    make_category_object,
)
from trendlake.catalog import read_table
from trendlake.schemas import (
    CATEGORY_COLUMNS,
    CLEAN_COLUMNS,
    DEFAULT_REGIONS,
    INPUT_SCHEMAS,
)
from trendlake.sinks import merge
from trendlake.sinks.tables import append_rows
from trendlake.sources.inputs import build_file_stream_reader, read_input, stream_input
from trendlake.sql_text import get_standalone_sql
from trendlake.streaming import categories, live_tables, statistics, whole_lake
from trendlake.streaming.runs import StreamRun

DECEMBER = datetime(2023, 12, 15, tzinfo=UTC)
JANUARY = datetime(2024, 1, 15, tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


@pytest.fixture
def deliver(spark, lake, odd_dir, tmp_path, monkeypatch):
    """Feed a table to a stream in three shuffled files, with a restart after each.

    The second batch is replayed to simulate a failure between its write and checkpoint commit.
    """
    monkeypatch.setattr(merge, "PERIOD_SECONDS", 1)
    input_dir = tmp_path / "inbox"
    run_config = StreamRun(str(tmp_path / "progress"))

    def feed_stream(table_name, start_stream, *args):
        def restart_stream():
            stream_df = build_file_stream_reader(
                spark, INPUT_SCHEMAS[table_name]
            ).parquet(str(input_dir))
            start_stream(stream_df, *args, run_config).awaitTermination()

        rows = read_table_rows(odd_dir, table_name)
        random.Random(0).shuffle(rows)
        for batch_id in range(3):
            odd_data.write_table(
                input_dir / f"{batch_id}.parquet", table_name, rows[batch_id::3]
            )
            restart_stream()
            if batch_id == 1:
                for commit_file in Path(run_config.progress_folder, "commits").glob(
                    "*1*"
                ):
                    commit_file.unlink()
                restart_stream()
        files_before = data_files(lake.root)
        restart_stream()
        assert data_files(lake.root) == files_before

    return feed_stream


def assert_table_matches_query(spark, table, query, data_dir):
    expected = run_sql(data_dir, get_standalone_sql(query))
    assert_same_rows(
        read_table(spark, table).select(expected.columns), expected.fetchall()
    )


def test_deduplicates_across_batches(spark, lake, odd_dir, deliver):
    table = lake.clean_table("distinct_statistics", "region", "chart_month")
    deliver("raw_statistics", statistics.start_deduplication, table)
    assert_table_matches_query(
        spark, table, statistics.stream_dedupe_snapshots, odd_dir
    )


def test_incremental_runs_clean_each_file_once(spark, lake, odd_dir, deliver):
    table = lake.clean_statistics
    run_numbers = iter(range(1, 6))

    def start_stream(stream_df, run_config):
        return statistics.start_incremental_cleaning(
            stream_df, table, run_config, next(run_numbers)
        )

    deliver("raw_statistics", start_stream)
    expected = run_sql(
        odd_dir, get_standalone_sql(statistics.incremental_statistics)
    ).select(*CLEAN_COLUMNS)
    actual_df = read_table(spark, table)
    assert_same_rows(actual_df.select(*CLEAN_COLUMNS), expected.fetchall())
    assert_same_rows(actual_df.select("run_no").distinct(), [(1,), (2,), (4,)])
    assert partitions(spark, table) == {
        path.split("/")[0] for path in data_files(table.location)
    }


def test_late_rows_update_earlier_daily_aggregates(spark, lake, odd_dir, deliver):
    table = lake.analytics_table("daily_engagement", "chart_month")
    deliver("raw_statistics", live_tables.start_daily_engagement, table)
    assert_table_matches_query(
        spark, table, live_tables.stream_daily_engagement, odd_dir
    )


def test_late_rows_never_replace_newer_counters(spark, lake, odd_dir, deliver):
    table = lake.analytics_table("video_state", merge.COHORT_COLUMN)
    deliver("raw_statistics", live_tables.start_video_state, table)
    assert_table_matches_query(spark, table, live_tables.stream_video_state, odd_dir)


def test_creator_ranking_counts_each_video_peak_once(spark, lake, odd_dir, deliver):
    peaks_table = lake.analytics_table("peaks", merge.COHORT_COLUMN)
    ranking_table = lake.analytics_table("ranking", "region")
    deliver(
        "raw_statistics", live_tables.start_creator_ranking, peaks_table, ranking_table
    )
    assert_table_matches_query(
        spark, ranking_table, live_tables.stream_top_creators, odd_dir
    )


def test_each_document_is_cleaned_once(spark, lake, odd_dir, deliver):
    table = lake.clean_categories
    deliver("category_objects", categories.start_category_stream, table)
    documents = [row["document"] for row in plain.documents(odd_dir)]
    expected = [
        item for document in documents for item in plain.extract_category_rows(document)
    ]
    assert_same_rows(read_table(spark, table).select(*CATEGORY_COLUMNS), expected)


def test_ignores_events_redelivered_in_later_batches(spark, lake, odd_dir, deliver):
    table, log_table = (
        lake.clean_table(name, "batch_id") for name in ("categories", "loads")
    )
    objects_df = read_input(spark, odd_dir, "category_objects")
    deliver(
        "arrival_events",
        categories.start_notification_stream,
        objects_df,
        table,
        log_table,
    )

    documents = {
        ("raw", row["object_key"]): row["document"]
        for row in plain.read_category_objects(odd_dir)
    }
    events = {
        event["event_id"]: event for event in read_table_rows(odd_dir, "arrival_events")
    }
    locations = [
        location
        for event in events.values()
        for location in plain.extract_object_locations(event)
    ]
    loaded = [documents[location] for location in locations if location in documents]
    expected = [
        item for document in loaded for item in plain.extract_category_rows(document)
    ]
    assert_same_rows(read_table(spark, table).select(*CATEGORY_COLUMNS), expected)
    assert read_table(spark, log_table).count() == len(loaded)


def test_stream_and_batch_can_share_table_unless_it_has_streaming_metadata(
    spark, lake, odd_dir
):
    batch_df = read_input(spark, odd_dir, "arrival_events")
    stream_df = stream_input(spark, odd_dir, "arrival_events")
    shared_table = lake.clean_table("shared")
    file_sink_table = lake.clean_table("logged")
    append_rows(batch_df, shared_table)
    StreamRun(lake.progress_folder("events")).append_to(
        stream_df, shared_table
    ).awaitTermination()
    append_rows(batch_df, shared_table)
    assert_same_rows(read_table(spark, shared_table), batch_df.collect() * 3)

    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        file_sink_table.location, checkpointLocation=lake.progress_folder("log")
    ).awaitTermination()
    with pytest.raises(ValueError, match="Only its stream"):
        append_rows(batch_df, file_sink_table)


@pytest.mark.parametrize("ranked", [False, True])
def test_single_row_batch_reads_and_rewrites_one_partition(
    spark, lake, tmp_path, ranked
):
    table = lake.analytics_table("state", merge.COHORT_COLUMN)
    ranking_table = lake.analytics_table("ranking", "region")

    def process_batch(file_name, rows):
        odd_data.write_table(tmp_path / file_name, "raw_statistics", rows)
        stream_df = build_file_stream_reader(
            spark, INPUT_SCHEMAS["raw_statistics"]
        ).parquet(str(tmp_path))
        start_stream = (
            live_tables.start_creator_ranking
            if ranked
            else live_tables.start_video_state
        )
        run_config = StreamRun(lake.progress_folder("state"))
        start_stream(
            stream_df, table, *[ranking_table] * ranked, run_config
        ).awaitTermination()
        return data_files(table.location)

    files_before = process_batch(
        "a", [make_statistics_row(video_id=str(n), views=1) for n in range(500)]
    )
    target_cohort = (
        read_table(spark, table).filter("video_id = '7'").first()[merge.COHORT_COLUMN]
    )
    other_files = {
        path
        for path in files_before
        if not path.startswith(f"{merge.COHORT_COLUMN}={target_cohort}/")
    }
    for path in other_files:
        # Corrupt these files so that reading any other cohort partition fails.
        Path(table.location.removeprefix("file:"), path).write_text("not Parquet")
    files_after = process_batch("b", [make_statistics_row(video_id="7", views=9)])
    assert (
        len(other_files) >= 15
        and files_before.keys() & files_after.keys() == other_files
    )
    if ranked:
        totals_df = read_table(spark, ranking_table).select(
            "video_count", "total_views"
        )
        assert_same_rows(totals_df, [(500, 508)])


def rows_seen_before(data_dir, cutoff, regions):
    rows = read_table_rows(data_dir, "raw_statistics")
    files = {row["source_file"] for row in rows if row["arrived_at"] < cutoff}
    return [
        row for row in rows if row["source_file"] in files and row["region"] in regions
    ]


def test_compaction_between_loads_does_not_drop_or_duplicate_rows(spark, data_dir):
    expected = []
    for stage, cutoff in enumerate(
        [DECEMBER, JANUARY, JANUARY, MAX_TIMESTAMP, MAX_TIMESTAMP, MAX_TIMESTAMP],
        start=1,
    ):
        for region in DEFAULT_REGIONS:
            if rows := rows_seen_before(data_dir, cutoff, [region]):
                files = {row["source_file"] for row in rows}
                views = [row["views"] or 0 for row in rows]
                expected.append((stage, region, len(rows), len(files), sum(views)))
    actual = statistics.compact_between_loads(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(
        row.data_files == 1 and row.data_bytes > 0
        for row in actual
        if row.stage in (3, 5)
    )
    assert_same_rows(
        *([row[1:] for row in actual if row.stage == stage] for stage in (5, 6))
    )


def test_updates_backfill_new_categories_changed_titles_and_new_regions(
    spark, data_dir
):
    runs = [(DECEMBER, DEFAULT_REGIONS), (MAX_TIMESTAMP, DEFAULT_REGIONS)]
    runs.append((MAX_TIMESTAMP, [*DEFAULT_REGIONS, "de", "fr", "in"]))
    views_by_group = defaultdict(list)
    for run_no, (cutoff, regions) in enumerate(runs, start=1):
        titles_by_id = defaultdict(set)
        for document_row in (
            row for row in plain.documents(data_dir) if row["modified_at"] < cutoff
        ):
            for _, _, raw_id, _, title, _ in plain.extract_category_rows(
                document_row["document"]
            ):
                if re.fullmatch("[0-9]+", raw_id or ""):
                    titles_by_id[int(raw_id)] |= {title} - {None}
        for row in rows_seen_before(data_dir, cutoff, regions):
            if (category_id := row["category_id"]) in titles_by_id:
                category_name = min(titles_by_id[category_id], default=None)
                views_by_group[
                    run_no, row["region"], category_id, category_name
                ].append(row["views"] or 0)
    expected = [
        (*group, len(values), sum(values)) for group, values in views_by_group.items()
    ]
    assert_same_rows(whole_lake.replay_lake_updates(spark, data_dir), expected)


def test_updates_resume_after_failure_and_skip_writes_without_new_data(
    spark, lake, tmp_path, monkeypatch
):
    def write_inputs(day, titles_by_id):
        items = [
            {"id": category_id, "snippet": {"title": title}}
            for category_id, title in titles_by_id.items()
        ]
        rows_by_table = {
            "raw_statistics": [
                make_statistics_row(category_id=n, views=day) for n in (1, 2, 3)
            ],
            "category_objects": [
                make_category_object(f"{day}.json", json.dumps({"items": items}))
            ],
        }
        for name, rows in rows_by_table.items():
            odd_data.write_table(tmp_path / name / str(day), name, rows)

    def read_stream(name):
        return build_file_stream_reader(spark, INPUT_SCHEMAS[name]).parquet(
            str(tmp_path / name)
        )

    def run_update():
        statistics_df = read_stream("raw_statistics")
        objects_df = read_stream("category_objects")
        whole_lake.run_lake_update(lambda _: statistics_df, objects_df, lake, ["CA"])

    write_inputs(1, {1: "One", 2: "Two"})
    run_update()
    partition_files_before = data_files(
        f"{lake.analytics.location}/region=ca/category_id=1"
    )
    write_inputs(2, {2: "Deux", 3: "Three"})
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(whole_lake, "replace_partitions", stop)
        run_update()
    run_update()
    expected = [(name, day) for name in ("One", "Deux", "Three") for day in (1, 2)]
    assert_same_rows(
        read_table(spark, lake.analytics).select("snippet_title", "views"), expected
    )
    partition_files_after = data_files(
        f"{lake.analytics.location}/region=ca/category_id=1"
    )
    assert partition_files_before.items() < partition_files_after.items()
    lake_files_before = data_files(lake.root)
    run_update()
    assert data_files(lake.root) == lake_files_before
