"""End-to-end CLI tests using synthetic downloads on the local filesystem."""

import json
import uuid

import pytest

from tests.odd_data import csv_line, make_notification, write_table
from tests.support import assert_same_rows, make_statistics_row, utc_timestamp
from trendlake import cli
from trendlake.schemas import STATISTICS_COLUMNS


def write_statistics_csv(path, *row_overrides, charset="utf-8"):
    rows = [
        [str(make_statistics_row(**overrides)[name]) for name in STATISTICS_COLUMNS]
        for overrides in row_overrides
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "\r\n".join(map(csv_line, [STATISTICS_COLUMNS, *rows])).encode(charset)
    )


@pytest.fixture
def downloads(tmp_path):
    download_dir = tmp_path / "down loads+1"
    write_statistics_csv(
        download_dir / "day 1" / "CAvideos.csv",
        {"views": 5},
        {"views": 7, "category_id": 99},
    )
    write_statistics_csv(
        download_dir / "day 1" / "RUvideos.csv",
        {"title": "Привет"},
        charset="windows-1251",
    )
    document = {"items": [{"id": "1", "snippet": {"title": "Film"}}]}
    for country in ("CA", "RU"):
        (download_dir / f"{country}_category_id.json").write_text(
            json.dumps(document, indent=1)
        )
    (download_dir / "cut.json").write_text('{"items": [')
    (download_dir / "notes.txt").write_text("not for the lake")
    return download_dir


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses unique database names per call to simulate a new session."""

    def run_cli(*args):
        prefix = f"cli_{uuid.uuid4().hex}"
        database_args = [
            f"--{zone}-database={prefix}_{zone}"
            for zone in ("raw", "clean", "analytics")
        ]
        args = [str(arg).replace("trending_", f"{prefix}_") for arg in args]
        argv = ["--lake", str(tmp_path / "my lake"), *database_args, *args]
        return cli.run_command(spark, cli.build_parser().parse_args(argv))

    return run_cli


def test_build_creates_queryable_lake(run, downloads):
    run("build", downloads, "--regions", "ca", "ru", "--charset", "ru", "windows-1251")
    assert_same_rows(run("top-videos", "RU"), [("Привет", 1000, "Film")])
    expected_counts = [("ca", 2, 2, 1, 0, 1, 0), ("ru", 1, 1, 1, 0, 0, 0)]
    assert_same_rows(run("reconcile", "--regions", "ca", "ru"), expected_counts)
    trend_df = run("report", "engagement_trend").select("region", "total_likes")
    assert_same_rows(trend_df, [("ca", 200), ("ru", 100)])

    cross_zone_query = """
        SELECT chart.views, category.snippet_title
        FROM "trending_raw"."raw_statistics" AS chart
        JOIN "trending_clean"."cleaned_statistics_reference_data" AS category
            ON chart.category_id = category.id
        WHERE chart.region = 'ca'"""
    assert_same_rows(run("sql", cross_zone_query), [(5, "Film")] * 2)

    run("dashboard")
    statement = "SELECT region, category, total_views FROM trending_analytics.category_popularity"
    assert_same_rows(run("sql", statement), [("ca", "Film", 5), ("ru", "Film", 1000)])


def test_export_selects_requested_columns_and_drops_all_null_columns(
    spark, run, tmp_path
):
    write_statistics_csv(tmp_path / "downloads" / "CAvideos.csv", {"tags": ""})
    run("build", tmp_path / "downloads")
    run("export", "--columns", "views", "tags", "unknown", "--without-null-columns")
    exported_df = spark.read.parquet(
        str(tmp_path / "my lake" / "clean" / "statistics_export")
    )
    assert [row.asDict() for row in exported_df.collect()] == [
        {"views": 1000, "region": "ca"}
    ]


def test_jobs_can_run_individually(run, downloads):
    profile_df = run("profile-downloads", downloads).filter("column_name = 'views'")
    types_df = profile_df.select("region", "inferred_type")
    assert_same_rows(types_df, [("ca", "bigint"), ("ru", "bigint")])
    assert "day 1/CAvideos.csv" in [
        row.file_path for row in run("land", downloads).collect()
    ]
    assert (
        run("crawl-categories")
        .filter("field_path = 'items[].id'")
        .first()
        .document_count
        == 2
    )
    status_df = run("clean-categories").select("status")
    assert_same_rows(status_df, [("written",), ("written",), ("empty",)])

    for _ in range(2):
        run("clean-statistics", "--mode", "append")
    assert_same_rows(
        run("compact", "clean").select("region", "file_count"), [("ca", 2)]
    )
    run("analytics")
    analytics_df = run(
        "sql", "SELECT views, snippet_title FROM trending_analytics.final_analytics"
    )
    assert_same_rows(analytics_df, [(5, "Film")] * 2)


def test_reports_malformed_records_and_documents(run, downloads):
    write_statistics_csv(downloads / "USvideos.csv", {}, {"likes": "many"})
    quarantined_df = run("quarantine", downloads).select(
        "file_path", "record_no", "bad_column"
    )
    assert_same_rows(quarantined_df, [("USvideos.csv", 2, "likes")])

    run("land", downloads)
    for run_count in (1, 2):
        errors_df = run("flatten-categories", "append").select("error")
        assert_same_rows(errors_df, [("the body is not JSON",)] * run_count)


def test_follow_commands_process_only_new_files(run, downloads):
    for day in (2, 3):
        write_statistics_csv(downloads / f"day {day}" / "CAvideos.csv", {"views": day})
        run("land", downloads)
        run("follow-statistics")
        run("follow-categories")
        assert all(
            0 < row.file_count < row.byte_count
            for row in run("compact", "clean").collect()
        )
    assert_same_rows(run("top-videos", "ca").select("views"), [(5,), (3,), (2,)])
    assert (
        run("sql", "FROM trending_clean.cleaned_statistics_reference_data").count() == 2
    )


def test_update_ingests_new_files_and_regions(run, downloads):
    run("land", downloads, "--charset", "ru", "windows-1251")
    run("update")
    write_statistics_csv(downloads / "day 2" / "CAvideos.csv", {"views": 2})
    run("land", downloads, "--charset", "ru", "windows-1251")
    run("update", "--regions", "ca", "ru")
    analytics_df = run(
        "sql", "SELECT title, views FROM trending_analytics.final_analytics"
    )
    assert_same_rows(analytics_df, [("A title", 5), ("A title", 2), ("Привет", 1000)])
    run("refresh-raw")
    assert run("sql", "FROM trending_raw.raw_statistics").count() == 4


def test_empty_and_hidden_files_are_ingested_with_status(run, tmp_path):
    contents = {
        "empty.json": "",
        "_x.json": "{}",
        ".a/b %41+.json": "[]",
        "GBvideos.csv": "",
    }
    download_dir = tmp_path / "downloads"
    write_statistics_csv(download_dir / "_old" / "USvideos.csv", {})
    (download_dir / ".a").mkdir()
    for name, text in contents.items():
        (download_dir / name).write_text(text)
    landed_paths = [row.file_path for row in run("land", download_dir).collect()]
    assert sorted(landed_paths) == sorted([*contents, "_old/USvideos.csv"])
    expected_reasons = [("unparsable",), ("wrong_shape",), ("wrong_shape",)]
    assert_same_rows(run("clean-categories").select("reason"), expected_reasons)


def test_json_statistics_are_discovered_recursively(run, tmp_path):
    paths = ["region=ca/a.json", "region=ca/x/y/b.json", "z/region=us/c.json"]
    for views, path in enumerate(paths):
        file = tmp_path / "my lake" / "raw" / "raw_statistics" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps({"views": views}))
    run("clean-statistics", "--format", "json")
    clean_df = run("sql", "SELECT views, region FROM trending_clean.raw_statistics")
    assert_same_rows(clean_df, [(0, "ca"), (1, "ca"), (2, "us")])


def test_loads_only_documents_referenced_by_event_notifications(run, tmp_path):
    category_dir = tmp_path / "my lake" / "raw" / "raw_statistics_reference_data"
    category_dir.mkdir(parents=True)
    for name in ("a b=+", "other"):
        (category_dir / f"{name}.json").write_text(
            json.dumps({"items": [{"id": name}]})
        )
    payload = make_notification(f"{category_dir.name}/a+b%3D%2B.json", "gone.json")
    events = [{"event_id": 1, "event_time": utc_timestamp(1), "payload": payload}]
    write_table(tmp_path / "events.parquet", "arrival_events", events)

    status_df = run("load-announced", tmp_path / "events.parquet", "raw")
    assert_same_rows(
        status_df.select("record_no", "status"), [(1, "written"), (2, "failed")]
    )
    loaded_df = run(
        "sql", "SELECT id FROM trending_clean.cleaned_statistics_reference_data"
    )
    assert_same_rows(loaded_df, [("a b=+",)])
