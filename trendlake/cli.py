"""Run the lake's jobs and reports from the command line."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table, register_table
from trendlake.lake import Lake
from trendlake.operators.conform import drop_null_columns, select_present_columns
from trendlake.plans.analytics import run_analytics_job
from trendlake.plans.categories import run_category_job, run_notification_job
from trendlake.plans.crawl import crawl_documents, profile_csv_columns
from trendlake.plans.dashboard import DASHBOARD_TABLES, run_dashboard_job
from trendlake.plans.landing import land_files
from trendlake.plans.quarantine import run_quarantine_job
from trendlake.plans.raw_table import refresh_raw_table
from trendlake.plans.reconciliation import reconcile_row_counts
from trendlake.plans.statistics import run_statistics_job
from trendlake.plans.whole_lake import register_lake, run_lake_build
from trendlake.plans.wide_categories import run_wide_category_job
from trendlake.reports.lookups import get_most_viewed_rows
from trendlake.reports.registry import STATISTICS_REPORTS
from trendlake.schemas import DEFAULT_REGIONS, INPUT_SCHEMAS
from trendlake.session import build_session, scoped_settings
from trendlake.sinks.files import compact_table, export_single_files
from trendlake.sinks.tables import WRITE_MODES
from trendlake.sources.documents import read_documents, stream_documents
from trendlake.sources.downloads import read_download_folder
from trendlake.sources.raw_statistics import (
    FILE_READERS,
    read_statistics_csv,
    stream_statistics_csv,
)
from trendlake.storage import Folder
from trendlake.streaming.categories import start_category_stream
from trendlake.streaming.runs import StreamRun
from trendlake.streaming.statistics import start_csv_cleaning
from trendlake.streaming.whole_lake import run_lake_update

Options = argparse.Namespace


def build(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Land a download folder and rebuild the clean and analytics tables."""
    run_lake_build(_read_downloads(spark, options), lake, options.regions)


def land(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Copy a download folder's CSV files and category documents into the raw zone."""
    return land_files(_read_downloads(spark, options), lake.raw_zone)


def refresh_raw(spark: SparkSession, lake: Lake, _: Options) -> None:
    """Bring the raw statistics table, which SQL reads, up to date with the landed files."""
    refresh_raw_table(spark, lake.raw_statistics)


def profile_downloads(spark: SparkSession, _: Lake, options: Options) -> DataFrame:
    """Tell the names and types of the columns in a download folder's CSV files."""
    return profile_csv_columns(_read_downloads(spark, options))


def quarantine(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Sort a download folder's CSV records into accepted and faulty, and list the faulty ones."""
    accepted = lake.clean_table("accepted_statistics", "region")
    faulty = lake.raw_table("quarantine", "region")
    run_quarantine_job(_read_downloads(spark, options), accepted, faulty)
    return read_table(spark, faulty)


def crawl_categories(spark: SparkSession, lake: Lake, _: Options) -> DataFrame:
    """Discover the nested schema of the raw category documents and store them as a table."""
    documents = read_documents(spark, lake.raw_zone)
    return crawl_documents(documents, lake.raw_table("category_documents"))


def clean_statistics(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Turn the raw statistics into typed Parquet."""
    raw = lake.raw_statistics
    clean = lake.clean_statistics
    settings = {
        "job_name": options.job_name,
        "raw_format": options.format,
        "mode": options.mode,
    }
    run_statistics_job(spark, raw, clean, options.regions, **settings)


def clean_categories(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Turn the raw category documents into the clean category table."""
    documents = read_documents(spark, lake.raw_zone)
    return run_category_job(documents, lake.clean_categories, options.mode)


def flatten_categories(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Store every field of the raw category documents, and list the documents that failed."""
    table, failures = map(
        lake.clean_table, ["categories_all_fields", "category_failures"]
    )
    _register_if_stored(spark, table)
    run_wide_category_job(
        read_documents(spark, lake.raw_zone), table, options.mode, failures
    )
    return read_table(spark, failures)


def load_announced(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Load the raw category documents that a Parquet table of notifications names."""
    events = spark.read.schema(INPUT_SCHEMAS["arrival_events"]).parquet(options.events)
    objects = read_documents(spark, lake.raw_zone).withColumn(
        "bucket_name", F.lit(options.bucket)
    )
    return run_notification_job(events, objects, lake.clean_categories, options.mode)


def follow_statistics(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Clean the raw CSV files that no earlier run has handled."""
    run = StreamRun(lake.progress_folder("statistics"), options.interval)
    raw = lake.raw_statistics
    clean = lake.clean_statistics
    start_csv_cleaning(spark, raw, clean, run, options.regions).awaitTermination()


def follow_categories(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Clean the raw category documents that no earlier run has handled."""
    run = StreamRun(lake.progress_folder("categories"), options.interval)
    documents = stream_documents(spark, lake.raw_zone)
    start_category_stream(documents, lake.clean_categories, run).awaitTermination()


def update(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Bring the clean and analytics tables up to date with what has newly landed."""

    def arriving(region: str) -> DataFrame:
        return stream_statistics_csv(spark, lake.raw_statistics.location, [region])

    run_lake_update(
        arriving, stream_documents(spark, lake.raw_zone), lake, options.regions
    )


def analytics(spark: SparkSession, lake: Lake, _: Options) -> None:
    """Rebuild the analytics table from the clean zone."""
    run_analytics_job(*_read_clean_tables(spark, lake), lake.analytics)


def dashboard(spark: SparkSession, lake: Lake, _: Options) -> None:
    """Publish the dashboard's tables from the clean zone."""
    run_dashboard_job(*_read_clean_tables(spark, lake), lake)


def reconcile(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Account for every raw CSV record in the clean and analytics tables."""
    clean, categories = _read_clean_tables(spark, lake)
    raw = read_statistics_csv(spark, lake.raw_statistics.location, options.regions)
    return reconcile_row_counts(
        raw, clean, read_table(spark, lake.analytics), categories, options.regions
    )


def compact(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Merge a zone's small statistics files, and list what its partitions held before."""
    register_lake(spark, lake)
    tables = {"clean": lake.clean_statistics, "analytics": lake.analytics}
    return compact_table(spark, tables[options.zone])


def export(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Copy the clean statistics to the table statistics_export, as one file per region."""
    rows, _ = _read_clean_tables(spark, lake)
    if options.columns:
        rows = select_present_columns(
            rows, {name: name for name in [*options.columns, "region"]}
        )
    if options.without_null_columns:
        rows = drop_null_columns(rows)
    export_single_files(rows, lake.clean_table("statistics_export", "region"))


def top_videos(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """List a region's most-viewed chart rows with their category names."""
    return get_most_viewed_rows(
        *_read_clean_tables(spark, lake), options.region, options.limit
    )


def report(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Run a report or a model on the clean statistics."""
    statistics, _ = _read_clean_tables(spark, lake)
    return STATISTICS_REPORTS[options.name](statistics)


def sql(spark: SparkSession, lake: Lake, options: Options) -> DataFrame:
    """Run a Spark SQL statement on the lake's tables. Double quotes enclose names."""
    register_lake(spark, lake)
    for name in DASHBOARD_TABLES:
        _register_if_stored(spark, lake.analytics_table(name))
    with scoped_settings(spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}):
        return spark.sql(options.statement)


def _register_if_stored(spark: SparkSession, table: Table) -> None:
    """Make a table that an earlier session wrote known to this one, by its files' columns."""
    if Folder(spark, table.location).children():
        register_table(
            spark, table, spark.read.parquet(table.location, mergeSchema=True).schema
        )


def _read_downloads(spark: SparkSession, options: Options) -> DataFrame:
    return read_download_folder(spark, options.downloads, dict(options.charset))


def _read_clean_tables(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    register_lake(spark, lake)
    return read_table(spark, lake.clean_statistics), read_table(
        spark, lake.clean_categories
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per function above, described by its docstring."""
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lake's root folder or URI")
    parser.add_argument("--raw-database", default=Lake.raw_database)
    parser.add_argument("--clean-database", default=Lake.clean_database)
    parser.add_argument("--analytics-database", default=Lake.analytics_database)
    parser.add_argument("--job-name", default="trendlake")
    parser.add_argument(
        "--output", help="a new folder for the result; else 20 rows are shown"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, parents=shared)
        added.set_defaults(run=run)
        return added

    downloads, regions, interval = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    downloads.add_argument("downloads", help="the download folder")
    downloads.add_argument(
        "--charset",
        nargs=2,
        action="append",
        default=[],
        metavar=("REGION", "NAME"),
        help="the encoding of a region's CSV files, if it is not UTF-8",
    )
    regions.add_argument("--regions", nargs="+", default=DEFAULT_REGIONS)
    interval.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )

    command(build, downloads, regions)
    command(land, downloads)
    command(refresh_raw)
    command(profile_downloads, downloads)
    command(quarantine, downloads)
    command(crawl_categories)
    cleaning = command(clean_statistics, regions)
    cleaning.add_argument("--format", choices=FILE_READERS, default="csv")
    cleaning.add_argument("--mode", choices=WRITE_MODES, default="overwrite_partitions")
    command(clean_categories).add_argument(
        "--mode", choices=WRITE_MODES, default="append"
    )
    command(flatten_categories).add_argument("mode", choices=WRITE_MODES)
    announced = command(load_announced)
    announced.add_argument("events", help="the folder of the notifications")
    announced.add_argument("bucket", help="the name by which they call the raw zone")
    announced.add_argument("--mode", choices=WRITE_MODES, default="append")
    command(follow_statistics, regions, interval)
    command(follow_categories, interval)
    command(update, regions)
    command(analytics)
    command(dashboard)
    command(reconcile, regions)
    command(compact).add_argument("zone", choices=["clean", "analytics"])
    exporting = command(export)
    exporting.add_argument("--columns", nargs="+")
    exporting.add_argument("--without-null-columns", action="store_true")
    ranking = command(top_videos)
    ranking.add_argument("region")
    ranking.add_argument("--limit", type=int, default=10)
    command(report).add_argument("name", choices=STATISTICS_REPORTS)
    command(sql).add_argument("statement")
    return parser


def run_command(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a parsed command line in a session, and return its result if it has one."""
    databases = options.raw_database, options.clean_database, options.analytics_database
    return options.run(
        spark, Lake(Folder(spark, options.lake).uri, *databases), options
    )


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    with build_session(options.job_name) as spark:
        result = run_command(spark, options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(truncate=60)
