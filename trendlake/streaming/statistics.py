"""Streaming jobs that incrementally load statistics into the clean and analytics zones."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.catalog import Table, has_partitions, read_table, register_table
from trendlake.functions.dates import parse_trending_date, format_month
from trendlake.functions.measures import total
from trendlake.lake import Lake
from trendlake.operators.categories import get_distinct_titles
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.snapshots import filter_complete_rows, filter_regions
from trendlake.operators.tuning import (
    RANGE_COLUMN,
    broadcast_if_small,
    reduce_by_key_range,
)
from trendlake.plans.analytics import analytics_rows
from trendlake.schemas import (
    ANALYTICS_COLUMNS,
    CLEAN_COLUMNS,
    DEFAULT_REGIONS,
    DELIVERED_STATISTICS_SCHEMA,
)
from trendlake.sinks.files import compact_table, get_file_inventory
from trendlake.sinks.tables import append_rows, clustered
from trendlake.sources.inputs import (
    build_file_stream_reader,
    read_input,
    read_listed_categories,
    stream_input,
)
from trendlake.sources.raw_statistics import stream_statistics_csv
from trendlake.storage import checkpoint
from trendlake.streaming.runs import StreamRun

FIRST_RUN_AT = datetime(2024, 1, 15, tzinfo=UTC)
LOAD_TIMES = (datetime(2023, 12, 15, tzinfo=UTC), FIRST_RUN_AT)


def start_incremental_cleaning(
    statistics: DataFrame,
    table: Table,
    run: StreamRun,
    run_no: int,
    regions: Sequence[str] = DEFAULT_REGIONS,
) -> StreamingQuery:
    """Start a query that appends rows from unprocessed files, tagged with ``run_no``."""
    clean_df = filter_regions(statistics, regions).select(*CLEAN_COLUMNS, "source_file")
    return run.append_to(clean_df.withColumn("run_no", F.lit(run_no)), table)


def start_csv_cleaning(
    spark: SparkSession,
    raw_table: Table,
    clean_table: Table,
    run: StreamRun,
    regions: Sequence[str] = DEFAULT_REGIONS,
) -> StreamingQuery:
    """Start a query that appends typed rows from each new raw-zone CSV file exactly once."""
    return run.append_to(
        stream_statistics_csv(spark, raw_table.location, regions), clean_table
    )


def start_deduplication(
    statistics: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Start a query that appends deduplicated rows, no matter how late duplicates arrive.

    Deduplicates against the target table, since a state store would grow just as large. The table
    is partitioned by ``region`` and ``chart_month``, and each micro-batch is compared only with
    existing rows for its trending dates. Reprocessing a micro-batch is idempotent.
    """
    clean_df = statistics.select(
        *CLEAN_COLUMNS, format_month(parse_trending_date()).alias("chart_month")
    )
    register_table(statistics.sparkSession, table, clean_df.schema)
    return run.for_each_batch(
        clean_df, lambda batch_df, _: _deduplicate_and_append(batch_df, table)
    )


def _deduplicate_and_append(batch_df: DataFrame, table: Table) -> None:
    """Append new rows, using a single shuffle to deduplicate and cluster them by ``video_id``."""
    dedup_keys = list(
        dict.fromkeys(
            [*table.partition_by, "video_id", *batch_df.columns, RANGE_COLUMN]
        )
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_top_rows_by_key(
            df, dedup_keys, [F.desc("_stored")], 1, "_rank"
        ).drop("_rank")

    flagged_df = batch_df.withColumn("_stored", F.lit(False))
    if has_partitions(batch_df.sparkSession, table):
        existing_df = _filter_to_batch_days(
            read_table(batch_df.sparkSession, table), batch_df
        )
        flagged_df = flagged_df.union(
            existing_df.select(*batch_df.columns, F.lit(True))
        )
    deduplicated_df = reduce_by_key_range(
        flagged_df,
        ["video_id"],
        deduplicate,
        partition_by=table.partition_by,
        split_by=batch_df.columns,
    )
    append_rows(
        deduplicated_df.filter(~F.col("_stored")).select(*batch_df.columns), table
    )


def _filter_to_batch_days(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return existing rows that match a valid trending date in the batch or have no valid date.

    Only valid dates are collected to the driver, since their cardinality is bounded.
    """
    month = F.col("chart_month")
    date = F.col("trending_date")
    month_by_date = dict(
        filter_complete_rows(batch_df, "chart_month")
        .select(date, month)
        .distinct()
        .collect()
    )
    matched_df = existing_df.filter(
        month.isin(set(month_by_date.values())) & date.isin(list(month_by_date))
    )
    return matched_df.unionByName(existing_df.filter(month.isNull()))


def start_analytics_stream(
    statistics: DataFrame,
    categories_df: DataFrame,
    table: Table,
    run: StreamRun,
    regions: Sequence[str] = DEFAULT_REGIONS,
) -> StreamingQuery:
    """Start a query that appends analytics rows enriched with static category titles."""
    analytics_df = analytics_rows(
        filter_regions(statistics, regions), get_distinct_titles(categories_df)
    )
    return run.append_to(clustered(analytics_df, table), table)


def split_files_by_arrival_time(
    raw_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by file arrival time into the periods before, between and after ``cutoffs``.

    A file's arrival time is the minimum ``arrived_at`` of its rows.
    """
    arrival_time = F.min("arrived_at")
    period_exprs = [
        F.when(arrival_time < cutoff, index) for index, cutoff in enumerate(cutoffs)
    ]
    early_files = raw_df.filter(F.col("arrived_at") < cutoffs[-1]).groupBy(
        "source_file"
    )
    early_files = broadcast_if_small(
        early_files.agg(F.coalesce(*period_exprs).alias("period"))
    )
    with_period_df = raw_df.join(early_files, "source_file", "left").fillna(
        len(cutoffs), "period"
    )
    return [
        with_period_df.filter(F.col("period") == period).select(*raw_df.columns)
        for period in range(len(cutoffs) + 1)
    ]


def _write_raw_and_run_incremental_load(
    spark: SparkSession, lake: Lake, run_no: int, raw_df: DataFrame | None
) -> None:
    """Append any rows for the default regions to the raw zone, then run the incremental load."""
    raw_path = lake.raw_statistics.location
    run = StreamRun(lake.progress_folder("statistics"))
    if raw_df is not None:
        filter_regions(raw_df, DEFAULT_REGIONS).write.mode("append").parquet(raw_path)
    stream_df = build_file_stream_reader(spark, DELIVERED_STATISTICS_SCHEMA).parquet(
        raw_path
    )
    start_incremental_cleaning(
        stream_df, lake.clean_statistics, run, run_no
    ).awaitTermination()


def incremental_statistics(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Replay file arrivals over three incremental runs and return the clean table.

    The first run loads files that arrived before ``first_run_at``, the second loads the remaining
    files, and the third has no new input.
    """
    lake = Lake.scratch(spark)
    batches = split_files_by_arrival_time(
        read_input(spark, data_dir, "raw_statistics"), [first_run_at]
    )
    for run_no, batch_df in enumerate([*batches, None], start=1):
        _write_raw_and_run_incremental_load(spark, lake, run_no, batch_df)
    return read_table(spark, lake.clean_statistics).select(
        *CLEAN_COLUMNS, "source_file", "run_no"
    )


def compact_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """On one table, load twice, compact, load the rest, compact, then load with no new input.

    Returns row and file metrics per region after each of the six stages.
    """
    lake = Lake.scratch(spark)
    table, reports = lake.clean_statistics, []
    batches = iter(
        split_files_by_arrival_time(
            read_input(spark, data_dir, "raw_statistics"), LOAD_TIMES
        )
    )
    for stage, operation in enumerate(
        ["load", "load", "compact", "load", "compact", "load"], start=1
    ):
        if operation == "load":
            _write_raw_and_run_incremental_load(spark, lake, stage, next(batches, None))
        else:
            compact_table(spark, table)
        by_region = read_table(spark, table).groupBy("region")
        row_metrics_df = by_region.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("source_files"),
            total("views").alias("total_views"),
        )
        file_metrics_df = get_file_inventory(spark, table).toDF(
            "region", "data_files", "data_bytes"
        )
        report_df = row_metrics_df.join(file_metrics_df, "region").select(
            F.lit(stage).alias("stage"), "*"
        )
        reports.append(checkpoint(report_df))
    return reduce(DataFrame.union, reports)


def stream_dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw statistics into a deduplicated clean table and return it."""
    lake = Lake.scratch(spark)
    statistics = stream_input(spark, data_dir, "raw_statistics")
    table = lake.clean_table("distinct_statistics", "region", "chart_month")
    run = StreamRun(lake.progress_folder(table.name))
    start_deduplication(statistics, table, run).awaitTermination()
    return read_table(spark, table).select(*CLEAN_COLUMNS)


def stream_analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw statistics into the analytics table and return it."""
    lake = Lake.scratch(spark)
    statistics = stream_input(spark, data_dir, "raw_statistics")
    categories_df = read_listed_categories(spark, data_dir)
    run = StreamRun(lake.progress_folder("analytics"))
    start_analytics_stream(
        statistics, categories_df, lake.analytics, run
    ).awaitTermination()
    return read_table(spark, lake.analytics).select(*ANALYTICS_COLUMNS)
