"""Recurring job that incrementally updates the clean and analytics zones."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import read_table, register_table
from trendlake.functions.measures import total
from trendlake.lake import Lake
from trendlake.operators.categories import build_category_lookup
from trendlake.operators.snapshots import filter_regions
from trendlake.operators.tuning import broadcast_if_small
from trendlake.schemas import (
    ANALYTICS_SCHEMA,
    CATEGORY_COLUMNS,
    CLEAN_CATEGORIES_SCHEMA,
    CLEAN_COLUMNS,
    CLEAN_STATISTICS_SCHEMA,
    DEFAULT_REGIONS,
    DELIVERED_STATISTICS_SCHEMA,
)
from trendlake.session import scoped_settings
from trendlake.sinks.tables import clustered, replace_partitions, replace_table
from trendlake.sources.documents import (
    category_documents,
    extract_category_rows,
    validate_documents,
)
from trendlake.sources.inputs import build_file_stream_reader, read_input
from trendlake.storage import Folder, checkpoint
from trendlake.streaming.runs import StreamRun
from trendlake.streaming.statistics import split_files_by_arrival_time

_FIRST_RUN_AT = datetime(2023, 12, 15, tzinfo=UTC)
_EXPANDED_REGIONS = (*DEFAULT_REGIONS, "de", "fr", "in")

# Regions that share a stream also share a checkpoint directory, e.g. ``ca+gb+us``.
_REGION_SEPARATOR = "+"
_REGIONS_PER_STREAM = 16

# Concurrent writers let a task write one file per region in its stream without sorting first.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_REGIONS_PER_STREAM + 1)
}


def run_lake_update(
    get_statistics_stream: Callable[[str], DataFrame],
    category_objects_df: DataFrame,
    lake: Lake,
    regions: Sequence[str] = DEFAULT_REGIONS,
) -> None:
    """Ingest new data from the per-region statistics streams and the category object stream.

    A new region is backfilled from its existing files and included in all later runs. Regions
    added together with the same source stream share a single read, and must keep sharing that
    stream. New rows are appended to the analytics table, and only partitions of new or renamed
    categories are rebuilt. An interrupted run resumes without data loss or duplicates, and a run
    with no new input writes nothing.
    """
    if any(_REGION_SEPARATOR in region for region in regions):
        raise ValueError(f"The name of a region cannot contain {_REGION_SEPARATOR!r}.")
    spark = category_objects_df.sparkSession
    register_table(spark, lake.clean_categories, CLEAN_CATEGORIES_SCHEMA)
    register_table(spark, lake.clean_statistics, CLEAN_STATISTICS_SCHEMA)
    register_table(spark, lake.analytics, ANALYTICS_SCHEMA)

    categories_df = extract_category_rows(
        validate_documents(category_documents(category_objects_df))
    ).select(*CATEGORY_COLUMNS)
    category_run = StreamRun(lake.progress_folder("update/categories"))
    category_run.append_to(categories_df, lake.clean_categories).awaitTermination()
    titles_df = checkpoint(
        build_category_lookup(read_table(spark, lake.clean_categories), "snippet_title")
    )

    # Tracks the category titles already applied to the analytics table, so it is written last.
    applied_titles_table = lake.analytics.beside("names")
    register_table(spark, applied_titles_table, titles_df.schema)
    applied_titles_df = broadcast_if_small(read_table(spark, applied_titles_table))
    has_applied_titles = not applied_titles_df.isEmpty()

    def write_batch(run: StreamRun, batch_df: DataFrame, batch_id: int) -> None:
        if has_applied_titles:
            batch_df = checkpoint(batch_df)
            enriched_df = clustered(
                batch_df.join(applied_titles_df, "category_id"), lake.analytics
            )
            run.append_batch(lake.analytics, enriched_df, batch_id)
        with scoped_settings(batch_df.sparkSession, _CONCURRENT_WRITERS_CONF):
            run.append_batch(lake.clean_statistics, batch_df, batch_id)

    checkpoint_root = Folder(spark, lake.progress_folder("update/regions"))
    existing_groups = [
        folder.name.split(_REGION_SEPARATOR) for folder in checkpoint_root.children()
    ]
    active_regions = set(map(str.lower, regions)).union(*existing_groups)
    streams = {
        region: get_statistics_stream(region).select(*CLEAN_COLUMNS)
        for region in sorted(active_regions)
    }
    for group in _group_regions_by_stream(streams, existing_groups):
        run = StreamRun(checkpoint_root.child(_REGION_SEPARATOR.join(group)).uri)
        group_df = filter_regions(streams[group[0]], group)
        run.for_each_batch(group_df, partial(write_batch, run)).awaitTermination()

    changed_titles_df = broadcast_if_small(titles_df.subtract(applied_titles_df))
    if not changed_titles_df.isEmpty():
        rebuilt_df = read_table(spark, lake.clean_statistics).join(
            changed_titles_df, "category_id"
        )
        replace_partitions(clustered(rebuilt_df, lake.analytics), lake.analytics)
        replace_table(titles_df, applied_titles_table)


def _group_regions_by_stream(
    streams: Mapping[str, DataFrame], existing_groups: list[list[str]]
) -> list[list[str]]:
    """Validate and return ``existing_groups``, plus the remaining regions grouped by stream."""

    def have_same_stream(first: str, *others: str) -> bool:
        return all(streams[first].sameSemantics(streams[other]) for other in others)

    for group in existing_groups:
        if not have_same_stream(*group):
            raise ValueError(
                f"{', '.join(group)} began on one stream and must keep sharing it."
            )
    new_groups = []
    for region in sorted(set(streams).difference(*existing_groups)):
        for group in new_groups:
            if len(group) < _REGIONS_PER_STREAM and have_same_stream(group[0], region):
                group.append(region)
                break
        else:
            new_groups.append([region])
    return existing_groups + new_groups


def replay_lake_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay file arrivals over three updates and summarize the analytics table after each.

    The first loads data that arrived before mid-December, the second loads the rest, and the
    third adds regions.
    """
    lake = Lake.scratch(spark)
    statistics_path = lake.raw_statistics.location
    categories_path = lake.raw_categories.location
    raw_df = read_input(spark, data_dir, "raw_statistics")
    category_objects_df = read_input(spark, data_dir, "category_objects")
    is_before_cutoff = (F.col("modified_at") < _FIRST_RUN_AT).eqNullSafe(True)
    batches = zip(
        split_files_by_arrival_time(raw_df, [_FIRST_RUN_AT]),
        [is_before_cutoff, ~is_before_cutoff],
    )

    def get_statistics_stream(_: str) -> DataFrame:
        return build_file_stream_reader(spark, DELIVERED_STATISTICS_SCHEMA).parquet(
            statistics_path
        )

    def update_and_summarize(run_no: int, regions: Sequence[str]) -> DataFrame:
        category_stream_df = build_file_stream_reader(
            spark, category_objects_df.schema
        ).parquet(categories_path)
        run_lake_update(get_statistics_stream, category_stream_df, lake, regions)
        analytics_df = read_table(spark, lake.analytics).withColumn(
            "run_no", F.lit(run_no)
        )
        agg_exprs = F.count("*").alias("row_count"), total("views").alias("total_views")
        by_partition = analytics_df.groupBy(
            "run_no", "region", "category_id", "snippet_title"
        )
        return checkpoint(by_partition.agg(*agg_exprs))

    reports = []
    for run_no, (batch_df, category_filter) in enumerate(batches, start=1):
        filter_regions(batch_df, _EXPANDED_REGIONS).write.mode("append").parquet(
            statistics_path
        )
        category_objects_df.filter(category_filter).write.mode("append").parquet(
            categories_path
        )
        reports.append(update_and_summarize(run_no, DEFAULT_REGIONS))
    return reduce(
        DataFrame.union, [*reports, update_and_summarize(3, _EXPANDED_REGIONS)]
    )
