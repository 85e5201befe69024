"""Data quality audits on ingested data, to run before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_date, utc_date
from trendlake.functions.text import row_digest
from trendlake.operators.categories import filter_numeric_categories
from trendlake.operators.snapshots import (
    filter_complete_rows,
    filter_dated_rows,
    with_trending_day,
)
from trendlake.operators.tuning import broadcast_if_small
from trendlake.schemas import CLEAN_COLUMNS, METRIC_COLUMNS, STATISTICS_COLUMNS
from trendlake.sources.inputs import read_input, read_statistics_and_categories
from trendlake.sources.notifications import OBJECT_ADDRESS_COLUMNS, parse_event_records
from trendlake.storage import checkpoint


def count_faults(statistics: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per region in a single scan.

    Duplicates are detected by row hash, so the long text columns are never shuffled.
    """
    day = F.col("trending_day")
    published = F.col("published")
    violations = {
        "bad_video_id": ~F.coalesce(
            F.col("video_id").rlike(r"^[\w-]{11}\z"), F.lit(False)
        ),
        "bad_day": day.isNull(),
        "bad_publish_time": published.isNull(),
        "published_after_day": published > day,
        "null_category": F.col("category_id").isNull(),
        "null_counter": F.greatest(*(F.col(name).isNull() for name in METRIC_COLUMNS)),
        "negative_counter": F.least(*METRIC_COLUMNS) < 0,
    }
    distinct_rows = (
        with_trending_day(statistics)
        .withColumn("published", parse_publish_date())
        .groupBy("region", row_digest(*STATISTICS_COLUMNS))
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(violations[n]).alias(n) for n in violations),
        )
    )
    return distinct_rows.groupBy("region").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *(F.sum(name).alias(name) for name in violations),
    )


def audit_category_join(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Derive the category join's cardinality and match status from counts, without running it."""
    row_counts = statistics.groupBy("region", "category_id").agg(
        F.count("*").alias("row_count")
    )
    item_counts = filter_numeric_categories(categories).groupBy("category_id")
    item_counts = item_counts.agg(
        F.count("*").alias("item_count"),
        F.countDistinct("snippet_title").alias("title_count"),
    )
    status = (
        F.when(F.col("item_count") == 0, "unmatched")
        .when(F.col("title_count") > 1, "conflicting")
        .otherwise("matched")
    )
    joined = row_counts.join(item_counts, "category_id", "left").fillna(
        0, ["item_count", "title_count"]
    )
    return joined.select(
        *("region", "category_id", "row_count", "item_count", "title_count"),
        (F.col("row_count") * F.col("item_count")).alias("joined_rows"),
        status.alias("status"),
    )


def match_notifications(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile notification events with stored objects, returning a match status per object."""
    notified = filter_complete_rows(
        parse_event_records(events), *OBJECT_ADDRESS_COLUMNS
    ).groupBy(*OBJECT_ADDRESS_COLUMNS)
    notified = notified.agg(
        F.countDistinct("event_id").alias("event_count"),
        F.min("event_time").alias("first_event_time"),
    )
    stored = objects.select(*OBJECT_ADDRESS_COLUMNS, "modified_at")
    status = (
        F.when(F.col("event_count").isNull(), "unannounced")
        .when(F.col("modified_at").isNull(), "missing")
        .otherwise("announced")
    )
    return notified.join(stored, OBJECT_ADDRESS_COLUMNS, "full").select(
        *OBJECT_ADDRESS_COLUMNS,
        status.alias("status"),
        F.coalesce("event_count", F.lit(0)).alias("event_count"),
        "first_event_time",
        "modified_at",
    )


def build_delivery_calendar(statistics: DataFrame) -> DataFrame:
    """Report missing charts and late-arriving rows per region and day over the full date range."""
    is_late = F.datediff(utc_date("arrived_at"), "trending_day") > 1
    deliveries = filter_dated_rows(statistics).groupBy("region", "trending_day")
    deliveries = checkpoint(
        deliveries.agg(
            F.count("*").alias("row_count"),
            F.countDistinct("source_file").alias("file_count"),
            F.count_if(is_late).alias("late_rows"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    date_range = deliveries.agg(F.min("trending_day"), F.max("trending_day")).first()
    all_days = F.explode(F.sequence(*(F.lit(day).cast("date") for day in date_range)))
    date_spine = (
        deliveries.select("region").distinct().withColumn("trending_day", all_days)
    )
    return (
        date_spine.join(deliveries, ["region", "trending_day"], "left")
        .fillna(0, ["row_count", "file_count", "late_rows"])
        .withColumn("missing", F.col("row_count") == 0)
    )


def find_duplicate_files(statistics: DataFrame) -> DataFrame:
    """Find files with exactly the same rows as an earlier file, reported as ``first_file``.

    A file's fingerprint is built from the sums of two 64-bit row hashes. It is independent of row
    order, so a file of any size is aggregated map-side and no raw rows are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*CLEAN_COLUMNS, *map(F.isnull, CLEAN_COLUMNS)]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    files = statistics.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("row_count"),
        F.concat_ws(",", F.count("*"), *hash_sums).alias("fingerprint"),
    )
    files = checkpoint(files)
    earliest = F.min(F.struct("arrived_at", "source_file"))
    originals = files.groupBy("fingerprint").agg(
        earliest.source_file.alias("first_file"),
        earliest.arrived_at.alias("first_arrived_at"),
    )
    joined = files.join(broadcast_if_small(originals), "fingerprint").drop(
        "fingerprint"
    )
    return joined.filter(F.col("source_file") != F.col("first_file"))


def statistics_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete and invalid row counts per region."""
    return count_faults(read_input(spark, data_dir, "raw_statistics"))


def category_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys, fan-out and conflicting names in the category join."""
    return audit_category_join(*read_statistics_and_categories(spark, data_dir))


def reconcile_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with notifications, flagging unmatched records on either side."""
    events = read_input(spark, data_dir, "arrival_events")
    return match_notifications(events, read_input(spark, data_dir, "category_objects"))


def feed_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and late charts per region and day."""
    return build_delivery_calendar(read_input(spark, data_dir, "raw_statistics"))


def find_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistics files re-uploaded under another name, which would be double-counted."""
    return find_duplicate_files(read_input(spark, data_dir, "raw_statistics"))
