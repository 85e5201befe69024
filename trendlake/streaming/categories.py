"""Streaming ingestion of category documents, triggered by new files or event notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.catalog import Table, has_partitions, read_table, register_table
from trendlake.lake import Lake
from trendlake.schemas import (
    CATEGORY_COLUMNS,
    CATEGORY_LOADS_SCHEMA,
    LOADED_CATEGORIES_SCHEMA,
)
from trendlake.sinks.tables import replace_partitions
from trendlake.sources.documents import (
    category_documents,
    extract_category_rows,
    validate_documents,
)
from trendlake.sources.inputs import read_input, stream_input
from trendlake.sources.notifications import (
    OBJECT_ADDRESS_COLUMNS,
    parse_event_records,
    get_referenced_documents,
)
from trendlake.storage import checkpoint
from trendlake.streaming.runs import StreamRun


def start_category_stream(
    objects: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append the items of each new document exactly once, skipping invalid documents."""
    validated = validate_documents(category_documents(objects))
    return run.append_to(extract_category_rows(validated, "object_key"), table)


def start_notification_stream(
    events: DataFrame, objects: DataFrame, table: Table, load_log: Table, run: StreamRun
) -> StreamingQuery:
    """Load the documents referenced by events, processing each event once even if redelivered.

    ``load_log`` stores one row per load and is used to deduplicate events across batches. Both
    tables are partitioned by ``batch_id``, so a batch replayed after a restart overwrites its
    previous output.
    """
    if {table.partition_by, load_log.partition_by} != {("batch_id",)}:
        raise ValueError("Both tables must be partitioned by batch_id.")
    register_table(events.sparkSession, table, LOADED_CATEGORIES_SCHEMA)
    register_table(events.sparkSession, load_log, CATEGORY_LOADS_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = _filter_unprocessed_events(batch_df.distinct(), load_log, batch_id)
        batch_id_column = F.lit(batch_id).cast("bigint")
        records = checkpoint(parse_event_records(new_events)).withColumn(
            "batch_id", batch_id_column
        )
        documents = checkpoint(get_referenced_documents(records, objects))

        categories = records.join(
            extract_category_rows(documents, *OBJECT_ADDRESS_COLUMNS),
            OBJECT_ADDRESS_COLUMNS,
        )
        replace_partitions(categories.select(*CATEGORY_COLUMNS, "batch_id"), table)
        rows_written = F.coalesce(F.array_size("items"), F.lit(0)).alias("rows_written")
        log_entries = records.join(
            documents.select(*OBJECT_ADDRESS_COLUMNS, rows_written),
            OBJECT_ADDRESS_COLUMNS,
        )
        replace_partitions(log_entries, load_log)

    return run.for_each_batch(events, load_batch)


def _filter_unprocessed_events(
    events: DataFrame, load_log: Table, batch_id: int
) -> DataFrame:
    """Drop events logged by earlier batches, skipping log files outside the batch's event ID range."""
    if not has_partitions(events.sparkSession, load_log):
        return events
    events = checkpoint(events)
    min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
    previous_loads = read_table(events.sparkSession, load_log).filter(
        F.col("batch_id") < batch_id
    )
    processed_ids = previous_loads.filter(
        F.col("event_id").between(min_id, max_id)
    ).select("event_id")
    return events.join(processed_ids.distinct(), "event_id", "left_anti")


def stream_category_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploaded documents into the clean category table and return its contents."""
    lake = Lake.scratch(spark)
    objects = stream_input(spark, data_dir, "category_objects")
    run = StreamRun(lake.progress_folder("categories"))
    start_category_stream(objects, lake.clean_categories, run).awaitTermination()
    return read_table(spark, lake.clean_categories)


def stream_notification_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notification stream and return load statistics per object."""
    lake = Lake.scratch(spark)
    table = lake.clean_table(lake.clean_categories.name, "batch_id")
    load_log = lake.clean_table("category_loads", "batch_id")
    events = stream_input(spark, data_dir, "arrival_events")
    objects = read_input(spark, data_dir, "category_objects")
    run = StreamRun(lake.progress_folder("notifications"))
    start_notification_stream(events, objects, table, load_log, run).awaitTermination()
    return (
        read_table(spark, load_log)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("load_count"),
            F.sum("rows_written").alias("rows_written"),
            F.max("event_time").alias("last_event_time"),
        )
    )
