"""Jobs that flatten nested category documents into typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, declare_table, read_table
from trendlake.lake import Lake
from trendlake.operators.ranking import get_max_rows_by_key
from trendlake.operators.tuning import broadcast_if_small
from trendlake.schemas import CATEGORY_COLUMNS
from trendlake.sinks.merge import merge_batch
from trendlake.sinks.tables import WRITE_MODES, append_once, is_appended, write_batch
from trendlake.sources.documents import (
    OBSERVATION_ORDER,
    category_documents,
    extract_category_rows,
    get_document_status,
    extract_title_observations,
    validate_documents,
)
from trendlake.sources.inputs import read_input
from trendlake.sources.notifications import (
    OBJECT_ADDRESS_COLUMNS,
    parse_event_records,
    get_referenced_documents,
)
from trendlake.storage import Folder, checkpoint

_RECENT_DOCUMENT_LIMIT = 32
_NOTIFICATION_ORDER = ("event_time", "event_id", "record_no")


def run_category_job(
    objects: DataFrame, table: Table, mode: str = "append"
) -> DataFrame:
    """Write one row per item of every valid document, and return each document's status.

    In the overwrite modes each valid document would replace the table, so only the latest upload
    is written. If no document is valid, the existing rows are left unchanged.
    """
    documents = category_documents(objects)
    validated = validate_documents(documents)
    if mode == "append":
        documents_to_load = validated = checkpoint(validated)
    else:
        documents_to_load = _get_latest_valid_document(documents)
    write_batch(
        extract_category_rows(documents_to_load).select(*CATEGORY_COLUMNS), table, mode
    )
    return get_document_status(validated, "object_key")


def _get_latest_valid_document(documents: DataFrame) -> DataFrame:
    """Return the latest valid upload, parsing all documents only if no recent one is valid."""
    newest_first = [F.desc("modified_at"), F.desc("object_key")]

    def find_latest_valid(candidates: DataFrame) -> DataFrame:
        valid_documents = validate_documents(candidates).filter(
            F.col("reason").isNull()
        )
        return checkpoint(valid_documents.orderBy(newest_first).limit(1))

    latest = find_latest_valid(
        checkpoint(documents.orderBy(newest_first).limit(_RECENT_DOCUMENT_LIMIT))
    )
    return find_latest_valid(documents) if latest.isEmpty() else latest


def run_notification_job(
    events: DataFrame, objects: DataFrame, table: Table, mode: str = "append"
) -> DataFrame:
    """Load the document referenced by each event record, and return each record's status.

    An object referenced twice is appended twice. In the overwrite modes each valid document would
    replace the table, so only the last one referenced is written. A record whose object does not
    exist is marked ``failed`` and does not block the others.
    """
    records = checkpoint(parse_event_records(events))
    documents = checkpoint(get_referenced_documents(records, objects))
    records_to_load = records
    if mode != "append":
        valid_records = records.join(
            documents.filter(F.col("reason").isNull()), OBJECT_ADDRESS_COLUMNS, "semi"
        )
        records_to_load = checkpoint(
            valid_records.orderBy(*map(F.desc, _NOTIFICATION_ORDER)).limit(1)
        )
    category_rows = records_to_load.join(
        extract_category_rows(documents, *OBJECT_ADDRESS_COLUMNS),
        OBJECT_ADDRESS_COLUMNS,
    )
    write_batch(category_rows.select(*CATEGORY_COLUMNS), table, mode)

    # Records without an address (mostly test events) bypass the join to avoid null-key skew.
    has_address = F.col("bucket_name").isNotNull() & F.col("object_key").isNotNull()
    outcomes = (
        records.filter(has_address)
        .join(
            get_document_status(documents, *OBJECT_ADDRESS_COLUMNS),
            OBJECT_ADDRESS_COLUMNS,
            "left",
        )
        .unionByName(records.filter(~has_address), allowMissingColumns=True)
    )
    fallback_status = F.when(F.col("record_no").isNull(), "no-records").otherwise(
        "failed"
    )
    status = F.coalesce("status", fallback_status).alias("status")
    return outcomes.select("event_id", "record_no", "object_key", status, "row_count")


def run_backfill_job(events: DataFrame, objects: DataFrame, table: Table) -> DataFrame:
    """Append the documents that no notification references, and return each one's status.

    Notifications can be lost, so event-driven ingestion alone would miss these documents. Each run
    first records its documents in a write-ahead log next to the table, so later runs do not reload
    them. If a run is interrupted, the next call resumes it.
    """
    spark = objects.sparkSession
    documents = category_documents(objects)
    log_table = table.beside("backfills")
    receipts_dir = Folder(spark, table.beside("receipts").location)
    run_no = 1 + sum(map(is_appended, receipts_dir.children()))
    receipt = receipts_dir.child(str(run_no))

    log_entries = documents.select(
        *OBJECT_ADDRESS_COLUMNS, F.lit(run_no).alias("run_no")
    )
    declare_table(spark, log_table, log_entries.schema)
    if not receipt.exists():
        seen_objects = parse_event_records(events).unionByName(
            read_table(spark, log_table), allowMissingColumns=True
        )
        seen_objects = seen_objects.select(*OBJECT_ADDRESS_COLUMNS).distinct()
        write_batch(
            checkpoint(
                log_entries.join(seen_objects, OBJECT_ADDRESS_COLUMNS, "left_anti")
            ),
            log_table,
            "append",
        )

    run_entries = broadcast_if_small(
        read_table(spark, log_table).filter(F.col("run_no") == run_no)
    )
    validated = checkpoint(
        validate_documents(
            documents.join(run_entries, OBJECT_ADDRESS_COLUMNS, "left_semi")
        )
    )
    if not validated.isEmpty():
        append_once(
            extract_category_rows(validated).select(*CATEGORY_COLUMNS), table, receipt
        )
    return get_document_status(validated, "object_key")


def merge_country_categories(objects: DataFrame, table: Table) -> None:
    """Upsert the latest observation for each country and category into ``table``.

    Rows retain their source metadata, so batches can be replayed or arrive out of order.
    """

    def keep_latest(observations: DataFrame) -> DataFrame:
        order_cols = (*OBSERVATION_ORDER, "title")
        return get_max_rows_by_key(
            observations, ("category_id", "country"), order_cols, order_cols
        )

    batch = keep_latest(extract_title_observations(objects))
    merge_batch(
        batch,
        table,
        lambda existing, updates: keep_latest(existing.unionByName(updates)),
    )


def _split_upload_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the category objects into two batches at the midpoint of their upload time range."""
    objects = read_input(spark, data_dir, "category_objects")
    upload_micros = F.unix_micros("modified_at")
    min_micros, max_micros = objects.agg(
        F.min(upload_micros), F.max(upload_micros)
    ).first()
    in_first_half = F.col("modified_at") <= F.timestamp_micros(
        F.lit(((min_micros or 0) + (max_micros or 0)) // 2)
    )
    return [objects.filter(in_first_half), objects.filter(~in_first_half)]


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all uploaded documents to an empty clean category table and return it."""
    table = Lake.scratch(spark).clean_categories
    run_category_job(read_input(spark, data_dir, "category_objects"), table)
    return read_table(spark, table)


def overwrite_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads in two runs in overwrite mode, leaving only the latest valid document."""
    table = Lake.scratch(spark).clean_categories
    for batch in _split_upload_batches(spark, data_dir):
        run_category_job(batch, table, "overwrite")
    return read_table(spark, table)


def ingest_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded document's row count, or the reason it produces no rows."""
    documents = category_documents(read_input(spark, data_dir, "category_objects"))
    return get_document_status(validate_documents(documents), "object_key")


def ingest_from_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents referenced by the recorded notifications and return per-record status."""
    events = read_input(spark, data_dir, "arrival_events")
    objects = read_input(spark, data_dir, "category_objects")
    return run_notification_job(events, objects, Lake.scratch(spark).clean_categories)


def ingest_notifications_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded notifications once per write mode and return the union of the tables."""
    events = read_input(spark, data_dir, "arrival_events")
    objects = read_input(spark, data_dir, "category_objects")
    lake, results = Lake.scratch(spark), []
    for mode in WRITE_MODES:
        table = lake.clean_categories.beside(mode)
        run_notification_job(events, objects, table, mode)
        results.append(
            read_table(spark, table).select(F.lit(mode).alias("write_mode"), "*")
        )
    return reduce(DataFrame.union, results)


def backfill_unannounced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the uploads that have no recorded notification and return their status."""
    events = read_input(spark, data_dir, "arrival_events")
    objects = read_input(spark, data_dir, "category_objects")
    return run_backfill_job(events, objects, Lake.scratch(spark).clean_categories)


def upsert_country_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads in two batches and return each country's current category titles."""
    table = Lake.scratch(spark).clean_table("country_categories", "country")
    for batch in _split_upload_batches(spark, data_dir):
        merge_country_categories(batch, table)
    categories = read_table(spark, table)
    return categories.select(
        "country", "category_id", "title", "object_key", "modified_at"
    )
