"""Schemas for the data lake's inputs and tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# All regions with a trending chart, and the subset that jobs clean by default.
REGIONS = ("ca", "de", "fr", "gb", "in", "jp", "kr", "mx", "ru", "us")
DEFAULT_REGIONS = ("ca", "gb", "us")

# The two folders of the raw zone.
STATISTICS_FOLDER = "raw_statistics"
CATEGORY_FOLDER = "raw_statistics_reference_data"

TEXT = StringType()
BIGINT = LongType()
FLAG = BooleanType()
INSTANT = TimestampType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# One row per video, region and trending date. Column order matches the regional CSV files.
STATISTICS_SCHEMA = _build_schema(
    video_id=TEXT,
    trending_date=TEXT,
    title=TEXT,
    channel_title=TEXT,
    category_id=BIGINT,
    publish_time=TEXT,
    tags=TEXT,
    views=BIGINT,
    likes=BIGINT,
    dislikes=BIGINT,
    comment_count=BIGINT,
    thumbnail_link=TEXT,
    comments_disabled=FLAG,
    ratings_disabled=FLAG,
    video_error_or_removed=FLAG,
    description=TEXT,
)
CLEAN_STATISTICS_SCHEMA = _build_schema(*STATISTICS_SCHEMA, region=TEXT)
DELIVERED_STATISTICS_SCHEMA = _build_schema(
    *CLEAN_STATISTICS_SCHEMA, source_file=TEXT, arrived_at=INSTANT
)
ANALYTICS_SCHEMA = _build_schema(*CLEAN_STATISTICS_SCHEMA, snippet_title=TEXT)

STATISTICS_COLUMNS = tuple(STATISTICS_SCHEMA.names)
CLEAN_COLUMNS = tuple(CLEAN_STATISTICS_SCHEMA.names)
ANALYTICS_COLUMNS = tuple(ANALYTICS_SCHEMA.names)
METRIC_COLUMNS = ("views", "likes", "dislikes", "comment_count")

# One row per category document item. The id remains a string, as in the source documents.
CLEAN_CATEGORIES_SCHEMA = _build_schema(
    kind=TEXT,
    etag=TEXT,
    id=TEXT,
    snippet_channelid=TEXT,
    snippet_title=TEXT,
    snippet_assignable=FLAG,
)
CATEGORY_COLUMNS = tuple(CLEAN_CATEGORIES_SCHEMA.names)

# Outputs of the notification stream: category items, and a load log with one row per document.
LOADED_CATEGORIES_SCHEMA = _build_schema(*CLEAN_CATEGORIES_SCHEMA, batch_id=BIGINT)
CATEGORY_LOADS_SCHEMA = _build_schema(
    event_id=BIGINT,
    event_time=INSTANT,
    record_no=IntegerType(),
    bucket_name=TEXT,
    object_key=TEXT,
    rows_written=IntegerType(),
    batch_id=BIGINT,
)


def _document(snippet_schema: StructType) -> StructType:
    item_schema = _build_schema(kind=TEXT, etag=TEXT, id=TEXT, snippet=snippet_schema)
    return _build_schema(kind=TEXT, etag=TEXT, items=ArrayType(item_schema))


# A category document as uploaded, and as stored in a catalog that lowercases field names.
CATEGORY_DOCUMENT_SCHEMA = _document(
    _build_schema(channelId=TEXT, title=TEXT, assignable=FLAG)
)
_CATEGORY_LIST_SCHEMA = _document(
    _build_schema(channelid=TEXT, title=TEXT, assignable=FLAG)
)

# Schemas of the Parquet input tables in a data folder, keyed by table name.
INPUT_SCHEMAS = {
    "raw_statistics": DELIVERED_STATISTICS_SCHEMA,
    "resent_statistics": DELIVERED_STATISTICS_SCHEMA,
    "download_files": _build_schema(
        file_path=TEXT, modified_at=INSTANT, charset_name=TEXT, content=BinaryType()
    ),
    "statistics_json_lines": _build_schema(
        file_path=TEXT, line_no=BIGINT, modified_at=INSTANT, json_text=TEXT
    ),
    "category_objects": _build_schema(
        object_key=TEXT, bucket_name=TEXT, modified_at=INSTANT, body=TEXT
    ),
    "arrival_events": _build_schema(event_id=BIGINT, event_time=INSTANT, payload=TEXT),
    "category_lists": _build_schema(
        StructField("file_name", TEXT), *_CATEGORY_LIST_SCHEMA
    ),
}
