"""Read category documents: one JSON object per file, with the categories in its ``items`` array.

Documents are rows of ``object_key``, ``modified_at`` and ``body``, in a batch or streaming DataFrame.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.json_values import json_string, json_type, scalar_text
from trendlake.functions.text import strip_byte_order_mark
from trendlake.operators.parsing import with_parsed_json
from trendlake.operators.tuning import spread
from trendlake.schemas import CATEGORY_FOLDER
from trendlake.sources.folders import list_files, read_contents, stream_files

# Item fields included in the clean category table.
ITEM_FIELDS = (
    "kind",
    "etag",
    "id",
    "snippet.channelId",
    "snippet.title",
    "snippet.assignable",
)
_DOCUMENT_SCHEMA = """struct<items: array<struct<
    kind: variant, etag: variant, id: variant,
    snippet: struct<channelId: variant, title: variant, assignable: variant>>>>"""

# Ordering columns used to select the latest observation of a category.
OBSERVATION_ORDER = ("modified_at", "object_key", "item_no")


def read_documents(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read the category documents from the raw zone."""
    files = list_files(spark, raw_zone, [CATEGORY_FOLDER])
    return _files_to_objects(
        read_contents(files.filter(F.col("file_path").endswith(".json")))
    )


def stream_documents(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Stream category documents as they arrive in the raw zone."""
    return _files_to_objects(stream_files(spark, raw_zone, "*.json", CATEGORY_FOLDER))


def _files_to_objects(files: DataFrame) -> DataFrame:
    """Convert files to object rows. ``body`` is null for invalid UTF-8, which is not valid JSON."""
    body = F.try_validate_utf8(F.col("content").cast("string"))
    return files.select(
        F.col("file_path").alias("object_key"), "modified_at", body.alias("body")
    )


def category_documents(objects: DataFrame) -> DataFrame:
    """Filter to the ``.json`` objects under the category folder."""
    key = F.col("object_key")
    return objects.filter(key.startswith(f"{CATEGORY_FOLDER}/") & key.endswith(".json"))


def prepare_for_parsing(objects: DataFrame) -> DataFrame:
    """Repartition the objects across all cores and strip the byte-order mark from ``body``."""
    return spread(objects, "object_key").withColumn(
        "body", strip_byte_order_mark(F.col("body"))
    )


def parse_bodies(objects: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with ``document``, a nullable struct whose ``value`` is parsed as ``schema``."""
    return with_parsed_json(
        prepare_for_parsing(objects), "document", F.col("body"), schema
    ).drop("body")


def validate_documents(objects: DataFrame) -> DataFrame:
    """Replace ``body`` with ``items`` for valid documents and a ``reason`` for invalid ones."""
    items = F.col("document.value.items")
    reason = (
        F.when(F.col("document").isNull(), "unparsable")
        .when(items.isNull(), "wrong_shape")
        .when(F.size(items) == 0, "no_items")
        .when(~F.exists(items, _has_known_field), "no_fields")
    )
    validated = parse_bodies(objects, _DOCUMENT_SCHEMA).withColumn("reason", reason)
    return validated.withColumn("items", F.when(F.col("reason").isNull(), items)).drop(
        "document"
    )


def _has_known_field(item: Column) -> Column:
    fields = (reduce(Column.getField, path.split("."), item) for path in ITEM_FIELDS)
    return reduce(or_, (field.isNotNull() for field in fields))


def get_document_status(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each document's ``status``: ``written`` with a ``row_count``, or ``empty`` with a ``reason``."""
    return validated.select(
        *passthrough_columns,
        F.when(F.col("reason").isNull(), "written").otherwise("empty").alias("status"),
        "reason",
        F.array_size("items").cast("bigint").alias("row_count"),
    )


def explode_items(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``items`` into one row per ``item``, with its 1-based position in ``item_no``."""
    # With non-outer posexplode, Spark infers a filter that evaluates the array a second time.
    exploded = documents.select(
        *passthrough_columns, F.posexplode_outer("items").alias("item_no", "item")
    )
    return exploded.filter(F.col("item_no").isNotNull()).withColumn(
        "item_no", F.col("item_no") + 1
    )


def extract_category_rows(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``item_no`` and the six clean category columns for each item in the valid documents."""
    *text_fields, boolean_field = ITEM_FIELDS
    values = {path: scalar_text(F.col(f"item.{path}")) for path in text_fields}
    assignable = F.col(f"item.{boolean_field}")
    values[boolean_field] = F.when(
        json_type(assignable) == "boolean", assignable.try_cast("boolean")
    )
    columns = (
        value.alias(path.lower().replace(".", "_")) for path, value in values.items()
    )
    return explode_items(validated, *passthrough_columns).select(
        *passthrough_columns, "item_no", *columns
    )


def extract_title_observations(objects: DataFrame) -> DataFrame:
    """Each time that a country's ``<CC>_category_id.json`` gives a numeric id a title.

    Gives ``country``, ``category_id``, ``title`` and the columns of ``OBSERVATION_ORDER``.
    """
    # The landing step prefixes file names with a digest.
    country_code = F.regexp_extract(
        "object_key", r"/(?:[0-9a-f]{32}\.)?([A-Z]{2})_category_id\.json\z", 1
    )
    country_objects = (
        category_documents(objects)
        .filter(country_code != "")
        .withColumn("country", F.lower(country_code))
    )
    schema = (
        "struct<items: array<struct<id: variant, snippet: struct<title: variant>>>>"
    )
    documents = parse_bodies(country_objects, schema).withColumn(
        "items", F.col("document.value.items")
    )
    items = explode_items(
        documents, "country", "modified_at", "object_key"
    ).withColumns(
        {
            "id": scalar_text(F.col("item.id")),
            "title": json_string(F.col("item.snippet.title")),
        }
    )
    valid_items = items.filter(
        F.col("id").rlike(r"^[0-9]{1,18}\z") & F.col("title").isNotNull()
    )
    category_id = F.col("id").try_cast("bigint").alias("category_id")
    return valid_items.select("country", category_id, "title", *OBSERVATION_ORDER)
