"""Parse object-created notifications, which contain each new object's bucket and URL-encoded key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json_values import json_string
from trendlake.functions.text import url_decode
from trendlake.operators.parsing import with_parsed_json
from trendlake.operators.tuning import broadcast_if_small
from trendlake.sources.documents import validate_documents

OBJECT_ADDRESS_COLUMNS = ["bucket_name", "object_key"]
_PAYLOAD_SCHEMA = """struct<Records: array<struct<
    s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>>>"""


def parse_event_records(events: DataFrame) -> DataFrame:
    """Explode events into one row per record, with a 1-based ``record_no``, bucket and object key.

    An event with no records produces a single row with nulls in these columns.
    """
    parsed = with_parsed_json(events, "event", F.col("payload"), _PAYLOAD_SCHEMA)
    records = F.posexplode_outer("event.value.Records").alias("position", "record")
    return parsed.select("event_id", "event_time", records).select(
        "event_id",
        "event_time",
        (F.col("position") + 1).alias("record_no"),
        json_string(F.col("record.s3.bucket.name")).alias("bucket_name"),
        url_decode(json_string(F.col("record.s3.object.key"))).alias("object_key"),
    )


def get_referenced_documents(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Validate and return the objects referenced by ``records``, parsing each only once.

    Keys are prefixed with the upload date, so a key range filter lets the scan skip old files.
    """
    referenced_keys = broadcast_if_small(
        records.select(*OBJECT_ADDRESS_COLUMNS).distinct()
    )
    min_key, max_key = referenced_keys.agg(
        F.min("object_key"), F.max("object_key")
    ).first()
    objects_in_range = objects.filter(F.col("object_key").between(min_key, max_key))
    return validate_documents(
        objects_in_range.join(referenced_keys, OBJECT_ADDRESS_COLUMNS, "left_semi")
    )
