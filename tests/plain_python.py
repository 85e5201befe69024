"""The lake's file formats read with Python's standard library, one record at a time."""

import csv
import io
import json
import re
from urllib.parse import unquote_plus

from tests.odd_data import BOM
from tests.support import read_table_rows
from trendlake.schemas import REGIONS, STATISTICS_SCHEMA

MISSING = object()
COLUMN_TYPES = [column.dataType.simpleString() for column in STATISTICS_SCHEMA]
ITEM_PATHS = [
    "kind",
    "etag",
    "id",
    "snippet.channelId",
    "snippet.title",
    "snippet.assignable",
]


def convert(text, kind):
    if text is None or kind == "string":
        return text
    text = text.strip(" ")
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    fits = re.fullmatch("[-+]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if fits else None


def read_csv_files(data_dir):
    """The path, region and records (header first) of each regional CSV file."""
    for file in read_table_rows(data_dir, "download_files"):
        for region in REGIONS:
            if file["file_path"].split("/")[-1] == f"{region.upper()}videos.csv":
                text = file["content"].decode(
                    file["charset_name"] or "utf-8", "replace"
                )
                lines = io.StringIO(text.removeprefix(BOM), newline="")
                yield file["file_path"], region, [
                    record for record in csv.reader(lines) if record
                ]


def read_csv_statistics(data_dir, regions):
    return [
        (
            *(
                convert(field or None, kind)
                for field, kind in zip(record, COLUMN_TYPES)
            ),
            region,
        )
        for _, region, records in read_csv_files(data_dir)
        for record in records[1:]
        if len(record) == 16 and region in regions
    ]


def parse_json(text, **options):
    try:
        return json.loads(text, parse_constant=int, **options)
    except ValueError:
        return MISSING


def get_path(value, path):
    for name in path.split("."):
        value = value.get(name, MISSING) if isinstance(value, dict) else MISSING
    return value


def get_array(value, path):
    found = get_path(value, path)
    return found if isinstance(found, list) else []


def type_name(value):
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    names = {
        str: "string",
        bool: "boolean",
        float: "double",
        list: "array",
        dict: "struct",
    }
    return names.get(type(value), "void")


def to_text(value):
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def scalar_text(value):
    return None if type_name(value) in ("void", "array", "struct") else to_text(value)


def read_category_objects(data_dir):
    """The category objects in order of upload, each with its parsed ``document``."""
    rows = read_table_rows(data_dir, "category_objects")
    rows.sort(key=lambda row: (row["modified_at"], row["object_key"]))
    return [
        row | {"document": parse_json(row["body"].removeprefix(BOM))} for row in rows
    ]


def documents(data_dir):
    pattern = r"raw_statistics_reference_data/.*\.json"
    return [
        row
        for row in read_category_objects(data_dir)
        if re.fullmatch(pattern, row["object_key"])
    ]


def read_downloaded_documents(data_dir):
    files = read_table_rows(data_dir, "download_files")
    return [
        parse_json(file["content"])
        for file in files
        if file["file_path"].endswith(".json")
    ]


def extract_category_rows(document):
    """The six-column rows of a document; none if it is unusable."""
    values = [
        [get_path(item, path) for path in ITEM_PATHS]
        for item in get_array(document, "items")
    ]
    if all(value is MISSING for row in values for value in row):
        return []
    return [
        (*map(scalar_text, texts), flag if type(flag) is bool else None)
        for *texts, flag in values
    ]


def read_observations(data_dir):
    """Country, id, title, key and upload time of each observation, in order."""
    for row in documents(data_dir):
        named = re.fullmatch(r".*/([A-Z]{2})_category_id\.json", row["object_key"])
        for item in get_array(row["document"], "items") if named else []:
            identifier = scalar_text(get_path(item, "id"))
            title = get_path(item, "snippet.title")
            if isinstance(title, str) and re.fullmatch("[0-9]{1,18}", identifier or ""):
                country = named[1].lower()
                yield country, int(identifier), title, row["object_key"], row[
                    "modified_at"
                ]


def extract_object_locations(event):
    """The bucket and decoded key of each record of an event, None where absent."""
    for record in get_array(parse_json(event["payload"]), "Records"):
        bucket = get_path(record, "s3.bucket.name")
        key = get_path(record, "s3.object.key")
        yield (
            bucket if isinstance(bucket, str) else None,
            unquote_plus(key) if isinstance(key, str) else None,
        )


def read_json_records(data_dir, **options):
    """The JSON lines that are objects, each with its parsed ``record``."""
    lines = read_table_rows(data_dir, "statistics_json_lines")
    parsed = [
        line | {"record": parse_json(line["json_text"], **options)} for line in lines
    ]
    return [line for line in parsed if isinstance(line["record"], dict)]
