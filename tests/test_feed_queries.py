"""Test the JSON Lines ingestion jobs against Python's JSON parser."""

from collections import defaultdict

from tests import plain_python as plain
from tests.support import assert_same_rows
from trendlake.plans import feeds
from trendlake.plans.statistics import clean_statistics_from_json
from trendlake.schemas import DEFAULT_REGIONS, STATISTICS_COLUMNS

SCALAR_TYPES = ("long", "double", "string", "boolean")


def values_by_field(lines):
    values = defaultdict(list)
    for line in lines:
        for name, value in line["record"].items():
            values[name].append(value)
    return values


def test_cleaning_casts_values_from_raw_text(spark, data_dir):
    expected = []
    for line in plain.read_json_records(data_dir, parse_int=str, parse_float=str):
        record = line["record"]
        partition_regions = [
            part[7:]
            for part in line["file_path"].split("/")[:-1]
            if part[:7] == "region="
        ]
        region = next(
            name
            for name in [record.get("region"), *partition_regions, ""]
            if name is not None
        )
        if region in DEFAULT_REGIONS:
            raw_values = [
                plain.scalar_text(record.get(name)) for name in STATISTICS_COLUMNS
            ]
            expected.append(
                (*map(plain.convert, raw_values, plain.COLUMN_TYPES), region)
            )
    assert_same_rows(clean_statistics_from_json(spark, data_dir), expected)


def test_mixed_fields_keep_each_value_under_its_own_type(spark, data_dir):
    lines = plain.read_json_records(data_dir)
    expected = []
    values = values_by_field(lines)
    types_by_field = {name: set(map(plain.type_name, values[name])) for name in values}
    for line in lines:
        for name, value in line["record"].items():
            if value is not None and len(types_by_field[name] - {"void"}) > 1:
                value_type = plain.type_name(value).replace("bigint", "long")
                value = float(value) if value_type == "double" else value
                typed_values = [
                    value if value_type == t else None for t in SCALAR_TYPES
                ]
                expected.append(
                    (
                        line["file_path"],
                        line["line_no"],
                        name,
                        value_type,
                        *typed_values,
                    )
                )
    assert_same_rows(feeds.resolve_choice(spark, data_dir), expected)


def test_only_fields_without_any_value_are_dropped(spark, data_dir):
    lines = plain.read_json_records(data_dir)
    expected = []
    for name, values in values_by_field(lines).items():
        non_null_count = len(values) - values.count(None)
        expected.append(
            (name, len(values), non_null_count, non_null_count == 0, len(lines))
        )
    assert_same_rows(feeds.drop_null_fields(spark, data_dir), expected)


def test_each_column_is_added_by_the_first_month_that_has_it(spark, data_dir):
    lines = plain.read_json_records(data_dir)
    batches = defaultdict(list)
    for line in lines:
        batches[f"{line['modified_at']:%Y-%m}"].append(line["record"])
    expected = []
    for name in values_by_field(lines):
        first_month = min(
            month
            for month in batches
            if any(name in record for record in batches[month])
        )
        for month, records in batches.items():
            non_null_count = sum(record.get(name) is not None for record in records)
            expected.append(
                (month, name, len(records), non_null_count, month == first_month)
            )
    assert_same_rows(feeds.append_with_schema_evolution(spark, data_dir), expected)
