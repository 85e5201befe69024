"""Tests for very wide and deeply nested records mixed with typical ones. All data is synthetic."""

import json
import sys

import pytest
from pyspark.sql import functions as F

from tests import odd_data
from tests import test_document_queries as documents
from tests import test_feed_queries as feeds
from tests.support import utc_timestamp, make_category_object
from trendlake.functions.json_values import json_string, json_type, scalar_text


def make_nested_json(depth):
    return '{"n": ' * depth + "1" + "}" * depth


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    values = [1, "text", None, True, [1], 2.5]
    wide_record = json.dumps({f"Field {n}": values[n % 6] for n in range(10_001)})
    records = [
        wide_record,
        '{"id": 1, "Field 9996": "x", "only": null}',
        '{"id": "1"}',
        '{"id": 2}',
    ]
    records.append(json.dumps({f"Field {n}": 7 for n in range(600)}))
    lines = [
        {
            "file_path": "feed",
            "line_no": n,
            "modified_at": utc_timestamp(1).replace(month=1 + n % 2),
        }
        | {"json_text": text}
        for n, text in enumerate([*records, make_nested_json(900)])
    ]
    items = enumerate([*records, make_nested_json(1200)])
    category_objects = [
        make_category_object(f"{n}.json", f'{{"items": [{text}]}}') for n, text in items
    ]
    tables = {"statistics_json_lines": lines, "category_objects": category_objects}
    return odd_data.write_tables(tmp_path_factory.mktemp("wide"), tables)


@pytest.fixture(autouse=True)
def room_to_recurse():
    """Raise the recursion limit for the Python reference code. Spark workers keep the default."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(5000)
    yield
    sys.setrecursionlimit(original_limit)


@pytest.mark.parametrize(
    "compare",
    [
        documents.test_all_fields_are_flattened_unless_names_clash,
        documents.test_crawl_counts_every_path_at_any_depth,
        feeds.test_mixed_fields_keep_each_value_under_its_own_type,
        feeds.test_only_fields_without_any_value_are_dropped,
        feeds.test_each_column_is_added_by_the_first_month_that_has_it,
    ],
)
def test_preserves_all_fields(spark, wide_dir, compare):
    compare(spark, wide_dir)


def test_detects_json_types_at_max_parser_depth(spark):
    json_texts = [
        make_nested_json(999),
        "[" * 999 + "]" * 999,
        "{}",
        "[]",
        '"{}"',
        "null",
    ]
    df = spark.createDataFrame([(text,) for text in json_texts], "text string")
    variant = F.parse_json("text")
    actual = df.select(
        json_type(variant), json_string(variant), scalar_text(variant)
    ).collect()
    container_rows = [("struct", None, None), ("array", None, None)]
    assert actual == [
        *container_rows,
        *container_rows,
        ("string", "{}", "{}"),
        ("void", None, None),
    ]
