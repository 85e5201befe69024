"""Test the category document and notification jobs against Python's JSON parser."""

from collections import Counter, defaultdict
from itertools import groupby

from tests import plain_python as plain
from tests.support import assert_same_rows, read_table_rows
from trendlake.plans import categories
from trendlake.plans.crawl import crawl_category_documents
from trendlake.plans.wide_categories import clean_categories_all_fields
from trendlake.reports.audits import reconcile_notifications
from trendlake.reports.history import category_title_history, enrich_with_category_as_of
from trendlake.streaming.categories import (
    stream_category_ingest,
    stream_notification_ingest,
)


def rows_by_key(documents):
    return {
        row["object_key"]: plain.extract_category_rows(row["document"])
        for row in documents
    }


def test_append_keeps_all_items_from_valid_documents(spark, data_dir):
    expected = [
        row for rows in rows_by_key(plain.documents(data_dir)).values() for row in rows
    ]
    assert_same_rows(categories.clean_categories(spark, data_dir), expected)


def test_streaming_adds_object_key_and_item_position(spark, data_dir):
    expected = [
        (object_key, item_no, *row)
        for object_key, rows in rows_by_key(plain.documents(data_dir)).items()
        for item_no, row in enumerate(rows, start=1)
    ]
    assert_same_rows(stream_category_ingest(spark, data_dir), expected)


def test_overwrite_keeps_only_last_valid_document(spark, data_dir):
    valid_batches = [[], *filter(None, rows_by_key(plain.documents(data_dir)).values())]
    assert_same_rows(
        categories.overwrite_category_table(spark, data_dir), valid_batches[-1]
    )


def test_status_reports_first_applicable_reason(spark, data_dir):
    def get_expected_status(document):
        items = plain.get_path(document, "items")
        reasons = {
            "unparsable": document is plain.MISSING,
            "wrong_shape": not isinstance(items, list),
            "no_items": items == [],
            "no_fields": not plain.extract_category_rows(document),
        }
        empty_statuses = [
            ("empty", reason, None) for reason, applies in reasons.items() if applies
        ]
        return empty_statuses[0] if empty_statuses else ("written", None, len(items))

    expected = [
        (row["object_key"], *get_expected_status(row["document"]))
        for row in plain.documents(data_dir)
    ]
    assert_same_rows(categories.ingest_status_report(spark, data_dir), expected)


def test_all_fields_are_flattened_unless_names_clash(spark, data_dir):
    def flatten(value, path=()):
        if not isinstance(value, dict):
            return [(path, value)]
        return [
            leaf
            for name, member in value.items()
            for leaf in flatten(member, (*path, name))
        ]

    expected = []
    for row in plain.documents(data_dir):
        items = enumerate(plain.get_array(row["document"], "items"), start=1)
        fields = [
            (n, *leaf)
            for n, item in items
            if isinstance(item, dict)
            for leaf in flatten(item)
        ]
        column_names = {path: "_".join(path).lower() for _, path, _ in fields}
        if len(set(column_names.values())) == len(column_names):
            expected += [
                (row["object_key"], item_no, column_names[path], plain.to_text(value))
                for item_no, path, value in fields
                if value is not None
            ]
    assert_same_rows(clean_categories_all_fields(spark, data_dir), expected)


def test_crawl_counts_every_path_at_any_depth(spark, data_dir):
    type_counts = defaultdict(Counter)
    object_keys = defaultdict(set)

    def visit(value, path, object_key):
        type_counts[path][plain.type_name(value)] += 1
        object_keys[path].add(object_key)
        for name, member in value.items() if isinstance(value, dict) else []:
            visit(member, f"{path}.{name}", object_key)
        for element in value if isinstance(value, list) else []:
            visit(element, f"{path}[]", object_key)

    for row in plain.documents(data_dir):
        for name, member in (
            row["document"].items() if isinstance(row["document"], dict) else []
        ):
            visit(member, name, row["object_key"])
    expected = []
    for path, counts in type_counts.items():
        observed_types = list(set(counts) - {"void"}) or ["void"]
        inferred_type = observed_types[0] if len(observed_types) == 1 else "choice"
        expected.append(
            (
                path,
                inferred_type,
                len(object_keys[path]),
                counts.total(),
                counts["void"],
            )
        )
    assert_same_rows(crawl_category_documents(spark, data_dir), expected)


def test_upsert_keeps_latest_observation_per_country_and_category(spark, data_dir):
    latest_by_key = {
        observation[:2]: observation
        for observation in plain.read_observations(data_dir)
    }
    assert_same_rows(
        categories.upsert_country_categories(spark, data_dir), latest_by_key.values()
    )


def build_title_timelines(data_dir):
    timelines = defaultdict(dict)
    for country, category_id, title, _, modified_at in plain.read_observations(
        data_dir
    ):
        timelines[country, category_id][modified_at] = title
    return timelines


def test_history_creates_new_version_on_title_change(spark, data_dir):
    expected = []
    for category_key, timeline in build_title_timelines(data_dir).items():
        start_times = [next(group) for _, group in groupby(timeline, timeline.get)]
        for version, (start, end) in enumerate(
            zip(start_times, [*start_times[1:], None]), start=1
        ):
            expected.append((*category_key, version, timeline[start], start, end))
    assert_same_rows(category_title_history(spark, data_dir), expected)


def test_as_of_join_uses_title_effective_at_arrival_time(spark, data_dir):
    timelines = build_title_timelines(data_dir)
    expected = []
    columns = ("region", "video_id", "trending_date", "category_id", "arrived_at")
    for row in read_table_rows(data_dir, "raw_statistics"):
        timeline = timelines[row["region"], row["category_id"]]
        observed_at = max(
            (time for time in timeline if time <= row["arrived_at"]), default=None
        )
        expected.append(
            (*map(row.get, columns), timeline.get(observed_at), observed_at)
        )
    assert_same_rows(enrich_with_category_as_of(spark, data_dir), expected)


def objects_by_location(data_dir):
    return {
        (row["bucket_name"], row["object_key"]): row
        for row in plain.read_category_objects(data_dir)
    }


def test_ingest_reports_status_for_every_notification_record(spark, data_dir):
    objects = objects_by_location(data_dir)
    expected = []
    for event in read_table_rows(data_dir, "arrival_events"):
        status_rows = []
        for record_no, location in enumerate(
            plain.extract_object_locations(event), start=1
        ):
            row_count = (
                len(plain.extract_category_rows(objects[location]["document"]))
                if location in objects
                else 0
            )
            status = (
                "written" if row_count else "empty" if location in objects else "failed"
            )
            status_rows.append(
                (event["event_id"], record_no, location[1], status, row_count or None)
            )
        expected += status_rows or [(event["event_id"], None, None, "no-records", None)]
    assert_same_rows(categories.ingest_from_notifications(spark, data_dir), expected)


def events_by_location(data_dir):
    """Group events by non-null bucket and key, with one entry per referencing record."""
    events = {
        event["event_id"]: event
        for event in read_table_rows(data_dir, "arrival_events")
    }
    grouped_events = defaultdict(list)
    for event in events.values():
        for location in plain.extract_object_locations(event):
            if None not in location:
                grouped_events[location].append(
                    (event["event_time"], event["event_id"])
                )
    return grouped_events


def test_streaming_processes_each_event_once(spark, data_dir):
    objects = objects_by_location(data_dir)
    expected = []
    for location, events in events_by_location(data_dir).items():
        if location in objects:
            row_count = len(events) * len(
                plain.extract_category_rows(objects[location]["document"])
            )
            expected.append((location[1], len(events), row_count, max(events)[0]))
    assert_same_rows(stream_notification_ingest(spark, data_dir), expected)


def test_reconciliation_detects_unannounced_and_missing_objects(spark, data_dir):
    objects = objects_by_location(data_dir)
    grouped_events = events_by_location(data_dir)
    expected = []
    for location in {*objects, *grouped_events}:
        events = set(grouped_events.get(location, []))
        status = (
            "missing"
            if location not in objects
            else "announced" if events else "unannounced"
        )
        first_event_time = min(events)[0] if events else None
        modified_at = objects.get(location, {}).get("modified_at")
        expected.append((*location, status, len(events), first_event_time, modified_at))
    assert_same_rows(reconcile_notifications(spark, data_dir), expected)


def test_notification_ingest_respects_write_mode(spark, data_dir):
    objects = {
        (row["bucket_name"], row["object_key"]): row
        for row in plain.read_category_objects(data_dir)
    }
    events = read_table_rows(data_dir, "arrival_events")
    events.sort(key=lambda event: (event["event_time"], event["event_id"]))
    event_objects = [
        objects.get(location)
        for event in events
        for location in plain.extract_object_locations(event)
    ]
    batches = [
        rows
        for obj in event_objects
        if obj and (rows := plain.extract_category_rows(obj["document"]))
    ]
    batches_by_mode = {
        "append": batches,
        "overwrite": batches[-1:],
        "overwrite_partitions": batches[-1:],
    }
    expected = [
        (mode, *row)
        for mode in batches_by_mode
        for rows in batches_by_mode[mode]
        for row in rows
    ]
    assert_same_rows(categories.ingest_notifications_by_mode(spark, data_dir), expected)
