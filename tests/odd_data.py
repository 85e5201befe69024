"""Small synthetic input tables covering nulls, ties and malformed records."""

import json
import random
from datetime import date, timedelta
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import make_statistics_row, utc_timestamp, make_category_object
from trendlake.schemas import INPUT_SCHEMAS, STATISTICS_COLUMNS

BOM = "\N{BYTE ORDER MARK}"
# The last two values sort differently in code point order and UTF-16 order.
NAMES = ["", " ", "Ann", "ann", "Ann ", "Zoë", "Яна", "ｚ", "🎉"]
NONEXISTENT_DATES = ["24.31.02", "23.29.02"]
INVALID_DATES = [
    "",
    *NONEXISTENT_DATES,
    "24.1.1",
    "2024-01-05",
    "24.05.13",
    "24.05.01\n",
    "24.00.01",
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "0000-01-01T00:00:00.000Z",
    "2024-02-30T09:05:00.000Z",
    "2024-01-03T24:00:00.000Z",
    "2024-01-03T09:05:60.000Z",
    "2024-01-03T09:05:00Z",
]

DOCUMENTS = [
    "",
    " ",
    "<html>later</html>",
    '{"items": [',
    '{"items": [{"id": "1"}]} trailing',
    '{"items": [{"id": "1"}]}]',
    '{"items": [{"id": "1"}]}, 5',
    "{'items': [{'id': '1'}]}",
    '{"items": [{"id": NaN}]}',
    "null",
    '[{"items": [{"id": "1"}]}]',
    "{}",
    '{"items": {"id": "1"}}',
    '{"items": "[]"}',
    '{"Items": [{"id": "1"}]}',
    '{"items": []}',
    '{"items": [{"z": 1}, null, 5, {"ID": "1", "snippet": {"channelid": "x"}}]}',
    '{"items": [{"id": null}]}',
    '{"items": [{"snippet": {"assignable": null}}, {}, {"snippet": null}, {"snippet": "text"}]}',
    '{"items": [{"id": "7"}, {"z": 1}, null, [{"id": "8"}], "text"]}',
    '{"items": [{"id": 7.0, "kind": true, "etag": [1, "é"], "snippet": {"title": {"a": {}}}}]}',
    '{"items": [{"id": 1.5, "kind": "[1]", "snippet": {"title": 2024, "assignable": "true"}}]}',
    '{"items": [{"id": 99999999999999999999, "snippet": {"title": "Huge", "assignable": 1}}]}',
    '{"items": [], "items": [{"id": "1", "id": "2", "snippet": {"title": "a", "title": "b"}}]}',
    BOM
    + '{"items": [{"id": "02", "snippet": {"title": " Marked ", "assignable": false}}]}',
    '{"items": [{"id": "3", "a": {"b": 1}}, {"a_b": null}]}',
    '{"items": [{"id": "3", "Note": 1, "note": 2}]}',
    '{"items": [{"id": "4", "_object_key": "x", "item_no": 9, "a.b `c\'": "${d}", "": 1}]}',
    '{"items": [{"id": "5", "a": {"a": {"a": {"a": {"a": {"a": {"a": {"a": [[1], []]}}}}}}}}]}',
]

JSON_LINES = [
    "",
    "null",
    "[]",
    "503",
    '{"video_id": "cut',
    '{"video_id": "first"}{"video_id": "second"}',
    '{"views": 01}',
    '{1: "number as a name"}',
    "{}",
    '{"region": "CA"}',
    '{"region": "de"}',
    '{"region": null, "views": " +12 ", "likes": "n/a", "dislikes": 12.5, "comment_count": 12.0}',
    '{"region": "gb", "title": 2024, "tags": ["a", 1], "description": "", "video_id": true}',
    '{"title": 1.50, "channel_title": 1e3, "description": "say \\"5\\", 6: \\\\", "views": -0}',
    '{"views": 9223372036854775807, "likes": 9223372036854775808, "category_id": "007"}',
    '{"comments_disabled": " TRUE", "ratings_disabled": "yes", "video_error_or_removed": 1}',
    '{"views": 1, "views": 2, "Views": "three", "title": {"a": 1, "a": 2}, "tags": "[x]"}',
    '{"never": null, "_file_path": 1, "odd name.`x`": [], "line_no": {}, "it\'s\\\\": "${x}"}',
    '{"title":\r"carriage return",\n"views": 3, "comments_disabled": false}',
]

PAYLOADS = [
    "",
    "[]",
    '{"Event": "TestEvent"}',
    '{"Records": []}',
    '{"Records": {}}',
    '{"records": [{}]}',
    '{"Records": [{"s3"',
    '{"Records": [null, 1, {}, {"s3": {"bucket": {"name": "raw"}, "object": {}}}]}',
    '{"Records": [{"s3": {"object": {"key": "no+bucket"}}}]}',
]


def generate_tables(seed=0):
    rng = random.Random(seed)
    raw_rows = _generate_statistics(rng, 900, ["ca", "gb", "us", "de", "CA", "kr"])
    resent_rows = [
        row | {"arrived_at": utc_timestamp(rng.choice([6, 20]))}
        for row in raw_rows[::2]
    ]
    resent_rows = [
        row for row in resent_rows if row["region"] == "gb" and row["category_id"] != 2
    ]
    resent_rows += [
        row | {"category_id": 9} for row in _generate_statistics(rng, 60, ["gb", "fr"])
    ]
    objects = _generate_category_objects(rng)
    return {
        "raw_statistics": raw_rows,
        "resent_statistics": resent_rows,
        "category_lists": _lists(),
        "category_objects": objects,
        "arrival_events": _generate_events(rng, objects),
        "statistics_json_lines": _generate_json_lines(rng),
        "download_files": _generate_downloads(rng),
    }


def write_tables(data_dir, rows_by_table):
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def _generate_statistics(rng, count, regions):
    rows = []
    for _ in range(count):
        video_index = rng.randrange(40)
        start_date = rng.choice(
            [date(2023, 12, 28), date(2024, 2, 10), date(2024, 2, 24)]
        )
        trending_date = start_date + timedelta(rng.randrange(7))
        publish_date = start_date - timedelta(rng.randrange(-2, 3))
        tags = [f'"Tag {(video_index + rng.randrange(4)) // 2}"' for _ in range(3)]
        tags += rng.sample(
            ["[none]", "", ' " ÉTÉ " ', "été", *NAMES[-2:]], rng.randrange(2)
        )
        row = make_statistics_row(
            video_id=rng.choice(
                [f"video-{video_index:05d}"] * 3
                + ["#NAME?", f"VIDEO-{video_index % 3:05d}"]
            ),
            trending_date=rng.choice(
                [f"{trending_date:%y.%d.%m}"] * 9 + [rng.choice(INVALID_DATES)]
            ),
            title=rng.choice(NAMES),
            channel_title=NAMES[(video_index // 5 + rng.randrange(2)) % len(NAMES)],
            category_id=rng.choice([1, 1, 2, 3, 7, 0, -1, 99]),
            publish_time=rng.choice(
                [f"{publish_date}T23:30:00.250Z"] * 6 + [rng.choice(INVALID_TIMESTAMPS)]
            ),
            tags=rng.choice(["|".join(tags)] * 8 + ["[none]", ""]),
            views=rng.choice(
                [-1, 0, 5, 5, 100, 101, 3_000_000_000, rng.randrange(10**6)]
            ),
            likes=rng.choice([-1, 0, 1, 50]),
            dislikes=rng.choice([0, 1, 1, 7]),
            comment_count=rng.choice([0, 3, 4]),
            comments_disabled=rng.random() < 0.3,
            ratings_disabled=rng.random() < 0.3,
            video_error_or_removed=rng.random() < 0.1,
            description=rng.choice(["", 'a, "b"\nc\\', "plain words"]),
            region=rng.choice(regions),
            source_file=f"file-{rng.randrange(300)}.csv",
            arrived_at=utc_timestamp(
                rng.choice([1, 6, 14, 15, 20]), rng.choice([0, 23])
            ),
        )
        row |= {name: None for name in STATISTICS_COLUMNS if rng.random() < 0.06}
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [
        make_statistics_row(region="jp", **dict.fromkeys(STATISTICS_COLUMNS))
    ]


def _lists():
    def make_item(category_id, title):
        snippet = {"channelid": "owner", "title": title, "assignable": True}
        return {"kind": "category", "etag": None, "id": category_id, "snippet": snippet}

    invalid_id_items = [
        make_item(raw_id, "Never")
        for raw_id in (None, "", "-1", " 2", "2\n", "2.0", "9" * 20)
    ]
    untitled_item = {"id": "3"}
    return [
        {
            "file_name": "CA_category_id.json",
            "items": [make_item("1", "b"), make_item("07", "🎉"), None],
        },
        {
            "file_name": "GB_category_id.json",
            "items": [make_item("1", None), make_item("2", "Two")] * 2,
        },
        {
            "file_name": "US_category_id.json",
            "items": [make_item("1", "B"), make_item("7", "ｚ"), untitled_item],
        },
        {
            "file_name": "de_category_id.json",
            "items": [make_item("000", "Nil"), make_item("9", "New")],
        },
        {"file_name": "JP_category_id.json", "items": invalid_id_items},
        {"file_name": "KR_category_id.json", "items": None},
    ]


def _generate_category_objects(rng):
    objects = [
        make_category_object(f"{n}/GB_category_id.json", body)
        for n, body in enumerate(DOCUMENTS)
    ]
    for n in range(60):
        items = [
            {
                "id": rng.choice([1, "1", "01", "2", "x"]),
                "snippet": {"title": rng.choice("aaAb")},
            }
            for _ in range(3)
        ]
        name = rng.choice(
            ["US_category_id.json"] * 5 + ["us_category_id.json", "US.JSON"]
        )
        modified_at = utc_timestamp(
            rng.randrange(2, 5), rng.randrange(3), rng.randrange(4)
        )
        objects.append(
            make_category_object(
                f"pull {n}+é=100%/{name}", json.dumps({"items": items}), modified_at
            )
        )
    other_prefix_object = make_category_object(
        "", '{"items": [{"id": "1"}]}', utc_timestamp(9)
    ) | {"object_key": "other/a.json"}
    return objects + [
        other_prefix_object,
        make_category_object("last/US_category_id.json", "{}", utc_timestamp(9)),
    ]


def make_notification(*keys, bucket="raw"):
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}} for key in keys
    ]
    return json.dumps({"Records": records})


def _generate_events(rng, objects):
    keys = [quote_plus(row["object_key"], safe="/") for row in objects]
    payloads = [
        make_notification(*rng.choices(keys, k=rng.randrange(1, 4))) for _ in range(50)
    ]
    payloads += [
        make_notification(
            keys[40], keys[40], keys[41].replace("%25", "%"), "gone%zz%+1%FF%2"
        ),
        make_notification(keys[42], bucket="elsewhere"),
        *PAYLOADS,
    ]
    events = [
        {
            "event_id": n,
            "event_time": utc_timestamp(rng.randrange(1, 9)),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return events + events[::7]


def _generate_json_lines(rng):
    subdirs = [
        "region=ca/2024",
        "unsorted",
        "a/region=us/region=de",
        "myregion=ca",
        "region=",
    ]
    return [
        {
            "file_path": f"raw_statistics/{subdir}/feed.json",
            "line_no": n,
            "modified_at": utc_timestamp(31, 23)
            + timedelta(days=rng.choice([-40, 0, 1])),
            "json_text": text,
        }
        for subdir in subdirs
        for n, text in enumerate(rng.sample(JSON_LINES, 16), start=1)
    ]


def csv_line(fields, always_quote=False):
    def format_field(field):
        needs_quotes = always_quote or any(char in field for char in ',"\r\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields))


def _generate_csv_text(rng, extra_chars):
    numbers = [
        "1",
        "1",
        "2",
        "7",
        " +7 ",
        "-3",
        "",
        " ",
        "n/a",
        "1,4",
        "1.2E+07",
        "\t5",
        "9" * 19,
    ]
    booleans = ["True", "FALSE", "false", " true ", "", "yes", "1"]
    fragments = ["x", " ", ",", '"', "\n", "\r\n", "\\", "#", "\t", "\0", *extra_chars]
    lines = [csv_line(STATISTICS_COLUMNS, rng.random() < 0.3)]
    for _ in range(rng.randrange(25)):
        fields = [
            (
                rng.choice(
                    booleans
                    if isinstance(default, bool)
                    else numbers[: rng.choice([7, 7, 13])]
                )
                if isinstance(default, int)
                else "".join(rng.choices(fragments, k=rng.randrange(4)))
            )
            for default in list(make_statistics_row().values())[
                : rng.choice([16] * 8 + [2, 15, 17])
            ]
        ]
        line = csv_line(fields, rng.random() < 0.2)
        lines += rng.choice([[line]] * 8 + [[line, line], [""], [" "], [lines[0]]])
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines[:-1])
    return text + lines[-1] + rng.choice(["\n", "\r\n", ""])


def _generate_downloads(rng):
    chars_by_charset = {
        None: "é🎉",
        "UTF-8": "я\x85",
        "ISO-8859-1": "éÿ\x85",
        "windows-1251": "я№",
    }
    files = []
    for n in range(32):
        charset = list(chars_by_charset)[n % 4]
        text = (BOM if n % 8 == 0 else "") + _generate_csv_text(
            rng, chars_by_charset[charset]
        )
        content = text.encode(charset or "utf-8").replace(b"x", b"\x98", n % 3)
        files.append(
            (f"export {n}/{rng.choice(['CA', 'US', 'RU'])}videos.csv", charset, content)
        )
    long_record = csv_line(
        [*"abcd", "1", *"fg", *"1234", "h", *["true"] * 3, 'a"\n' * 20_000]
    )
    files += [
        ("GBvideos.csv", None, f"short,header\n{long_record}".encode()),
        ("empty/GBvideos.csv", None, b""),
        ("DEvideos.csv", None, csv_line(STATISTICS_COLUMNS).encode()),
        (
            "../_hidden/.a:b.json",
            None,
            b'{"items": [{"id": "1", "snippet": {"title": "One"}}]}',
        ),
        (
            "binary.json",
            None,
            b'{"items": [{"id": "1", "snippet": {"title": "A\xff"}}]}',
        ),
    ]
    unmatched_names = [
        "BRvideos.csv",
        "cavideos.csv",
        "xCAvideos.csv",
        "CAvideos.csv.tmp",
        "US.JSON",
    ]
    files += [(name, None, files[0][2]) for name in unmatched_names]
    files += [
        (f"{n}/CA_category_id.json", None, body.encode())
        for n, body in enumerate(DOCUMENTS)
    ]
    return [
        {
            "file_path": path,
            "modified_at": utc_timestamp(1),
            "charset_name": charset,
            "content": content,
        }
        for path, charset, content in files
    ]
