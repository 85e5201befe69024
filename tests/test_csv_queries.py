"""Test the CSV ingestion jobs against Python's CSV reader."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests import odd_data
from tests import plain_python as plain
from tests.odd_data import csv_line
from tests.support import assert_same_rows, utc_timestamp, read_table_rows
from trendlake.functions.csv_text import RECORD
from trendlake.plans.crawl import crawl_raw_statistics
from trendlake.plans.landing import land_files
from trendlake.plans.quarantine import quarantine_csv_records
from trendlake.plans.raw_table import query_raw_table_by_name
from trendlake.plans.statistics import clean_statistics_from_csv
from trendlake.plans.whole_lake import build_lake, run_lake_build
from trendlake.schemas import DEFAULT_REGIONS, REGIONS, STATISTICS_COLUMNS
from trendlake.sources import csv_pieces
from trendlake.sources.downloads import (
    read_csv_records,
    read_download_folder,
    scan_csv_encodings,
)
from trendlake.sources.inputs import read_input
from trendlake.sources.raw_statistics import read_statistics_csv


def test_each_file_is_read_in_its_own_charset(spark, data_dir):
    expected = [
        (
            path,
            region,
            *(record[position] or None for position in (0, 1, 2, 3, 6, 15)),
            "\N{REPLACEMENT CHARACTER}" in "".join(record),
        )
        for path, region, records in plain.read_csv_files(data_dir)
        for record in records[1:]
        if len(record) == 16
    ]
    assert_same_rows(scan_csv_encodings(spark, data_dir), expected)


def test_cleaning_keeps_complete_records_and_nulls_unfit_values(spark, data_dir):
    expected = plain.read_csv_statistics(data_dir, DEFAULT_REGIONS)
    assert_same_rows(clean_statistics_from_csv(spark, data_dir), expected)


@pytest.mark.parametrize("max_bytes", [97, 1500])
def test_chunked_read_of_large_file_returns_same_rows(spark, lake, odd_dir, max_bytes):
    land_files(read_input(spark, odd_dir, "download_files"), lake.raw_zone)
    regions = ["ca", "gb", "ru"]
    statistics_df = read_statistics_csv(
        spark, lake.raw_statistics.location, regions, max_bytes
    )
    assert_same_rows(statistics_df, plain.read_csv_statistics(odd_dir, regions))


@pytest.mark.parametrize("piece_bytes", [1, 7, 50])
def test_chunked_read_of_random_text_returns_same_records(
    spark, tmp_path, monkeypatch, piece_bytes
):
    # Synthetic data: random text in which nearly every quote is misplaced.
    rng, expected = random.Random(piece_bytes), []
    for file_no in range(40):
        text = "".join(rng.choices('""",,\n\n\rxé', k=rng.randrange(120)))
        (tmp_path / str(file_no)).mkdir()
        (tmp_path / f"{file_no}/CAvideos.csv").write_bytes(text.encode("utf-8-sig"))
        unchunked_records = enumerate(re.findall(RECORD, text))
        expected += [(f"{file_no}/CAvideos.csv", *row) for row in unchunked_records]
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    records_df = read_csv_records(read_download_folder(spark, str(tmp_path)))
    assert_same_rows(records_df.select("file_path", "record_no", "record"), expected)


@pytest.mark.parametrize("piece_bytes", [61, csv_pieces.PIECE_BYTES])
def test_all_queries_parse_csv_consistently_across_chunk_sizes(
    spark, tmp_path, monkeypatch, piece_bytes
):
    def build_line(title, description):
        return ",".join(
            ["id", "d", title, "c", "1", *"x" * 10, csv_line([description], True)]
        )

    # Synthetic data: the inch mark looks like an unterminated quote.
    lines = [
        "",
        csv_line(STATISTICS_COLUMNS),
        build_line('5" disk', "ends in a return\r"),
    ]
    lines += [build_line(f"title {n}", f'one,\n"two"\r\n\n{n}') for n in range(40)]
    contents = {"CAvideos.csv": "\r\n".join(lines), "a.json": '{"items": [{"id": 1}]}'}
    files = [
        {"file_path": name, "modified_at": utc_timestamp(1), "content": text.encode()}
        for name, text in contents.items()
    ]
    data_dir = odd_data.write_tables(tmp_path, {"download_files": files})
    assert len(plain.read_csv_statistics(data_dir, ["ca"])) == 41
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    test_each_file_is_read_in_its_own_charset(spark, data_dir)
    test_cleaning_keeps_complete_records_and_nulls_unfit_values(spark, data_dir)
    test_quarantine_names_the_place_and_the_first_fault(spark, data_dir)
    test_crawl_infers_types_from_all_records(spark, data_dir)
    test_the_whole_lake_names_each_record_once(spark, data_dir)


def test_raw_table_matches_source_records(spark, data_dir):
    category_lists = [
        row["items"] or [] for row in read_table_rows(data_dir, "category_lists")
    ]
    category_ids = [item["id"] for items in category_lists for item in items if item]
    match_counts = Counter(
        int(text) for text in category_ids if re.fullmatch("[0-9]+", text or "")
    )
    expected = [
        (*row, match_counts[row[4]])
        for row in plain.read_csv_statistics(data_dir, REGIONS)
    ]
    assert_same_rows(query_raw_table_by_name(spark, data_dir), expected)


def test_sql_filters_raw_table_by_region_and_rerun_is_idempotent(spark, lake, odd_dir):
    for _ in range(2):
        run_lake_build(read_input(spark, odd_dir, "download_files"), lake)
    region_df = spark.sql(
        f"SELECT * FROM {lake.raw_statistics.qualified_name} WHERE region = 'ru'"
    )
    assert_same_rows(region_df, plain.read_csv_statistics(odd_dir, ["ru"]))


def test_quarantine_names_the_place_and_the_first_fault(spark, data_dir):
    expected = []
    for path, region, records in plain.read_csv_files(data_dir):
        for record_no, record in enumerate(records[1:], start=1):
            values = map(plain.convert, record, plain.COLUMN_TYPES)
            columns = zip(STATISTICS_COLUMNS, record, values)
            invalid_columns = [
                name for name, text, value in columns if text and value is None
            ]
            if len(record) != 16:
                reason = "too_few_fields" if len(record) < 16 else "too_many_fields"
                expected.append((path, record_no, region, len(record), reason, None))
            elif invalid_columns:
                expected.append(
                    (path, record_no, region, 16, "bad_value", invalid_columns[0])
                )
    assert_same_rows(quarantine_csv_records(spark, data_dir), expected)


def test_crawl_infers_types_from_all_records(spark, data_dir):
    headers = defaultdict(list)
    type_counts = defaultdict(Counter)
    for _, region, records in plain.read_csv_files(data_dir):
        for record_no, record in enumerate(records):
            for column_no, text in enumerate(record, start=1):
                if record_no == 0:
                    headers[region, column_no].append(text)
                elif len(record) == 16:
                    castable_types = [
                        t
                        for t in ("bigint", "boolean")
                        if plain.convert(text, t) is not None
                    ]
                    value_type = (
                        castable_types[0]
                        if castable_types
                        else "string" if text else "empty"
                    )
                    type_counts[region, column_no][value_type] += 1
    expected = []
    for column_key, counts in type_counts.items():
        observed_types = set(counts) - {"empty"}
        inferred_type = observed_types.pop() if len(observed_types) == 1 else "string"
        ordered_counts = [
            counts[value_type]
            for value_type in ("empty", "bigint", "boolean", "string")
        ]
        expected.append(
            (
                *column_key,
                min(headers[column_key], default=None),
                inferred_type,
                *ordered_counts,
            )
        )
    assert_same_rows(crawl_raw_statistics(spark, data_dir), expected)


def test_the_whole_lake_names_each_record_once(spark, data_dir):
    titles = defaultdict(set)
    for document in plain.read_downloaded_documents(data_dir):
        for _, _, category_id, _, title, _ in plain.extract_category_rows(document):
            if re.fullmatch("[0-9]+", category_id or ""):
                titles[int(category_id)] |= {title} - {None}
    rows = plain.read_csv_statistics(data_dir, DEFAULT_REGIONS)
    expected = [
        (*row, min(titles[row[4]], default=None)) for row in rows if row[4] in titles
    ]
    assert_same_rows(build_lake(spark, data_dir), expected)
