"""Fuzz the strict CSV, JSON, date and object key parsers against their Python equivalents."""

import json
import random
import re
from datetime import datetime
from itertools import product
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from tests import plain_python as plain
from tests.odd_data import csv_line
from tests.support import assert_same_rows
from trendlake.functions.csv_text import split_fields, split_records
from trendlake.functions.dates import parse_trending_date
from trendlake.functions.json_values import quote_numbers
from trendlake.functions.text import row_digest, url_decode
from trendlake.operators.parsing import with_parsed_json


def random_texts(tokens, count=3000, longest=6):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest + 1))) for _ in range(count)
    ]


def make_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_csv_fields_round_trip(spark):
    fields = random_texts(["a", "é", " ", ",", '"', "\n", "\r", "\\"])
    files = [
        [fields[n : n + 2], fields[n + 2 : n + 5]] for n in range(0, len(fields), 5)
    ]
    texts = [
        f"{csv_line(first)}\r\n\n{csv_line(second, True)}" for first, second in files
    ]
    records = F.transform(split_records(F.col("text")), split_fields)
    assert_same_rows(
        make_text_df(spark, texts).select("text", records), list(zip(texts, files))
    )


def test_json_parser_accepts_exactly_one_valid_value(spark):
    fragments = random_texts(
        [*'{}[],:" -.e0', "1", "true", '"a"', "\\", "NaN"], longest=4
    )
    texts = [
        *fragments,
        *(f'{{"n": 1.50, "a": {fragment}}}' for fragment in fragments),
        json.dumps("[" * 99),
    ]
    expected = [(text, plain.parse_json(text) is not plain.MISSING) for text in texts]
    for text in (F.col("text"), quote_numbers(F.col("text"))):
        parsed_df = with_parsed_json(
            make_text_df(spark, texts), "parsed", text, "variant"
        )
        assert_same_rows(
            parsed_df.select("text", F.col("parsed").isNotNull()), expected
        )


def test_only_valid_dates_in_trending_date_format_are_parsed(spark):
    def parse_date(text):
        try:
            return datetime.strptime(
                "20" + re.fullmatch(r"[0-9.]{8}", text)[0], "%Y.%d.%m"
            ).date()
        except (TypeError, ValueError):
            return None

    parts = ["00", "1", "02", "12", "13", "24", "29", "31", "99", " 1", "٠١"]
    texts = [".".join(combination) for combination in product(parts, repeat=3)]
    dates_df = make_text_df(spark, texts).select("text", parse_trending_date("text"))
    assert_same_rows(dates_df, [(text, parse_date(text)) for text in texts])


def test_url_decode_matches_unquote_plus(spark):
    keys = random_texts(["%", "+", "2", "B", "z", "é", "%C3%A9", "%2B", "%FF"])
    decoded_df = make_text_df(spark, keys).select("text", url_decode(F.col("text")))
    assert_same_rows(decoded_df, [(key, unquote_plus(key)) for key in keys])


def test_row_digest_avoids_concatenation_collisions(spark):
    values = list(product([None, "", ",", "a", "a,", "-1", "0"], repeat=3))
    df = spark.createDataFrame(values, "x string, y string, z string")
    assert df.select(row_digest("x", "y", "z")).distinct().count() == len(values)
