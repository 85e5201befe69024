"""Test fingerprint similarity estimates against the exact generalised Jaccard similarity."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import sort_rows, make_documents_df, text, collect_sorted_rows
from trendlake.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    weighted_samples,
    with_fingerprints,
)

PAIRS = [
    ("a", "a a a a a a a"),
    ("a " * 500 + "b", "a " + "b " * 500),
    (text(400, 1), text(200, 1) + " " + text(200, 2)),
    (text(3000, 1), text(3000, 2)),
    (text(50, 1), " ".join([text(50, 1)] * 3)),
    ("One Two", "two\none"),
    ("one", "two"),
]


def generalised_jaccard(*texts):
    left, right = (
        Counter(
            {word: 1 + math.log(n) for word, n in Counter(body.lower().split()).items()}
        )
        for body in texts
    )
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize("pair", PAIRS, ids=range(len(PAIRS)))
def test_sample_collision_rate_approximates_jaccard_similarity(pair):
    left, right = weighted_samples(pa.array(pair), 20_000, 0)
    assert (left == right).mean() == pytest.approx(
        generalised_jaccard(*pair), abs=0.012
    )


def test_estimated_similarity_equals_fraction_of_matching_samples(spark):
    pairs_df = spark.createDataFrame(PAIRS, "left string, right string")
    similarity = estimate_similarity(
        fingerprint("left", 100), fingerprint("right", 100)
    )
    for left, right, actual in pairs_df.withColumn("found", similarity).collect():
        samples = weighted_samples(pa.array([left, right]), 100, 0)
        assert actual == (samples[0] == samples[1]).mean()


def test_fingerprint_depends_only_on_document_text(spark):
    rows = support.edge_case_rows()
    extra_columns = support.conflicting_columns("fingerprint")
    result = with_fingerprints(make_documents_df(spark, rows, **extra_columns))
    expected = (
        weighted_samples(pa.array([body or ""]), 128, 0).tobytes().hex()
        for _, body in rows
    )
    assert collect_sorted_rows(result, "doc_id", "fingerprint") == sort_rows(
        zip((row[0] for row in rows), expected)
    )
    blank_docs = result.filter(F.col("doc_id").between(9001, 9003))
    assert collect_sorted_rows(blank_docs, "fingerprint") == [("0" * 1024,)] * 3
    support.assert_extra_columns_preserved(result, extra_columns, ["fingerprint"])
    assert with_fingerprints(make_documents_df(spark, [])).isEmpty()
