"""Test suffix arrays against naive sorting and byte deduplication against sliding-window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import sort_rows, make_documents_df, text, collect_sorted_rows
from trendlake.llm import queries
from trendlake.llm.suffix_arrays import permuted_lcp_array, suffix_array
from trendlake.llm.suffix_dedup import remove_repeated_bytes

RESULT_COLUMNS = ["n_bytes", "n_removed", "removed_spans", "kept"]
REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab" * 9, b"\0" * 11, b"\xff"])
).map(b"".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.binary() | REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)
    suffix_order = suffix_array(data)
    suffixes = [content[start:] for start in suffix_order]
    assert suffixes == sorted(content[start:] for start in range(len(content)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, word = b"a", b"ab"
    while len(word) < 3000:
        previous, word = word, word + previous
    suffix_order = suffix_array(np.frombuffer(word, np.uint8))
    assert suffix_order.tolist() == sorted(
        range(len(word)), key=lambda start: word[start:]
    )


def brute_force(rows, window):
    encoded_docs = [(doc_id, (body or "").encode()) for doc_id, body in rows]
    window_counts = Counter(
        data[start : start + window]
        for _, data in encoded_docs
        for start in range(len(data) - window + 1)
    )
    for doc_id, data in encoded_docs:
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = [True] * window
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), sum(removal_mask), support.find_true_runs(
            removal_mask
        ), kept_bytes


def check(result, rows, window):
    actual = collect_sorted_rows(result, "doc_id", *RESULT_COLUMNS)
    actual = [
        (*row[:3], [tuple(span) for span in row[3]], bytes(row[4])) for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


@pytest.mark.parametrize("window, shard_bytes", [(8, 2**20), (13, 300), (16, 40)])
def test_binary_alphabet_matches_brute_force_across_shard_sizes(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(90)))) for n in range(50)]
    check(
        remove_repeated_bytes(make_documents_df(spark, rows), window, shard_bytes),
        rows,
        window,
    )


def test_handles_window_length_boundaries_periodic_text_and_edge_case_rows(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=9000))
    rows = [
        (1, passage),
        (2, "z" * 200),
        (3, "y" * 201),
        (4, "ab " * 70_000),
        (5, "é" * 101),
    ]
    rows += [
        (6, text(20, "cycle") * 3),
        (7, f"{text(60, 'twice')}|{text(60, 'twice')}"),
    ]
    rows += [(8, passage[5000:5100]), (9, passage[5100:5200])]
    for i, length in enumerate([199, 200, 201, 1500]):
        rows.append((10 + i, f"{text(9, i)}<{passage[i * 300 :][:length]}>"))
    rows += support.edge_case_rows()
    extra_columns = support.conflicting_columns("kept", "removals", "spans")
    result = remove_repeated_bytes(make_documents_df(spark, rows, **extra_columns))
    check(result, rows, 200)
    support.assert_extra_columns_preserved(result, extra_columns, RESULT_COLUMNS)


def test_shared_boilerplate_does_not_overflow_shards(spark):
    boilerplate = text(40, "boilerplate")[:150]
    rows = [
        (n, f"{text(12, n % 170)} {boilerplate} {text(12, -n - 1)}") for n in range(200)
    ]
    check(
        remove_repeated_bytes(make_documents_df(spark, rows), shard_bytes=8000),
        rows,
        200,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input(spark, rows):
    check(remove_repeated_bytes(make_documents_df(spark, rows)), rows, 200)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(support.read_document_rows(spark, sample_dir), 200)
    hashed_rows = (
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    )
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, sample_dir), "*"
    ) == sort_rows(hashed_rows)
