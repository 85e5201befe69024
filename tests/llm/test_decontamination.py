"""Test benchmark overlap detection against a brute-force search of all alignments."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm import support
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from trendlake.llm import decontamination, queries
from trendlake.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from trendlake.session import scoped_settings

RESULT_COLUMNS = ["contaminated", "item_ids", "longest_overlap"]
MIN_MATCHES_BY_LENGTH = dict(
    enumerate([1, 2, 3, 4, 5, 6, 7, 6, 7, 8, 9, 9, 10, 11], start=1)
)


def tokenize_words(body):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (body or "").lower())


def brute_force(rows, items):
    inverted_index = defaultdict(list)
    for item_id, words in {
        (item_id, tuple(tokenize_words(body))) for item_id, body in items
    }:
        for item_pos, word in enumerate(words):
            inverted_index[word].append((item_id, len(words), item_pos))
    for doc_id, body in rows:
        matches_by_alignment, overlaps = defaultdict(list), []
        for doc_pos, word in enumerate(tokenize_words(body)):
            for item_id, length, item_pos in inverted_index.get(word, ()):
                matches_by_alignment[item_id, length, doc_pos - item_pos].append(
                    doc_pos
                )
        for (item_id, length, _), positions in matches_by_alignment.items():
            windows = [
                (a, b)
                for a, b in zip(
                    positions, positions[MIN_MATCHES_BY_LENGTH.get(length, 11) - 1 :]
                )
                if b - a < 15
            ]
            if windows:
                overlaps.append((item_id, windows[-1][1] - windows[0][0] + 1))
        item_ids = sorted({item_id for item_id, _ in overlaps} - {None})
        yield doc_id, bool(overlaps), item_ids, max(
            (size for _, size in overlaps), default=0
        )


def benchmark(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_seed_masks_cover_all_substitution_patterns():
    masks = [
        [offset for offset, bit in enumerate(mask) if bit == "1"]
        for mask in decontamination.MASKS
    ]
    for match_positions in combinations(
        range(decontamination.WINDOW), decontamination.MIN_AGREEING
    ):
        seeds = (
            {start + offset for offset in mask}
            for mask in masks
            for start in match_positions
        )
        assert any(seed <= set(match_positions) for seed in seeds)


def test_detects_short_items_for_all_substitution_patterns(spark):
    items, rows, expected = [], [], []
    for length, min_matches in MIN_MATCHES_BY_LENGTH.items():
        words = [f"i{length}w{position}" for position in range(length)]
        items.append((length, " ".join(words)))
        # Generate synthetic copies exactly at the match threshold and one word below it.
        for retained in (
            *combinations(words, min_matches),
            *combinations(words, min_matches - 1),
        ):
            if len(retained) == min_matches:
                expected.append((len(rows), [length]))
            rows.append(
                (
                    len(rows),
                    " ".join(word if word in retained else "x" for word in words),
                )
            )
    result = flag_contaminated(make_documents_df(spark, rows), benchmark(spark, items))
    actual = collect_sorted_rows(result.filter("contaminated"), "doc_id", "item_ids")
    assert len(actual) == len(expected)
    assert actual == sort_rows(expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_passages_with_substitutions(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    rng = random.Random(0)
    items = [
        (n, text(length, f"item {n}"))
        for n, length in enumerate([5, 8, 10, 12, 15, 30, 60])
    ]
    rows = []
    for doc_id in range(300):
        edit_rate, words = rng.choice([0, 0.1, 0.3, 0.5]), rng.choice(items)[1].split()
        excerpt = [
            "changed" if rng.random() < edit_rate else word
            for word in words[rng.randrange(3) :]
        ]
        padding = [
            generate_words(rng.choice([0, 3, 40]), rng.random()) for _ in range(2)
        ]
        rows.append((doc_id, " ".join(padding[0] + excerpt + padding[1])))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = flag_contaminated(
            make_documents_df(spark, rows), benchmark(spark, items)
        )
        actual = collect_sorted_rows(result, "doc_id", *RESULT_COLUMNS)
    assert actual == sort_rows(brute_force(rows, items))
    assert 50 < sum(row[1] for row in actual) < 250


def test_find_overlaps_ignores_case_and_punctuation(spark):
    words = [f"w{i}" for i in range(20)]
    excerpt = ",\n".join(words).upper().replace("W7", "other")
    docs = make_documents_df(spark, [(1, f"a b c: {excerpt}! d")] * 2)
    items = [(4, " ".join(words))] * 2
    assert collect_sorted_rows(find_overlaps(docs, benchmark(spark, items)), "*") == [
        (1, 4, 3, 20, 1)
    ]


def test_handles_edge_case_rows(spark):
    items = [(1, text(30, "shared")), (None, text(20, "no id"))]
    items += [(2, None), (3, ""), (4, "la " * 20)]
    rows = support.edge_case_rows() + [(1, "la " * 500)]
    extra_columns = support.conflicting_columns("item_ids", "overlaps")
    docs = make_documents_df(spark, rows, **extra_columns)
    expected = sort_rows(brute_force(rows, items))
    result = flag_contaminated(docs, benchmark(spark, items))
    assert collect_sorted_rows(result, "doc_id", *RESULT_COLUMNS) == expected
    support.assert_extra_columns_preserved(result, extra_columns, RESULT_COLUMNS)
    decontaminated_df = drop_contaminated(docs, benchmark(spark, items))
    assert collect_sorted_rows(decontaminated_df, "doc_id") == sort_rows(
        row[:1] for row in expected if not row[1]
    )
    assert decontaminated_df.dtypes == docs.dtypes


def test_handles_empty_tables(spark):
    rows = [(1, text(30, 1))]
    assert flag_contaminated(
        make_documents_df(spark, []), benchmark(spark, rows)
    ).isEmpty()
    result = flag_contaminated(make_documents_df(spark, rows), benchmark(spark, []))
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [(False, [], 0)]


def test_query_matches_brute_force(spark, sample_dir):
    items = [
        tuple(row)
        for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = sort_rows(
        brute_force(support.read_document_rows(spark, sample_dir), items)
    )
    assert (
        collect_sorted_rows(queries.benchmark_leaks(spark, sample_dir), "*") == expected
    )
    assert any(row[1] for row in expected)
