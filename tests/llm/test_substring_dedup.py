"""Test passage deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from trendlake.llm import queries, substring_dedup
from trendlake.llm.substring_dedup import remove_repeated_passages
from trendlake.sql_text import get_standalone_sql

RESULT_COLUMNS = ["n_words", "n_removed", "removed_spans", "kept_text"]


def brute_force(rows, window):
    tokenized_docs = [(doc_id, (body or "").encode().split()) for doc_id, body in rows]
    min_doc_id_by_ngram = {}
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            ngram = tuple(words[start : start + window])
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, words in tokenized_docs:
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if min_doc_id_by_ngram[tuple(words[start : start + window])] < doc_id:
                removal_mask[start : start + window] = [True] * window
        kept_text = b" ".join(
            word for word, removed in zip(words, removal_mask) if not removed
        ).decode()
        yield doc_id, len(words), sum(removal_mask), support.find_true_runs(
            removal_mask
        ), kept_text


def check(result, rows, window):
    actual = collect_sorted_rows(result, "doc_id", *RESULT_COLUMNS)
    actual = [(*row[:3], [tuple(span) for span in row[3]], row[4]) for row in actual]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


@pytest.mark.parametrize("window", [2, 7, 12])
def test_handles_graph_with_many_branches_and_cycles(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(80)]
    rows = [(rng.randrange(60), body) for body in texts]
    check(
        remove_repeated_passages(make_documents_df(spark, rows), window), rows, window
    )


def test_handles_window_length_boundaries_and_edge_case_rows(spark):
    passage = generate_words(3000, "passage")
    rows = [(5, " ".join(passage)), (6, "la " * 3000), (7, "la " * 50), (8, "la " * 49)]
    rows += [
        (9, text(60, "twice") + " " + text(60, "twice")),
        (10, " ".join(passage).upper()),
    ]
    for i, length in enumerate([49, 50, 51, 1100, 2500]):
        excerpt = "\n\t ".join(passage[i * 7 :][:length])
        rows.append((20 + i, f"{text(30, i)} {excerpt} {text(5, -i - 1)}"))
    rows += support.edge_case_rows()
    extra_columns = support.conflicting_columns("n_words", "removals", "spans")
    result = remove_repeated_passages(make_documents_df(spark, rows, **extra_columns))
    check(result, rows, 50)
    support.assert_extra_columns_preserved(result, extra_columns, RESULT_COLUMNS)


def test_removes_passages_shared_with_any_earlier_near_duplicate(spark):
    rng = random.Random(1)
    base_words = generate_words(300, "base")
    rows = [
        (n, " ".join("x" if rng.random() < 0.01 else w for w in base_words))
        for n in range(150)
    ]
    check(remove_repeated_passages(make_documents_df(spark, rows)), rows, 50)


def test_compacts_non_branching_path_into_one_unitig(spark):
    reads = spark.createDataFrame(
        [(0, "a b c d e f g h", 1, 1), (1, "x y c d e f g z", 2, 2)],
        "read long, words string, first_doc long, last_doc long",
    )
    unitigs = substring_dedup._build_unitigs(reads, 3)
    expected = [
        (read, offset, edges)
        for read in (0, 1)
        for offset, edges in [(0, 2), (2, 3), (5, 1)]
    ]
    assert collect_sorted_rows(unitigs, "read", "offset", "edges") == expected
    spans = substring_dedup._find_source_spans(unitigs)
    reads = reads.withColumn("digest", F.col("read"))
    assert collect_sorted_rows(substring_dedup._verify_spans(spans, reads, 3), "*") == [
        (1, 2, 3, 1)
    ]
    misaligned_spans = spans.withColumn("source_offset", F.lit(1))
    assert substring_dedup._verify_spans(misaligned_spans, reads, 3).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input(spark, rows):
    check(remove_repeated_passages(make_documents_df(spark, rows)), rows, 50)


def test_query_matches_brute_force_and_reference_sql(spark, sample_dir):
    actual = collect_sorted_rows(queries.repeated_passages(spark, sample_dir), "*")
    expected = brute_force(support.read_document_rows(spark, sample_dir), 50)
    assert actual == sort_rows(
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert actual == sort_rows(
        connection.sql(get_standalone_sql(queries.repeated_passages)).fetchall()
    )


@pytest.mark.parametrize("count", [0, 8])
def test_query_matches_reference_sql_on_edge_cases_and_empty_table(
    spark, tmp_path, count
):
    passage = support.text(50, "passage")
    texts = [
        None,
        "",
        " \t\n",
        "one",
        passage,
        passage,
        f"a\t{passage}\nb",
        "echo " * 120,
    ]
    rows = list(enumerate(texts[:count]))
    support.make_documents_df(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(get_standalone_sql(queries.repeated_passages))
    result = queries.repeated_passages(spark, str(tmp_path))
    assert result.dtypes == list(
        zip(expected.columns, ["bigint", "bigint", "bigint", "string"])
    )
    assert support.collect_sorted_rows(result, "*") == sort_rows(expected.fetchall())
