"""End-to-end tests for the corpus pipeline, from raw documents to token ids."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import support, test_decontamination, test_pii, test_similarity_join
from tests.llm.support import sort_rows, collect_sorted_rows
from trendlake.llm.corpus import materialize
from trendlake.llm.queries import read_table


def stage_outputs(spark, data_dir):
    """Return the input documents followed by the output of each stage."""
    tables = [read_table(spark, data_dir)]
    for _, apply_stage in corpus_pipeline.STAGES:
        tables.append(materialize(apply_stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return tables


def write_input_dir(documents, sample_dir, target_dir):
    pq.write_table(documents, target_dir / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (target_dir / name).symlink_to(f"{sample_dir}/{name}")
    return str(target_dir)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, sample_dir):
    *tables, tokens_df = stage_outputs(spark, sample_dir)
    _, filtered, deduplicated, decontaminated, redacted = (
        dict(collect_sorted_rows(table, "doc_id", "text")) for table in tables
    )

    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    false_positive_rate, recall = (
        labels_pdf.doc_id.isin(filtered).groupby(labels_pdf.quality).mean()
    )
    assert false_positive_rate < 0.05 and recall > 0.97

    classes = test_similarity_join.brute_force(list(filtered.items()))
    assert set(deduplicated) == {class_id for _, class_id, _ in classes} < set(filtered)

    items = collect_sorted_rows(read_table(spark, sample_dir, "benchmark"), "*")
    contamination_rows = test_decontamination.brute_force(deduplicated.items(), items)
    assert (
        set(decontaminated)
        == {row[0] for row in contamination_rows if not row[1]}
        < set(deduplicated)
    )

    assert set(redacted) == set(decontaminated) and redacted != decontaminated
    for doc_id, body in decontaminated.items():
        assert (redacted[doc_id] != body) == bool(test_pii.find_entity_spans(body))
        assert not test_pii.find_entity_spans(redacted[doc_id])
    assert all(len(row.text) == row.n_chars for row in tables[-1].collect())

    assert collect_sorted_rows(tokens_df, "doc_id", "round_trips") == sort_rows(
        (doc_id, True) for doc_id in redacted
    )


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, sample, sample_dir, tmp_path
):
    edge_cases = [
        {"doc_id": doc_id, "text": body} for doc_id, body in support.edge_case_rows()
    ]
    rows = sample[:400].to_pylist() + sample[:5].to_pylist() + edge_cases
    extra_columns = support.conflicting_columns(
        "score", "predicted", "contaminated", "spans", "token_ids", "decoded"
    )
    documents = pa.Table.from_pylist([row | extra_columns for row in rows])
    *_, redacted_df, tokens_df = stage_outputs(
        spark, write_input_dir(documents, sample_dir, tmp_path)
    )
    support.assert_extra_columns_preserved(
        redacted_df, extra_columns, ["lang", "source", "n_chars"]
    )
    assert tokens_df.where("round_trips").count() == redacted_df.count() > 250


def test_handles_empty_table(spark, sample, sample_dir, tmp_path):
    result = corpus_pipeline.run(
        spark, write_input_dir(sample[:0], sample_dir, tmp_path)
    )
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "round_trips"]
        and result.isEmpty()
    )
