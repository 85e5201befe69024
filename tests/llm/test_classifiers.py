"""Tests for the toxicity and quality classifiers, evaluated on held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import support
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from trendlake.llm import quality, queries, toxicity
from trendlake.llm.training import collect_labelled_sample, sigmoid

CLASSIFIERS = {
    "toxic": (toxicity.train_toxicity, toxicity.score_toxicity),
    "quality": (quality.train_quality, quality.score_quality),
}
QUERIES = {
    "toxic": (queries.toxicity_scores, 1, 3),
    "quality": (queries.quality_scores, 2, 4),
}


def make_toxic_text(seed, insult):
    """Return synthetic text with a placeholder insult inserted twice."""
    words = generate_words(80, seed)
    return " ".join([*words[:30], insult, *words[30:60], insult, *words[60:]])


def labels(spark, rows, label_column):
    return spark.createDataFrame(rows, f"doc_id long, {label_column} int")


def test_toxicity_model_detects_unseen_misspellings():
    texts = [
        make_toxic_text(n, "snarglewump") if n % 5 == 0 else text(80, n)
        for n in range(300)
    ]
    model = toxicity.fit_toxicity(
        pa.array(texts), (np.arange(300) % 5 == 0).astype(int)
    )
    insults = [
        "snarglewump",
        "snarglewumps",
        "snargleewump",
        "5narglewump",
        "SNARGLEWUMP!",
    ]
    test_texts = [make_toxic_text(-1, insult) for insult in insults] + [
        text(80, -n) for n in range(1, 50)
    ]
    scores = toxicity._predict_probabilities(*model.log_odds(), pa.array(test_texts))
    assert scores[:5].min() >= 0.7 > scores[5:].max()


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_accuracy(spark, large_dir, label):
    query, fold, num_folds = QUERIES[label]
    result = query(spark, large_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    scores = result.toPandas()
    assert len(scores) == queries.read_table(spark, large_dir).count()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % num_folds == fold for n in scores.doc_id
    ]
    assert ((scores.score >= 0.7) == scores.predicted).all() and scores.score.between(
        0, 1
    ).all()
    labelled = scores[scores.held_out].merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    false_positive_rate, recall = labelled.groupby(label).predicted.mean()
    assert recall > 0.9 and false_positive_rate < 0.03


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path, label):
    query, fold, num_folds = QUERIES[label]
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labels_pdf.loc[
        [zlib.crc32(b"%d" % n) % num_folds == fold for n in labels_pdf.doc_id], label
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path)), "*") == collect_sorted_rows(
        query(spark, sample_dir), "*"
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(spark, label):
    train, score = CLASSIFIERS[label]
    rows = support.edge_case_rows()
    extra_columns = support.conflicting_columns("score", label)
    label_rows = [
        (9001, 1),
        (9002, 0),
        (9006, 0),
        (9006, 1),
        (None, 1),
        (9004, None),
        (9008, 0),
        (5, 1),
    ]
    docs = make_documents_df(spark, rows, **extra_columns)
    result = score(docs, train(docs, labels(spark, label_rows, label)))
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(rows)
    score_by_text = {}
    for row in result.collect():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert (
            score_by_text.setdefault((row.text or "").strip(), row.score) == row.score
        )
    assert score_by_text[""] < 0.7
    support.assert_extra_columns_preserved(
        result, extra_columns, ["score", "predicted"]
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_empty_inputs_and_single_class_labels(spark, label):
    train, score = CLASSIFIERS[label]
    docs = make_documents_df(spark, [(n, text(20, n)) for n in range(9)])
    empty_df = make_documents_df(spark, [])
    assert score(empty_df, train(empty_df, labels(spark, [(1, 1)], label))).isEmpty()
    assert set(
        collect_sorted_rows(score(docs, train(docs, labels(spark, [], label))), "score")
    ) == {(0.5,)}
    model = train(docs, labels(spark, [(n, 1) for n in range(9)], label))
    assert min(collect_sorted_rows(score(docs, model), "score")) > (0.5,)


def test_training_sample_is_bounded_balanced_and_untruncated(spark):
    rows = [(n, text(random.Random(n).randrange(5, 90), n)) for n in range(400)]
    docs = make_documents_df(spark, rows)
    labels_df = labels(spark, [(n, int(n < 30)) for n in range(400)], "y")
    texts, sampled_labels = collect_labelled_sample(docs, labels_df, "y", 40, 10**6)
    assert np.bincount(sampled_labels).tolist() == [20, 20]
    assert set(zip(texts.to_pylist(), sampled_labels)) <= {
        (body, int(n < 30)) for n, body in rows
    }
    texts, _ = collect_labelled_sample(docs, labels_df, "y", 40, 3000)
    assert 2000 < sum(len(body.encode()) for body in texts.to_pylist()) <= 3000


def test_words_with_same_context_have_same_embedding(spark):
    rows = [
        (1, f"the {pet} {verb}")
        for pet in ("cat", "dog")
        for verb in generate_words(30, 0)
    ]
    rows += [(2, f"{word} therefore so") for word in generate_words(30, 1)]
    vectors = quality.word_vectors(make_documents_df(spark, rows))
    assert np.array_equal(
        vectors, quality.word_vectors(make_documents_df(spark, rows).repartition(5))
    )
    pooled = quality.pool_embeddings(pa.array(["cat", "dog", "therefore"]), vectors)
    cat, dog, unrelated = pooled[:, : quality.DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ unrelated < 0.6


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.06)
