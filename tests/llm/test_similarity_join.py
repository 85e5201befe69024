"""Test the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from trendlake.llm import queries
from trendlake.llm.shingles import min_hashes, shingle_sets
from trendlake.llm.similarity_join import (
    Forest,
    keep_one_per_class,
    similar_pairs,
    similarity_classes,
)


def shingles(body):
    words = (body or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def find_similar_pairs(rows, threshold):
    doc_shingles = [shingles(body) for _, body in rows]
    for (a, left), (b, right) in combinations(enumerate(doc_shingles), 2):
        overlap = len(left & right)
        if (similarity := overlap / (len(left) + len(right) - overlap)) >= threshold:
            yield a, b, similarity


def brute_force(rows, threshold=0.8):
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b, _ in find_similar_pairs(rows, threshold):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    class_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), class_ids, degrees))


def make_near_duplicates(count, seed, edit_rate=0.012):
    rng = random.Random(seed)
    base_words = generate_words(200, seed)
    return [
        " ".join(
            f"edit{rng.randrange(3)}" if rng.random() < edit_rate else word
            for word in base_words
        )
        for _ in range(count)
    ]


def chain(count, seed="chain"):
    words = generate_words(100 + 8 * count, seed)
    return [" ".join(words[8 * step :][:100]) for step in range(count)]


@pytest.mark.parametrize(
    "forest",
    [Forest(), Forest(block_shingles=4000, block_visitors=30), Forest(threshold=0.5)],
)
def test_large_cluster_and_chain_match_brute_force_across_block_sizes(spark, forest):
    texts = (
        make_near_duplicates(120, "hot")
        + chain(40)
        + [text(50, seed) for seed in range(40)]
    )
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result = similarity_classes(make_documents_df(spark, rows), forest)
    assert collect_sorted_rows(result, "*") == brute_force(rows, forest.threshold)


def test_shuffled_chains_stay_connected_across_blocks(spark):
    texts = [body for seed in range(150) for body in chain(12, seed)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    forest = Forest(block_shingles=1000)
    actual = collect_sorted_rows(
        similarity_classes(make_documents_df(spark, rows), forest), "*"
    )
    assert len({class_id for _, class_id, _ in actual}) == 150
    assert actual == brute_force(rows)
    assert keep_one_per_class(make_documents_df(spark, rows), forest).count() == 150


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    rows = []
    for seed in range(200):
        words = generate_words(104, seed)
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[: 84 - seed % 2])),
        ]
    actual = collect_sorted_rows(similar_pairs(make_documents_df(spark, rows)), "*")
    assert actual == sort_rows(find_similar_pairs(rows, 0.8)) and len(actual) == 100


def test_handles_edge_case_rows(spark):
    rows = support.edge_case_rows() + [
        (1, "ONE"),
        (2, "one two"),
        (3, text(180_000, "long")),
    ]
    extra_columns = support.conflicting_columns("set", "digest", "labels", "keeper")
    docs = make_documents_df(spark, rows, **extra_columns)
    assert collect_sorted_rows(similarity_classes(docs), "*") == brute_force(rows)
    deduplicated_df = keep_one_per_class(docs)
    expected_ids = [1, 2, 3, 9001, 9005, 9006, 9006, None, -(2**63) + 1]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
    assert deduplicated_df.dtypes == docs.dtypes
    support.assert_extra_columns_preserved(deduplicated_df, extra_columns, [])


def test_handles_empty_table(spark):
    for operator in (similarity_classes, keep_one_per_class, similar_pairs):
        assert operator(make_documents_df(spark, [])).isEmpty()


def test_prefix_length_decreases_with_higher_target_recall_or_lower_threshold():
    forests = [Forest(target_recall=0.9), Forest(), Forest(threshold=0.6)]
    assert [forest.depths[-1] for forest in forests] == [11, 6, 2]
    for forest in forests:
        max_depth = forest.depths[-1]
        assert (
            forest.recall(max_depth + 1)
            < forest.target_recall
            <= forest.recall(max_depth)
        )
    with pytest.raises(ValueError, match="cannot reach"):
        list(Forest(threshold=0.1, trees=2).depths)


def test_prefix_collision_rate_matches_recall_bound_assumption():
    texts = [
        " ".join(generate_words(54, seed)[:length])
        for seed in range(500)
        for length in (54, 44)
    ]
    signatures = min_hashes(shingle_sets(pa.array(texts), 5), 192)
    matches = (signatures[::2] == signatures[1::2]).reshape(-1, 6)
    assert np.all(matches, axis=1).mean() == pytest.approx(0.8**6, abs=0.015)


def test_query_matches_brute_force(spark, sample_dir):
    actual = collect_sorted_rows(queries.near_duplicate_classes(spark, sample_dir), "*")
    assert actual == brute_force(support.read_document_rows(spark, sample_dir))
