"""Compare shared operators with brute-force results, using sizes that trigger skew handling."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, query_shared_relation
from trendlake.operators import conform
from trendlake.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from trendlake.operators.graphs import connected_components, page_rank
from trendlake.operators.running import with_running_totals
from trendlake.operators.similarity import find_nearest_baskets
from trendlake.reports.tags import tag_centrality


@pytest.fixture(scope="module")
def contents():
    """Build random baskets, including a few very large ones and many exact or near duplicates."""
    rng = random.Random(1)
    sizes = [rng.randrange(1, 8) for _ in range(70)] + [18, 22, 26, 30]
    random_baskets = [set(rng.sample(range(30), size)) for size in sizes]
    duplicates = [{1, 2, 3, 4, 100 + n} for n in range(12)] + [{1, 2, 3, 4}] * 9
    return {f"basket {n}": items for n, items in enumerate(random_baskets + duplicates)}


@pytest.fixture(scope="module")
def baskets(spark, contents):
    rows = [(basket, label) for basket, labels in contents.items() for label in labels]
    return Baskets.index(
        spark.createDataFrame(rows * 2, "name string, tag int"), "name", "tag"
    )


def count_frequent_itemsets(items_by_basket, sizes, min_support):
    counts = Counter()
    for items, size in product(items_by_basket.values(), sizes):
        counts.update(combinations(sorted(items), size))
    return [
        (itemset, count) for itemset, count in counts.items() if count >= min_support
    ]


def collect_item_labels(baskets):
    return dict(baskets.items.select("item", "label").collect())


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_frequent_pairs_are_exact_with_oversized_baskets(
    baskets, contents, min_baskets
):
    labels = collect_item_labels(baskets)
    pairs = find_frequent_pairs(baskets, min_baskets, block_items=6).collect()
    actual = [
        (tuple(sorted([labels[a], labels[b]])), support) for a, b, support in pairs
    ]
    assert_same_rows(actual, count_frequent_itemsets(contents, [2], min_baskets))


@pytest.mark.parametrize("block_items", [6, 512])
def test_frequent_itemsets_are_exact(baskets, contents, block_items):
    labels = collect_item_labels(baskets)
    itemsets = find_frequent_itemsets(baskets, 4, 4, block_items).collect()
    actual = [
        (tuple(sorted(map(labels.get, items))), support) for items, support in itemsets
    ]
    assert_same_rows(actual, count_frequent_itemsets(contents, [2, 3, 4], 4))


def test_basket_containing_every_item_avoids_pair_explosion(spark):
    # Expanding the hot basket alone would generate 1.8 billion pairs.
    name_expr = "explode(array('hot', 'a' || (id div 3), 'b' || (id div 3))) AS name"
    indexed = Baskets.index(
        spark.range(60_000).selectExpr(name_expr, "id"), "name", "id"
    )
    itemsets_df = find_frequent_itemsets(indexed, 3, 4).selectExpr(
        "size(items) AS size", "shared"
    )
    assert_same_rows(
        itemsets_df.groupBy("size", "shared").count(), [(2, 3, 60_000), (3, 3, 20_000)]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_nearest_baskets_match_brute_force_jaccard(baskets, contents, threshold):
    eligible = {basket: items for basket, items in contents.items() if len(items) >= 3}
    neighbors = {basket: [] for basket in eligible}
    for (basket, items), (other, other_items) in permutations(eligible.items(), 2):
        overlap = len(items & other_items)
        if (similarity := overlap / len(items | other_items)) >= threshold:
            neighbors[basket].append((-similarity, other, overlap))
    expected = [
        (basket, other, rank, overlap, -neg_similarity)
        for basket, matches in neighbors.items()
        for rank, (neg_similarity, other, overlap) in enumerate(
            sorted(matches)[:4], start=1
        )
    ]
    assert_same_rows(
        find_nearest_baskets(baskets, 3, threshold, 4, piece_size=4), expected
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2001)], "a bigint, b bigint"
    )
    members = {}
    for node, component in connected_components(edges_df).collect():
        members.setdefault(component, []).append(node)
    expected = [list(range(201)), list(range(1000, 1100)), [2000, 2001]]
    assert sorted(map(sorted, members.values())) == expected


def solve_page_rank(edges):
    """Solve the PageRank linear system and return (node, weighted degree, score) tuples."""
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)), dtype=int)
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weighted_degrees
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15) / len(nodes))
    return list(zip(nodes, weighted_degrees.tolist(), scores.tolist()))


def test_page_rank_is_within_tolerance_when_hub_edges_are_split(spark):
    star = [(0, n, n) for n in range(1, 60)]
    chain = [(n, n + 1, 1) for n in range(59, 90)]
    edges = [*star, *chain, (98, 99, 5)]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "a int, b int, weight int"), links_per_slice=7
    )
    assert_same_rows(ranks_df, solve_page_rank(edges), tolerance=5e-4)


def test_tag_centrality_matches_exact_page_rank_within_tolerance(spark, data_dir):
    pairs = query_shared_relation(data_dir, "tag_pairs")
    edges = [
        (p["tag_a"], p["tag_b"], p["pair_videos"])
        for p in pairs
        if p["pair_videos"] >= 3
    ]
    assert_same_rows(
        tag_centrality(spark, data_dir), solve_page_rank(edges), tolerance=1e-3
    )


def test_running_totals_span_buckets_across_full_bigint_range(spark):
    values = [-(2**63), -1000, -1, 0, 1, 10**6, 10**6 + 1, 2**63 - 2, 2**63 - 1]
    rows = [(key, value, 2) for key in "ab" for value in values]
    totals_df = with_running_totals(
        spark.createDataFrame(rows, ["key", "v", "n"]), ["key"], "v", ["n"]
    )
    expected = [(key, value, 2, 2 * values.index(value), 18) for key, value, _ in rows]
    assert_same_rows(totals_df, expected)


def test_apply_mapping_renames_casts_and_adds_missing_columns(spark):
    df = spark.createDataFrame(
        [(" 7", 1, "x"), ("oops", None, "y")], ["seen", "n", "unmapped"]
    )
    schema = StructType().add("views", "long").add("n", "string").add("tags", "string")
    mapped_df = conform.apply_mapping(df, schema, {"views": "seen"})
    assert mapped_df.schema == schema
    assert_same_rows(mapped_df, [(7, "1", None), (None, None, None)])


def test_only_all_null_columns_are_dropped(spark):
    df = spark.createDataFrame(
        [(None, None), (None, "")], "never int, `now.and then` string"
    )
    assert_same_rows(conform.drop_null_columns(df), [(None,), ("",)])
    assert conform.drop_null_columns(df.limit(0)).columns == df.columns


def test_select_present_columns_renames_and_skips_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["snippet.title", "id", "other"])
    mapping = {"kind": "kind", "id": "id", "snippet.title": "title"}
    assert conform.select_present_columns(df, mapping).first().asDict() == {
        "id": 2,
        "title": 1,
    }


def test_flatten_structs_joins_field_paths_and_rejects_name_collisions(spark):
    nested_df = spark.createDataFrame(
        [(((1,),), 2)], "a struct<B: struct<c: int>>, a_b_c int"
    )
    assert conform.flatten_structs(nested_df.select("a")).first().asDict() == {
        "a_b_c": 1
    }
    with pytest.raises(ValueError, match="a_b_c"):
        conform.flatten_structs(nested_df)
