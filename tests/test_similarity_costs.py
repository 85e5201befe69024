"""Check that dissimilar basket pairs sharing popular items are pruned before the shuffle."""

import random

import pytest

from tests.costs import measured
from tests.support import assert_same_rows
from trendlake.operators.baskets import Baskets
from trendlake.operators.similarity import find_nearest_baskets


@pytest.mark.parametrize("piece_size", [32, 256])
def test_dissimilar_pairs_sharing_popular_items_are_not_shuffled(spark, piece_size):
    rng = random.Random(2)
    contents = [rng.sample(range(400), 20) for _ in range(2500)]
    contents.append([*contents[0][:15], *range(400, 405)])
    rows = [(basket, item) for basket, items in enumerate(contents) for item in items]
    baskets = Baskets.index(
        spark.createDataFrame(rows, "name int, tag int"), "name", "tag"
    )
    with measured(spark) as metrics:
        actual = find_nearest_baskets(baskets, 5, 0.4, 5, piece_size).collect()
    assert_same_rows(actual, [(0, 2500, 1, 15, 0.6), (2500, 0, 1, 15, 0.6)])
    assert metrics["shuffled_rows"] < 12 * len(rows)
