"""Exact co-occurrence counts for items in baskets, such as the tags of a video.

Basket size is unbounded: a malformed id can collect the tags of thousands of videos. A row only
ever holds a bounded part of a basket, and the largest baskets are counted by lookup instead of
being expanded into pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.tuning import broadcast_if_small
from trendlake.session import get_shuffle_partitions
from trendlake.storage import checkpoint

BLOCK_ITEMS = 512
_MAX_DEFERRED_BASKETS = 8
_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Baskets of items, with item ids assigned in ascending order of frequency."""

    items: DataFrame
    """``item`` (the id), ``label`` and ``frequency`` (the number of baskets containing it)."""

    members: DataFrame
    """``basket``, ``item`` and ``frequency``, with one row per basket and item."""

    @classmethod
    def index(cls, df: DataFrame, basket_col: str, label_col: str) -> "Baskets":
        """Encode labels as ids so that later shuffles move integers instead of strings."""
        pairs_df = checkpoint(
            df.select(basket_col, label_col).toDF("basket", "label").distinct()
        )
        counts_df = pairs_df.groupBy("label").agg(F.count("*").alias("frequency"))
        sorted_df = counts_df.orderBy("frequency", "label")
        items_df = broadcast_if_small(
            sorted_df.withColumn("item", F.monotonically_increasing_id())
        )
        return cls(items_df, checkpoint(pairs_df.join(items_df, "label").drop("label")))

    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    def labelled(self, df: DataFrame, item_col: str) -> DataFrame:
        """Add ``<item_col>_label`` and ``<item_col>_frequency`` for the ids in ``item_col``."""
        lookup_df = self.items.select("item", "label", "frequency")
        return df.join(
            lookup_df.toDF(item_col, f"{item_col}_label", f"{item_col}_frequency"),
            item_col,
        )


def find_frequent_pairs(
    baskets: Baskets, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs ``a`` < ``b`` in at least ``min_support`` baskets, with the count as ``shared``.

    Infrequent items are pruned first. Each item's largest baskets, fewer than ``min_support`` of
    them, are then deferred. A frequent pair is still generated from the smallest basket containing
    it, and the deferred baskets are added to its count by lookup. A large basket therefore only
    generates pairs for items that also appear in even larger baskets.
    """
    members_df = baskets.members.filter(F.col("frequency") >= min_support).drop(
        "frequency"
    )
    sizes_df = members_df.groupBy("basket").agg(F.count("*").alias("width"))
    sizes_df = broadcast_if_small(sizes_df.filter(F.col("width") > block_items))
    if sizes_df.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(members_df)).filter(
            F.col("shared") >= min_support
        )

    large_baskets_df = broadcast_if_small(members_df.join(sizes_df, "basket"))
    max_deferred = min(min_support - 1, _MAX_DEFERRED_BASKETS)
    deferred_df = get_top_rows_by_key(
        large_baskets_df, ["item"], [F.desc("width"), "basket"], max_deferred, "_rank"
    )
    small_pairs_df = _generate_small_basket_pairs(
        members_df.join(sizes_df, "basket", "left_anti")
    )
    large_pairs_df = _generate_pairs_by_block(
        large_baskets_df.join(deferred_df, ["basket", "item"], "left_anti"), block_items
    )
    return _add_deferred_basket_counts(
        _count_pairs(small_pairs_df.unionByName(large_pairs_df)),
        deferred_df,
        large_baskets_df,
        min_support,
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _generate_small_basket_pairs(members_df: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to fit in a single block."""
    blocks_df = members_df.groupBy("basket").agg(F.collect_list("item").alias("items"))
    exploded_df = blocks_df.select(F.explode("items").alias("a"), "items")
    return exploded_df.select("a", F.explode("items").alias("b")).filter(
        F.col("a") < F.col("b")
    )


def _generate_pairs_by_block(members_df: DataFrame, block_items: int) -> DataFrame:
    """Generate item pairs for large baskets by distributing pairs of blocks across tasks."""
    block_count = F.ceil(F.col("width") / block_items).alias("block_count")
    block_id = F.pmod(F.xxhash64("item"), block_count).alias("block")
    by_block = members_df.groupBy("basket", block_count, block_id)
    blocks_df = by_block.agg(F.collect_list("item").alias("items"))
    paired_block_id = F.explode(F.sequence("block", F.col("block_count") - 1)).alias(
        "block"
    )
    block_pairs_df = (
        blocks_df.select(
            "basket",
            F.col("block").alias("side"),
            F.col("items").alias("mates"),
            paired_block_id,
        )
        .join(blocks_df, ["basket", "block"])
        .repartition(
            get_shuffle_partitions(members_df.sparkSession), "basket", "side", "block"
        )
    )
    pairs_df = block_pairs_df.withColumn("mate", F.explode("mates")).withColumn(
        "item", F.explode("items")
    )
    deduped_df = pairs_df.filter(
        (F.col("side") != F.col("block")) | (F.col("mate") < F.col("item"))
    )
    return deduped_df.select(
        F.least("mate", "item").alias("a"), F.greatest("mate", "item").alias("b")
    )


def _add_deferred_basket_counts(
    counts_df: DataFrame,
    deferred_df: DataFrame,
    large_baskets_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each pair's count the baskets deferred for either item that contain both items."""
    deferred_by_item_df = deferred_df.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        counts_df = counts_df.join(
            deferred_by_item_df.toDF(side, f"held_{side}"), side, "left"
        )
    deferred_ids = F.array_union(
        F.coalesce("held_a", F.array()), F.coalesce("held_b", F.array())
    )
    candidates_df = counts_df.filter(
        F.col("shared") + F.size(deferred_ids) >= min_support
    )
    probes_df = candidates_df.select(
        "a", "b", "shared", F.explode_outer(deferred_ids).alias("basket")
    )
    for side in "ab":
        membership_df = large_baskets_df.select("basket", "item", F.lit(True)).toDF(
            "basket", side, f"has_{side}"
        )
        probes_df = probes_df.join(membership_df, ["basket", side], "left")
    support = F.max("shared") + F.count_if(F.col("has_a") & F.col("has_b"))
    totals_df = probes_df.groupBy("a", "b").agg(support.alias("shared"))
    return totals_df.filter(F.col("shared") >= min_support)


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` ``items`` found in at least ``min_support`` baskets.

    ``shared`` is the support count. This is pattern growth (Han, Pei and Yin, 2000) with a size
    limit, which MLlib's implementation lacks. Each itemset has a ``tail`` of the more frequent
    items that follow it in a basket. Identical tails are merged into one weighted row, so items
    common to many baskets are combined only once.

    The largest baskets, fewer than ``min_support`` of them, are deferred and never expanded. Any
    frequent itemset also appears in another basket and is found there. Each item has a bitmask of
    the deferred baskets containing it, and ANDing an itemset's masks gives its remaining count.

    ``min_support`` should scale with the number of baskets. At 0.1% of them, the number of frequent
    items is at most 1000 times the mean basket size, which bounds every array at any data volume.
    """
    members_df = baskets.members.filter(F.col("frequency") >= min_support)
    large_baskets_df = (
        members_df.groupBy("basket").count().filter(F.col("count") > block_items)
    )
    largest_baskets = large_baskets_df.orderBy(F.desc("count"), "basket").take(
        min(min_support - 1, _MASK_BITS)
    )
    deferred_ids = [row.basket for row in largest_baskets]
    apply_mask = _build_basket_mask_lookup(members_df, deferred_ids)

    by_basket = members_df.filter(~F.col("basket").isin(deferred_ids)).groupBy("basket")
    branches_df = by_basket.agg(
        F.sort_array(F.collect_list("item")).alias("tail")
    ).withColumns(
        {
            "items": F.array().cast("array<bigint>"),
            "weight": F.lit(1),
            "holders": F.lit(-1),
        }
    )
    itemset_dfs = []
    for _ in range(2, max_size + 1):
        extended_df = checkpoint(_extend_itemsets(branches_df, apply_mask))
        by_candidate = extended_df.withColumn("item", F.explode("tail")).groupBy(
            "items", "holders", "item"
        )
        counts_df = apply_mask(by_candidate.agg(F.sum("weight").alias("shared")))
        counts_df = counts_df.withColumn(
            "shared", F.col("shared") + F.bit_count("holders")
        )
        frequent_df = checkpoint(counts_df.filter(F.col("shared") >= min_support))
        itemset_dfs.append(frequent_df.select(_append_item(), "shared"))

        extensions_df = frequent_df.groupBy("items").agg(
            F.collect_list("item").alias("useful")
        )
        pruned_tail = F.array_intersect("tail", "useful")
        branches_df = extended_df.join(extensions_df, "items").withColumn(
            "tail", pruned_tail
        )
    return reduce(DataFrame.unionByName, itemset_dfs)


def _build_basket_mask_lookup(
    members_df: DataFrame, deferred_ids: list
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that ANDs ``holders`` with the deferred-basket bitmask of ``item``."""
    if not deferred_ids:
        return lambda df: df.withColumn("holders", F.lit(0))
    basket_bits = F.map_from_arrays(
        F.lit(deferred_ids), F.lit([1 << i for i in range(len(deferred_ids))])
    )
    by_item = members_df.filter(F.col("basket").isin(deferred_ids)).groupBy("item")
    masks_df = broadcast_if_small(
        by_item.agg(F.bit_or(basket_bits[F.col("basket")]).alias("mask"))
    )
    combined_mask = F.col("holders").bitwiseAND(F.coalesce("mask", F.lit(0)))
    return lambda df: df.join(masks_df, "item", "left").withColumn(
        "holders", combined_mask
    )


def _extend_itemsets(
    branches_df: DataFrame, apply_mask: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extend itemsets with each tail item but the last; the items after it become the new tail."""
    exploded_df = branches_df.select(
        "*", F.posexplode("tail").alias("position", "item")
    )
    new_tail = F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail")
    extendable_df = exploded_df.filter(F.col("position") + 1 < F.size("tail"))
    merged_df = extendable_df.groupBy("items", "holders", "item", new_tail).agg(
        F.sum("weight").alias("weight")
    )
    return apply_mask(merged_df).select(_append_item(), "holders", "tail", "weight")


def _append_item() -> Column:
    return F.array_append("items", F.col("item")).alias("items")
