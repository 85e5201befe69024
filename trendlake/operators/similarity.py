"""Exact top-k Jaccard similarity search over baskets, without comparing all pairs.

Candidates come from prefix, length and positional filters (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", 2008): two similar baskets must share one of
their rarest items. Baskets that share a hot item are not self-joined. Each is first compared with
a few seed baskets, and then only with those that could improve its current top k.

False-positive candidates on frequent items still grow quadratically with the number of baskets.
Each posting (an item-basket entry) therefore includes a bitmap of the basket's items (Sandes,
Teodoro and Melo, "Bitmap Filter", 2020), which prunes such pairs in the join task, before they are
shuffled. All filters are lossless and only reduce work.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.baskets import Baskets
from trendlake.operators.graphs import symmetrize_edges
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.tuning import broadcast_if_small
from trendlake.session import get_shuffle_partitions
from trendlake.storage import checkpoint

CHUNK_SIZE = 256

# The columns of a bitmap, 64 bits each.
_BITMAP_COLUMNS = tuple(f"bits_{index}" for index in range(8))


def find_nearest_baskets(
    baskets: Baskets,
    min_size: int,
    min_similarity: float,
    limit: int,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours per ``basket``.

    Each row has ``partner``, ``rank``, ``shared`` and ``similarity``. Only baskets with at least
    ``min_size`` items are considered. Ties are broken by ascending ``partner``.
    """
    basket_profiles, profiles = _build_profiles(baskets, min_size)
    representatives = profiles.select("basket", "profile", "size")
    items = checkpoint(
        baskets.members.filter(F.col("frequency") > 1).join(representatives, "basket")
    )
    cross_profile_pairs = _find_similar_profiles(
        items, min_similarity, limit, piece_size
    )
    same_profile_pairs = profiles.filter(F.col("owners") > 1).select(
        "profile",
        F.col("profile").alias("other"),
        "shared",
        _jaccard(F.col("shared"), 2 * F.col("size")).alias("similarity"),
    )
    similar_pairs = cross_profile_pairs.unionByName(
        same_profile_pairs.filter(F.col("similarity") >= min_similarity)
    )

    # Keep limit + 1 rows, because one of a profile's top matches may be the basket itself.
    order = [F.desc("similarity"), "partner"]
    first_baskets = get_top_rows_by_key(
        basket_profiles, ["profile"], ["basket"], limit + 1, "rank"
    )
    partners = similar_pairs.join(
        first_baskets.select("profile", "basket").toDF("other", "partner"), "other"
    )
    top_matches = get_top_rows_by_key(partners, ["profile"], order, limit + 1, "rank")
    candidates = basket_profiles.join(checkpoint(top_matches), "profile").filter(
        F.col("basket") != F.col("partner")
    )
    ranked = get_top_rows_by_key(candidates, ["basket"], order, limit, "rank")
    return ranked.select("basket", "partner", "rank", "shared", "similarity")


def _build_profiles(baskets: Baskets, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Deduplicate equivalent baskets into profiles, each with one representative basket.

    Equivalent baskets have the same size and the same items, ignoring items unique to one basket,
    so they are equally similar to all others. Returns the basket-to-``profile`` mapping, and one
    row per profile with its minimum ``basket``. Profile IDs follow the order of these baskets.
    """
    shared_item = F.when(F.col("frequency") > 1, F.col("item"))
    hashes = [
        F.bit_xor(F.when(shared_item.isNotNull(), F.xxhash64(F.lit(seed), shared_item)))
        for seed in (1, 2)
    ]
    signatures = baskets.members.groupBy("basket").agg(
        F.count("*").alias("size"),
        F.count(shared_item).alias("shared"),
        F.struct(*hashes).alias("fingerprint"),
    )
    signatures = signatures.filter((F.col("size") >= min_size) & (F.col("shared") > 0))
    profile_keys = ["size", "shared", "fingerprint"]
    grouped = signatures.groupBy(profile_keys).agg(
        F.min("basket").alias("basket"), F.count("*").alias("owners")
    )
    numbered = grouped.orderBy("basket").withColumn(
        "profile", F.monotonically_increasing_id()
    )
    profiles = checkpoint(numbered)
    basket_profiles = signatures.join(
        profiles.select(*profile_keys, "profile"), profile_keys
    )
    return checkpoint(basket_profiles.select("basket", "profile")), profiles


def _find_similar_profiles(
    items: DataFrame, threshold: float, limit: int, piece_size: int
) -> DataFrame:
    """Return ``profile``/``other`` pairs that include each profile's top ``limit`` matches."""
    prefixes = checkpoint(
        _with_suffix_length(items).filter(F.col("reach") / F.col("size") >= threshold)
    )
    # The smaller profile of a pair needs a shorter prefix.
    index_prefixes = prefixes.filter(
        _jaccard(F.col("reach"), 2 * F.col("size")) >= threshold
    )
    posting_counts = index_prefixes.groupBy("item").count()
    hot_items = broadcast_if_small(
        posting_counts.filter(F.col("count") > piece_size).select("item")
    )
    candidates = prefixes.join(
        _alias_as_other(index_prefixes.join(hot_items, "item", "left_anti")), "item"
    )
    candidates = candidates.filter(F.col("other_size") <= F.col("size"))
    if hot_items.isEmpty():
        return _score_candidate_pairs(candidates, items, threshold, piece_size)

    hot_postings = checkpoint(prefixes.join(hot_items, "item"))
    seeds = get_top_rows_by_key(
        hot_postings, ["item"], ["size", "profile"], limit + 1, "rank"
    ).drop("rank")
    seeds = broadcast_if_small(_alias_as_other(seeds))
    candidates = candidates.unionByName(hot_postings.join(seeds, "item"))
    initial_matches = checkpoint(
        _score_candidate_pairs(candidates, items, threshold, piece_size)
    )

    top_matches = get_top_rows_by_key(
        initial_matches, ["profile"], [F.desc("similarity"), "other"], limit, "rank"
    )
    kth_matches = top_matches.filter(F.col("rank") == limit).select(
        "profile", "other", "similarity"
    )
    probes = hot_postings.join(
        kth_matches.toDF("profile", "last_partner", "to_beat"), "profile", "left"
    )
    remaining_postings = _alias_as_other(hot_postings).join(
        seeds, ["item", "other"], "left_anti"
    )
    extra_candidates = _generate_candidate_pairs(
        probes.fillna({"to_beat": threshold}), remaining_postings, piece_size
    )
    return initial_matches.unionByName(
        _score_candidate_pairs(extra_candidates, items, threshold, piece_size)
    ).distinct()


def _with_suffix_length(items: DataFrame) -> DataFrame:
    """Return ``item``, ``profile`` and ``size`` with the suffix length (``reach``) and bitmap.

    An item's suffix is the profile's items that are at least as frequent. The suffix length of the
    rarest item that two profiles share is an upper bound on their overlap. Each suffix item sets a
    bit in ``_BITMAP_COLUMNS``, and ``hidden`` counts the bit collisions. The window processes only
    one row per distinct frequency, regardless of profile size.
    """
    # Item IDs are assigned by frequency, so the most frequent items get different bits.
    word_index = F.expr("item div 64") % len(_BITMAP_COLUMNS)
    bit_mask = F.expr("shiftleft(1L, int(item % 64))")
    bitmap_aggs = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    by_frequency = items.groupBy("profile", "frequency").agg(
        F.count("*").alias("count"), *bitmap_aggs
    )
    suffix_window = Window.partitionBy("profile").orderBy(F.desc("frequency"))
    suffixes = by_frequency.select(
        "profile",
        "frequency",
        F.sum("count").over(suffix_window).alias("reach"),
        *(F.bit_or(name).over(suffix_window).alias(name) for name in _BITMAP_COLUMNS),
    )
    collision_count = (F.col("reach") - sum(map(F.bit_count, _BITMAP_COLUMNS))).alias(
        "hidden"
    )
    postings = items.join(suffixes, ["profile", "frequency"])
    return postings.select(
        "item", "profile", "size", "reach", collision_count, *_BITMAP_COLUMNS
    )


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, piece_size: int
) -> DataFrame:
    """Pair each probe with the postings of its item that could outrank its ``last_partner``.

    Postings with equal size and suffix length share an upper bound, so they are chunked and pruned
    together. The join is salted: each item gets salt buckets (``lanes``) in proportion to its
    estimated cost. Chunks are replicated to every bucket and each probe is hashed to one, so no
    pairs are materialized before the shuffle.
    """

    def can_enter_top_k(upper_bound: Column, partner_col: str) -> Column:
        wins_tie = F.col("last_partner").isNull() | (
            F.col(partner_col) < F.col("last_partner")
        )
        return (upper_bound > F.col("to_beat")) | (
            (upper_bound == F.col("to_beat")) & wins_tie
        )

    group_keys = ["item", "other_size", "other_reach"]
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    group_counts = broadcast_if_small(postings.groupBy(group_keys).count())
    item_costs = group_counts.groupBy("item").agg(
        F.pow(F.sum("count"), 2).alias("work")
    )
    cost_share = F.col("work") / (item_costs.agg(F.sum("work")).first()[0] or 1)
    salt_counts = broadcast_if_small(
        item_costs.select("item", F.ceil(cost_share * num_partitions).alias("lanes"))
    )

    chunk_id = F.pmod(F.xxhash64("other"), F.ceil(F.col("count") / piece_size)).alias(
        "piece"
    )
    posting = F.struct(*(name for name in postings.columns if name not in group_keys))
    chunks = (
        postings.join(group_counts, group_keys)
        .groupBy(*group_keys, chunk_id)
        .agg(F.min("other").alias("first"), F.collect_list(posting).alias("holders"))
        .join(salt_counts, "item")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    salted_probes = probes.join(salt_counts, "item").withColumn(
        "lane", F.pmod(F.xxhash64("profile"), "lanes")
    )
    join_keys = ["item", "lane"]
    salted_probes, chunks = (
        df.drop("lanes").repartition(num_partitions, *join_keys)
        for df in (salted_probes, chunks)
    )
    candidate_chunks = salted_probes.join(chunks.hint("merge"), join_keys).filter(
        can_enter_top_k(_positional_upper_bound(), "first")
    )
    pairs = candidate_chunks.select(
        *probes.columns, "other_size", "other_reach", F.inline("holders")
    )
    return pairs.filter(can_enter_top_k(_bitmap_upper_bound(), "other"))


def _score_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: float, piece_size: int
) -> DataFrame:
    """Return pairs that meet ``threshold``, in both directions, with ``shared`` and ``similarity``.

    Large profiles are hash-partitioned into a power-of-two number of chunks. Each chunk of a
    pair's larger profile can then overlap with only one chunk of the smaller profile.
    """

    def chunk_count(size_col: str) -> Column:
        return F.pow(2, F.ceil(F.log2(F.ceil(F.col(size_col) / piece_size)))).cast(
            "bigint"
        )

    chunk_id = F.pmod(F.xxhash64("item"), chunk_count("size"))
    chunks = items.groupBy("profile", chunk_id).agg(F.collect_list("item"))

    filtered = candidates.filter(
        (F.col("profile") != F.col("other")) & (_bitmap_upper_bound() >= threshold)
    )
    left = F.struct("size", "profile")
    right = F.struct(F.col("other_size").alias("size"), F.col("other").alias("profile"))
    sides = {"a": F.least(left, right), "b": F.greatest(left, right)}
    pairs = filtered.select(
        *(side["profile"].alias(name) for name, side in sides.items()),
        *(side["size"].alias(f"{name}_size") for name, side in sides.items()),
    ).distinct()
    pairs = pairs.withColumn(
        "b_piece", F.explode(F.sequence(F.lit(0), chunk_count("b_size") - 1))
    )
    pairs = pairs.withColumn("a_piece", F.col("b_piece") % chunk_count("a_size"))
    for name in sides:
        join_keys = [name, f"{name}_piece"]
        pairs = pairs.join(chunks.toDF(*join_keys, f"{name}_items"), join_keys)

    overlap = F.sum(F.size(F.array_intersect("a_items", "b_items")))
    size_sum = (F.col("a_size") + F.col("b_size")).alias("sizes")
    scored = pairs.groupBy("a", "b", size_sum).agg(overlap.alias("shared"))
    scored = scored.withColumn("similarity", _jaccard(F.col("shared"), F.col("sizes")))
    similar_pairs = symmetrize_edges(
        scored.filter(F.col("similarity") >= threshold).drop("sizes")
    )
    return similar_pairs.withColumnsRenamed({"node": "profile", "neighbour": "other"})


def _alias_as_other(postings: DataFrame) -> DataFrame:
    return postings.toDF(
        "item", "other", *(f"other_{name}" for name in postings.columns[2:])
    )


def _positional_upper_bound() -> Column:
    return _jaccard(
        F.least("reach", "other_reach"), F.col("size") + F.col("other_size")
    )


def _bitmap_upper_bound() -> Column:
    """Return an upper bound on Jaccard similarity from the two bitmaps.

    Each common bit accounts for one shared item; any further overlap requires a collision in both.
    """
    common_bits = sum(
        F.bit_count(F.col(name).bitwiseAND(F.col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    max_overlap = common_bits + F.least("hidden", "other_hidden")
    return _jaccard(max_overlap, F.col("size") + F.col("other_size"))


def _jaccard(overlap: Column, size_sum: Column) -> Column:
    return overlap / (size_sum - overlap)
