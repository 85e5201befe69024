"""Tag reports for ad targeting: top tags, tag co-occurrence and channel similarity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.measures import total
from trendlake.functions.tags import parse_tags
from trendlake.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from trendlake.operators.graphs import symmetrize_edges, connected_components, page_rank
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.similarity import find_nearest_baskets
from trendlake.operators.snapshots import filter_complete_rows
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint


def build_tag_baskets(statistics: DataFrame, basket_key: str = "video_id") -> Baskets:
    """Build a basket of distinct tags for each video or channel, across all rows and regions."""
    # A video repeats its tags on every trending day; deduplicate to avoid parsing them repeatedly.
    tag_strings = (
        filter_complete_rows(statistics, basket_key, "tags")
        .select(basket_key, "tags")
        .distinct()
    )
    return Baskets.index(
        tag_strings.withColumn("tag", F.explode(parse_tags())), basket_key, "tag"
    )


def most_used_tags(statistics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags by video count per region and category, with summed peak views."""
    group_cols = ["region", "category_id"]
    peak_views = F.max("views").alias("views")
    complete_rows = filter_complete_rows(statistics, "video_id", "category_id", "tags")
    tag_strings = complete_rows.groupBy(*group_cols, "video_id", "tags").agg(peak_views)
    video_tags = tag_strings.withColumn("tag", F.explode(parse_tags()))
    tag_counts = (
        video_tags.groupBy(*group_cols, "tag", "video_id")
        .agg(peak_views)
        .groupBy(*group_cols, "tag")
        .agg(F.count("*").alias("video_count"), total("views").alias("total_views"))
    )
    order_by = [F.desc("video_count"), F.desc("total_views"), "tag"]
    ranked = get_top_rows_by_key(tag_counts, group_cols, order_by, limit, "tag_rank")
    return ranked.select(*group_cols, "tag", "tag_rank", "video_count", "total_views")


def _find_labelled_pairs(baskets: Baskets, min_videos: int) -> DataFrame:
    return baskets.labelled(
        baskets.labelled(find_frequent_pairs(baskets, min_videos), "a"), "b"
    )


def tag_affinities(statistics: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return co-occurring tag pairs; ``lift`` above 1 means they co-occur more than by chance."""
    baskets = build_tag_baskets(statistics)
    tag_structs = [
        F.struct(
            F.col(f"{side}_label").alias("tag"),
            F.col(f"{side}_frequency").alias("videos"),
        )
        for side in "ab"
    ]
    first = F.least(*tag_structs)
    second = F.greatest(*tag_structs)
    expected_count = first.videos.cast("double") * second.videos / baskets.count()
    return _find_labelled_pairs(baskets, min_videos).select(
        first.tag.alias("tag_a"),
        second.tag.alias("tag_b"),
        F.col("shared").alias("pair_videos"),
        first.videos.alias("videos_a"),
        second.videos.alias("videos_b"),
        (F.col("shared") / expected_count).alias("lift"),
    )


def tag_bundles(
    statistics: DataFrame,
    min_videos: int = 3,
    support_divisor: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Return tag sets on at least ``min_videos`` videos with support >= ``1 / support_divisor``."""
    baskets = build_tag_baskets(statistics)
    video_count = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_videos, math.ceil(video_count / support_divisor)), max_size
    )
    labelled_items = baskets.labelled(
        itemsets.withColumn("item", F.explode("items")), "item"
    )
    tag_set = F.array_join(F.sort_array(F.collect_list("item_label")), "|")
    return (
        labelled_items.groupBy("items", "shared")
        .agg(tag_set.alias("tag_set"))
        .select(
            "tag_set",
            F.size("items").alias("set_size"),
            F.col("shared").alias("video_count"),
            (F.col("shared") / video_count).alias("support"),
        )
    )


def cluster_tags(
    statistics: DataFrame, min_videos: int = 2, min_similarity: float = 0.25
) -> DataFrame:
    """Cluster tags as connected components of pairs with Jaccard index >= ``min_similarity``."""
    baskets = build_tag_baskets(statistics)
    union_size = F.col("a_frequency") + F.col("b_frequency") - F.col("shared")
    similar_pairs = _find_labelled_pairs(baskets, min_videos).filter(
        F.col("shared") / union_size >= min_similarity
    )
    edges = checkpoint(similar_pairs.select("a", "b"))
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("link_count"))
    )
    tags = checkpoint(
        baskets.labelled(connected_components(edges).join(degrees, "node"), "node")
    )
    clusters = tags.groupBy("component").agg(
        F.min("node_label").alias("cluster_tag"), F.count("*").alias("cluster_size")
    )
    return tags.join(checkpoint(clusters), "component").select(
        F.col("node_label").alias("tag"), "cluster_tag", "cluster_size", "link_count"
    )


def rank_tags_by_centrality(statistics: DataFrame, min_videos: int = 3) -> DataFrame:
    """Compute PageRank on the tag co-occurrence graph, weighting edges by shared video count."""
    baskets = build_tag_baskets(statistics)
    ranks = page_rank(
        find_frequent_pairs(baskets, min_videos).withColumnRenamed("shared", "weight")
    )
    tag = F.col("node_label").alias("tag")
    return baskets.labelled(ranks, "node").select(tag, "strength", "score")


def look_alike_channels(
    statistics: DataFrame,
    min_tags: int = 5,
    min_similarity: float = 0.3,
    limit: int = 5,
) -> DataFrame:
    """Return each channel's most similar channels by the Jaccard index of their tag sets."""
    baskets = build_tag_baskets(statistics, "channel_title")
    return find_nearest_baskets(baskets, min_tags, min_similarity, limit).toDF(
        "channel_title", "similar_channel", "similar_rank", "shared_tags", "similarity"
    )


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most-used tags per region and category."""
    return most_used_tags(read_input(spark, data_dir, "raw_statistics"))


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring tag pairs, for expanding a keyword campaign."""
    return tag_affinities(read_input(spark, data_dir, "raw_statistics"))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent itemsets of two to four tags across videos."""
    return tag_bundles(read_input(spark, data_dir, "raw_statistics"))


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tag clusters, which give finer-grained topics than the categories."""
    return cluster_tags(read_input(spark, data_dir, "raw_statistics"))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tag's centrality, to find the keywords with the widest reach."""
    return rank_tags_by_centrality(read_input(spark, data_dir, "raw_statistics"))


def similar_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report up to five similar channels for each channel, for ad placement."""
    return look_alike_channels(read_input(spark, data_dir, "raw_statistics"))
