"""Channel clustering by audience engagement, and region recommendations for channels."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.models.features import HOLDOUT_START_DATE, repartition_deterministically
from trendlake.operators.snapshots import filter_complete_rows, filter_dated_rows
from trendlake.schemas import METRIC_COLUMNS
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint

_RATES = {
    "log_like_rate": "likes",
    "log_dislike_rate": "dislikes",
    "log_comment_rate": "comment_count",
}


def reaction_segments(statistics: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each channel's log reaction rates and k-means ``segment``, numbered by like rate."""
    snapshots = filter_complete_rows(
        statistics, "channel_title", "video_id", *METRIC_COLUMNS
    )
    channels = (
        snapshots.filter(F.least(*METRIC_COLUMNS) > 0)
        .groupBy("channel_title", "video_id")
        .agg(*(F.max(name).alias(name) for name in METRIC_COLUMNS))
        .groupBy("channel_title")
        .agg(
            *(
                F.log(F.sum(name) / F.sum("views")).alias(rate)
                for rate, name in _RATES.items()
            )
        )
    )
    channels = repartition_deterministically(channels, "channel_title")
    if channels.isEmpty():
        return channels.withColumn("segment", F.lit(0))
    features_df = channels.withColumn("features", array_to_vector(F.array(*_RATES)))
    # The default solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=n_segments, seed=0, maxIter=100, tol=1e-3, solver="row").fit(
        features_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*channels.columns, segment)


def recommend_regions(
    statistics: DataFrame, holdout_start: date = HOLDOUT_START_DATE, limit: int = 3
) -> DataFrame:
    """Return each channel's top-scoring regions among those where it has not trended yet.

    A channel's profile is the share of its videos in each region. A region's affinities are the
    weighted mean of its channels' profiles, and a channel's scores are the affinities of its
    regions, weighted by their shares. The model is a region-by-region affinity matrix.
    """
    snapshots = filter_dated_rows(statistics, "video_id", "channel_title")
    snapshots = snapshots.filter(F.col("trending_day") < holdout_start)
    counts = snapshots.groupBy("channel_title", "region").agg(
        F.countDistinct("video_id").alias("n")
    )
    profiles = checkpoint(
        counts.groupBy("channel_title").agg(
            F.map_from_entries(F.collect_list(F.struct("region", "n"))).alias("videos"),
            F.sum("n").alias("all_videos"),
        )
    )
    channel_regions = profiles.select(
        "*", F.explode("videos").alias("home", "home_videos")
    )
    regions = sorted(
        row.home for row in channel_regions.select("home").distinct().collect()
    )
    shares = [
        F.coalesce(F.col("videos")[name], F.lit(0)) / F.col("all_videos")
        for name in regions
    ]

    weight = F.col("home_videos") / F.col("all_videos")
    mean_shares = F.array(
        *(F.round(F.sum(weight * share) / F.sum(weight), 9) for share in shares)
    )
    affinity_matrix = dict(channel_regions.groupBy("home").agg(mean_shares).collect())

    def score_candidate(index: int, region: str) -> Column:
        affinities = F.lit(
            [affinity_matrix[source_region][index] for source_region in regions]
        )
        products = F.zip_with(
            "shares", affinities, lambda share, affinity: share * affinity
        )
        score = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
        return F.when(F.col("videos")[region].isNull(), F.struct(-score, F.lit(region)))

    candidates = F.array(
        *(score_candidate(index, region) for index, region in enumerate(regions))
    )
    candidates = F.array_compact(
        candidates.cast("array<struct<order: double, region: string>>")
    )
    top_regions = profiles.withColumn("shares", F.array(*shares)).select(
        "channel_title", F.posexplode(F.slice(F.sort_array(candidates), 1, limit))
    )
    rank = (F.col("pos") + 1).alias("recommendation_rank")
    return top_regions.select("channel_title", rank, "col.region")


def segment_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into four segments by their like, dislike and comment rates."""
    return reaction_segments(read_input(spark, data_dir, "raw_statistics"))


def recommend_creator_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new regions for each channel."""
    return recommend_regions(read_input(spark, data_dir, "raw_statistics"))
