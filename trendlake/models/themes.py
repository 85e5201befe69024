"""Discover themes more specific than the fixed categories with spherical k-means on weighted terms.

A video has only a few dozen terms. On texts that short, cosine cluster centroids separate
categories far better than latent Dirichlet allocation does.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.models.features import (
    TAG_PREFIX,
    UNBOUNDED_MAX_ITER,
    repartition_deterministically,
    build_tag_terms,
    get_latest_video_texts,
    words,
)
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.snapshots import filter_complete_rows, with_trending_day
from trendlake.operators.tuning import broadcast_if_small
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint

# Creators choose tags to describe a video's topic, so tags are weighted higher than words.
_TAG_WEIGHT, _WORD_WEIGHT = 3, 2
# A theme is assigned to a video if its similarity exceeds this fraction of the closest theme's.
_MIN_SIMILARITY = 0.5
# K-means has converged when no centroid moves by more than this cosine distance.
_TOLERANCE = 1e-3
_KEYWORDS_PER_THEME = 5
_THEME_WEIGHTS_TYPE = "array<struct<theme: int, weight: double>>"


def theme_mixes(
    statistics: DataFrame,
    num_themes: int = 60,
    num_features: int = 2**15,
    max_doc_fraction: float = 0.05,
) -> DataFrame:
    """Return one row per video and assigned ``theme``, with ``theme_rank`` and ``weight``.

    Each video's weights sum to 1, and ``keywords`` describes the theme. Terms are hashed into
    ``num_features`` dimensions regardless of vocabulary size. Terms that appear in only one video
    or in more than ``max_doc_fraction`` of all videos are dropped as uninformative. A video with
    no remaining terms gets one row with a null theme.
    """
    terms = F.array_distinct(
        F.concat(build_tag_terms(), words("title"), words("description"))
    )
    videos_df = get_latest_video_texts(
        with_trending_day(filter_complete_rows(statistics, "video_id"))
    )
    videos_df = checkpoint(videos_df.select("video_id", terms.alias("terms")))
    term_counts_df = checkpoint(
        _with_term_counts(
            _select_informative_terms(videos_df, max_doc_fraction), num_features
        )
    )
    if term_counts_df.isEmpty():
        mixes_df = term_counts_df.withColumn(
            "mix", F.lit(None).cast(_THEME_WEIGHTS_TYPE)
        )
    else:
        mixes_df = checkpoint(_with_theme_weights(term_counts_df, num_themes))

    ranked_df = videos_df.join(mixes_df, "video_id", "left").select(
        "video_id", F.posexplode_outer("mix")
    )
    ranked_df = ranked_df.select(
        "video_id", "col.*", (F.col("pos") + 1).alias("theme_rank")
    )
    result_df = ranked_df.join(
        broadcast_if_small(_extract_keywords(mixes_df)), "theme", "left"
    )
    return result_df.select("video_id", "theme", "theme_rank", "weight", "keywords")


def _select_informative_terms(
    videos_df: DataFrame, max_doc_fraction: float
) -> DataFrame:
    """Filter each video's ``terms`` by document frequency, keeping those useful for clustering."""
    terms_df = videos_df.select("video_id", F.explode("terms").alias("term"))
    max_doc_count = max(2, max_doc_fraction * videos_df.count())
    vocabulary_df = (
        terms_df.groupBy("term")
        .count()
        .filter(F.col("count").between(2, max_doc_count))
    )
    filtered_df = terms_df.join(
        broadcast_if_small(vocabulary_df.select("term")), "term"
    )
    return filtered_df.groupBy("video_id").agg(F.collect_list("term").alias("terms"))


def _term_weight(term: Column) -> Column:
    return F.when(term.startswith(TAG_PREFIX), _TAG_WEIGHT).otherwise(_WORD_WEIGHT)


def _with_term_counts(videos_df: DataFrame, num_features: int) -> DataFrame:
    """Add hashed term frequencies as ``counts``, repeating each term according to its weight."""
    repeated_terms = F.flatten(
        F.transform("terms", lambda term: F.array_repeat(term, _term_weight(term)))
    )
    hasher = HashingTF(
        inputCol="repeated", outputCol="counts", numFeatures=num_features
    )
    return hasher.transform(videos_df.withColumn("repeated", repeated_terms)).drop(
        "repeated"
    )


def _with_theme_weights(term_counts_df: DataFrame, num_themes: int) -> DataFrame:
    """Cluster the TF-IDF vectors and add each video's theme weights as ``mix``.

    Only fitting needs a deterministic row order, so only the feature vectors are shuffled.
    """
    idf_weights = Vectors.dense(
        1 + IDF(inputCol="counts").fit(term_counts_df).idf.toArray()
    )
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    tfidf_df = scaler.transform(term_counts_df)
    # The centroids do not all fit in the CPU cache. The block solver reuses each across many rows.
    kmeans = KMeans(
        k=num_themes,
        distanceMeasure="cosine",
        initMode="random",
        seed=0,
        solver="block",
    )
    vectors_df = repartition_deterministically(
        tfidf_df.select("video_id", "features"), "video_id"
    )
    model = kmeans.setTol(_TOLERANCE).setMaxIter(UNBOUNDED_MAX_ITER).fit(vectors_df)
    # The trailing digits depend on task completion order, so round to stop them breaking ties.
    centroids = np.round(model.clusterCenters(), 9)
    theme_weights = _compute_theme_weights(
        term_counts_df.sparkSession, centroids, F.unwrap_udt("features")
    )
    return tfidf_df.select("video_id", "terms", theme_weights.alias("mix"))


def _compute_theme_weights(
    spark: SparkSession, centroids: np.ndarray, features: Column
) -> Column:
    """Return a video's nearest themes, weighted by similarity and sorted in descending order.

    ``centroids`` has one row per theme and one column per feature, so its size depends only on
    the model parameters.
    """
    centroids_bc = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf(_THEME_WEIGHTS_TYPE)
    def find_nearest_themes(indices: pa.Array, values: pa.Array) -> pa.Array:
        row_idx = np.repeat(np.arange(len(indices)), indices.value_lengths())
        col_idx = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        dot_products = [
            np.bincount(row_idx, c[col_idx] * flat_values, len(indices))
            for c in centroids_bc.value
        ]
        similarity = np.column_stack(dot_products)
        order = np.argsort(-similarity, kind="stable")
        similarity = np.take_along_axis(similarity, order, axis=1)
        is_similar = similarity > _MIN_SIMILARITY * similarity[:, :1]
        counts = is_similar.sum(axis=1)
        totals = (similarity * is_similar).sum(axis=1)
        weights = (similarity[is_similar] / np.repeat(totals, counts)).round(6)
        theme_ids = order[is_similar].astype(np.int32)
        theme_structs = pa.StructArray.from_arrays(
            [theme_ids, weights], ["theme", "weight"]
        )
        return pa.ListArray.from_arrays(np.append(0, counts.cumsum()), theme_structs)

    return find_nearest_themes(features["indices"], features["values"])


def _extract_keywords(mixes_df: DataFrame) -> DataFrame:
    """Return each theme's highest-weighted terms across the videos where it ranks first."""
    terms_df = mixes_df.select(
        F.get("mix", 0)["theme"].alias("theme"), F.explode("terms").alias("term")
    )
    counts_df = terms_df.groupBy("theme", "term").agg(
        F.sum(_term_weight(F.col("term"))).alias("count")
    )
    top_terms_df = get_top_rows_by_key(
        counts_df, ["theme"], [F.desc("count"), "term"], _KEYWORDS_PER_THEME, "rank"
    )
    sorted_terms = F.array_sort(F.collect_list(F.struct("rank", "term")))
    return top_terms_df.groupBy("theme").agg(
        F.array_join(sorted_terms["term"], ", ").alias("keywords")
    )


def discover_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn themes from titles, tags and descriptions, and assign theme weights to each video."""
    return theme_mixes(read_input(spark, data_dir, "raw_statistics"))
