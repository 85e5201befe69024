"""Video category classification from title, tags, description and channel."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.models.features import (
    HOLDOUT_START_DATE,
    build_tag_terms,
    get_latest_video_texts,
    words,
)
from trendlake.operators.snapshots import filter_dated_rows
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint


def predict_categories(
    statistics: DataFrame,
    holdout_start: date = HOLDOUT_START_DATE,
    n_features: int = 2**17,
) -> DataFrame:
    """Classify holdout and uncategorized videos using naive Bayes over hashed terms."""
    channel_terms = F.array(F.concat_ws("", F.lit("@"), "channel_title"))
    terms = F.concat(
        words("title"), words("description"), build_tag_terms(), channel_terms
    )
    is_training = F.col("category_id").isNotNull() & (
        F.col("trending_day") < holdout_start
    )
    videos = get_latest_video_texts(filter_dated_rows(statistics, "video_id")).select(
        "video_id", "category_id", is_training.alias("is_known"), terms.alias("terms")
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    videos = checkpoint(hasher.transform(videos).drop("terms"))
    train_df = videos.filter("is_known")
    scoring_df = videos.filter(~F.col("is_known"))

    predicted = F.lit(None)
    if not train_df.isEmpty():
        label_indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(
            train_df
        )
        model = NaiveBayes(smoothing=0.1).fit(label_indexer.transform(train_df))
        scoring_df = (
            model.setRawPredictionCol("").setProbabilityCol("").transform(scoring_df)
        )
        predicted = F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int"))
    predicted_category_id = predicted.cast("bigint").alias("predicted_category_id")
    return scoring_df.select("video_id", "category_id", predicted_category_id)


def classify_video_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of new and uncategorized videos."""
    return predict_categories(read_input(spark, data_dir, "raw_statistics"))
