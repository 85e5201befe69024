"""Models of video popularity: view regression, long-trending prediction and view forecasting."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_date
from trendlake.functions.tags import tag_count
from trendlake.models.features import HOLDOUT_START_DATE, UNBOUNDED_MAX_ITER
from trendlake.operators.snapshots import (
    VIDEO_KEY,
    video_day_window,
    filter_dated_rows,
    days_trending,
    get_latest_rows,
)
from trendlake.operators.tuning import broadcast_if_small
from trendlake.schemas import METRIC_COLUMNS
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint

# A video is labelled as stayed if it trends on at least STAY_DAYS of its first STAY_PERIOD days.
STAY_DAYS, STAY_PERIOD = 5, 7


def fit_log_views(statistics: DataFrame) -> DataFrame:
    """Fit ln(views) on five video features by least squares and return one row per ``term``.

    Means and covariances are computed in a single pass, leaving five normal equations to solve.
    A constant feature gets a coefficient of 0.
    """
    flag_cols = ["comments_disabled", "ratings_disabled"]
    input_cols = ["views", "title", "tags", *flag_cols]
    latest_df = get_latest_rows(
        filter_dated_rows(statistics, "video_id"), input_cols, days_trending()
    )
    observations_df = latest_df.filter(F.col("views") > 0).select(
        tag_count().alias("tag_count"),
        F.coalesce(F.length("title"), F.lit(0)).alias("title_length"),
        "days_trending",
        *(F.col(flag).eqNullSafe(True).cast("int").alias(flag) for flag in flag_cols),
        F.log("views").alias("log_views"),
    )
    row_count, means, covariance = _compute_moments(observations_df)
    slopes = np.linalg.lstsq(covariance[:-1, :-1], covariance[:-1, -1])[0]
    variance = covariance[-1, -1]
    r_squared = float(slopes @ covariance[:-1, -1] / variance) if variance > 0 else None
    terms = [
        ("intercept", means[-1] - slopes @ means[:-1]),
        *zip(observations_df.columns, slopes),
    ]
    term_structs = [F.struct(F.lit(term), F.lit(float(value))) for term, value in terms]
    return statistics.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*term_structs)).alias("term", "coefficient"),
        F.lit(row_count).cast("bigint").alias("observation_count"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )


def _compute_moments(df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and covariance matrix."""
    num_cols = len(df.columns)
    covariances = [
        F.covar_pop(x, y) for x, y in combinations_with_replacement(df.columns, 2)
    ]
    row_count, *moments = df.agg(
        F.count("*"), *map(F.avg, df.columns), *covariances
    ).first()
    moments = np.array([value or 0.0 for value in moments])
    upper = np.zeros((num_cols, num_cols))
    upper[np.triu_indices(num_cols)] = moments[num_cols:]
    return row_count, moments[:num_cols], upper + np.triu(upper, 1).T


def predict_staying(
    statistics: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each new chart entry keeps trending, using only its first day.

    ``stayed`` is the observed outcome, or null until the observation period ends. The model is a
    logistic regression on region, category, views, engagement rates and age.
    """
    entries_df = _build_chart_entries(statistics)
    log_views = _log_count(F.col("views"))
    features = {
        "views": log_views,
        **{name: _log_count(F.col(name)) - log_views for name in METRIC_COLUMNS[1:]},
        "no_likes": ~F.coalesce(F.col("likes") > 0, F.lit(False)),
        "no_comments": ~F.coalesce(F.col("comment_count") > 0, F.lit(False)),
        "age": _log_count(F.datediff("first_day", "published")),
        "category_id": F.col("category_id").cast("string"),
    }
    hasher = FeatureHasher(
        inputCols=["region", *features], outputCol="features", numFeatures=4096
    )
    entries_df = hasher.transform(entries_df.withColumns(features))
    is_holdout = F.col("first_day") >= holdout_start
    train_df = entries_df.filter(~is_holdout & F.col("stayed").isNotNull())
    train_df = train_df.select(
        F.col("stayed").cast("double").alias("label"), "features"
    )

    holdout_df = entries_df.filter(is_holdout)
    stay_rate = train_df.agg(F.avg("label")).first()[0]
    if stay_rate in (None, 0, 1):
        probability = F.lit(0.5 if stay_rate is None else stay_rate)
    else:
        estimator = LogisticRegression(
            regParam=0.003, tol=1e-5, maxIter=UNBOUNDED_MAX_ITER
        )
        holdout_df = estimator.fit(train_df).transform(holdout_df)
        # Round for reproducibility: the trailing digits depend on task completion order.
        probability = F.round(vector_to_array("probability")[1], 5)
    stay_probability = probability.alias("stay_probability")
    return holdout_df.select(
        "region", "video_id", "first_day", "stayed", stay_probability
    )


def _build_chart_entries(statistics: DataFrame) -> DataFrame:
    """Return ``first_day``, its highest-view snapshot and ``stayed`` per region and video."""
    earliest_first = (-F.unix_date("trending_day")).alias("order")
    snapshot = F.struct(
        earliest_first,
        *METRIC_COLUMNS,
        "category_id",
        parse_publish_date().alias("published"),
    )
    videos = filter_dated_rows(statistics, "video_id").groupBy(*VIDEO_KEY)
    videos = checkpoint(
        videos.agg(
            F.min("trending_day").alias("first_day"),
            F.collect_set("trending_day").alias("days"),
            F.max(snapshot).alias("reading"),
        )
    )
    last_known_day = F.lit(videos.agg(F.max(F.array_max("days"))).first()[0])
    period_end = F.date_add("first_day", STAY_PERIOD - 1)
    stayed = F.size(F.filter("days", lambda day: day <= period_end)) >= STAY_DAYS
    stayed = F.when(period_end <= last_known_day, stayed).alias("stayed")
    return videos.select(*VIDEO_KEY, "first_day", stayed, "reading.*")


def _log_count(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def forecast_views(
    statistics: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast next-day total views for each chart row on or after ``holdout_start``.

    Growth slows as a video ages, so the baseline is the median growth for that age in the training
    data. It is scaled by the video's own growth relative to the baseline on earlier days.
    """
    daily_df = checkpoint(_compute_daily_growth(statistics))
    train_df = daily_df.filter(F.date_add("trending_day", 1) < holdout_start)
    baseline_df = daily_df.join(
        _compute_median_growth(train_df), "age_band", "left"
    ).fillna(0.0, ["base"])

    # Clip the ratio so one outlier cannot dominate, and smooth with two days of baseline growth.
    ratio = F.least(F.greatest(F.col("growth") / F.col("base"), F.lit(0.4)), F.lit(2.5))
    ratio = F.when((F.col("base") > 0) & F.col("growth").isNotNull(), F.log(ratio))
    prior_days = video_day_window().rowsBetween(Window.unboundedPreceding, -1)
    mean_log_ratio = F.coalesce(F.sum(ratio).over(prior_days), F.lit(0.0)) / (
        F.count(ratio).over(prior_days) + 2
    )
    predicted_views = F.col("views") * F.exp(F.col("base") * F.exp(mean_log_ratio))
    forecasts_df = baseline_df.select(
        *("region", "video_id", "trending_day", "views", "next_views"),
        predicted_views.alias("predicted_views"),
    )
    return forecasts_df.filter(F.col("trending_day") >= holdout_start)


def _compute_daily_growth(statistics: DataFrame) -> DataFrame:
    """Compute ``views``, ``next_views``, log ``growth`` and ``age_band`` per video and day.

    Age bands start at one day wide and widen with age. Without a valid publish date, the band is
    negative and based on the video's number of trending days instead.
    """
    valid_df = filter_dated_rows(statistics.filter(F.col("views") > 0), "video_id")
    daily_df = valid_df.groupBy(*VIDEO_KEY, "trending_day").agg(
        F.max("views").alias("views"), F.min(parse_publish_date()).alias("published")
    )
    has_next_day = F.lead("trending_day").over(video_day_window()) == F.date_add(
        "trending_day", 1
    )
    next_views = F.when(has_next_day, F.lead("views").over(video_day_window()))
    age = F.datediff("trending_day", "published")
    log_age = F.when(age >= 0, F.log1p(age)).otherwise(
        -F.log1p(F.row_number().over(video_day_window()))
    )
    enriched_df = daily_df.withColumns(
        {"next_views": next_views, "age_band": F.floor(10 * log_age)}
    )
    return enriched_df.withColumn("growth", F.log(F.col("next_views") / F.col("views")))


def _compute_median_growth(daily_df: DataFrame) -> DataFrame:
    """Compute the median growth per age band as ``base``, using a histogram with 0.1% bins."""
    observed_df = daily_df.filter(F.col("growth").isNotNull())
    histogram_df = observed_df.groupBy(
        "age_band", F.round("growth", 3).alias("growth")
    ).count()
    window = Window.partitionBy("age_band")
    is_upper_half = 2 * F.sum("count").over(window.orderBy("growth")) >= F.sum(
        "count"
    ).over(window)
    candidates_df = histogram_df.withColumn(
        "growth", F.when(is_upper_half, F.col("growth"))
    )
    return broadcast_if_small(
        candidates_df.groupBy("age_band").agg(F.min("growth").alias("base"))
    )


def fit_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate jointly how tags, title, days trending and disabled features relate to views."""
    return fit_log_views(read_input(spark, data_dir, "raw_statistics"))


def predict_long_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on its first chart day if a video will keep trending, so ads can be booked early."""
    return predict_staying(read_input(spark, data_dir, "raw_statistics"))


def forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each trending video's total views for the next day."""
    return forecast_views(read_input(spark, data_dir, "raw_statistics"))
