"""Validate models against reference calculations and holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    make_statistics_row,
    make_input_df,
    run_sql,
    query_shared_relation,
)
from trendlake.functions.dates import parse_trending_date
from trendlake.models import advertising, categorization, creators, popularity, themes
from trendlake.models.features import HOLDOUT_START_DATE
from trendlake.schemas import (
    METRIC_COLUMNS,
    DELIVERED_STATISTICS_SCHEMA,
    STATISTICS_COLUMNS,
)
from trendlake.sources.inputs import read_input


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Provide each dataset. Quality checks need the large one; the rest check output structure."""
    return request.getfixturevalue(request.param)


def group_histories(data_dir, *keys):
    """Group dated chart rows by the given keys, with each group sorted oldest to newest."""
    sort_columns = ["trending_day", *METRIC_COLUMNS, *DELIVERED_STATISTICS_SCHEMA.names]
    groups = defaultdict(list)
    for row in query_shared_relation(data_dir, "chart_rows"):
        if all(row[name] is not None for name in ("video_id", "trending_day", *keys)):
            groups[tuple(map(row.get, keys))].append(row)
    for rows in groups.values():
        rows.sort(
            key=lambda row: [
                (row[name] is not None, row[name]) for name in sort_columns
            ]
        )
    return groups


def distinct_trending_days(rows):
    return sorted({row["trending_day"] for row in rows})


def test_category_classifier_beats_majority_class_baseline(spark, data_dir, large_dir):
    train_counts, expected = Counter(), []
    for (video_id,), (*_, latest) in group_histories(data_dir, "video_id").items():
        if (
            latest["category_id"] is not None
            and latest["trending_day"] < HOLDOUT_START_DATE
        ):
            train_counts[latest["category_id"]] += 1
        else:
            expected.append((video_id, latest["category_id"]))

    result = categorization.classify_video_category(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], expected)
    assert {row.predicted_category_id for row in result} <= (
        set(train_counts) or {None}
    )
    if data_dir == large_dir:
        actual, predicted = np.array(
            [row[1:] for row in result if row.category_id is not None]
        ).T
        assert (
            np.mean(actual == predicted)
            >= np.mean(actual == max(train_counts, key=train_counts.get)) + 0.25
        )


def test_popularity_model_matches_ordinary_least_squares(spark, data_dir):
    features, log_views = [], []
    for rows in group_histories(data_dir, "region", "video_id").values():
        latest = rows[-1]
        if (latest["views"] or 0) > 0:
            tag_count = (
                0
                if latest["tags"] in (None, "", "[none]")
                else latest["tags"].count("|") + 1
            )
            flags = [
                bool(latest[name]) for name in ("comments_disabled", "ratings_disabled")
            ]
            features.append(
                [
                    1,
                    tag_count,
                    len(latest["title"] or ""),
                    len(distinct_trending_days(rows)),
                    *flags,
                ]
            )
            log_views.append(np.log(latest["views"]))

    result = popularity.fit_popularity_model(spark, data_dir).collect()
    assert [row.observation_count for row in result] == [len(log_views)] * 6
    if log_views:
        coefficients, (rss,), *_ = np.linalg.lstsq(features, log_views)
        assert [row.coefficient for row in result] == pytest.approx(coefficients)
        assert result[0].r_squared == pytest.approx(
            1 - rss / len(log_views) / np.var(log_views)
        )


def test_long_trending_videos_get_higher_probabilities(spark, data_dir, large_dir):
    days_by_key = {
        key: distinct_trending_days(rows)
        for key, rows in group_histories(data_dir, "region", "video_id").items()
    }
    last_observed_day = max((days[-1] for days in days_by_key.values()), default=None)
    expected = []
    for key, days in days_by_key.items():
        window_end = days[0] + timedelta(6)
        stayed = (
            sum(day <= window_end for day in days) >= 5
            if window_end <= last_observed_day
            else None
        )
        if days[0] >= HOLDOUT_START_DATE:
            expected.append((*key, days[0], stayed))

    result = popularity.predict_long_trending(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row.stay_probability <= 1 for row in result)
    if data_dir == large_dir:
        positive_scores = [row.stay_probability for row in result if row.stayed is True]
        negative_scores = [
            row.stay_probability for row in result if row.stayed is False
        ]
        assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.62


def test_forecast_halves_naive_baseline_error(spark, data_dir, large_dir):
    views = {
        (row["region"], row["video_id"], row["trending_day"]): row["views"]
        for row in query_shared_relation(data_dir, "video_days")
        if (row["views"] or 0) > 0
    }
    expected = [
        (
            region,
            video_id,
            day,
            count,
            views.get((region, video_id, day + timedelta(1))),
        )
        for (region, video_id, day), count in views.items()
        if day >= HOLDOUT_START_DATE
    ]
    result = popularity.forecast_next_day_views(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 < row.predicted_views < np.inf for row in result)
    if data_dir == large_dir:
        baseline, actual, predicted = np.log(
            [row[3:] for row in result if row.next_views]
        ).T
        assert (
            np.median(abs(predicted - actual)) <= np.median(abs(baseline - actual)) / 2
        )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    statistics_df = read_input(spark, sample_dir, "raw_statistics")
    cutoff = HOLDOUT_START_DATE + timedelta(3)
    as_of_df = popularity.forecast_views(
        statistics_df.where(parse_trending_date() <= cutoff)
    )
    full_df = popularity.forecast_views(statistics_df)
    assert_same_rows(
        as_of_df.drop("next_views"),
        full_df[full_df.trending_day <= cutoff].drop("next_views"),
    )


def test_segments_are_tight_clusters_of_reaction_rates(spark, data_dir, large_dir):
    sql = """
        SELECT channel_title, ln(sum(COLUMNS(['likes', 'dislikes', 'comment_count'])) / sum(views))
        FROM (
            SELECT channel_title, max(COLUMNS(['views', 'likes', 'dislikes', 'comment_count']))
            FROM raw_statistics
            WHERE channel_title IS NOT NULL AND video_id IS NOT NULL
                AND views > 0 AND likes > 0 AND dislikes > 0 AND comment_count > 0
            GROUP BY channel_title, video_id
        ) GROUP BY channel_title"""
    result = creators.segment_creators(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in result], run_sql(data_dir, sql).fetchall())
    if data_dir == large_dir:
        points = np.array([r[1:4] for r in result])
        segments = np.array([r.segment for r in result])
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
        assert ((points - centroids[segments]) ** 2).sum() <= len(points) * points.var(
            axis=0
        ).sum() / 2


def test_region_recommendations_beat_popularity_baseline(spark, data_dir, large_dir):
    train_regions = defaultdict(set)
    holdout_pairs = set()
    for (channel, region), (earliest, *_) in group_histories(
        data_dir, "channel_title", "region"
    ).items():
        if earliest["trending_day"] < HOLDOUT_START_DATE:
            train_regions[channel].add(region)
        else:
            holdout_pairs.add((channel, region))
    channel_counts = Counter(
        region for regions in train_regions.values() for region in regions
    )
    ranked_regions = sorted(
        channel_counts, key=lambda region: (-channel_counts[region], region)
    )
    baseline = [
        (channel, rank, region)
        for channel in train_regions
        for rank, region in enumerate(
            [r for r in ranked_regions if r not in train_regions[channel]][:3], start=1
        )
    ]

    result = creators.recommend_creator_regions(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], [row[:2] for row in baseline])
    recommended = {(channel, region) for channel, _, region in result}
    assert len(recommended) == len(result)
    assert all(
        region in channel_counts and region not in train_regions[channel]
        for channel, region in recommended
    )
    if data_dir == large_dir:
        assert len(recommended & holdout_pairs) > len(
            {(row[0], row[2]) for row in baseline} & holdout_pairs
        )


def test_topics_cover_all_videos_and_align_with_categories(spark, data_dir, large_dir):
    sql = "SELECT video_id, max(category_id) FROM raw_statistics GROUP BY video_id"
    category_by_video = dict(
        run_sql(data_dir, sql).filter("video_id IS NOT NULL").fetchall()
    )
    topic_weights = themes.discover_video_topics(spark, data_dir).toPandas()
    assert set(topic_weights.video_id) == set(category_by_video)
    assert np.allclose(
        topic_weights.dropna().groupby("video_id").weight.sum(), 1, atol=1e-4
    )
    if data_dir == large_dir:
        top_topics = topic_weights[topic_weights.theme_rank == 1]
        counts = pd.crosstab(
            top_topics.theme, top_topics.video_id.map(category_by_video)
        ).to_numpy()
        assert counts.shape[0] > 2 * counts.shape[1]
        assert counts.max(axis=1).sum() >= 3 * counts.sum(axis=0).max()


def test_ad_allocation_spends_budget_and_equalizes_marginal_returns(spark, data_dir):
    allocations = advertising.optimize_ad_allocation(spark, data_dir).collect()
    funded = [row for row in allocations if row.spend > 0]
    assert all(row.spend >= 0 for row in allocations)
    assert sum(row.spend for row in allocations) == pytest.approx(
        1_000_000 if allocations else 0
    )
    for row in funded:
        assert row.marginal_return == pytest.approx(
            max(other.marginal_return for other in allocations)
        )


@pytest.mark.parametrize(
    ("model", "row_count"),
    [
        (categorization.predict_categories, 2),
        (popularity.fit_log_views, 6),
        (popularity.predict_staying, 2),
        (popularity.forecast_views, 1),
        (creators.reaction_segments, 1),
        (creators.recommend_regions, 0),
        (themes.theme_mixes, 3),
    ],
)
def test_models_handle_single_training_video(spark, model, row_count):
    holdout_fields = {"trending_date": "24.01.03"}
    null_fields = (
        dict.fromkeys(STATISTICS_COLUMNS) | holdout_fields | {"video_id": "blank"}
    )
    rows = [
        make_statistics_row(),
        make_statistics_row(video_id="new", **holdout_fields),
        make_statistics_row(**null_fields),
    ]
    assert (
        len(model(make_input_df(spark, "raw_statistics", rows)).collect()) == row_count
    )


@pytest.mark.parametrize(
    "query",
    [
        categorization.classify_video_category,
        popularity.predict_long_trending,
        creators.segment_creators,
        creators.recommend_creator_regions,
        themes.discover_video_topics,
    ],
)
def test_models_are_deterministic(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), query(spark, sample_dir))
