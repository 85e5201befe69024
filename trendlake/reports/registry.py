"""Registry of reports and models that require only statistics rows, keyed by user-facing name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trendlake.models import categorization, popularity, themes
from trendlake.models import creators as creator_models
from trendlake.reports import audits, charts, creators, dashboard, estimates, tags

STATISTICS_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "statistics_quality_report": audits.count_faults,
    "engagement_trend": dashboard.daily_like_ratios,
    "category_share_trend": dashboard.weekly_category_shares,
    "dashboard_rollup": dashboard.roll_up_filters,
    "daily_view_gains": charts.gains_between_days,
    "trending_streaks": charts.chart_streaks,
    "chart_survival": charts.survival_on_chart,
    "video_metadata_changes": charts.metadata_edits,
    "daily_chart_movers": charts.chart_leaders,
    "time_to_trend": charts.waits_before_trending,
    "publish_slot_performance": charts.views_by_publish_slot,
    "region_overlap": charts.shared_videos_between_regions,
    "creator_concentration": creators.view_concentration,
    "rolling_active_creators": creators.active_channels,
    "approx_view_quantiles": estimates.view_quantiles,
    "approx_frequent_tags": estimates.heavy_tags,
    "top_tags": tags.most_used_tags,
    "tag_pair_affinity": tags.tag_affinities,
    "frequent_tag_sets": tags.tag_bundles,
    "tag_clusters": tags.cluster_tags,
    "tag_centrality": tags.rank_tags_by_centrality,
    "similar_creators": tags.look_alike_channels,
    "classify_video_category": categorization.predict_categories,
    "discover_video_topics": themes.theme_mixes,
    "fit_popularity_model": popularity.fit_log_views,
    "predict_long_trending": popularity.predict_staying,
    "forecast_next_day_views": popularity.forecast_views,
    "segment_creators": creator_models.reaction_segments,
    "recommend_creator_regions": creator_models.recommend_regions,
}
