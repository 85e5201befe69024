"""Advertising budget allocation across regions and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.reports.dashboard import read_category_totals, summarize_engagement
from trendlake.storage import checkpoint


def allocate_budget(
    engagement: DataFrame,
    budget: float = 1_000_000.0,
    cost_per_impression: float = 0.002,
) -> DataFrame:
    """Compute the ``spend`` per region and category that maximizes expected engaged views.

    Impressions are distributed randomly over a segment's ``total_views``, so ``n`` of them reach
    ``views * (1 - exp(-n / views))`` distinct views, which convert at ``engagement_rate``. Returns
    diminish, so the optimum gives every funded segment the same ``marginal_return`` (engaged
    views per additional unit of spend) and allocates nothing to segments that start below it.
    """
    if budget <= 0 or cost_per_impression <= 0:
        raise ValueError("The budget and the cost per impression must be positive.")
    views = F.col("total_views")
    rate = F.col("engagement_rate")
    segments = checkpoint(
        engagement.select("region", "category_id", "category", views, rate)
    )
    is_eligible = (views > 0) & (rate > 0)
    threshold = _solve_log_rate_threshold(
        segments.filter(is_eligible), budget / cost_per_impression
    )

    impressions_per_view = F.greatest(F.log(rate) - threshold, F.lit(0.0))
    metrics = {
        "spend": views * impressions_per_view * cost_per_impression,
        "expected_engaged_views": -rate * views * F.expm1(-impressions_per_view),
        "marginal_return": rate * F.exp(-impressions_per_view) / cost_per_impression,
    }
    return segments.withColumns(
        {
            name: F.when(is_eligible, value).otherwise(0.0)
            for name, value in metrics.items()
        }
    )


def _solve_log_rate_threshold(segments: DataFrame, impressions: float) -> float:
    """Find the log marginal engagement rate shared by all funded segments (water-filling).

    Each iteration assumes that all remaining segments are funded, and drops those below the
    resulting threshold. The threshold only increases, and is exact once no segment is dropped.
    """
    views = F.col("total_views")
    log_rate = F.log("engagement_rate")
    threshold_expr = (F.sum(views * log_rate) - impressions) / F.sum(views)
    threshold = float("-inf")
    while True:
        candidate, min_log_rate = (
            segments.filter(log_rate >= threshold)
            .agg(threshold_expr, F.min(log_rate))
            .first()
        )
        if candidate is None:
            return threshold
        threshold = candidate
        if min_log_rate >= threshold:
            return threshold


def optimize_ad_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a budget across regions and categories to maximize expected engaged views."""
    return allocate_budget(summarize_engagement(read_category_totals(spark, data_dir)))
