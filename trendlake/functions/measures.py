"""Sum and ratio metrics shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, ignoring nulls and returning 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_engagement_metrics() -> list[Column]:
    """Return ``total_views``, ``total_likes``, ``total_dislikes`` and ``total_comments`` sums."""
    return [
        total("views").alias("total_views"),
        total("likes").alias("total_likes"),
        total("dislikes").alias("total_dislikes"),
        total("comment_count").alias("total_comments"),
    ]


def like_ratio(
    likes_col: str = "total_likes", dislikes_col: str = "total_dislikes"
) -> Column:
    """Return likes as a fraction of all ratings, or null if there are no ratings."""
    return F.try_divide(likes_col, F.col(likes_col) + F.col(dislikes_col))
