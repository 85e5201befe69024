"""Shared model helpers: the holdout cutoff date and video text features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.tags import parse_tags
from trendlake.operators.snapshots import get_latest_rows
from trendlake.storage import checkpoint

# By default, models train on trending days before this date.
HOLDOUT_START_DATE = date(2024, 2, 15)

TAG_PREFIX = "#"

# Effectively disables the iteration limit, so fitting stops on the convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000


def get_latest_video_texts(df: DataFrame) -> DataFrame:
    """Return ``trending_day``, category and texts from each video's latest row across regions."""
    columns = [
        "trending_day",
        "category_id",
        "title",
        "channel_title",
        "tags",
        "description",
    ]
    return get_latest_rows(df, columns, keys=["video_id"])


def words(column: str) -> Column:
    """Tokenize text in any script into lowercase words. Null yields an empty array."""
    tokens = F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return F.coalesce(tokens, F.array())


def build_tag_terms() -> Column:
    """Return a video's tags, prefixed with ``TAG_PREFIX`` to distinguish them from words."""
    tags = F.coalesce(parse_tags(), F.array())
    return F.transform(tags, lambda tag: F.concat(F.lit(TAG_PREFIX), tag))


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint with cluster-independent partitioning and order, as seeded sampling requires."""
    df = checkpoint(df)
    n_partitions = max(_MIN_PARTITIONS, df.count() // _ROWS_PER_PARTITION)
    return checkpoint(df.repartition(n_partitions, key).sortWithinPartitions(key))
