"""As-of joins and version history (SCD Type 2) for values that change over time.

A key's timeline is never sorted in one task. It is split into hourly buckets, which are sorted in
parallel, and the key-wide window processes only one summary row per hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.tuning import broadcast_if_small
from trendlake.storage import checkpoint

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def _hour(time_col: str) -> Column:
    return F.floor(F.unix_seconds(time_col) / 3600)


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Left join each row to the latest state of its key at or before the row's timestamp.

    ``states`` must have one row per key and timestamp. Each distinct key and timestamp in ``df`` is
    looked up once and equi-joined back, so no row is compared with a key's whole history.
    """
    value_cols = [
        name for name in states.columns if name not in (*keys, state_time_col)
    ]
    state = F.col("_state")
    changes = states.select(
        *keys,
        F.col(state_time_col).alias(row_time_col),
        F.struct(state_time_col, *value_cols).alias("_state"),
    )
    lookup_times = df.select(*keys, row_time_col).dropna().distinct()
    timeline = changes.unionByName(lookup_times, allowMissingColumns=True)
    timeline = checkpoint(timeline.withColumn("_hour", _hour(row_time_col)))

    earlier_hours_window = (
        Window.partitionBy(*keys).orderBy("_hour").rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    prior_states = timeline.groupBy(*keys, "_hour").agg(F.max(state).alias("_state"))
    prior_states = prior_states.select(
        *keys, "_hour", F.max(state).over(earlier_hours_window).alias("_carried")
    )

    # On equal timestamps, sort states before lookups so that the match is inclusive.
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(
        row_time_col, state.isNull()
    )
    resolved_states = (
        timeline.withColumn(
            "_recent",
            F.max(state).over(hour_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)),
        )
        .filter(state.isNull())
        .join(prior_states, [*keys, "_hour"])
        .select(*keys, row_time_col, F.coalesce("_recent", "_carried").alias("_state"))
    )
    joined = df.join(broadcast_if_small(resolved_states), [*keys, row_time_col], "left")
    return joined.select(*df.columns, "_state.*")


def build_version_history(
    states: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into SCD Type 2 versions.

    Each version has ``version_no``, the value, ``valid_from`` and ``valid_to``, which is null for
    the current version. ``states`` must have one row per key and timestamp, and no nulls.
    """
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col)
    full_hour_window = hour_window.rowsBetween(
        _UNBOUNDED_PRECEDING, Window.unboundedFollowing
    )
    lagged = states.withColumn("_hour", _hour(time_col)).withColumns(
        {
            "_before": F.lag(value_col).over(hour_window),
            "_closing": F.last(value_col).over(full_hour_window),
        }
    )
    # Keep each hour's first row, which may or may not be a change, and the changes within the hour.
    candidate_changes = checkpoint(
        lagged.filter(~F.col(value_col).eqNullSafe(F.col("_before")))
    )
    is_intra_hour_change = F.col("_before").isNotNull()

    key_window = Window.partitionBy(*keys).orderBy("_hour")
    later_hours_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_hour"))
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    hourly_summaries = candidate_changes.groupBy(*keys, "_hour").agg(
        F.min(F.struct(time_col, value_col)).alias("_opening"),
        F.min("_closing").alias("_closing"),
        F.count_if(is_intra_hour_change).alias("_inner_count"),
        F.min(F.when(is_intra_hour_change, F.col(time_col))).alias("_inner_start"),
    )
    opens_version = F.col("_opens_version")
    version_count = F.col("_inner_count") + opens_version.cast("int")
    first_valid_from = F.when(opens_version, F.col("_opening")[time_col]).otherwise(
        F.col("_inner_start")
    )
    hour_boundaries = hourly_summaries.withColumn(
        "_opens_version",
        ~F.col("_opening")[value_col].eqNullSafe(F.lag("_closing").over(key_window)),
    ).select(
        *keys,
        "_hour",
        opens_version,
        (F.sum(version_count).over(key_window) - version_count).alias(
            "_versions_before"
        ),
        F.min(first_valid_from).over(later_hours_window).alias("_next_start"),
    )

    versions = candidate_changes.join(hour_boundaries, [*keys, "_hour"]).filter(
        is_intra_hour_change | opens_version
    )
    return versions.select(
        *keys,
        (F.col("_versions_before") + F.row_number().over(hour_window))
        .cast("int")
        .alias("version_no"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(hour_window), "_next_start").alias("valid_to"),
    )
