"""Running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.storage import checkpoint

# Each log-scale band has a relative width of 0.4%, so 23,000 bands cover all 64-bit integers.
_BANDS_PER_E_FOLD = 256


def with_running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_below`` and ``<amount>_total`` for each column in ``amount_cols``.

    They sum the amount over the group's smaller values and over the whole group. ``histogram``
    must have one row per key and numeric value, with no nulls in either.

    Each group is bucketed into narrow value bands, which are sorted in parallel. The group-wide
    window processes only one row per band.
    """
    magnitude = F.log1p(F.abs(F.col(value_col).cast("double")))
    band = F.floor(F.signum(value_col) * magnitude * _BANDS_PER_E_FOLD)
    banded = checkpoint(histogram.withColumn("_band", band))
    group_window = Window.partitionBy(*keys)
    band_totals = (
        banded.groupBy(*keys, "_band")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .select(
            *keys,
            "_band",
            *(
                _sum_preceding(name, group_window.orderBy("_band")).alias(
                    f"{name}_below"
                )
                for name in amount_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amount_cols
            ),
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    running_totals = {
        f"{name}_below": F.col(f"{name}_below") + _sum_preceding(name, band_window)
        for name in amount_cols
    }
    return (
        banded.join(band_totals, [*keys, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )


def _sum_preceding(amount_col: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount_col).over(preceding_window), F.lit(0))
