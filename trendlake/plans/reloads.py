"""Process a corrected re-export: diff it, overwrite its region partitions, or upsert its rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table
from trendlake.lake import Lake
from trendlake.operators.snapshots import (
    ENTRY_KEY,
    filter_complete_rows,
    newest_deliveries,
)
from trendlake.operators.tuning import RANGE_COLUMN, reduce_by_key_range
from trendlake.schemas import (
    CLEAN_COLUMNS,
    DELIVERED_STATISTICS_SCHEMA,
    STATISTICS_COLUMNS,
)
from trendlake.sinks.merge import merge_batch, filter_to_batch_partitions
from trendlake.sinks.tables import replace_partitions, replace_table
from trendlake.sources.inputs import read_input

# A video's text columns repeat on every trending date and compress well when stored adjacently.
# Grouping in this order also avoids a second sort when writing partitioned by region.
_FILE_SORT_COLUMNS = ("region", "video_id", "trending_date")


def compare_exports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the chart entries added, removed or changed by ``new_df`` in the regions it covers."""
    baseline_df = filter_to_batch_partitions(old_df, new_df, "region")
    joined_df = _join_old_and_new(
        newest_deliveries(baseline_df), newest_deliveries(new_df)
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
            for name in STATISTICS_COLUMNS
            if name not in ENTRY_KEY
        ),
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    changes = joined_df.withColumn("change_type", change_type).filter(
        F.col("change_type").isNotNull()
    )
    return changes.select(
        "region",
        "video_id",
        "trending_date",
        "change_type",
        F.when(F.col("change_type") == "changed", changed_columns).alias(
            "changed_columns"
        ),
        F.col("old.views").alias("old_views"),
        F.col("new.views").alias("new_views"),
    )


def load_current_statistics(statistics: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with the latest row per chart entry, setting ``outcome`` to ``kept``."""
    replace_table(
        _deduplicate_entries(statistics).withColumn("outcome", F.lit("kept")), table
    )


def merge_resent_statistics(resent_df: DataFrame, table: Table) -> None:
    """Upsert chart entries, updating an existing row only if the new one arrived strictly later.

    ``outcome`` records the last operation applied to each row. The merge is idempotent.
    """

    def merge_by_arrival_time(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        old, new = F.col("old"), F.col("new")
        latest_row = (
            F.when(old.isNull(), new)
            .when(
                new.arrived_at > old.arrived_at,
                new.withField("outcome", F.lit("updated")),
            )
            .otherwise(old)
        )
        old_rows, new_rows = _pack_row_structs(stored_df, batch_df)
        # Each side has one row per trending date of a video, so this shuffle has no hot keys.
        combined_df = old_rows.unionByName(
            new_rows, allowMissingColumns=True
        ).repartition("region", "video_id")
        paired_df = combined_df.groupBy(*_FILE_SORT_COLUMNS).agg(
            F.max(old).alias("old"), F.max(new).alias("new")
        )
        return paired_df.withColumn("survivor", latest_row).select(
            *ENTRY_KEY, "survivor.*"
        )

    deduplicated_df = _deduplicate_entries(resent_df).withColumn(
        "outcome", F.lit("inserted")
    )
    merge_batch(deduplicated_df, table, merge_by_arrival_time, layout=None)


def _deduplicate_entries(statistics: DataFrame) -> DataFrame:
    entries = filter_complete_rows(statistics, *ENTRY_KEY).select(
        *DELIVERED_STATISTICS_SCHEMA.names
    )
    select_latest = partial(newest_deliveries, keys=(*_FILE_SORT_COLUMNS, RANGE_COLUMN))
    return reduce_by_key_range(
        entries,
        ["video_id"],
        select_latest,
        partition_by=["region"],
        split_by=["trending_date"],
    )


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join on ``ENTRY_KEY``, returning the two sides as ``old`` and ``new`` structs.

    Both sides are already deduplicated by join key, so the join has no hot keys.
    """
    old_rows, new_rows = _pack_row_structs(old_df, new_df)
    return old_rows.join(new_rows, list(ENTRY_KEY), "full")


def _pack_row_structs(
    old_df: DataFrame, new_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    row = F.struct(*(name for name in new_df.columns if name not in ENTRY_KEY))
    return old_df.select(*ENTRY_KEY, row.alias("old")), new_df.select(
        *ENTRY_KEY, row.alias("new")
    )


def diff_resent_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the re-export against the original export without applying the changes."""
    original_df = read_input(spark, data_dir, "raw_statistics")
    return compare_exports(
        original_df, read_input(spark, data_dir, "resent_statistics")
    )


def overwrite_region_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original export, overwrite re-exported region partitions, and return the table."""
    table = Lake.scratch(spark).clean_table("delivered_statistics", "region")
    columns = (*CLEAN_COLUMNS, "source_file")
    replace_table(read_input(spark, data_dir, "raw_statistics").select(*columns), table)
    replace_partitions(
        read_input(spark, data_dir, "resent_statistics").select(*columns), table
    )
    return read_table(spark, table).select(*columns)


def upsert_resent_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated original export, upsert the re-export, and return the table."""
    table = Lake.scratch(spark).clean_table("current_statistics", "region")
    load_current_statistics(read_input(spark, data_dir, "raw_statistics"), table)
    merge_resent_statistics(read_input(spark, data_dir, "resent_statistics"), table)
    return read_table(spark, table).select(
        *DELIVERED_STATISTICS_SCHEMA.names, "outcome"
    )
