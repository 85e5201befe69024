"""Join statistics to categories.

Most ids appear in every country's list, so a plain join on the id duplicates rows.
:func:`join_category_items` keeps that fan-out; use :func:`with_category_name` for reporting.

An appended category table grows with every upload, so no join here assumes that it is small.
Spark broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``, and :func:`get_distinct_titles`
deduplicates a larger one and checks its size. If neither results in a broadcast, adaptive query
execution splits the skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import parse_digits
from trendlake.operators.tuning import broadcast_if_small
from trendlake.schemas import CATEGORY_COLUMNS

LIST_FILE_SUFFIX = "_category_id.json"


def filter_numeric_categories(categories_df: DataFrame) -> DataFrame:
    """Keep categories whose id is all digits and add the parsed value as ``category_id``."""
    parsed_df = categories_df.withColumn("category_id", parse_digits(F.col("id")))
    return parsed_df.filter(F.col("category_id").isNotNull())


def get_distinct_titles(categories_df: DataFrame) -> DataFrame:
    """Return the distinct id and title pairs for name lookups, broadcast if small enough."""
    return broadcast_if_small(categories_df.select("id", "snippet_title").distinct())


def build_category_lookup(
    categories_df: DataFrame, output_col: str = "category"
) -> DataFrame:
    """Return one row per ``category_id``, using the minimum title as a deterministic name."""
    # Grouping by the id as a string forces a plain shuffle before a join on the numeric id.
    # Adaptive query execution handles skew only if both sides of the join are plain shuffles.
    by_string_id = filter_numeric_categories(categories_df).groupBy(
        F.col("category_id").cast("string").alias("id")
    )
    names_df = by_string_id.agg(F.min("snippet_title").alias(output_col))
    return names_df.select(F.col("id").cast("bigint").alias("category_id"), output_col)


def with_category_name(
    df: DataFrame, categories_df: DataFrame, output_col: str = "category"
) -> DataFrame:
    """Add one category name to each row, dropping rows with a null or unlisted category."""
    return df.join(
        build_category_lookup(categories_df, output_col), "category_id"
    ).select(*df.columns, output_col)


def filter_listed_categories(df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Keep the same rows as :func:`with_category_name` without adding the name."""
    return df.join(
        build_category_lookup(categories_df), "category_id", "left_semi"
    ).select(*df.columns)


def join_category_items(df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Join each row to every matching category item, keeping the columns of both."""
    return df.join(filter_numeric_categories(categories_df), "category_id").select(
        *df.columns, *CATEGORY_COLUMNS
    )


def with_regional_category(df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add ``category`` from the region's own list, falling back to any list. All rows are kept.

    ``name_source`` records which list was used: ``own``, ``other`` or ``none``.
    """
    regional_names_df = (
        filter_numeric_categories(items_df)
        .groupBy("file_name", "category_id")
        .agg(F.min("snippet_title").alias("_own"))
        .select(_list_key("file_name"), "_own")
    )
    name_source = (
        F.when(F.col("_own").isNotNull(), "own")
        .when(F.col("_any").isNotNull(), "other")
        .otherwise("none")
    )
    return (
        df.select("*", _list_key(F.concat(F.upper("region"), F.lit(LIST_FILE_SUFFIX))))
        .join(regional_names_df, "_list_key", "left")
        .join(build_category_lookup(items_df, "_any"), "category_id", "left")
        .select(
            *df.columns,
            F.coalesce("_own", "_any").alias("category"),
            name_source.alias("name_source")
        )
    )


def _list_key(file_name: Column | str) -> Column:
    return F.concat("category_id", F.lit("/"), file_name).alias("_list_key")
