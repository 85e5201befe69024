"""Conform a DataFrame to a target schema."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trendlake.catalog import quote_name
from trendlake.functions.text import cast_text


def apply_mapping(
    df: DataFrame, schema: StructType, source_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match ``schema`` exactly.

    ``source_cols`` maps target columns to input columns where the names differ. Missing columns
    and values that cannot be cast become null; no rows are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for target in schema:
        source = (source_cols or {}).get(target.name, target.name)
        if source not in source_types:
            value = F.lit(None).cast(target.dataType)
        elif source_types[source] == target.dataType:
            value = F.col(quote_name(source))
        elif isinstance(source_types[source], StringType):
            value = cast_text(F.col(quote_name(source)), target.dataType)
        else:
            value = F.col(quote_name(source)).try_cast(target.dataType)
        columns.append(value.alias(target.name))
    return df.select(*columns)


def select_present_columns(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select and rename the columns in ``column_mapping`` in order, skipping missing ones."""
    present_cols = [name for name in column_mapping if name in df.columns]
    return df.select(
        *(F.col(quote_name(name)).alias(column_mapping[name]) for name in present_cols)
    )


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row. Requires one scan and keeps all rows."""
    count_exprs = [F.count(quote_name(name)) for name in df.columns]
    row_count, *non_null_counts = df.agg(F.count("*"), *count_exprs).first()
    if row_count == 0:
        return df
    return df.select(
        *(quote_name(name) for name, n in zip(df.columns, non_null_counts) if n > 0)
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested fields into columns named by their lowercase path joined with ``_``."""
    paths = list(_iter_leaf_paths(df.schema))
    names = ["_".join(path).lower() for path in paths]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several fields flatten to the same name: {', '.join(duplicates)}"
        )
    leaf_cols = [F.col(".".join(map(quote_name, path))) for path in paths]
    return df.select(*(leaf.alias(name) for leaf, name in zip(leaf_cols, names)))


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)
