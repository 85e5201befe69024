"""Ingest JSON Lines feeds with mixed-type fields, all-null fields or schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.catalog import Table, declare_table, read_table
from trendlake.functions.dates import format_month, utc_date
from trendlake.functions.json_values import json_text
from trendlake.lake import Lake
from trendlake.operators.records import (
    OTHER_FIELDS,
    alias_json_field,
    choose_columns,
    profile_fields,
    get_field_column_mapping,
    parse_json_records,
    collect_other_fields,
    stack_fields,
    select_typed_columns,
)
from trendlake.sinks.tables import append_rows, evolve_schema, recreate_table
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint, stage

# Scalar members of a mixed-type struct column, mapped to their Spark SQL types.
_SCALAR_TYPES = {
    "long": "bigint",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
}


def store_typed_records(
    lines: DataFrame, table: Table, *, without_null_fields: bool
) -> DataFrame:
    """Recreate ``table`` from all records, storing each mixed-type field as a struct.

    The first pass infers the fields and their types; the second writes the data. Returns the
    field profile, where ``dropped`` flags fields omitted because they are null in every record.
    """
    records = parse_json_records(lines)
    is_dropped = F.lit(without_null_fields) & (F.col("non_null_count") == 0)
    field_profile = checkpoint(
        profile_fields(records).withColumn("dropped", is_dropped)
    )
    recreate_table(
        select_typed_columns(records, field_profile.filter(~F.col("dropped"))), table
    )
    return field_profile


def append_monthly_batches(lines: DataFrame, table: Table) -> DataFrame:
    """Append records as strings in monthly batches, evolving the schema as new fields appear.

    ``table`` is partitioned by ``_batch_month``. Returns each ``field_name`` with the ``months``
    it appears in.
    """
    records = parse_json_records(lines).select(
        F.col("file_path").alias("_file_path"),
        F.transform_values("fields", lambda _, value: json_text(value)).alias("_texts"),
        format_month(utc_date("modified_at")).alias("_batch_month"),
    )
    # Stage by month so the JSON is parsed once and each batch reads only its own partition.
    records = stage(records, "_batch_month")
    declare_table(lines.sparkSession, table, records.drop("_texts").schema)
    names_df = records.select(
        "_batch_month", F.explode(F.map_keys("_texts")).alias("field_name")
    )
    agg_exprs = F.count("*").alias("present_count"), F.collect_set(
        "_batch_month"
    ).alias("months")
    field_profile = checkpoint(names_df.groupBy("field_name").agg(*agg_exprs))
    stored_fields = get_field_column_mapping(
        read_table(lines.sparkSession, table).schema
    ).values()
    selected_fields, has_other_fields = choose_columns(field_profile, stored_fields)

    for (month,) in sorted(records.select("_batch_month").distinct().collect()):
        batch_fields = [
            name for name, field in selected_fields.items() if month in field.months
        ]
        columns = [
            alias_json_field(F.col("_texts")[name], name) for name in batch_fields
        ]
        columns += (
            [collect_other_fields("_texts", selected_fields)]
            if has_other_fields
            else []
        )
        batch_df = records.filter(F.col("_batch_month") == month)
        batch_df = batch_df.select("_file_path", *columns, "_batch_month")
        evolve_schema(batch_df, table)
        append_rows(batch_df, table)
    return field_profile


def extract_mixed_type_values(typed_df: DataFrame) -> DataFrame:
    """Return one row per non-null value in the mixed-type fields of a typed records table."""

    def to_value_struct(mixed_column: Column, struct_type: StructType) -> Column:
        members = {name: mixed_column[name] for name in struct_type.names}
        value_type = F.coalesce(
            *(F.when(members[name].isNotNull(), name) for name in members)
        )
        return F.struct(
            value_type, *(members.get(name, F.lit(None)) for name in _SCALAR_TYPES)
        )

    scalar_ddl = ", ".join(
        f"as_{name}: {data_type}" for name, data_type in _SCALAR_TYPES.items()
    )
    value_schema = f"struct<value_type: string, {scalar_ddl}>"
    lineage = F.col("_file_path").alias("file_path"), F.col("_line_no").alias("line_no")
    value_structs = {
        field: to_value_struct(F.col(column), field_type)
        for column, field in get_field_column_mapping(typed_df.schema).items()
        if isinstance(field_type := typed_df.schema[column].dataType, StructType)
    }
    unpivoted_df = typed_df.select(*lineage, stack_fields(value_structs, value_schema))
    if OTHER_FIELDS in typed_df.columns:
        other_df = typed_df.select(
            *lineage, F.explode(OTHER_FIELDS).alias("field_name", "value")
        )
        field_type = typed_df.schema[OTHER_FIELDS].dataType.valueType
        other_df = other_df.withColumn(
            "value", to_value_struct(F.col("value"), field_type).cast(value_schema)
        )
        type_count = F.count_distinct("value.value_type")
        counts_df = other_df.groupBy("field_name").agg(type_count.alias("types"))
        mixed_df = other_df.join(
            counts_df.filter(F.col("types") > 1), "field_name", "left_semi"
        )
        unpivoted_df = unpivoted_df.unionByName(mixed_df)
    non_null_df = unpivoted_df.filter(F.col("value.value_type").isNotNull())
    return non_null_df.select("file_path", "line_no", "field_name", "value.*")


def resolve_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the JSON feed without type coercion and return the values of its mixed-type fields."""
    table = Lake.scratch(spark).clean_table("feed_records")
    lines = read_input(spark, data_dir, "statistics_json_lines")
    store_typed_records(lines, table, without_null_fields=False)
    return extract_mixed_type_values(read_table(spark, table))


def drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the JSON feed without its all-null fields and return a profile of every field."""
    table = Lake.scratch(spark).clean_table("feed_records")
    lines = read_input(spark, data_dir, "statistics_json_lines")
    field_profile = store_typed_records(lines, table, without_null_fields=True)
    rows_written = F.lit(read_table(spark, table).count()).cast("bigint")
    return field_profile.drop("types").withColumn("rows_written", rows_written)


def append_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the JSON feed in monthly batches and return non-null counts per month and column."""
    table = Lake.scratch(spark).clean_table("feed_history", "_batch_month")
    field_profile = append_monthly_batches(
        read_input(spark, data_dir, "statistics_json_lines"), table
    )

    stored_df = read_table(spark, table)
    column_to_field = get_field_column_mapping(stored_df.schema)
    count_exprs = [F.count(column).alias(column) for column in column_to_field]
    monthly_counts = checkpoint(
        stored_df.groupBy("_batch_month").agg(F.count("*").alias("_rows"), *count_exprs)
    )
    count_columns = {field: F.col(column) for column, field in column_to_field.items()}
    non_null_counts = monthly_counts.select(
        "_batch_month", stack_fields(count_columns, "bigint")
    )
    if OTHER_FIELDS in stored_df.columns:
        other_df = stored_df.select("_batch_month", F.explode(OTHER_FIELDS))
        non_null_counts = non_null_counts.union(
            other_df.groupBy("_batch_month", "key").agg(F.count("value"))
        )

    batch_sizes = dict(monthly_counts.select("_batch_month", "_rows").collect())
    size_map = F.map_from_arrays(
        F.lit(list(batch_sizes)), F.lit(list(batch_sizes.values()))
    )
    exploded_sizes = F.explode(size_map.cast("map<string, bigint>")).alias(
        "_batch_month", "row_count"
    )
    return (
        field_profile.select("*", exploded_sizes)
        .join(non_null_counts, ["_batch_month", "field_name"], "left")
        .select(
            F.col("_batch_month").alias("batch_month"),
            F.col("field_name").alias("column_name"),
            "row_count",
            F.coalesce("value", F.lit(0)).alias("non_null_count"),
            (F.col("_batch_month") == F.array_min("months")).alias("added"),
        )
    )
