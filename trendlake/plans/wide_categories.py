"""Flatten every field of every category item into a wide table with an inferred schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table, table_exists
from trendlake.functions.json_tree import flatten_items
from trendlake.lake import Lake
from trendlake.operators.records import (
    OTHER_FIELDS,
    alias_json_field,
    choose_columns,
    get_field_column_mapping,
    collect_other_fields,
    stack_fields,
)
from trendlake.session import limit_python_batch_size
from trendlake.sinks.tables import evolve_schema, write_batch
from trendlake.sources.documents import (
    category_documents,
    explode_items,
    prepare_for_parsing,
)
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint


def run_wide_category_job(
    objects: DataFrame, table: Table, mode: str, error_table: Table
) -> None:
    """Write one row per item and one column per leaf field, evolving the schema as needed.

    A document is rejected if it is malformed, if its flattened field names collide, or if a value
    is incompatible with the existing column type. Rejected documents are logged to ``error_table``
    with their ``error``, and the rest still load. Documents are flattened map-side; only field
    names and types are shuffled.
    """
    stored_types = _get_stored_types(objects.sparkSession, table)
    bodies = prepare_for_parsing(category_documents(objects))
    flat_df = bodies.select(
        "object_key", flatten_items(F.col("body")).alias("document")
    )
    flat_df = flat_df.select("object_key", "document.*")
    with limit_python_batch_size(objects.sparkSession):
        documents = checkpoint(
            flat_df.withColumn(
                "error", F.coalesce("error", _type_mismatch_error(stored_types))
            )
        )
    valid_df = documents.filter(F.col("error").isNull())

    field_profile = valid_df.select(F.inline("fields")).groupBy("field_name")
    observed_types = F.collect_set(F.nullif("value_type", F.lit("void"))).alias("types")
    field_profile = field_profile.agg(
        F.count("*").alias("present_count"), observed_types
    )
    selected_fields, has_other_fields = choose_columns(field_profile, stored_types)
    item = F.col("item")
    columns = [
        alias_json_field(
            item[name].cast(stored_types.get(name) or _infer_column_type(field.types)),
            name,
        )
        for name, field in selected_fields.items()
    ]
    columns += [collect_other_fields(item, selected_fields)] if has_other_fields else []
    lineage = F.col("object_key").alias("_object_key"), F.col("item_no").alias(
        "_item_no"
    )
    wide_df = (
        explode_items(valid_df, "object_key")
        .filter(item.isNotNull())
        .select(*lineage, *columns)
    )
    evolve_schema(wide_df, table)
    write_batch(wide_df, table, mode)
    invalid_df = documents.filter(F.col("error").isNotNull()).select(
        "object_key", "error"
    )
    write_batch(invalid_df, error_table, "append")


def _get_stored_types(spark: SparkSession, table: Table) -> dict[str, str]:
    if not table_exists(spark, table.qualified_name):
        return {}
    stored_df = spark.table(table.qualified_name)
    dtypes = dict(stored_df.dtypes)
    return {
        field: dtypes[column]
        for column, field in get_field_column_mapping(stored_df.schema).items()
    }


def _infer_column_type(observed_types: list[str]) -> str:
    """Return ``bigint`` or ``boolean`` if it is the only observed type, otherwise ``string``."""
    return (
        observed_types[0] if observed_types in (["bigint"], ["boolean"]) else "string"
    )


def _type_mismatch_error(stored_types: dict[str, str]) -> Column:
    """Return the first type mismatch error (in sort order) for a document's ``fields``, or null."""
    map_args = [
        F.lit(part)
        for entry in stored_types.items()
        if entry[1] != "string"
        for part in entry
    ]
    type_map = F.create_map(*map_args).cast("map<string, string>")

    def check_field_type(field: Column) -> Column:
        name = field["field_name"]
        actual_type = field["value_type"]
        message = F.format_string(
            "%s is stored as %s and cannot be %s", name, type_map[name], actual_type
        )
        return F.when(
            (actual_type != "void") & (actual_type != type_map[name]), message
        )

    return F.array_min(F.transform("fields", check_field_type))


def clean_categories_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all uploaded documents and return the wide table's non-null values, unpivoted."""
    lake = Lake.scratch(spark)
    table = lake.clean_table("categories_all_fields")
    objects = read_input(spark, data_dir, "category_objects")
    run_wide_category_job(
        objects, table, "append", lake.clean_table("category_failures")
    )

    wide_df = read_table(spark, table)
    field_columns = {
        name: F.col(column)
        for column, name in get_field_column_mapping(wide_df.schema).items()
    }
    unpivoted_df = wide_df.select(
        "_object_key", "_item_no", stack_fields(field_columns, "string")
    )
    if OTHER_FIELDS in wide_df.columns:
        unpivoted_df = unpivoted_df.union(
            wide_df.select("_object_key", "_item_no", F.explode(OTHER_FIELDS))
        )
    unpivoted_df = unpivoted_df.toDF(
        "object_key", "item_no", "column_name", "cell_text"
    )
    return unpivoted_df.filter(F.col("cell_text").isNotNull())
