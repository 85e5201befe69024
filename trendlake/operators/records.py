"""Convert JSON records to columns, inferring the schema from the data.

Tables cannot have unlimited columns, and one outlier record can contain thousands of fields. Only
the ``MAX_COLUMNS`` most frequent fields become columns; the rest go in the ``OTHER_FIELDS`` map.
"""

import hashlib
import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.json_values import OBJECT, json_type
from trendlake.operators.parsing import with_parsed_json
from trendlake.operators.tuning import spread

MAX_COLUMNS = 256
OTHER_FIELDS = "_other_fields"

# Maps each JSON type to its member name in a choice (mixed-type) struct and its storage type.
# Arrays and objects are stored as JSON strings.
JSON_TYPE_MAPPING = {
    "bigint": ("long", "bigint"),
    "double": ("double", "double"),
    "string": ("string", "string"),
    "boolean": ("boolean", "boolean"),
    "array": ("array", "string"),
    "struct": ("struct", "string"),
}


def parse_json_records(lines_df: DataFrame) -> DataFrame:
    """Replace ``json_text`` with a parsed ``fields`` map, dropping lines that are not objects."""
    lines_df = spread(lines_df, "file_path", "line_no")
    parsed_df = with_parsed_json(lines_df, "fields", F.col("json_text"), OBJECT).drop(
        "json_text"
    )
    return parsed_df.withColumn("fields", F.col("fields.value")).filter(
        F.col("fields").isNotNull()
    )


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Compute ``present_count``, ``non_null_count`` and value ``types`` per ``field_name``."""
    fields_df = records_df.select(F.explode("fields").alias("field_name", "value"))
    type_counts_df = fields_df.groupBy(
        "field_name", json_type(F.col("value")).alias("type")
    ).count()
    is_non_null = F.col("type") != "void"
    return type_counts_df.groupBy("field_name").agg(
        F.sum("count").alias("present_count"),
        F.sum(F.when(is_non_null, F.col("count")).otherwise(0)).alias("non_null_count"),
        F.collect_set(F.when(is_non_null, F.col("type"))).alias("types"),
    )


def take_most_frequent(
    profile_df: DataFrame, limit: int, count_col: str, *tiebreakers: Column | str
) -> list[Row]:
    return profile_df.orderBy(F.desc(count_col), *tiebreakers).take(limit)


def choose_columns(
    profile_df: DataFrame, existing_fields: Collection[str] = ()
) -> tuple[dict[str, Row], bool]:
    """Return profile rows by name for the fields that become columns, and whether any overflow.

    Fields in ``existing_fields`` keep their columns.
    """
    is_existing = F.col("field_name").isin(list(existing_fields))
    capacity = max(MAX_COLUMNS - len(existing_fields), 0)
    new_fields = take_most_frequent(
        profile_df.filter(~is_existing), capacity + 1, "present_count", "field_name"
    )
    selected_fields = profile_df.filter(is_existing).collect() + new_fields[:capacity]
    return (
        dict(sorted((row.field_name, row) for row in selected_fields)),
        len(new_fields) > capacity,
    )


def collect_other_fields(
    fields: Column | str, selected_fields: Collection[str]
) -> Column:
    return F.map_filter(
        fields, lambda name, _: ~name.isin(list(selected_fields))
    ).alias(OTHER_FIELDS)


def select_typed_columns(records_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Select profiled fields as typed columns and prefix the other columns with an underscore.

    A single-type field becomes a plain column. A mixed-type field becomes a choice struct with one
    member per type, only one of which is set, so that no value is coerced or lost. Non-null values
    in ``OTHER_FIELDS`` are also stored as choice structs.
    """
    selected_fields, has_other_fields = choose_columns(profile_df)
    columns = [
        F.col(name).alias(f"_{name}") for name in records_df.columns if name != "fields"
    ]
    for name, field in selected_fields.items():
        columns.append(
            alias_json_field(
                _build_choice_struct(F.col("fields")[name], field.types), name
            )
        )
    if has_other_fields:
        non_null_fields = F.map_filter(
            collect_other_fields("fields", selected_fields),
            lambda _, v: ~F.is_variant_null(v),
        )
        typed_fields = F.transform_values(
            non_null_fields,
            lambda _, value: _build_choice_struct(value, list(JSON_TYPE_MAPPING)),
        )
        columns.append(typed_fields.alias(OTHER_FIELDS))
    return records_df.select(*columns)


def _build_choice_struct(value: Column, types: Sequence[str]) -> Column:
    if len(types) <= 1:
        return value.try_cast(JSON_TYPE_MAPPING[types[0]][1] if types else "string")
    return F.struct(
        *(
            F.when(json_type(value) == source_type, value.try_cast(storage_type)).alias(
                name
            )
            for source_type, (name, storage_type) in JSON_TYPE_MAPPING.items()
            if source_type in types
        )
    )


def alias_json_field(value: Column, field_name: str) -> Column:
    """Alias a column with a sanitized JSON field name and store the original in its comment.

    Unlike JSON keys, column names are case-insensitive and disallow many characters. A name changed
    by sanitizing gets a hash suffix to keep it unique. Results never start with an underscore,
    which is reserved for metadata columns.
    """
    col_name = re.sub("[^a-z0-9_]", "_", field_name.lower()).lstrip("_") or "field"
    if col_name != field_name:
        col_name += "_" + hashlib.sha256(field_name.encode()).hexdigest()[:12]
    return value.alias(col_name, metadata={"comment": field_name})


def get_field_column_mapping(schema: StructType) -> dict[str, str]:
    """Map each column named by :func:`alias_json_field` to its original JSON field name."""
    return {
        column.name: column.metadata.get("comment", column.name)
        for column in schema
        if not column.name.startswith("_")
    }


def stack_fields(values: Mapping[str, Column], data_type: str) -> Column:
    """Unpivot entries, if any, into ``field_name`` and ``value`` rows, casting to ``data_type``."""
    pairs = [
        F.struct(F.lit(name), values[name].cast(data_type).alias("value"))
        for name in values
    ]
    return F.inline(
        F.array(*pairs).cast(f"array<struct<field_name: string, value: {data_type}>>")
    )
