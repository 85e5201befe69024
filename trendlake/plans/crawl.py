"""Full-scan schema inference for raw files, and raw table registration."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from trendlake.catalog import Table, column_definitions
from trendlake.functions.json_tree import count_json_paths
from trendlake.functions.measures import total
from trendlake.functions.text import to_boolean, to_integer
from trendlake.lake import Lake
from trendlake.operators.parsing import with_parsed_json
from trendlake.operators.records import MAX_COLUMNS, take_most_frequent
from trendlake.plans.landing import land_files
from trendlake.plans.raw_table import store_raw_records
from trendlake.schemas import BIGINT, FLAG, STATISTICS_SCHEMA, TEXT
from trendlake.session import limit_python_batch_size
from trendlake.sinks.tables import recreate_table
from trendlake.sources.documents import category_documents, prepare_for_parsing
from trendlake.sources.downloads import (
    read_csv_records,
    has_all_fields,
    is_header,
    cast_records,
)
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint, stage

# Deeper values are kept as JSON strings, since planners and file formats recurse over nested types.
_MAX_TYPE_DEPTH = 16


def profile_csv_columns(files: DataFrame) -> DataFrame:
    """Return the header name, value counts by type and inferred type per region and column."""
    return _profile_records(read_csv_records(files))


def _profile_records(records: DataFrame) -> DataFrame:
    records = records.filter(is_header() | has_all_fields())
    cells = records.select(
        "region", "record_no", F.posexplode("fields").alias("position", "text")
    )
    text = F.col("text")
    value_type = (
        F.when(is_header(), "header")
        .when(text == "", "empty")
        .when(to_integer(text).isNotNull(), "bigint")
        .when(to_boolean(text).isNotNull(), "boolean")
        .otherwise("other")
    )
    type_names = ("empty", "bigint", "boolean", "other")
    column_keys = ["region", (F.col("position") + 1).alias("column_no")]
    by_type = cells.groupBy(
        *column_keys,
        value_type.alias("form"),
        F.when(is_header(), text).alias("header"),
    )
    type_counts = by_type.count().groupBy("region", "column_no")
    type_counts = type_counts.agg(
        F.min("header").alias("column_name"),
        *(
            total(F.when(F.col("form") == name, F.col("count"))).alias(f"{name}_values")
            for name in type_names
        ),
    )
    empty, bigint, boolean, other = count_cols = [
        F.col(f"{name}_values") for name in type_names
    ]
    inferred_type = (
        F.when((bigint > 0) & (boolean + other == 0), "bigint")
        .when((boolean > 0) & (bigint + other == 0), "boolean")
        .otherwise("string")
    )
    return type_counts.filter(empty + bigint + boolean + other > 0).select(
        "region",
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        *count_cols,
    )


def crawl_statistics(files: DataFrame, table: Table) -> DataFrame:
    """Profile regional CSV files and register their complete records as ``table``.

    A column whose type differs between regions falls back to string. Returns the profile.
    """
    with limit_python_batch_size(files.sparkSession):
        records = stage(read_csv_records(files).drop("record"))
    profile = checkpoint(_profile_records(records))
    columns = profile.groupBy("column_no").agg(
        F.min("column_name"), F.collect_set("inferred_type")
    )
    schema = StructType()
    for column_no, header, types in sorted(columns.collect()):
        name = re.sub(r"\W", "_", (header or "").strip().lower())
        if name in ("", "region", *schema.names):
            name = f"column_{column_no}"
        schema.add(
            name, {("bigint",): BIGINT, ("boolean",): FLAG}.get(tuple(types), TEXT)
        )
    table_schema = StructType(
        [*(schema or STATISTICS_SCHEMA), StructField("region", TEXT)]
    )
    store_raw_records(cast_records(records, table_schema), table)
    return profile


def crawl_documents(objects: DataFrame, table: Table) -> DataFrame:
    """Write one row per category document to ``table``, using the inferred nested schema.

    The schema covers the ``MAX_COLUMNS`` most frequent paths. If there are more, or some are nested
    too deeply, each row also keeps its full JSON text as ``_document``. Returns the profile of
    every field path, in the schema or not: its type, occurrence counts and null count.
    """
    bodies = prepare_for_parsing(category_documents(objects))
    with_paths = bodies.select("body", count_json_paths(F.col("body")).alias("entries"))
    with limit_python_batch_size(objects.sparkSession):
        documents = stage(with_paths.filter(F.col("entries").isNotNull()))
    path_counts = checkpoint(
        documents.select(F.inline("entries"))
        .groupBy("path", "field_path", "value_type")
        .agg(F.sum("uses").alias("uses"), F.count_if("is_first").alias("documents"))
    )
    shallow_paths = path_counts.filter(F.size("path") <= _MAX_TYPE_DEPTH)
    top_paths = take_most_frequent(
        shallow_paths, MAX_COLUMNS, "uses", F.size("path"), "field_path", "value_type"
    )
    schema = _infer_struct(top_paths, 0) or StructType().add("items", ArrayType(TEXT))
    parsed = with_parsed_json(
        documents, "document", F.col("body"), f"struct<{column_definitions(schema)}>"
    )
    row = F.col("document.value")
    if len(top_paths) < path_counts.count():
        row = F.coalesce(row, F.from_json(F.lit("{}"), schema))
        row = row.withField("_document", F.col("body"))
    recreate_table(parsed.select(row.alias("row")).select("row.*"), table)
    return _profile_paths(path_counts)


def _profile_paths(path_counts: DataFrame) -> DataFrame:
    is_null = F.col("value_type") == "void"
    types = F.collect_set(F.when(~is_null, F.col("value_type")))
    inferred_type = F.when(F.size(types) > 1, "choice").otherwise(F.get(types, 0))
    return path_counts.groupBy("field_path").agg(
        F.coalesce(inferred_type, F.lit("void")).alias("inferred_type"),
        F.sum("documents").alias("document_count"),
        F.sum("uses").alias("value_count"),
        total(F.when(is_null, F.col("uses"))).alias("null_count"),
    )


def _infer_struct(path_counts: Sequence[Row], depth: int) -> StructType:
    """Infer the struct at ``depth``. If field names differ only by case, keep the most frequent."""
    paths_by_field = defaultdict(list)
    for row in path_counts:
        if len(row.path) > depth and row.path[depth]:
            paths_by_field[row.path[depth]].append(row)
    by_frequency = sorted(
        paths_by_field,
        key=lambda name: (sum(row.uses for row in paths_by_field[name]), name),
    )
    field_names = sorted({name.lower(): name for name in by_frequency}.values())
    return StructType(
        [
            StructField(name, _infer_type(paths_by_field[name], depth + 1))
            for name in field_names
        ]
    )


def _infer_type(path_counts: Sequence[Row], depth: int) -> DataType:
    """Infer a struct or array if it is most frequent, else the only scalar type, else string."""
    type_counts = Counter(
        {row.value_type: row.uses for row in path_counts if len(row.path) == depth}
    )
    del type_counts["void"]
    if not type_counts:
        # This path may have missed the frequency cutoff even though its descendants were collected.
        child_segments = [
            row.path[depth] for row in path_counts if len(row.path) > depth
        ]
        type_counts.update(
            "array" if segment is None else "struct" for segment in child_segments
        )
    dominant_type = max(sorted(type_counts), key=type_counts.get, default="string")
    if dominant_type == "struct":
        return _infer_struct(path_counts, depth) or TEXT
    if dominant_type == "array":
        element_paths = [
            row for row in path_counts if row.path[depth : depth + 1] == [None]
        ]
        return ArrayType(_infer_type(element_paths, depth + 1))
    return DataType.fromDDL(dominant_type) if len(type_counts) == 1 else TEXT


def crawl_raw_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloads, register their CSV files and return the profile of their columns."""
    lake = Lake.scratch(spark)
    files = read_input(spark, data_dir, "download_files")
    land_files(files, lake.raw_zone)
    return crawl_statistics(files, lake.raw_statistics)


def crawl_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the uploaded category documents and return the profile of their fields."""
    objects = read_input(spark, data_dir, "category_objects")
    return crawl_documents(objects, Lake.scratch(spark).raw_table("category_documents"))
