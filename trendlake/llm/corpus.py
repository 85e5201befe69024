"""Shared helpers for document DataFrames: building row keys and adding result columns."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trendlake.llm.arrays import slices_by_size
from trendlake.session import scoped_settings
from trendlake.storage import stage

# Ids may be null or duplicated, so documents are keyed by both id and text hash.
ROW_KEY = ["doc_key", "text_key"]

# Shuffle files are no longer needed once a result has been written to shared storage.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def row_key() -> list[Column]:
    """Return the non-null column expressions for ``ROW_KEY``."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return [doc_key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*row_key(), text_or_empty().alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files."""
    with scoped_settings(df.sparkSession, WRITE_SETTINGS):
        return stage(df)


def join_totals(df: DataFrame, totals: DataFrame, keys: str | list[str]) -> DataFrame:
    """Join ``df`` with a materialized aggregate on ``keys`` so that skewed keys can be split.

    AQE only splits a skewed key if neither side is aggregated in the same stage as the join.
    """
    return df.join(materialize(totals), keys)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left join ``results`` (one row per key) as the struct ``output_col``, null if unmatched."""
    keys = [unique_column_name(docs, key) for key in ROW_KEY]
    result_structs = results.select(*ROW_KEY, F.struct(*results.drop(*ROW_KEY).columns))
    keyed_docs = docs.withColumns(dict(zip(keys, row_key())))
    return keyed_docs.join(result_structs.toDF(*keys, output_col), keys, "left").drop(
        *keys
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, using ``explode`` to evaluate it only once."""
    temp_col = unique_column_name(df, "computed")
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def share(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size model with its code, which need not be installed on executors."""
    pickled = cloudpickle.dumps(model)

    class PickledModel:
        def __reduce__(self):
            return pickle.loads, (pickled,)

    return df.sparkSession.sparkContext.broadcast(PickledModel())


def make_batch_udf(
    batch_fn: Callable[..., Iterable], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the given ``schema``.

    ``batch_fn`` takes one Arrow array per argument and returns one array per field. Batches are
    sliced to limit the size of the first argument, and each result is yielded immediately.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(columns[0]):
                results = zip(
                    batch_fn(*(column[row_slice] for column in columns)), arrow_fields
                )
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, return_type)
