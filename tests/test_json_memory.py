"""Test that JSON traversal memory usage does not grow with the number of documents."""

import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from trendlake.functions import json_tree


def test_mapping_documents_uses_bounded_python_memory(spark):
    def measure_memory(document):
        if not tracemalloc.is_tracing():
            # Warm up Arrow so its lazy imports are excluded from the measurement.
            pa.array([0])
            tracemalloc.start()
        allocated_bytes = tracemalloc.get_traced_memory()[0]
        if document["id"] == 1999:
            tracemalloc.stop()
        return allocated_bytes, document["text"]

    body = F.format_string(
        '{"id": %d, "text": %s}', "id", F.lit(json.dumps("x" * 10_000))
    )
    mapped_col = json_tree._map_documents(
        measure_memory, "struct<held: bigint, text: string>", body
    )
    result_df = (
        spark.range(2000, numPartitions=1)
        .select(mapped_col.alias("walked"))
        .select("walked.*")
    )
    peak_bytes, total_chars = result_df.agg(
        F.max("held"), F.sum(F.length("text"))
    ).first()
    assert total_chars == 20_000_000
    assert peak_bytes < 4 * 2**20
