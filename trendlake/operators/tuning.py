"""Query plan tuning for cases where Spark's estimates are inaccurate. Results are unaffected."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.storage import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 50_000

# Each task reduces one range. Within these size limits, there is one range per core.
RANGE_COLUMN = "_range"
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 2_500, 50_000


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and broadcast it if its size is at most ``max_bytes``.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side
    before runtime statistics are available. Above the limit the join does shuffle, and adaptive
    query execution handles the skew.
    """
    rows = checkpoint(rows)
    size_bytes = rows.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[
        0
    ]
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive parsing if there are fewer input files than cores.

    Text compresses so well that one small Parquet file can take minutes to parse. An input with
    many files is already parallel and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or not 0 < len(rows.inputFiles()) < num_cores:
        return rows
    return rows.repartition(num_cores, *keys)


def reduce_by_key_range(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
    partition_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``reduce_fn(rows)`` with one shuffle that also co-locates rows with equal ``keys``.

    The table partitions defined by ``partition_by`` are concatenated and split into equal ranges,
    so the result can be written to a few well-compressed files without another shuffle. One count
    finds both the range boundaries and the hot keys; ``repartitionByRange`` would rescan the input.
    A key with more than ``hot_key_rows`` rows is salted with ``split_by``, and keys that are still
    hot are pre-aggregated, so that no task receives all their rows.

    ``reduce_fn`` must group by at least all these columns and the added ``RANGE_COLUMN``, preserve
    the columns of ``rows``, and accept its own output as input.
    """
    partition_hash = F.xxhash64(F.lit(0), *partition_by)
    key_hash = F.xxhash64(*partition_by, *keys)
    partition_sizes, hot_keys = _profile_skew(
        rows, partition_hash, key_hash, hot_key_rows
    )
    if hot_keys and split_by:
        key_hash = F.when(
            key_hash.isin(hot_keys), F.xxhash64(key_hash, *split_by)
        ).otherwise(key_hash)
        partition_sizes, hot_keys = _profile_skew(
            rows, partition_hash, key_hash, hot_key_rows
        )
    if hot_keys:
        pre_aggregated = reduce_fn(
            rows.filter(key_hash.isin(hot_keys)).withColumn(RANGE_COLUMN, F.lit(0))
        ).drop(RANGE_COLUMN)
        rows = rows.filter(~key_hash.isin(hot_keys)).unionByName(pre_aggregated)
    total_rows = max(partition_sizes.total(), 1)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        ceil(total_rows / MAX_RANGE_ROWS), min(num_cores, total_rows // MIN_RANGE_ROWS)
    )

    def lookup_by_partition(values: Iterable[int]) -> Column:
        arrays = (
            F.lit(list(numbers)).cast("array<bigint>")
            for numbers in (partition_sizes, values)
        )
        return F.map_from_arrays(*arrays)[partition_hash]

    end_offset = lookup_by_partition(accumulate(partition_sizes.values()))
    size = lookup_by_partition(partition_sizes.values())
    position = end_offset - 1 - F.pmod(key_hash, size)
    with_range_id = rows.withColumn(
        RANGE_COLUMN, (position / ceil(total_rows / num_ranges)).cast("int")
    )
    return reduce_fn(with_range_id.repartitionById(num_ranges, RANGE_COLUMN)).drop(
        RANGE_COLUMN
    )


def _profile_skew(
    rows: DataFrame, partition: Column, key: Column, hot_key_rows: int
) -> tuple[Counter[int], list[int]]:
    """Return the row count per partition and the hot keys. Each hot key counts as one row."""
    grouping_sets = [["partition"], ["partition", "key"]]
    keyed = rows.select(partition.alias("partition"), key.alias("key"))
    counts = keyed.groupingSets(grouping_sets, "partition", "key").count()
    skew_stats = counts.filter(
        F.col("key").isNull() | (F.col("count") > hot_key_rows)
    ).collect()
    partition_sizes, hot_keys = Counter(), []
    for row in sorted(skew_stats, key=lambda row: row.partition):
        if row.key is None:
            partition_sizes[row.partition] += row["count"]
        else:
            partition_sizes[row.partition] -= row["count"] - 1
            hot_keys.append(row.key)
    return partition_sizes, hot_keys


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Spark inlines a plain expression into every filter on it, but not the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))
