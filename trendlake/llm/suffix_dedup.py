"""Remove long byte sequences that occur more than once, using sharded suffix arrays.

The corpus is too large for a single suffix array, so it is sharded by content. A *piece* is a run
of windows with the same anchor, and pieces are partitioned by anchor. Identical windows from any
document therefore land in the same shard and are adjacent in its suffix array.

Identical pieces are deduplicated and shuffled once, with their count. A piece that then holds the
only occurrence of its anchor skips the search: it is repeated either in full or not at all. Pieces
of a skewed anchor that would overflow a shard are repartitioned by individual window, so shard
size does not grow with the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.anchors import (
    anchor_length,
    group_windows_by_anchor,
    merge_spans,
    uncovered_mask,
    build_span_lists,
)
from trendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    counts_to_offsets,
    sliding_uint64,
    hash_slices,
    concat_ranges,
    find_run_starts,
    split_batches,
    split_ranges,
    text_bytes,
)
from trendlake.llm.corpus import (
    ROW_KEY,
    join_results,
    make_batch_udf,
    unique_column_name,
    join_totals,
    select_keyed_texts,
    materialize,
    text_or_empty,
    expand_struct,
)
from trendlake.llm.suffix_arrays import permuted_lcp_array, suffix_array
from trendlake.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

WINDOW_BYTES = 200
SHARD_BYTES = 2**20

_SEED_BYTES = 8
_MAX_PIECE_WINDOWS = 512
_WINDOW_BATCH_SIZE = 2**16
_SEPARATOR = 0xFF

# A piece is identified by a 128-bit composite key: its anchor hash and its content hash.
_PIECE_KEY = ["anchor", "piece"]
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones within a document. Windows are matched
    against the original input. Adds or replaces ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal runs as zero-based offsets, end exclusive) and ``kept``, which is binary because a
    removal may split a multi-byte character.

    Null and empty texts have no bytes, and long texts are not truncated. Ids do not affect matching
    and may be null or non-unique. A duplicate row counts as another occurrence. ``shard_bytes``
    bounds task memory and does not change the result.
    """
    if window < _SEED_BYTES:
        raise ValueError(f"A window needs {_SEED_BYTES} bytes or more.")
    texts = select_keyed_texts(docs)
    runs = materialize(_find_anchor_runs(texts, window))
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("anchors").alias("total"))
        .filter(F.col("total") > 1)
    )
    candidates = materialize(
        join_totals(runs, repeated_anchors, "anchor").drop("total")
    )
    repeats = materialize(
        _find_repeats(
            _deduplicate_pieces(candidates, window), texts, window, shard_bytes
        )
    )

    span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    by_document = candidates.join(repeats, _PIECE_KEY).groupBy(*ROW_KEY)
    removals = by_document.agg(F.collect_set(span).alias("spans"))
    removals_col = unique_column_name(docs, "removals")
    results = make_batch_udf(_remove_spans, _RESULT_SCHEMA)(
        text_or_empty(), F.col(removals_col)["spans"]
    )
    return expand_struct(
        join_results(docs, materialize(removals), removals_col), results
    ).drop(removals_col)


def _remove_spans(texts: pa.Array, removed: pa.Array):
    data, bounds = text_bytes(texts)
    row_indices, starts, ends = merge_spans(removed, bounds)
    span_lists, n_removed = build_span_lists(row_indices, starts, ends, bounds)
    kept_bytes = as_binary(
        data[uncovered_mask(starts, ends, len(data))],
        counts_to_offsets(np.diff(bounds) - n_removed),
    )
    return np.diff(bounds), n_removed, span_lists, kept_bytes


def _find_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per piece, with its ``offset``, ``windows`` count and anchor occurrences."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, bounds = text_bytes(batch["text"])
            output_batches = []
            for block_start in range(0, len(data), _WINDOW_BATCH_SIZE):
                block = data[
                    block_start : block_start + _WINDOW_BATCH_SIZE + window - 1
                ]
                block_bounds = (bounds - block_start).clip(0, len(block))
                row_indices, starts, run_columns = _find_block_runs(
                    block, block_bounds, window
                )
                keys = {key: batch[key].take(row_indices) for key in ROW_KEY}
                offsets = block_start + starts - bounds[row_indices]
                output_batches.append(
                    pa.record_batch(keys | {"offset": offsets} | run_columns)
                )
            if output_batches:
                yield pa.concat_batches(output_batches)

    columns = [*ROW_KEY, "offset", "windows", "anchors", *_PIECE_KEY]
    return texts.mapInArrow(find_runs, ", ".join(f"{name} long" for name in columns))


def _find_block_runs(data: np.ndarray, bounds: np.ndarray, window: int):
    runs = group_windows_by_anchor(
        sliding_uint64(data) * GOLDEN_RATIO_64, _SEED_BYTES, bounds, window
    )
    lengths = np.full_like(runs.anchors, anchor_length(window, _SEED_BYTES))
    runs, occurrences = runs.merged(hash_slices(data, runs.anchors, lengths))
    run_indices, starts, window_counts = split_ranges(
        runs.starts, runs.counts, _MAX_PIECE_WINDOWS
    )
    run_columns = {
        "windows": window_counts,
        "anchors": occurrences[run_indices],
        "anchor": runs.anchors[run_indices],
        "piece": hash_slices(data, starts, window_counts + window - 1).view(np.int64),
    }
    return runs.texts[run_indices], starts, run_columns


def _deduplicate_pieces(candidates: DataFrame, window: int) -> DataFrame:
    """Return distinct pieces with their ``copies`` count, ``first`` location and anchor totals."""
    pieces = candidates.groupBy(
        *_PIECE_KEY, (F.col("windows") + window - 1).alias("length")
    ).agg(
        F.count("*").alias("copies"),
        F.max("anchors").alias("anchors"),
        F.min(F.struct(*ROW_KEY, "offset")).alias("first"),
    )
    pieces = materialize(pieces)
    anchor_aggs = (F.sum("anchors") > 1).alias("company"), F.sum("length").alias("load")
    return materialize(
        join_totals(pieces, pieces.groupBy("anchor").agg(*anchor_aggs), "anchor")
    )


def _with_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the ``bytes`` of each piece from the first text that contains it."""
    piece_list = F.collect_list(
        F.struct("first.offset", "length", "copies", "load", *_PIECE_KEY)
    )
    by_text = pieces.groupBy("first.doc_key", "first.text_key").agg(
        piece_list.alias("wanted")
    )
    sources = texts.withColumn("text", F.col("text").cast("binary")).dropDuplicates(
        ROW_KEY
    )
    piece_bytes = F.substring(
        "text", (F.col("offset") + 1).cast("int"), F.col("length").cast("int")
    )
    return (
        sources.join(by_text, ROW_KEY)
        .select("text", F.inline(F.sort_array("wanted")))
        .select(*_PIECE_KEY, "copies", "load", piece_bytes.alias("bytes"))
    )


def _find_repeats(
    pieces: DataFrame, texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of the repeated spans in each piece."""
    full_span = F.lit(0).alias("start"), F.col("length").alias("end")
    full_repeats = pieces.filter(~F.col("company")).select(*_PIECE_KEY, *full_span)
    candidates = _with_bytes(pieces.filter("company"), texts)
    is_skewed = F.col("load") > shard_bytes
    if pieces.filter(is_skewed).isEmpty():
        return full_repeats.union(_search_shards(candidates, window, shard_bytes))
    candidates = materialize(candidates)
    skewed_repeats = _search_by_window(
        candidates.filter(is_skewed), window, shard_bytes
    )
    non_skewed_repeats = _search_shards(
        candidates.filter(~is_skewed), window, shard_bytes
    )
    return full_repeats.union(skewed_repeats).union(non_skewed_repeats)


def _search_by_window(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find repeats for skewed anchors by treating each window as its own piece and anchor."""
    starts = F.sequence(F.lit(0), F.length("bytes") - window)
    windows = (
        pieces.withColumn("start", F.explode(starts))
        .withColumn("bytes", F.substring("bytes", F.col("start") + 1, F.lit(window)))
        .withColumns(
            {"route": F.xxhash64("bytes"), "check": F.xxhash64(F.lit(1), "bytes")}
        )
    )
    distinct_windows = windows.groupBy("route", "check", "bytes").sum("copies")
    distinct_windows = distinct_windows.toDF(*_PIECE_KEY, "bytes", "copies")
    repeated_keys = (
        _search_shards(distinct_windows, window, shard_bytes)
        .select(*_PIECE_KEY)
        .toDF("route", "check")
    )
    matches = windows.join(repeated_keys, ["route", "check"])
    return matches.select(*_PIECE_KEY, "start", (F.col("start") + window).alias("end"))


def _search_shards(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, shard_bytes):
            yield _find_repeats_in_shard(shard, window)

    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "anchor"
    )
    schema = "anchor long, piece long, start long, end long"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_partition, schema
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted pieces into shards of about ``shard_bytes``, at anchor boundaries."""
    pending = None
    for batch in split_batches(batches, "bytes", shard_bytes // 4):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_anchor_start = find_run_starts(pending["anchor"].to_numpy())[-1]
        if last_anchor_start and pending["bytes"].nbytes >= shard_bytes:
            yield pending[:last_anchor_start]
            pending = pending[last_anchor_start:]
    if pending is not None:
        yield pending


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, bounds = text_bytes(shard["bytes"])
    window_counts = np.diff(bounds) - window + 1
    starts = bounds[:-1] + np.arange(len(shard))
    data = np.insert(data, bounds[1:], _SEPARATOR)
    # Weight each suffix that starts a full window by its piece's occurrence count, capped at 2.
    weights = np.zeros(len(data), np.int8)
    weights[concat_ranges(starts, window_counts)] = np.repeat(
        shard["copies"].to_numpy().clip(max=2), window_counts
    )

    order = suffix_array(data)
    groups = np.cumsum((permuted_lcp_array(data, order) < window)[order])
    ranks = np.flatnonzero(weights[order])
    positions, groups = order[ranks], groups[ranks]
    repeated = np.sort(positions[np.bincount(groups, weights[positions])[groups] > 1])

    run_starts = find_run_starts(repeated - np.arange(len(repeated)))
    piece_indices = np.searchsorted(starts, repeated[run_starts], side="right") - 1
    offsets = repeated[run_starts] - starts[piece_indices]
    spans = {
        "start": offsets,
        "end": offsets + np.diff(run_starts, append=len(repeated)) + window - 1,
    }
    return pa.record_batch(
        {key: shard[key].take(piece_indices) for key in _PIECE_KEY} | spans
    )
