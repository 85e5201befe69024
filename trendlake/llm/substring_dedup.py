"""Remove passages that occur in an earlier document, using a compacted de Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. A
repeated passage is a path shared by several documents. The job has five steps:

1. Filter out passages whose anchors occur in no other document, since they cannot be duplicates.
   Deduplicate the rest, so identical passages enter the graph as a single *read*.
2. Mark a node as a *junction* if reads branch, merge, begin or end there.
3. Join reads with junctions to compact them into *unitigs* (non-branching paths). A read that
   enters a unitig traverses all of it, so a unitig is identified by its first edge.
4. Join unitigs with their earliest occurrence to get their source coordinates. Merge adjacent
   unitigs that are contiguous in the same source into longer spans.
5. Verify the words of each span against its source before removing anything.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.anchors import (
    anchor_length,
    group_windows_by_anchor,
    merge_spans,
    uncovered_mask,
    build_span_lists,
)
from trendlake.llm.arrays import (
    Words,
    counts_to_offsets,
    mix,
    parent_indices,
    concat_ranges,
    split_batches,
    split_ranges,
    window_hashes,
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

WINDOW_WORDS = 50

_SEED_WORDS = 3
_MAX_READ_EDGES = 1024
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,"
    "kept_text string"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input. Adds or replaces ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word
    offsets, end exclusive) and ``kept_text`` (the remaining words joined by single spaces).

    Null and empty texts have no words, and long texts are not truncated. Repeats within a document
    or between rows with the same id are kept, since neither is earlier. Rows with a null id cannot
    be ordered, so they have nothing removed and cause no removals from other rows.
    """
    if window < 2:
        raise ValueError("A window needs two words or more.")
    candidates = materialize(
        _find_candidate_passages(
            select_keyed_texts(docs.filter(F.col("doc_id").isNotNull())), window
        )
    )
    reads = candidates.groupBy("digest", "words").agg(
        F.min("doc_key").alias("first_doc"), F.max("doc_key").alias("last_doc")
    )
    reads = materialize(reads.withColumn("read", F.monotonically_increasing_id()))
    spans = _verify_spans(
        _find_source_spans(_build_unitigs(reads, window)), reads, window
    )

    start = F.col("start") + F.col("offset")
    span = F.struct(
        start.alias("start"), (start + F.col("edges") + window - 1).alias("end")
    )
    removals = (
        candidates.drop("words")
        .join(spans, "digest")
        .filter(F.col("source_doc") < F.col("doc_key"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(span).alias("spans"))
    )

    def remove_spans(texts: pa.Array, removed: pa.Array):
        words = Words.of(texts)
        row_indices, starts, ends = merge_spans(removed, words.bounds)
        span_lists, n_removed = build_span_lists(
            row_indices, starts, ends, words.bounds
        )
        kept_indices = np.flatnonzero(uncovered_mask(starts, ends, len(words.starts)))
        n_words = np.diff(words.bounds)
        return (
            n_words,
            n_removed,
            span_lists,
            words.joined(kept_indices, counts_to_offsets(n_words - n_removed)),
        )

    removals_col = unique_column_name(docs, "removals")
    results = make_batch_udf(remove_spans, _RESULT_SCHEMA)(
        text_or_empty(), F.col(removals_col)["spans"]
    )
    return expand_struct(
        join_results(docs, materialize(removals), removals_col), results
    ).drop(removals_col)


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``start`` offset and ``words`` of passages that may occur in another document."""
    seed_length = min(_SEED_WORDS, window)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            seeds = mix(window_hashes(words.hashes(), seed_length))
            runs = group_windows_by_anchor(seeds, seed_length, words.bounds, window)
            anchor_hashes = window_hashes(
                seeds, anchor_length(window, seed_length) - seed_length + 1
            )
            runs, _ = runs.merged(anchor_hashes[runs.anchors])
            columns = {
                "start": runs.starts - words.bounds[runs.texts],
                "windows": runs.counts,
                "anchor": runs.anchors,
            }
            yield pa.record_batch(
                {key: batch[key].take(runs.texts) for key in ROW_KEY} | columns
            )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            row_indices, starts, ends = merge_spans(batch["spans"], words.bounds)
            span_indices, starts, edge_counts = split_ranges(
                starts, ends - starts, _MAX_READ_EDGES
            )
            row_indices, word_counts = (
                row_indices[span_indices],
                edge_counts + window - 1,
            )
            columns = {
                "start": starts - words.bounds[row_indices],
                "words": words.joined(
                    concat_ranges(starts, word_counts), counts_to_offsets(word_counts)
                ),
            }
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in ROW_KEY} | columns
            )

    location_schema = "doc_key long, text_key long, start long"
    runs = materialize(
        texts.mapInArrow(find_runs, f"{location_schema}, windows long, anchor long")
    )
    anchor_stats = runs.groupBy("anchor").agg(
        (F.min("doc_key") < F.max("doc_key")).alias("shared")
    )
    span = F.struct("start", (F.col("start") + F.col("windows")).alias("end"))
    candidates = join_totals(runs, anchor_stats.filter("shared"), "anchor")
    candidates = materialize(
        candidates.groupBy(*ROW_KEY).agg(F.collect_set(span).alias("spans"))
    )
    passages = texts.join(candidates, ROW_KEY).mapInArrow(
        extract_passages, f"{location_schema}, words string"
    )
    return passages.withColumn("digest", F.unhex(F.sha2("words", 256)))


def _build_read_paths(reads: DataFrame, window: int) -> DataFrame:
    """Return one row per ``node`` on the path of each ``read``, with its word ``offset``.

    ``edge`` is a hash of the outgoing edge, and ``turn`` is a combined hash of the incoming and
    outgoing edges. ``turn`` is 0 at the first and last node of a read.
    """

    def emit_path_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            words = Words.of(batch["words"])
            hashes = words.hashes()
            node_counts = np.diff(words.bounds) - window + 2
            bounds = counts_to_offsets(node_counts)
            positions = concat_ranges(words.bounds[:-1], node_counts)
            edges = np.append(window_hashes(hashes, window, seed=1), np.uint64(0))
            transitions = mix(edges[positions - 1]) + edges[positions] | 1
            transitions[bounds[:-1]] = transitions[bounds[1:] - 1] = 0
            yield pa.record_batch(
                {
                    "read": batch["read"].take(parent_indices(bounds)),
                    "offset": concat_ranges(0, node_counts).astype(np.int32),
                    "node": window_hashes(hashes, window - 1)[positions].view(np.int64),
                    "edge": edges[positions].view(np.int64),
                    "turn": transitions.view(np.int64),
                }
            )

    schema = "read long, offset int, node long, edge long, turn long"
    return reads.select("read", "words").mapInArrow(emit_path_nodes, schema)


def _build_unitigs(reads: DataFrame, window: int) -> DataFrame:
    """Split reads at junctions into unitigs: first ``node``, first ``edge`` and ``edges`` count."""
    paths = _build_read_paths(reads, window)
    is_junction = (F.min("turn") != F.max("turn")) | (F.min("turn") == 0)
    junctions = (
        paths.groupBy("node").agg(is_junction.alias("branches")).filter("branches")
    )
    read_window = Window.partitionBy("read").orderBy("offset")
    return materialize(
        join_totals(paths, junctions, "node")
        .select("read", "offset", "node", "edge")
        .withColumn("edges", F.lead("offset").over(read_window) - F.col("offset"))
        .filter(F.col("edges").isNotNull())
        .join(reads.select("read", "first_doc", "last_doc"), "read")
    )


def _find_source_spans(unitigs: DataFrame) -> DataFrame:
    """Merge unitigs into maximal spans aligned to their earliest ``source`` at ``source_offset``."""
    unitig_key = ["node", "edge", "edges"]
    earliest = unitigs.groupBy(*unitig_key).agg(
        F.min(F.struct("first_doc", "read", "offset")).alias("earliest")
    )
    aligned = join_totals(unitigs, earliest, unitig_key).select(
        "read",
        "offset",
        "edges",
        "last_doc",
        F.col("earliest.first_doc").alias("source_doc"),
        F.col("earliest.read").alias("source"),
        (F.col("earliest.offset") - F.col("offset")).alias("shift"),
    )
    alignment_key = ["read", "source", "source_doc", "shift"]
    cumulative_edges = F.sum("edges").over(
        Window.partitionBy(*alignment_key).orderBy("offset")
    )
    # Gaps and islands: contiguous unitigs have the same number of skipped edges before them.
    return (
        aligned.filter(F.col("source_doc") < F.col("last_doc"))
        .withColumn("skipped", F.col("offset") + F.col("edges") - cumulative_edges)
        .groupBy(*alignment_key, "skipped")
        .agg(F.min("offset").alias("offset"), F.sum("edges").cast("int").alias("edges"))
        .withColumn("source_offset", F.col("offset") + F.col("shift"))
    )


def _verify_spans(spans: DataFrame, reads: DataFrame, window: int) -> DataFrame:
    """Return the spans that exactly match their source, keyed by the ``digest`` of their read."""

    def slice_words(offset_col: str) -> Column:
        length_expr = f"(edges + {window - 1})"
        prefix_expr = f"substring_index(words, ' ', {offset_col} + {length_expr})"
        return F.expr(f"substring_index({prefix_expr}, ' ', -{length_expr})")

    passages = (
        spans.join(reads, "read")
        .withColumn("passage", slice_words("offset"))
        .drop("words")
    )
    return (
        passages.join(reads.select(F.col("read").alias("source"), "words"), "source")
        .filter(F.col("passage") == slice_words("source_offset"))
        .select("digest", "offset", "edges", "source_doc")
    )
