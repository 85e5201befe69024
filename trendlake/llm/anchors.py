"""Anchor-based grouping of identical symbol windows, without emitting one row per window.

A window's *anchor* is a substring of about half its length, determined only by the window's content
(a mod-minimizer; Groot Koerkamp and Pibiri, 2024). Identical windows have identical anchors, so a
window whose anchor occurs once in the corpus is unique. Adjacent windows usually share an anchor,
so a text has only about three runs of windows per window length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

_POSITION_MASK = np.uint64(2**32 - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor: text index, start, count and anchor start."""

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def merged(self, hashes: np.ndarray) -> tuple["Runs", np.ndarray]:
        """Merge adjacent runs with identical anchors, which periodic text produces once per period.

        Returns the merged runs, with ``hashes`` as their anchors, and the anchor count of each run.
        """
        run_starts = find_run_starts(self.texts, hashes)
        run_offsets = np.append(run_starts, len(hashes))
        counts = np.diff(counts_to_offsets(self.counts)[run_offsets])
        runs = Runs(
            self.texts[run_starts],
            self.starts[run_starts],
            counts,
            hashes[run_starts].view(np.int64),
        )
        return runs, np.diff(run_offsets)


def anchor_length(window_size: int, seed_length: int) -> int:
    return (window_size + seed_length + 1) // 2


def group_windows_by_anchor(
    seeds: np.ndarray, seed_length: int, offsets: np.ndarray, window_size: int
) -> Runs:
    """Group the windows of a batch of texts by anchor. Positions are relative to the batch.

    ``seeds`` holds the hash of the ``seed_length`` symbols at each position. An anchor's position
    in its window is that of the minimum seed, modulo the number of possible anchor positions.
    """
    minimizers = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    seeds_per_window = window_size - seed_length + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    num_positions = window_size - anchor_length(window_size, seed_length) + 1
    seed_starts = minimizers.astype(np.uint32)[starts]
    anchors = (
        seed_starts
        - (seed_starts - starts.astype(np.uint32)) // num_positions * num_positions
    )
    run_starts = find_run_starts(anchors)
    text_indices = np.searchsorted(offsets, starts[run_starts], side="right") - 1
    counts = np.diff(run_starts, append=len(starts))
    return Runs(
        text_indices, starts[run_starts], counts, anchors[run_starts].astype(np.int64)
    )


def merge_spans(spans: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans in each text and return text indices, starts and ends.

    ``spans`` holds a nullable list of ``start``/``end`` structs per text. Returned positions are
    relative to the batch, like ``offsets``.
    """
    text_indices = parent_indices(
        counts_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    # Pad by one position between texts so that spans never merge across texts.
    padded_offsets = offsets[text_indices] + text_indices
    starts, ends = (
        spans.flatten().field(name).to_numpy() + padded_offsets
        for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_starts = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
    text_indices = text_indices[group_starts]
    return (
        text_indices,
        starts[group_starts] - text_indices,
        np.roll(max_ends[group_starts - 1], -1) - text_indices,
    )


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the given sorted, disjoint spans."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's list of merged spans, relative to its start, and their total length."""
    relative_bounds = [starts - offsets[text_indices], ends - offsets[text_indices]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    list_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    span_lists = pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), spans)
    return span_lists, np.diff(counts_to_offsets(ends - starts)[list_offsets])
