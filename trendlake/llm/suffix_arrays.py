"""Build a shard's suffix array with SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. The order of the LMS
suffixes induces the order of all others in two scans. The scans are vectorized: entries that are
already in place are processed as a batch.
"""

import numpy as np

from trendlake.llm.arrays import counts_to_offsets, sliding_uint64, find_run_starts
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

_NONE = -1
_MIN_VECTORIZED_ENTRIES = 64


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols are non-negative integers."""
    if len(symbols) == 0:
        return np.zeros(0, np.int64)
    sorter = _InducedSorter(symbols)
    lms = sorter.leftmost
    if len(lms) > 1:
        ranks, order = sorter.name_substrings()
        lms = lms[order if ranks.max() == len(ranks) - 1 else suffix_array(ranks)]
    return sorter.induce(lms)


class _InducedSorter:
    """SA-IS state for one text: suffix types and bucket sizes by first symbol."""

    def __init__(self, symbols: np.ndarray):
        self.top = int(symbols.max())
        self.symbols = symbols = symbols.astype(
            np.int16 if self.top < 2**15 else np.int32
        )
        # All suffixes in a run of equal symbols have the same type, determined by the next run.
        run_starts = find_run_starts(symbols)
        run_is_s_type = np.append(np.diff(symbols[run_starts]) > 0, False)
        is_s_type = np.repeat(run_is_s_type, np.diff(run_starts, append=len(symbols)))
        self.leftmost = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
        bucket_sizes = np.bincount(
            symbols.astype(np.int64) * 2 + is_s_type, minlength=2 * self.top + 2
        )
        self.larger_sizes = bucket_sizes[::2]
        self.smaller_sizes = bucket_sizes[1::2]
        # Bucket of each suffix's predecessor. S-type buckets are reversed for the backward scan.
        self.sends_larger, self.sends_smaller = np.full(
            (2, len(symbols) + 1), _NONE, symbols.dtype
        )
        self.sends_larger[1:] = symbols | -is_s_type.view(np.int8)
        self.sends_smaller[1:] = (self.top - symbols) | (is_s_type.view(np.int8) - 1)

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes."""
        seeds = np.append(len(self.symbols), lms)
        buckets = np.append(_NONE, self.symbols[lms])
        l_suffixes = _induce_suffixes(
            seeds, buckets, self.larger_sizes, self.sends_larger
        )
        seeds = np.compress(self.sends_smaller[l_suffixes] != _NONE, l_suffixes)[::-1]
        buckets = self.top - self.symbols[seeds]
        s_suffixes = _induce_suffixes(
            seeds, buckets, self.smaller_sizes[::-1], self.sends_smaller
        )[::-1]

        bucket_sizes = np.column_stack([self.larger_sizes, self.smaller_sizes]).ravel()
        is_s_type = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
        order = np.empty(len(self.symbols), np.int64)
        order[~is_s_type], order[is_s_type] = l_suffixes, s_suffixes
        return order

    def name_substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense ranks and sort order of the LMS substrings."""
        symbols, lms = self.symbols, self.leftmost
        lms_indices = np.full(len(symbols), _NONE, np.int32)
        lms_indices[lms] = np.arange(len(lms))
        order = lms_indices[self.induce(lms[np.argsort(symbols[lms], kind="stable")])]
        order = np.compress(order != _NONE, order)

        # The last substring runs to the end of the text, so it is always unique.
        starts = lms[order]
        lengths = np.append(np.diff(lms) + 1, 0)[order]
        same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
        itemsize = symbols.itemsize
        limits = lengths[same_length] * itemsize
        left = starts[same_length] * itemsize
        right = starts[same_length + 1] * itemsize
        lcp = _common_prefix_lengths(symbols.view(np.uint8), left, right, limits)
        is_new = np.ones(len(order), bool)
        is_new[same_length + 1] = lcp < limits
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.cumsum(is_new) - 1
        return ranks, order


def _induce_suffixes(
    seeds: np.ndarray,
    seed_buckets: np.ndarray,
    bucket_sizes: np.ndarray,
    predecessor_buckets: np.ndarray,
) -> np.ndarray:
    """Induce the sorted suffixes of one type from sorted seeds placed at their bucket tails."""
    starts = counts_to_offsets(bucket_sizes)
    seed_buckets = seed_buckets.astype(np.int64) + 1
    heads = (
        starts[:-1] + np.cumsum(np.bincount(seed_buckets, minlength=len(starts)))[:-1]
    )
    order = np.full(starts[-1] + len(seeds), _NONE)
    order[starts[seed_buckets] + np.arange(len(seeds))] = seeds
    is_induced = order == _NONE
    indices = np.arange(len(order))
    views = memoryview(order), memoryview(heads), memoryview(predecessor_buckets)

    cursor, lookahead = 0, _MIN_VECTORIZED_ENTRIES
    while cursor < len(order):
        batch = order[cursor : cursor + lookahead]
        if batch[first_empty := batch.argmin()] == _NONE:
            batch = batch[:first_empty]
        lookahead = 2 * len(batch) + 8 * _MIN_VECTORIZED_ENTRIES
        if len(batch) < _MIN_VECTORIZED_ENTRIES:
            _induce_sequentially(
                *views, slice(cursor, cursor + _MIN_VECTORIZED_ENTRIES)
            )
            cursor += _MIN_VECTORIZED_ENTRIES
            continue
        cursor += len(batch)
        sort_keys = (
            predecessor_buckets[batch].astype(np.int64) << 32 | indices[: len(batch)]
        )
        sort_keys = sort_keys.compress(sort_keys >= 0)
        sort_keys.sort()
        buckets = sort_keys >> 32
        slots = (
            heads[buckets] + indices[: len(sort_keys)] - buckets.searchsorted(buckets)
        )
        order[slots] = batch[sort_keys & 0xFFFFFFFF] - 1
        np.add.at(heads, buckets, 1)
    return order[is_induced]


def _induce_sequentially(
    order: memoryview,
    heads: memoryview,
    predecessor_buckets: memoryview,
    entries: slice,
) -> None:
    """Induce one entry at a time, e.g. for runs of equal symbols where each depends on the last."""
    for suffix in order[entries]:
        if (bucket := predecessor_buckets[suffix]) != _NONE:
            order[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one in ``order``.

    Lengths are in bytes and indexed by text position. If both suffixes are preceded by the same
    byte, the LCP is one less than at the previous position, so only the remaining (irreducible)
    pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    bwt = np.append(np.int16(_NONE), data)[order]
    irreducible = find_run_starts(bwt)[1:]
    current = order[irreducible]
    previous = order[irreducible - 1]
    ends = np.arange(size)
    ends[current] = current + _common_prefix_lengths(
        data, current, previous, size - np.maximum(current, previous)
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at its limit."""
    chunks = sliding_uint64(data)
    lcp = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        difference = chunks[left + offset] ^ chunks[right + offset]
        equal_bits = np.bitwise_count(~difference & (difference - 1))
        lcp[active] = (equal_bits >> 3).astype(np.int64) + offset
        offset += 8
        remaining = np.flatnonzero(difference == 0)
        remaining = remaining[limits[active[remaining]] > offset]
        active = active[remaining]
        left = left[remaining]
        right = right[remaining]
    return np.minimum(lcp, limits)
