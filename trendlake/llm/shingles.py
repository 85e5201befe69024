"""Task-local utilities for word n-gram shingling, MinHash signatures and set intersection."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendlake.llm.arrays import (
    Words,
    counts_to_offsets,
    mix,
    parent_indices,
    random_keys,
    concat_ranges,
    find_run_starts,
    window_hashes,
)
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lower-cased word n-grams.

    Texts with fewer than ``ngram_size`` words, including empty ones, are padded to a single n-gram.
    """
    words = Words.of(pc.utf8_lower(texts))
    pad_counts = np.maximum(ngram_size - np.diff(words.bounds), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0
    )
    offsets = words.bounds + counts_to_offsets(pad_counts)
    shingles = mix(window_hashes(padded_hashes, ngram_size))
    sorted_shingles = (
        np.sort(shingles[start : end - ngram_size + 1])
        for start, end in pairwise(offsets)
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


def set_digests(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]


def min_hashes(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return a MinHash signature of length ``num_permutations`` per set. Sets must be non-empty."""
    offsets = counts_to_offsets([len(shingle_set) for shingle_set in sets])[:-1]
    shingles = np.concatenate(sets).astype(np.uint32) | 1
    multipliers = random_keys(num_permutations, 0).astype(np.uint32)
    return np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets)
            for multiplier in multipliers
        ]
    )


class OverlapIndex:
    """Inverted index for exact Jaccard similarity between a query set and each indexed set.

    For an n-gram present in more than half of the sets, the posting list stores the complement:
    the sets that lack it. For near-duplicates, the lists then contain only their differences.
    """

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        shingles = shingles[order]
        set_ids = parent_indices(counts_to_offsets(self._sizes))[order]
        offsets = find_run_starts(shingles)
        self._members = shingles[offsets]
        counts = np.diff(offsets, append=len(shingles))
        self._is_common = is_common = 2 * counts > len(sets)

        is_absent = np.ones((np.count_nonzero(is_common), len(sets)), bool)
        is_absent[
            parent_indices(counts_to_offsets(counts[is_common])),
            set_ids[np.repeat(is_common, counts)],
        ] = False
        counts[is_common] = len(sets) - counts[is_common]
        offsets[is_common] = len(set_ids) + counts_to_offsets(counts[is_common])[:-1]
        # Complement postings are encoded as the set ID plus the number of sets.
        self._lists = np.concatenate([set_ids, np.nonzero(is_absent)[1] + len(sets)])
        self._starts, self._lengths = offsets, counts

    def similarities(self, query_set: np.ndarray) -> np.ndarray:
        positions = np.minimum(
            self._members.searchsorted(query_set), len(self._members) - 1
        )
        matched_positions = positions[self._members[positions] == query_set]
        postings = self._lists[
            concat_ranges(
                self._starts[matched_positions], self._lengths[matched_positions]
            )
        ]
        present_counts, absent_counts = np.bincount(
            postings, minlength=2 * len(self._sizes)
        ).reshape(2, -1)
        intersection_sizes = (
            present_counts
            + np.count_nonzero(self._is_common[matched_positions])
            - absent_counts
        )
        return intersection_sizes / (self._sizes + len(query_set) - intersection_sizes)
