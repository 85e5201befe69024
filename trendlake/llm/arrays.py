"""NumPy and Arrow helpers for processing batches of texts within a task.

Nested lists are stored flat with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def random_keys(count: int, seed: int) -> np.ndarray:
    """Generate odd pseudorandom 64-bit keys that are reproducible across machines."""
    state = mix(np.array([seed % 2**64], np.uint64))
    return mix(state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def split_ranges(
    starts: np.ndarray, counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of up to ``max_length``; return range indices, starts and counts."""
    chunk_counts = -(-counts // max_length)
    parents = parent_indices(counts_to_offsets(chunk_counts))
    offsets = concat_ranges(0, chunk_counts) * max_length
    return (
        parents,
        starts[parents] + offsets,
        np.minimum(counts[parents] - offsets, max_length),
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list in ``data`` into one binary value."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices_by_size(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of about ``target_bytes`` to limit memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = find_run_starts(counts_to_offsets(lengths)[:-1] // target_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(batch[column], target_bytes):
            yield batch[row_slice]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded 64-bit integer at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice. Slices must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    offsets = counts_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + (chunk_indices << 3)
    ]
    chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[((lengths - 1) & 7) + 1]
    prefix_sums = np.cumsum(
        mix(chunks + (chunk_indices + 1).view(np.uint64) * GOLDEN_RATIO_64)
    )[offsets[1:] - 1]
    return (
        np.diff(prefix_sums, prepend=np.uint64(0))
        + lengths.astype(np.uint64) * _MIX_FIRST
    )


def window_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, doubling the covered length per step."""
    covered = 1
    for key in random_keys((window_size - 1).bit_length(), seed):
        step = min(covered, window_size - covered)
        hashes = hashes[:-step] * key + hashes[step:]
        hashes ^= hashes >> 29
        covered += step
    return hashes


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = text_bytes(texts)
        data = np.insert(data, text_offsets, ord(" "))
        is_whitespace = (data == ord(" ")) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, ends, offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return as_binary(self.data, boundaries).take(2 * indices).view(pa.string())

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build a space-separated string from each list of word indices."""
        return pc.binary_join(as_lists(self.strings(indices), offsets), " ")


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def count_in_lists(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count occurrences of each 32-bit value per list; return list indices, values and counts."""
    pairs, counts = np.unique(
        parent_indices(offsets) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
