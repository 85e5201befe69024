"""Byte-level vocabularies: loading merge ranks, splitting texts into words, and decoding ids."""

import base64
from abc import ABC, abstractmethod
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from trendlake.llm.arrays import as_binary, as_lists, text_bytes
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Pre-tokenization pattern for GPT-2-style vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# Safe as a delimiter: no word can contain it, because its space would start a new word.
_WORD_SEPARATOR = "< >"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer(ABC):
    """Base tokenizer backed by a rank table, in which a token's id is its merge priority.

    Ids are packed as little-endian unsigned integers of ``id_type``. The id after the last rank,
    ``end_of_text``, is reserved as a document separator.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.end_of_text = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            [by_rank.get(rank) for rank in range(self.end_of_text)], pa.binary()
        )

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word (one or more whole matches of the split pattern)."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets. Each distinct word is encoded only once."""
        data, offsets = text_bytes(texts)
        # A space followed by non-whitespace always starts a match of the split pattern.
        is_split = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_split[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = is_split[
            offsets
        ] = True
        split_points = np.flatnonzero(is_split)
        words = as_binary(data, split_points).dictionary_encode()
        encoded_words = self.encode_words(words.dictionary).take(words.indices)
        packed, word_offsets = text_bytes(encoded_words)
        id_offsets = (
            word_offsets[np.searchsorted(split_points, offsets)]
            // self.id_type.itemsize
        )
        return packed.view(self.id_type), id_offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown id."""
        unknown = (ids < 0) | (ids >= self.end_of_text)
        return pc.binary_join(
            as_lists(self._bytes.take(pa.array(ids, mask=unknown)), offsets), b""
        )


class CompiledTokenizer(Tokenizer):
    """Delegates merges to the compiled ``tiktoken`` library, for jobs that only need the ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__(ranks)
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={_WORD_SEPARATOR: self.end_of_text},
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        delimited = pc.binary_join_element_wise(words, _WORD_SEPARATOR.encode(), b"")
        text = text_bytes(delimited)[0].tobytes().decode()
        ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        separator_indices = np.flatnonzero(ids == self.end_of_text)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return as_binary(
            np.delete(ids, separator_indices).astype(self.id_type), offsets
        )
