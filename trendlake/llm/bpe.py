"""Byte-level byte-pair encoding (BPE) using longest matches with backtracking.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding just their bytes yields the same two tokens. The encoder therefore never applies merges.
It takes the longest token found by an Aho-Corasick automaton, then falls back to shorter tokens or
backtracks until adjacent tokens are compatible. Dead-end positions are never retried, so encoding
runs in linear time. Bytes are represented as Latin-1 characters throughout, because the automaton
operates on strings.
"""

from array import array
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrays import as_binary, as_lists, counts_to_offsets, text_bytes
from trendlake.llm.corpus import make_batch_udf, share, valid_utf8_text, expand_struct
from trendlake.llm.vocabulary import SPLIT_PATTERN, Tokenizer
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_WORD_LENGTH = 64
_NO_TOKEN = -1


class BacktrackingTokenizer(Tokenizer):
    """Backtracking BPE tokenizer with bounded caches for token pairs and words."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__(ranks)
        self._split = regex.compile(SPLIT_PATTERN)
        self._known_pairs: dict[int, bool] = {}
        self._known_words: dict[bytes, bytes] = {}

        vocab = self._find_merges(
            {token.decode("latin-1"): rank for token, rank in ranks.items()}
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._length, self._shorter = [0] * self.end_of_text, [
            _NO_TOKEN
        ] * self.end_of_text
        for text, token in vocab.items():
            self._automaton.add_word(text, token)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (vocab[p] for p in prefixes if p in vocab), _NO_TOKEN
            )
            self._length[token] = len(text)
        self._automaton.make_automaton()
        self._max_length = max(self._length)

    def encode_words(self, words: pa.Array) -> pa.Array:
        get_cached = self._known_words.get
        encoded = [
            get_cached(word) or self._encode_word(word)
            for word in words.to_numpy(False)
        ]
        return pa.array(encoded, pa.binary())

    def _encode_word(self, word: bytes) -> bytes:
        is_alpha = word.removeprefix(b" ").isalpha()
        if is_alpha or len(pieces := self._split.findall(word.decode())) == 1:
            packed = self._encode_piece(word)
        else:
            get_cached = self._known_words.get
            # Recursion terminates because re-splitting a single match yields one match.
            packed = b"".join(
                [get_cached(p) or self._encode_word(p) for p in map(str.encode, pieces)]
            )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            _cache_put(self._known_words, word, packed)
        return packed

    def _encode_piece(self, piece: bytes) -> bytes:
        text, size = piece.decode("latin-1"), len(piece)
        iter_matches = self._automaton.iter_long
        max_length = self._max_length
        lengths = self._length
        prefix_tokens = self._shorter
        get_cached = self._known_pairs.get
        tokens, dead_ends, position = [], set(), 0
        while position < size:
            token = next(iter_matches(text[position : position + max_length]))[1]
            while True:
                is_valid = position + lengths[token] not in dead_ends
                if is_valid and tokens:
                    pair_key = tokens[-1] * self.end_of_text + token
                    if (is_valid := get_cached(pair_key)) is None:
                        is_valid = self._compatible(tokens[-1], token)
                        _cache_put(self._known_pairs, pair_key, is_valid)
                if is_valid:
                    break
                token = prefix_tokens[token]
                while token == _NO_TOKEN:
                    dead_ends.add(position)
                    position -= lengths[tokens[-1]]
                    token = prefix_tokens[tokens.pop()]
            tokens.append(token)
            position += lengths[token]
        return array(self.id_type.char, tokens).tobytes()

    def _compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse and check that no merge across them has priority."""
        rank_limit = self.end_of_text
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            left_parts = self._parts.get(left)
            right_parts = self._parts.get(right)
            if left_parts and (left > right or not right_parts):
                rank_limit, left = left, left_parts[1]
            elif right_parts:
                # On a rank tie, the leftmost merge is applied first.
                rank_limit, right = right + 1, right_parts[0]
            else:
                return True
        return False

    def _find_merges(self, ranks: dict[str, int]) -> dict[str, int]:
        """Record the pair of earlier tokens that forms each token; return a text-to-id mapping."""
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {text: rank for text, rank in ranks.items() if len(text) == 1}
        for text in sorted((text for text in ranks if len(text) > 1), key=ranks.get):
            splits = (
                (vocab.get(text[:i]), vocab.get(text[i:])) for i in range(1, len(text))
            )
            parts = next(
                (p for p in splits if None not in p and self._compatible(*p)), None
            )
            if parts is None:
                raise ValueError(
                    f"Token {ranks[text]} is not a merge of two earlier tokens."
                )
            vocab[text] = self._merged[parts] = ranks[text]
            self._parts[ranks[text]] = parts
        return vocab


def _cache_put(cache: dict, key, value) -> None:
    """Add an entry, evicting the newer half of a full cache since frequent keys appear first."""
    if len(cache) >= _MAX_CACHE_ENTRIES:
        for _ in range(_MAX_CACHE_ENTRIES // 2):
            cache.popitem()
    cache[key] = value


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, adding ``token_ids`` and ``n_tokens`` without a shuffle.

    Ids are returned as an array, or with ``packed`` as one binary value of little-endian 32-bit
    integers. With ``round_trip``, they are also decoded into ``decoded`` in the same pass.

    Special token strings are encoded as ordinary text. Null or empty text produces no ids, long
    text is never truncated, and invalid UTF-8 bytes are encoded as U+FFFD. Duplicate rows are
    preserved, and output columns overwrite input columns with the same name.
    """
    broadcast_tokenizer = share(docs, tokenizer)

    def encode(texts: pa.Array):
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        yield (as_binary if packed else as_lists)(ids.astype("<i4"), offsets)
        yield np.diff(offsets)
        if round_trip:
            yield broadcast_tokenizer.value.decode(ids, offsets)

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if round_trip else ""
    return expand_struct(docs, make_batch_udf(encode, schema)(valid_utf8_text()))


def decode_documents(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode array or packed ``token_ids`` from :func:`encode_documents` into binary ``decoded``.

    Null or empty ``token_ids`` decode to empty bytes. A null or unknown id makes the result null.
    """
    broadcast_tokenizer = share(df, tokenizer)

    def decode(packed: pa.Array):
        data, offsets = text_bytes(packed)
        return [broadcast_tokenizer.value.decode(data.view("<i4"), offsets // 4)]

    ids = F.col("token_ids")
    packed = ids if dict(df.dtypes)["token_ids"] == "binary" else _pack_token_ids(ids)
    return expand_struct(df, make_batch_udf(decode, "decoded binary")(packed))


def _pack_token_ids(ids: Column) -> Column:
    def pack(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        values = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy().astype("<i4")
        return as_binary(values, counts_to_offsets(lengths))

    return F.arrow_udf(pack, "binary")(ids)
