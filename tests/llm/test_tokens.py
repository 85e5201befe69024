"""Test BPE tokenization against tiktoken, and training shards with write/read round trips."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import sort_rows, make_documents_df, text, collect_sorted_rows
from trendlake.llm import queries
from trendlake.llm.bpe import BacktrackingTokenizer, decode_documents, encode_documents
from trendlake.llm.training_shards import (
    iter_sequences,
    permute,
    read_layout,
    read_shards,
    write_shards,
)
from trendlake.llm.vocabulary import SPLIT_PATTERN, CompiledTokenizer, read_ranks

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000'.-=<>0aé漢😀", "'s", "'ll", "the", "ing"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "< >"]), max_size=40
).map("".join)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert tokenizer.decode(ids, offsets).to_pylist() == [
        body.encode() for body in texts
    ]
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoding(queries.load_default_ranks()).encode_ordinary


@pytest.fixture(scope="module")
def backtracking():
    return BacktrackingTokenizer(queries.load_default_ranks())


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(queries.load_default_ranks())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text(st.characters(max_codepoint=0x4FF)),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(
    backtracking, compiled, expected, texts
):
    assert (
        encode_texts(backtracking, texts)
        == encode_texts(compiled, texts)
        == list(map(expected, texts))
    )


def test_encoding_matches_tiktoken_for_long_runs_and_full_vocabulary(
    backtracking, expected
):
    rng = random.Random(0)
    texts = [unit * count for unit in [*"a-=0 \n", "ab"] for count in range(1, 140)]
    texts += ["".join(rng.choices("aeinrst", k=20_000)), "." * 20_001]
    tokens = [token.decode(errors="ignore") for token in queries.load_default_ranks()]
    texts += tokens + [
        rng.choice(tokens) + rng.choice(tokens).strip() for _ in range(20_000)
    ]
    assert encode_texts(backtracking, texts) == list(map(expected, texts))


def test_encoding_matches_tiktoken_for_multilingual_vocabulary():
    ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    texts = [text(3000, 0), "Привет, как дела? 今日は天気がいいですね。 안녕하세요"]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert encode_texts(BacktrackingTokenizer(ranks), texts) == expected


def test_edge_case_rows_round_trip(spark, backtracking, expected):
    rows = support.edge_case_rows()
    extra_columns = support.conflicting_columns("n_tokens", "decoded")
    encoded_df = encode_documents(
        make_documents_df(spark, rows, **extra_columns), backtracking
    )
    decoded_df = decode_documents(encoded_df, backtracking)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == sort_rows(rows)
    for row in decoded_df.collect():
        assert row.token_ids == expected(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode()
    support.assert_extra_columns_preserved(
        decoded_df, extra_columns, ["token_ids", "n_tokens", "decoded"]
    )
    assert encode_documents(make_documents_df(spark, []), backtracking).isEmpty()


def test_handles_invalid_utf8_and_unknown_token_ids(spark, backtracking):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    packed_df = encode_documents(invalid_df, backtracking, packed=True)
    assert (
        decode_documents(packed_df, backtracking).first().decoded == "a\ufffdb".encode()
    )
    id_lists = [None, [], [64], [None], [10**6]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    decoded = [row.decoded for row in decode_documents(ids_df, backtracking).collect()]
    assert decoded == [b"", b"", b"a", None, None]


def test_token_round_trip_query_matches_tiktoken(spark, sample_dir, expected):
    def make_expected_row(doc_id, body):
        ids = np.array(expected(body), "<u4")
        hashes = (hashlib.sha256(data).hexdigest() for data in (ids, body.encode()))
        return doc_id, len(ids), *hashes

    expected_rows = sort_rows(
        make_expected_row(*row) for row in support.read_document_rows(spark, sample_dir)
    )
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, sample_dir), "*")
        == expected_rows
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1000, 4097])
def test_permute_returns_each_index_once(size):
    assert sorted(permute(np.arange(size), size, 7)) == list(range(size))


def test_permute_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(10_000)
    first, second = (permute(indices, len(indices), key) for key in (1, 2))
    for pair in [(first, second), (first, indices), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.05
    assert 0 <= permute(np.array([10**13]), 10**13 + 1, 1)[0] <= 10**13


def test_shards_contain_all_documents_in_shuffled_slots(
    spark, compiled, expected, tmp_path
):
    rows = support.edge_case_rows() + [(n, text(n, n)) for n in range(99)]
    shard_dir = tmp_path / "a b%20"
    docs_df = make_documents_df(
        spark, rows, **support.conflicting_columns("slot", "ids", "part")
    )
    index = write_shards(docs_df, compiled, str(shard_dir), 5, 500, 128).collect()
    layout = read_layout(shard_dir.as_uri())
    sequences = np.array(list(iter_sequences(shard_dir.as_uri())))
    slots = permute(np.arange(layout.n_sequences), layout.n_sequences, 5)
    stream = sequences[slots].ravel()
    assert set(stream[layout.n_tokens - 1 :]) == {compiled.end_of_text}

    token_doc_ids = []
    for segment in sorted(
        index, key=lambda segment: (segment.sequence, segment.position)
    ):
        assert segment.slot == slots[segment.sequence]
        assert segment.sequence * 500 + segment.position == len(token_doc_ids)
        token_doc_ids += [segment.doc_id] * segment.n_tokens
    ends = np.flatnonzero(stream[: layout.n_tokens] == compiled.end_of_text)
    starts = [0, *(ends + 1)]
    stored_docs = [
        (token_doc_ids[end], stream[start:end].tolist())
        for start, end in zip(starts, ends)
    ]
    assert sort_rows(stored_docs) == sort_rows(
        (doc_id, expected(body or "")) for doc_id, body in rows
    )
    doc_ids = [doc_id for doc_id, _ in stored_docs]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])

    sizes = [path.stat().st_size for path in sorted(shard_dir.glob("shard-*"))]
    assert set(sizes[:-1]) == {128 * 500 * 2} and len(sizes) == layout.n_shards > 3
    for start_slot in (1, 128, 300, layout.n_sequences):
        remaining = list(iter_sequences(shard_dir.as_uri(), start_slot))
        assert np.array_equal(np.reshape(remaining, (-1, 500)), sequences[start_slot:])
    resumed_rows = read_shards(spark, str(shard_dir), 300).orderBy("slot").collect()
    assert b"".join(row.ids for row in resumed_rows) == sequences[300:].tobytes()


def test_shards_are_independent_of_partitioning_and_batch_count(
    spark, compiled, tmp_path
):
    docs_df = make_documents_df(spark, [(n % 40, text(30, n)) for n in range(60)])

    def write_and_read_shards(name, df, num_batches):
        write_shards(df, compiled, str(tmp_path / name), 1, 64, 16, num_batches)
        return list(map(Path.read_bytes, sorted((tmp_path / name).glob("shard-*"))))

    assert write_and_read_shards("a", docs_df, 1) == write_and_read_shards(
        "b", docs_df.repartition(7), 4
    )
    with pytest.raises(FileExistsError):
        write_and_read_shards("a", docs_df, 1)


def test_empty_input_writes_no_shards(spark, compiled, tmp_path):
    assert write_shards(make_documents_df(spark, []), compiled, str(tmp_path)).isEmpty()
    assert read_shards(spark, str(tmp_path)).isEmpty()
    assert not list(iter_sequences(tmp_path.as_uri()))


def test_training_order_query_matches_expected_sequences(spark, sample_dir, expected):
    texts = dict(support.read_document_rows(spark, sample_dir))
    rows = queries.training_order(spark, sample_dir).orderBy("sequence").collect()
    stream = [
        token for doc_id in sorted(texts) for token in [*expected(texts[doc_id]), 50256]
    ]
    assert sum(row.n_tokens for row in rows) == len(stream)
    padded = np.array(stream + [50256] * (-len(stream) % 2048), "<u2").reshape(-1, 2048)
    assert [row.ids_sha256 for row in rows] == [
        hashlib.sha256(ids).hexdigest() for ids in padded
    ]
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert {doc_id for row in rows for doc_id in row.doc_ids} == set(texts)
