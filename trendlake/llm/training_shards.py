"""Write-once shards of token sequences, stored in the shuffled order that training reads them.

Documents are tokenized in id order, each followed by an end-of-text token, and the stream is split
into fixed-length sequences. A keyed permutation assigns every sequence a *slot*, its position in
the shuffled order. Shard ``i`` holds the ``i``-th range of slots as raw little-endian ids, so a
reader scans the files sequentially and can resume at any slot with one seek.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.arrays import (
    as_binary,
    counts_to_offsets,
    mix,
    parent_indices,
    random_keys,
    concat_ranges,
    slices_by_size,
    split_batches,
    text_bytes,
)
from trendlake.llm.corpus import (
    ROW_KEY,
    WRITE_SETTINGS,
    row_key,
    materialize,
    share,
    valid_utf8_text,
)
from trendlake.llm.vocabulary import Tokenizer
from trendlake.session import (
    scoped_settings,
    pickle_module_by_value,
    get_shuffle_partitions,
)
from trendlake.storage import Folder
from trendlake.task_files import new_file, open_file

pickle_module_by_value(__name__)

# Larger batches contain more repeated words, and each distinct word is encoded only once.
_ENCODE_BYTES = 4 * 2**20
_FEISTEL_ROUNDS = 8
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = "doc_id long, sequence long, slot long, position long, n_tokens long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate a slot, stored as the folder's manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_of_text: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``, without a lookup table.

    A Feistel network permutes the range up to the next power of four. Reapplying it to out-of-range
    results (cycle-walking) restricts it to ``range(size)``, in under four steps on average.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = np.uint64(2**half_bits - 1)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in random_keys(_FEISTEL_ROUNDS, key):
            left, right = right, left ^ (mix(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def write_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    n_passes: int = 3,
) -> DataFrame:
    """Write the shards of ``docs`` to a new or empty ``folder``, and return their index.

    The index has one row per document fragment in a sequence: ``doc_id``, ``sequence`` (its number
    in the stream), ``slot``, ``position`` in the sequence and ``n_tokens``. The files depend only
    on the documents and the arguments, not on partitioning. The manifest is written last.

    A null or empty text produces only its end-of-text token, a long text spans several sequences,
    and the last sequence is padded with that token. Null ids sort first, ties are broken by a hash
    of the text, and duplicate rows are preserved. Other columns are ignored. An empty table
    produces a manifest and no shards.

    The shards are written in up to ``n_passes`` passes, so that shuffle files hold only one pass's
    tokens at a time.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, folder)
    if not output_dir.is_empty():
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.create()
    uri = output_dir.escaped_uri

    stream = materialize(_build_token_stream(docs, tokenizer))
    token_counts = dict(sorted(stream.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0))
    )
    sizes = sum(token_counts.values()), sequence_length, sequences_per_shard
    layout = ShardLayout(*sizes, tokenizer.id_type.str, tokenizer.end_of_text, key)

    index_dir = output_dir.child("index")
    index_dir.create()
    shards_per_pass = max(1, -(-layout.n_shards // n_passes))
    for first_shard in range(0, layout.n_shards, shards_per_pass):
        shards = range(first_shard, min(first_shard + shards_per_pass, layout.n_shards))
        shard = F.expr(f"slot div {sequences_per_shard}")
        fragments = _split_into_fragments(
            stream, partition_offsets, layout, shards
        ).repartitionById(len(shards), (shard - first_shard).cast("int"))
        index_df = fragments.sortWithinPartitions("slot", "position").mapInArrow(
            lambda batches: _write_files(batches, layout, uri), _INDEX_SCHEMA
        )
        with scoped_settings(spark, WRITE_SETTINGS):
            index_df.write.mode("append").parquet(index_dir.uri)
    with new_file(f"{uri}/{_MANIFEST}") as manifest:
        manifest.write(json.dumps(asdict(layout)).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_dir.uri)


def read_layout(uri: str) -> ShardLayout:
    with open_file(f"{uri}/{_MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def iter_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences under ``uri`` in slot order from ``first_slot``, for a training loop."""
    layout = read_layout(uri)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        yield from _read_shard(uri, layout, shard, first_slot)[1]


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read one row per sequence from ``first_slot`` on: ``slot``, ``shard`` and packed ``ids``."""
    uri = Folder(spark, folder).escaped_uri
    layout = read_layout(uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots, ids = _read_shard(uri, layout, shard, first_slot)
            packed = as_binary(
                ids.ravel(), np.arange(len(slots) + 1) * layout.sequence_length
            )
            shard_ids = np.full_like(slots, shard)
            yield pa.record_batch([slots, shard_ids, packed], ["slot", "shard", "ids"])

    shards = spark.range(first_slot // layout.sequences_per_shard, layout.n_shards)
    return shards.mapInArrow(read_partition, "slot long, shard long, ids binary")


def _build_token_stream(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Sort and tokenize documents, recording each one's partition (``part``) and offset in it."""
    shared_tokenizer = share(docs, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = shared_tokenizer.value, 0
        for batch in batches:
            for rows in slices_by_size(batch["text"], _ENCODE_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], encoder.end_of_text)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "part": np.full(
                            len(offsets) - 1, TaskContext.get().partitionId()
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": as_binary(ids, offsets),
                    }
                )
                start += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), *row_key(), valid_utf8_text().alias("text")
    )
    partitioned = texts.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *ROW_KEY
    )
    return partitioned.sortWithinPartitions(*ROW_KEY).mapInArrow(
        encode_partition,
        "doc_id long, part long, start long, n_tokens long, ids binary",
    )


def _split_into_fragments(
    stream: DataFrame,
    partition_offsets: dict[int, int],
    layout: ShardLayout,
    shards: range,
) -> DataFrame:
    """Split documents at sequence boundaries; return the index rows and ``ids`` for ``shards``."""
    seq_len = layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            starts = batch["start"].to_numpy() + [
                partition_offsets[p] for p in batch["part"].to_pylist()
            ]
            ends = starts + batch["n_tokens"].to_numpy()
            counts = (ends - 1) // seq_len - starts // seq_len + 1
            doc_indices = parent_indices(counts_to_offsets(counts))
            sequence = concat_ranges(starts // seq_len, counts)
            fragment_starts = np.maximum(starts[doc_indices], sequence * seq_len)
            sizes = (
                np.minimum(ends[doc_indices], (sequence + 1) * seq_len)
                - fragment_starts
            )
            slot = permute(sequence, layout.n_sequences, layout.key)
            ids = text_bytes(batch["ids"])[0].view(layout.id_type)
            fragments = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "sequence": sequence,
                "slot": slot,
                "position": fragment_starts % seq_len,
                "n_tokens": sizes,
                "ids": as_binary(ids, counts_to_offsets(sizes)),
            }
            shard = slot // layout.sequences_per_shard
            yield pa.record_batch(fragments).filter(
                (shard >= shards.start) & (shard < shards.stop)
            )

    return stream.mapInArrow(split_documents, f"{_INDEX_SCHEMA}, ids binary")


def _write_files(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, uri: str
) -> Iterator[pa.RecordBatch]:
    """Write this partition's fragments to their shard file and yield their index rows."""

    def get_shard(batch: pa.RecordBatch) -> int:
        return batch["slot"][0].as_py() // layout.sequences_per_shard

    for shard, shard_batches in groupby(split_batches(batches, "ids"), get_shard):
        slots = layout.slots(shard)
        buffer = np.full(
            len(slots) * layout.sequence_length, layout.end_of_text, layout.id_type
        )
        for batch in shard_batches:
            rows = batch["slot"].to_numpy() - slots.start
            starts = rows * layout.sequence_length + batch["position"].to_numpy()
            ids = text_bytes(batch["ids"])[0].view(layout.id_type)
            buffer[concat_ranges(starts, batch["n_tokens"].to_numpy())] = ids
            yield batch.drop_columns("ids")
        # The write is idempotent: a task retry overwrites the file with the same bytes.
        with new_file(_shard_uri(uri, shard)) as file:
            file.write(buffer)


def _read_shard(
    uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> tuple[np.ndarray, ...]:
    slots = layout.slots(shard)
    n_skipped = min(max(first_slot - slots.start, 0), len(slots))
    with open_file(_shard_uri(uri, shard)) as file:
        file.seek(n_skipped * layout.stride)
        ids = np.frombuffer(file.read(), layout.id_type)
    return np.arange(slots.start + n_skipped, slots.stop), ids.reshape(
        -1, layout.sequence_length
    )


def _shard_uri(uri: str, shard: int) -> str:
    return f"{uri}/shard-{shard:08d}.bin"
