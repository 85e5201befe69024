"""Text quality classifier using random indexing word embeddings (Kanerva et al., 2000).

Each word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its
neighbours' index vectors across the corpus, so words in similar contexts get similar embeddings.
Words are hashed into a fixed-size embedding table. Each word's shape (the character classes of its
first and last two bytes) also maps to a row, which covers rare and unseen words. A text's
embeddings are pooled and fed to a network with one hidden layer, and temperature scaling converts
the logit to a calibrated probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import training
from trendlake.llm.arrays import Words, as_binary, mix, slices_by_size, split_batches
from trendlake.llm.corpus import valid_utf8_text, expand_struct
from trendlake.llm.training import balanced_weights, minimize, sigmoid
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

WORD_ROWS = 2**15
OUTLINE_ROWS = 2**10
DIMENSIONS = 32
HIDDEN_UNITS = 32

_EMBEDDING_ROWS = WORD_ROWS + OUTLINE_ROWS
_INDEX_ENTRIES = 2
_BLOCKS, _TASKS_PER_GROUP = 256, 1024
_WORD_BATCH_SIZE = 4096
_POOLED_DIMENSIONS = 2 * DIMENSIONS + 3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = pool_embeddings(texts, self.word_vectors)
        return np.where(
            features.any(axis=1), sigmoid(self.logits(features) / self.temperature), 0.0
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = training.MAX_SAMPLE_ROWS,
    max_bytes: int = training.MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Build word embeddings from all of ``docs`` and fit the network on a labelled sample.

    The sample is limited to ``max_rows`` texts and ``max_bytes`` in total. See
    :func:`~trendlake.llm.training.collect_labelled_sample` for how null and conflicting labels are
    handled. A model trained without any labels scores 0.5 for every text that contains words.
    """
    texts, sample_labels = training.collect_labelled_sample(
        docs, labels, label, max_rows, max_bytes
    )
    return fit_quality(texts, sample_labels, word_vectors(docs))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = training.THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so duplicate texts get the same score. Null, empty and
    blank texts have no features and score 0. No shuffle is needed.
    """
    return expand_struct(
        docs, training.make_prediction_column(docs, model.probabilities, threshold)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = training.THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, unchanged."""
    return docs.filter(
        training.make_prediction_column(docs, model.probabilities, threshold)[
            "predicted"
        ]
        == 1
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute L2-normalised context vectors over the whole corpus.

    Each task accumulates partial sums in a fixed-size table. The tables are merged by block, first
    within task groups and then globally. Integer sums make the result independent of partitioning.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_EMBEDDING_ROWS * DIMENSIONS, np.int64)
        for batch in split_batches(batches, "text"):
            _add_contexts(sums, Words.of(batch["text"]))
        offsets = np.arange(_BLOCKS + 1) * (len(sums) // _BLOCKS)
        yield pa.record_batch(
            {"block": np.arange(_BLOCKS), "sums": as_binary(sums, offsets)}
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(
                    sums.as_buffer(), np.int64
                )
        for block, sums in totals.items():
            yield pa.record_batch({"block": [block], "sums": [sums.tobytes()]})

    schema = "block long, sums binary"
    task_sums = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    task_sums = task_sums.withColumn(
        "group", F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
    )
    group_sums = task_sums.repartition("block", "group").mapInArrow(merge_sums, schema)
    context_vectors = np.zeros((_BLOCKS, _EMBEDDING_ROWS * DIMENSIONS // _BLOCKS))
    for block, sums in (
        group_sums.repartition("block").mapInArrow(merge_sums, schema).collect()
    ):
        context_vectors[block] = np.frombuffer(sums, np.int64)
    context_vectors = context_vectors.reshape(_EMBEDDING_ROWS, DIMENSIONS)
    norms = np.linalg.norm(context_vectors, axis=1, keepdims=True)
    return (context_vectors / np.maximum(norms, 1)).astype(np.float32)


def _rows(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return two embedding row indices per word: one for its hash and one for its word shape."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    char_classes[128:] = ord("a")
    penultimate_offsets = np.maximum(words.ends - 2, words.starts)
    byte_offsets = words.starts, penultimate_offsets, words.ends - 1
    first, penultimate, last = (
        char_classes[words.data[offsets]] for offsets in byte_offsets
    )
    shape_buckets = mix(first << 16 | penultimate << 8 | last) & (OUTLINE_ROWS - 1)
    return np.column_stack(
        [hashes & (WORD_ROWS - 1), WORD_ROWS + shape_buckets]
    ).astype(np.int64)


def _add_contexts(sums: np.ndarray, words: Words) -> None:
    """Add the index vectors of the previous and next word to each word's rows in ``sums``."""
    hashes = words.hashes()
    row_offsets = _rows(words, hashes).T * DIMENSIONS
    hash_bits = mix(hashes).view(np.int64)
    is_same_text = np.ones(len(hashes) + 1, bool)
    is_same_text[words.bounds] = False
    left, right = slice(None, -1), slice(1, None)
    for word, neighbour in [(left, right), (right, left)] * _INDEX_ENTRIES:
        signs = ((hash_bits[neighbour] & 1) * 2 - 1) * is_same_text[1:-1]
        dimensions = (hash_bits[neighbour] >> 1) & (DIMENSIONS - 1)
        for offsets in row_offsets:
            np.add.at(sums, offsets[word] + dimensions, signs)
        hash_bits = hash_bits >> 12


def pool_embeddings(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, or all zeros for a text with no words.

    The features are the mean embedding, the total variance, the mean squared distance between
    consecutive embeddings (lower for repetitive text), and ``1 / sqrt(word count)``, which reflects
    the uncertainty of the mean for short texts.
    """
    words = Words.of(texts)
    row_indices = _rows(words, words.hashes())
    features = np.zeros((len(texts), _POOLED_DIMENSIONS))
    for text_index in np.flatnonzero(np.diff(words.bounds)):
        text_rows = row_indices[words.bounds[text_index] : words.bounds[text_index + 1]]
        total = np.zeros(2 * DIMENSIONS)
        sum_squares = 0.0
        sum_squared_diffs = 0.0
        for start in range(0, len(text_rows), _WORD_BATCH_SIZE):
            window = embeddings.take(
                text_rows[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            window = window.reshape(-1, 2 * DIMENSIONS)
            batch = window[:_WORD_BATCH_SIZE]
            diffs = window[1:] - window[:-1]
            total += batch.sum(axis=0)
            sum_squares += float(np.einsum("ij,ij", batch, batch))
            sum_squared_diffs += float(np.einsum("ij,ij", diffs, diffs))
        mean = total / len(text_rows)
        count = len(text_rows)
        features[text_index, :-3] = mean
        features[text_index, -3:] = (
            sum_squares / count - mean @ mean,
            sum_squared_diffs / count,
            count**-0.5,
        )
    return features


def fit_quality(
    texts: pa.Array, labels: np.ndarray, embeddings: np.ndarray, steps: int = 400
) -> QualityModel:
    """Fit the network on 80% of the texts and calibrate the temperature on the held-out 20%."""
    feature_batches = [
        pool_embeddings(texts[batch_slice], embeddings)
        for batch_slice in slices_by_size(texts)
    ]
    features = np.concatenate([np.zeros((0, _POOLED_DIMENSIONS)), *feature_batches])
    centre = features.sum(axis=0) / max(len(features), 1)
    scale = (
        np.sqrt(((features - centre) ** 2).sum(axis=0) / max(len(features), 1)) + 0.01
    )
    is_held_out = np.zeros(len(labels), bool)
    is_held_out[
        np.argsort(labels, kind="stable")[
            _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
        ]
    ] = True

    layers = _fit_network(
        (features[~is_held_out] - centre) / scale, labels[~is_held_out], steps
    )
    model = QualityModel(embeddings, centre, scale, layers)
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_held_out]), labels[is_held_out]
        ),
    )


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's hidden activations and logit, independent of the rest of the batch."""
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(np.einsum("ij,jk", inputs, hidden_weights) + hidden_bias, 0)
    return hidden, (hidden * output_weights).sum(axis=1) + output_bias


def _fit_network(
    inputs: np.ndarray, labels: np.ndarray, steps: int
) -> list[np.ndarray]:
    hidden_weights = np.random.default_rng(0).normal(
        0, _POOLED_DIMENSIONS**-0.5, (_POOLED_DIMENSIONS, HIDDEN_UNITS)
    )
    output_weights = np.zeros(HIDDEN_UNITS)
    layers = [hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, np.zeros(1)]
    sample_weights = balanced_weights(labels)

    def compute_gradients() -> list[np.ndarray]:
        hidden, logits = _forward(layers, inputs)
        errors = (sigmoid(logits) - labels) * sample_weights
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]

    minimize(layers, compute_gradients, [0.01] * len(layers), steps)
    return layers


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy, or return 1 for empty input.

    Targets are smoothed as in Platt (1999); otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (np.bincount(labels, minlength=2)[labels] + 2)
    targets = np.where(labels == 1, 1 - smoothing, smoothing)
    candidates = np.geomspace(1 / 8, 8, 121)
    scaled_logits = logits / candidates[:, None]
    return float(
        candidates[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )
