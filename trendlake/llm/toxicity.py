"""A fastText-style toxicity classifier over bags of subwords (Joulin et al., 2017).

Every character n-gram of a word has an embedding. A text is represented by the mean of its n-gram
embeddings, which feeds a linear softmax layer. Both layers are trained jointly. A misspelling not
seen in training still shares most n-grams, and so most embeddings, with the original word.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendlake.llm import training
from trendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_offsets,
    count_in_lists,
    mix,
    parent_indices,
    concat_ranges,
    find_run_starts,
    slices_by_size,
)
from trendlake.llm.corpus import expand_struct
from trendlake.llm.training import balanced_weights, minimize, sigmoid
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
BUCKET_BITS = 21
DIMENSIONS = 8

# Pad every bag with this many empty n-grams so one n-gram cannot dominate a short text's score.
_PADDING = 500
_EMBEDDING_RATE, _SOFTMAX_RATE = 0.5, 0.05
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters. ``embeddings`` has one row per ``buckets`` entry; all others are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return each bucket's contribution to the log odds of label 1, and the intercept.

        The softmax layer is linear, so it can be applied to the embeddings before averaging.
        """
        bucket_log_odds = np.zeros(2**BUCKET_BITS, np.float32)
        bucket_log_odds[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return bucket_log_odds, float(self.bias[1] - self.bias[0])


class _Bags(NamedTuple):
    """Sparse text-by-word and word-by-n-gram matrices whose product averages over n-grams."""

    n_texts: int
    texts: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    ngrams: np.ndarray
    ngram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        tokens = Words.of(pc.utf8_lower(texts))
        encoded = tokens.strings(np.arange(len(tokens.starts))).dictionary_encode()
        text_ids, word_ids, counts = count_in_lists(
            encoded.indices.to_numpy(), tokens.bounds
        )
        ngrams, offsets = _hash_ngrams(encoded.dictionary)
        totals = (
            np.bincount(text_ids, counts * np.diff(offsets)[word_ids], len(texts))
            + _PADDING
        )
        shares = (counts / totals[text_ids]).astype(np.float32)
        entries = text_ids.astype(np.int32), word_ids.astype(np.int32), shares
        return cls(len(texts), *entries, ngrams, offsets)

    def mean(self, ngram_values: np.ndarray) -> np.ndarray:
        """Average ``ngram_values`` over the n-grams of each text."""
        n_words = len(self.ngram_bounds) - 1
        word_sums = np.bincount(
            parent_indices(self.ngram_bounds), ngram_values[self.ngrams], n_words
        )
        return np.bincount(
            self.texts, self.shares * word_sums[self.words], self.n_texts
        )

    def spread(self, text_grads: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate gradients from texts to n-grams (the transpose of :meth:`mean`)."""
        sizes = np.diff(self.ngram_bounds)
        word_grads = np.bincount(
            self.words, self.shares * text_grads[self.texts], len(sizes)
        )
        return np.bincount(self.ngrams, np.repeat(word_grads, sizes), n_buckets)

    def presence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, n-gram) pairs as two parallel arrays."""
        sizes = np.diff(self.ngram_bounds)[self.words]
        ngrams = self.ngrams[concat_ranges(self.ngram_bounds[self.words], sizes)]
        pairs = np.sort(np.repeat(self.texts.astype(np.int64), sizes) << 32 | ngrams)
        pairs = pairs[find_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def renumbered(self, index_map: np.ndarray) -> "_Bags":
        """Remap the n-grams through ``index_map``, dropping those mapped to a negative index."""
        ngrams = index_map[self.ngrams]
        offsets = counts_to_offsets(ngrams >= 0)[self.ngram_bounds]
        has_ngrams = np.diff(offsets)[self.words] > 0
        entries = (
            self.texts[has_ngrams],
            self.words[has_ngrams],
            self.shares[has_ngrams],
        )
        return _Bags(self.n_texts, *entries, ngrams[ngrams >= 0], offsets)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each space-padded word and return the buckets and per-word offsets."""
    padded = (
        "".join([f" {word} " for word in words.to_numpy(False)]) + " " * LONGEST_NGRAM
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    sizes = np.arange(SHORTEST_NGRAM, LONGEST_NGRAM + 1)
    buckets = np.empty((len(remaining), len(sizes)), np.int32)
    hashes = np.zeros(len(remaining), np.uint64)
    for size in range(1, LONGEST_NGRAM + 1):
        hashes = (hashes + code_points[size - 1 :][: len(hashes)]) * GOLDEN_RATIO_64
        if size >= SHORTEST_NGRAM:
            buckets[:, size - SHORTEST_NGRAM] = mix(hashes) >> (64 - BUCKET_BITS)
    counts = np.maximum(lengths[:, None] - sizes + 1, 0).sum(axis=1)
    return buckets[remaining[:, None] >= sizes], counts_to_offsets(counts)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = training.MAX_SAMPLE_ROWS,
    max_bytes: int = training.MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on a sample of labelled texts, capped at ``max_rows`` and ``max_bytes`` in total.

    See :func:`~trendlake.llm.training.collect_labelled_sample` for how null and conflicting labels
    are handled. A model fitted without any labels scores every text 0.5.
    """
    return fit_toxicity(
        *training.collect_labelled_sample(docs, labels, label, max_rows, max_bytes)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = training.THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, so duplicate texts get the same score. Null, empty and
    blank texts have no n-grams and are scored from the bias alone. No shuffle is needed.
    """
    score_fn = partial(_predict_probabilities, *model.log_odds())
    return expand_struct(
        docs, training.make_prediction_column(docs, score_fn, threshold)
    )


def _predict_probabilities(
    bucket_log_odds: np.ndarray, intercept: float, texts: pa.Array
) -> np.ndarray:
    return sigmoid(_Bags.of(texts).mean(bucket_log_odds) + intercept)


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, steps: int = 100
) -> ToxicityModel:
    """Train the embeddings and softmax layer jointly on class-balanced cross-entropy loss."""
    batches = [(rows, _Bags.of(texts[rows])) for rows in slices_by_size(texts, 2**19)]
    bucket_rates = _bucket_learning_rates(batches, labels)
    buckets = np.flatnonzero(bucket_rates)
    index_map = np.full(len(bucket_rates), -1, np.int32)
    index_map[buckets] = np.arange(len(buckets))
    batches = [(rows, bags.renumbered(index_map)) for rows, bags in batches]

    embeddings = np.zeros((len(buckets), DIMENSIONS))
    weights = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
    bias = np.zeros(2)
    sample_weights = balanced_weights(labels)
    signs = np.array([-1.0, 1.0])

    def compute_gradients() -> list[np.ndarray]:
        # With two classes, the logit errors are equal and opposite, so one pass computes both.
        log_odds = embeddings @ weights @ signs
        ngram_grads = np.zeros(len(buckets))
        bias_grad = 0.0
        for rows, bags in batches:
            probabilities = sigmoid(bags.mean(log_odds) + bias @ signs)
            errors = (probabilities - labels[rows]) * sample_weights[rows]
            ngram_grads += bags.spread(errors, len(buckets))
            bias_grad += errors.sum()
        logit_grads = np.outer(ngram_grads, signs)
        return [logit_grads @ weights.T, embeddings.T @ logit_grads, bias_grad * signs]

    learning_rates = [
        _EMBEDDING_RATE * bucket_rates[buckets, None],
        _SOFTMAX_RATE,
        _SOFTMAX_RATE,
    ]
    minimize([embeddings, weights, bias], compute_gradients, learning_rates, steps)
    return ToxicityModel(buckets, embeddings, weights, bias)


def _bucket_learning_rates(
    batches: list[tuple[slice, _Bags]], labels: np.ndarray
) -> np.ndarray:
    """Scale each bucket's learning rate by the evidence that it is more common in toxic texts.

    Toxicity comes from only a few words. With a uniform learning rate, the model would overfit to
    the many surrounding n-grams before it learned those words.
    """
    counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for rows, bags in batches:
        text_ids, ngrams = bags.presence()
        np.add.at(
            counts.ravel(),
            labels[rows][text_ids] << BUCKET_BITS | ngrams,
            np.float32(1),
        )
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    prior = class_totals / class_totals.sum()
    smoothed = counts + prior
    log_ratio = np.log(smoothed[1] / smoothed[0] * (prior[0] / prior[1]))
    std_error = np.sqrt(1 / smoothed[1] + 1 / (smoothed[0] + 1))
    return np.maximum(log_ratio - _STANDARD_ERRORS * std_error, 0) ** 2
