"""Shared helpers for the text classifiers: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.corpus import make_batch_udf, materialize, share, valid_utf8_text
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_SAMPLE_ROWS = 6_000
MAX_SAMPLE_BYTES = 24 * 2**20
THRESHOLD = 0.7


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string). Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect untruncated texts and their labels, up to ``max_rows`` and ``max_bytes`` in total.

    Each class gets half of the row limit, so a rare class is not underrepresented. Sampling is
    hash-based and deterministic. Rows with a null id or a label other than 0 or 1 are ignored, an
    id with conflicting labels gets label 1, and repeated texts are deduplicated.
    """
    doc_labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    doc_labels = doc_labels.filter(F.col("label").isin(0, 1))
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    negative, positive = (
        doc_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    candidates = texts.join(F.broadcast(negative.union(positive)), "doc_id").select(
        "text", "label"
    )
    candidates = materialize(
        candidates.distinct().withColumn("draw", F.xxhash64("text", "label"))
    )

    hashes, remaining_bytes = [], max_bytes
    for row_hash, size in (
        candidates.select("draw", F.octet_length("text")).orderBy("draw").take(max_rows)
    ):
        if size <= remaining_bytes:
            hashes.append(row_hash)
            remaining_bytes -= size
    selected = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(hashes, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(selected), "draw", "semi").toArrow().sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def make_prediction_column(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray], threshold: float
) -> Column:
    """Build a struct of ``score`` and ``predicted``. The model in ``score_fn`` has a fixed size."""
    shared_score_fn = share(docs, score_fn)

    def predict_batch(texts: pa.Array):
        scores = shared_score_fn.value(texts).astype(np.float64)
        return scores, (scores >= threshold).astype(np.int32)

    return make_batch_udf(predict_batch, "score double, predicted int")(
        valid_utf8_text()
    )


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give each class half of the total loss weight."""
    return 0.5 / np.bincount(labels, minlength=2)[labels]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[float | np.ndarray],
    steps: int,
) -> None:
    """Update ``parameters`` in place with Adam, using a separate learning rate for each."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        state = zip(
            parameters, gradient_fn(), learning_rates, first_moments, second_moments
        )
        for parameter, gradient, rate, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= (
                rate * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-12)
            )
