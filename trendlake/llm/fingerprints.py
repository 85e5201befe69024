"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010).

Each text is represented as a weighted set of lower-cased words, with weight ``1 + ln(count)``.
Each sample selects a term and a quantised weight, using gamma variates seeded only by the term.
The probability that two texts produce the same sample equals their generalised Jaccard similarity:
the sum of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    as_binary,
    count_in_lists,
    factorize,
    mix,
    random_keys,
    find_run_starts,
)
from trendlake.llm.corpus import make_batch_udf, valid_utf8_text
from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

SAMPLES = 128
_HEX_DIGITS = 8
_PRODUCT_UPPER_BOUND = 2.0**64 * (1 + 2.0**-20)

# Draw samples in blocks that fit in the CPU cache.
_SAMPLES_AT_ONCE, _TERMS_AT_ONCE = 32, 512


def with_fingerprints(
    docs: DataFrame, num_samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle. See :func:`fingerprint`."""
    return docs.withColumn("fingerprint", fingerprint("text", num_samples, seed))


def fingerprint(column: str, num_samples: int = SAMPLES, seed: int = 0) -> Column:
    """Return the fingerprint of the full, untruncated text, with eight hex digits per sample.

    The result depends only on the text, so duplicate texts have the same fingerprint across tables.
    Null, empty and blank texts get an all-zero fingerprint.
    """

    def sample_batch(texts: pa.Array):
        signatures = weighted_samples(texts, num_samples, seed)
        return [as_binary(signatures.ravel(), np.arange(len(texts) + 1) * num_samples)]

    return F.lower(
        F.hex(
            make_batch_udf(sample_batch, "samples binary")(valid_utf8_text(column))[
                "samples"
            ]
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = F.lit(f".{{{_HEX_DIGITS}}}")
    samples = [
        F.regexp_extract_all(column, sample_pattern, 0) for column in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*samples, lambda a, b: a == b), False)
    return F.try_divide(F.array_size(matches) * _HEX_DIGITS, F.octet_length(left))


def weighted_samples(texts: pa.Array, num_samples: int, seed: int) -> np.ndarray:
    """Return one row per text, with a 32-bit hash of each sampled (term, quantised weight) pair."""
    words = Words.of(pc.utf8_lower(texts))
    term_hashes, term_ids = factorize(words.hashes())
    # Sort terms by hash so that ties are broken consistently across batches.
    order = np.argsort(term_hashes)
    text_indices, term_ids, counts = count_in_lists(
        np.argsort(order)[term_ids], words.bounds
    )
    # Draw once per distinct (term, count) pair and reuse the result across texts.
    pairs, pair_ids = factorize(term_ids << 32 | counts)
    term_hashes = term_hashes[order][pairs >> 32]
    log_weights = np.log1p(np.log(pairs & 0xFFFFFFFF)).astype(np.float32)
    run_starts = find_run_starts(text_indices)
    pair_ids_by_text = np.split(pair_ids, run_starts)[1:]

    signatures = np.zeros((len(texts), num_samples), "<u4")
    all_keys = random_keys(num_samples, seed).astype(np.uint32)
    streams = _random_streams(term_hashes)
    for sample_start in range(0, num_samples, _SAMPLES_AT_ONCE):
        keys = all_keys[sample_start : sample_start + _SAMPLES_AT_ONCE, None]
        log_arrivals = np.empty((len(term_hashes), len(keys)), np.float32)
        for term_start in range(0, len(term_hashes), _TERMS_AT_ONCE):
            block = slice(term_start, term_start + _TERMS_AT_ONCE)
            log_arrivals[block] = _draw_samples(
                streams[:, block], log_weights[block], keys
            )[1].T
        selected_ids = [
            ids[log_arrivals.take(ids, axis=0).argmin(axis=0)]
            for ids in pair_ids_by_text
        ]
        selected_ids = np.array(selected_ids, np.int64).reshape(-1, len(keys))
        quantised_weights = _draw_samples(
            streams[:, selected_ids], log_weights[selected_ids], keys.T
        )[0]
        sample_hashes = mix(
            term_hashes[selected_ids]
            + quantised_weights.astype(np.uint64) * GOLDEN_RATIO_64
        )
        signatures[
            text_indices[run_starts], sample_start : sample_start + len(keys)
        ] = (sample_hashes >> 32)
    return signatures


def _random_streams(term_hashes: np.ndarray) -> np.ndarray:
    """Return five independent odd 32-bit integers per term.

    Multiplying any of them by a sample key gives a uniform variate.
    """
    return (mix(term_hashes + random_keys(5, 0)[:, None]) >> 32).astype(np.uint32) | 1


def _draw_samples(
    streams: np.ndarray, log_weights: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the quantised weight and log arrival time for each term and sample."""

    def draw_uniform(stream_index: int) -> np.ndarray:
        return (streams[stream_index] * keys).astype(np.float32)

    def draw_gamma(stream_index: int) -> np.ndarray:
        return np.log(
            _PRODUCT_UPPER_BOUND
            / (draw_uniform(stream_index) * draw_uniform(stream_index + 1))
        )

    width = draw_gamma(0)
    scale = draw_gamma(2)
    shift = draw_uniform(4) * 2.0**-32
    quantised_weights = np.floor(log_weights / width + shift)
    return quantised_weights, np.log(scale) - width * (quantised_weights - shift + 1)
