"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenise.

Each stage reads the previous stage's output. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import bpe, decontamination, pii, quality, similarity_join
from trendlake.llm.corpus import materialize, valid_utf8_text
from trendlake.llm.queries import load_default_ranks, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop empty or low-quality documents."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return similarity_join.keep_one_per_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in ``text`` and recompute ``n_chars``. Null text stays null."""
    return pii.replace_in_texts(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip. Null text has no tokens."""
    tokenizer = bpe.BacktrackingTokenizer(load_default_ranks())
    encoded = bpe.encode_documents(docs, tokenizer, round_trip=True)
    round_trips = F.col("decoded") == valid_utf8_text().cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in shared storage."""
    docs = read_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
