"""Queries that run the operators with default settings on the tables in a data directory.

The directory contains ``documents``, ``labels`` and ``benchmark``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import bpe, pii, quality, toxicity, training_shards
from trendlake.llm.decontamination import flag_contaminated
from trendlake.llm.similarity_join import similarity_classes
from trendlake.llm.substring_dedup import remove_repeated_passages
from trendlake.llm.suffix_dedup import remove_repeated_bytes
from trendlake.llm.training import in_fold
from trendlake.llm.vocabulary import CompiledTokenizer, read_ranks
from trendlake.sources.inputs import input_path
from trendlake.storage import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(1, 3)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_docs = toxicity.score_toxicity(docs, model)
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and matching benchmark items."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents.

    Return each document's word counts and a hash of the deduplicated text.
    """
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, redacted spans and hashes of the results."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return pii.sanitise(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similarity_classes(read_table(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long byte sequences that occur more than once.

    Return each document's byte and span counts and a hash of the remaining bytes.
    """
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, then score every document."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = quality.train_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_docs = quality.score_quality(docs, model)
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training shards to a scratch directory, read them back and summarise each sequence."""
    shard_dir = create_scratch_folder(spark, "shards")
    tokenizer = CompiledTokenizer(load_default_ranks())
    shard_index = training_shards.write_shards(
        read_table(spark, data_dir), tokenizer, shard_dir
    )
    sorted_docs = F.array_sort(F.collect_list(F.struct("position", "doc_id")))
    sequence_metadata = shard_index.groupBy("slot").agg(
        F.min("sequence").alias("sequence"),
        F.sum("n_tokens").alias("n_tokens"),
        sorted_docs["doc_id"].alias("doc_ids"),
    )
    stored_sequences = training_shards.read_shards(spark, shard_dir)
    digests = stored_sequences.select(
        "slot", "shard", F.sha2("ids", 256).alias("ids_sha256")
    )
    return digests.join(sequence_metadata, "slot")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both outputs."""
    docs = read_table(spark, data_dir)
    tokenizer = bpe.BacktrackingTokenizer(load_default_ranks())
    return bpe.encode_documents(docs, tokenizer, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
