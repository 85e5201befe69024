"""Detect benchmark contamination in training documents using spaced seeds, entirely in the JVM.

A document *overlaps* a benchmark item if at least 11 of 15 consecutive words match by position,
ignoring case and punctuation. Items of 8 to 14 words require the same match ratio, rounded up, and
shorter items require an exact match. Every item with at least one word is searched for.

A seed hashes only the words selected by a mask, so it tolerates substitutions elsewhere. Every
qualifying overlap fully matches at least one of the item's masks, so joining documents and items
on seeds has no false negatives. Each hit is then verified by comparing the surrounding words.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.columns import let, terms
from trendlake.llm.corpus import (
    ROW_KEY,
    join_results,
    unique_column_name,
    row_key,
    materialize,
    text_or_empty,
)
from trendlake.operators.tuning import broadcast_if_small, with_column_computed_once

WINDOW, MIN_AGREEING, SHORTEST_INEXACT = 15, 11, 8

# In a mask, 1 includes the word in the seed hash and 0 skips it.
MASKS = ("11111", "1110011", "110010101", "100010010011")
# Additional masks that fit within items shorter than the window.
_SHORT_MASKS = ("1101011", "10101011", "10110101", "11001101", "11010011")


def min_matching_words(length: int) -> int:
    """Return the number of matching words required per window for an item of ``length`` words."""
    if length < SHORTEST_INEXACT:
        return length
    return ceil(min(length, WINDOW) * MIN_AGREEING / WINDOW)


def select_masks(length: int) -> tuple[str, ...]:
    """Return masks that detect every overlap with an item of ``length`` words."""
    if length < SHORTEST_INEXACT:
        return (MASKS[0][:length],)
    return MASKS + _SHORT_MASKS if length < WINDOW else MASKS


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one overlap per document, ``benchmark`` item (``item_id``, ``text``) and alignment.

    Output columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based position in the
    document), ``n_words`` (overlap length) and ``n_substituted`` (number of mismatched words).
    Null and empty texts have no overlaps, and duplicate rows in either input are reported once.
    """
    return _compute_overlaps(docs, benchmark).drop(*ROW_KEY)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add or replace ``contaminated``, ``item_ids`` (sorted) and ``longest_overlap`` (in words).

    All rows are preserved, including those with null or duplicate ids, and long texts are searched
    in full. Null or empty text is never flagged, and an empty benchmark flags nothing. Items with
    a null id still flag documents but are omitted from ``item_ids``. An item consisting of one
    common word also flags documents, so exclude such items from ``benchmark`` if they are harmless.
    """
    overlaps_by_doc = (
        _compute_overlaps(docs, benchmark)
        .groupBy(*ROW_KEY)
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("ids"),
            F.max("n_words").alias("longest"),
        )
    )
    temp_col = unique_column_name(docs, "overlaps")
    overlaps = F.col(temp_col)
    columns = {
        "contaminated": overlaps.isNotNull(),
        "item_ids": F.coalesce(overlaps["ids"], F.array()),
        "longest_overlap": F.coalesce(overlaps["longest"], F.lit(0)),
    }
    return (
        join_results(docs, broadcast_if_small(overlaps_by_doc), temp_col)
        .withColumns(columns)
        .drop(temp_col)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    temp_col = unique_column_name(docs, "overlaps")
    overlap_counts = broadcast_if_small(
        _compute_overlaps(docs, benchmark).groupBy(*ROW_KEY).count()
    )
    return (
        join_results(docs, overlap_counts, temp_col)
        .filter(F.col(temp_col).isNull())
        .drop(temp_col)
    )


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        "item_id", terms(text_or_empty()).alias("item_words")
    ).distinct()
    items = items.withColumn(
        "span", F.least(F.size("item_words"), F.lit(WINDOW))
    ).filter("span > 0")
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    # Hash documents only with the masks required by at least one item.
    spans = items.agg(F.collect_set("span")).first()[0] or [WINDOW]
    masks = sorted({mask for span in spans for mask in select_masks(span)})
    mask_conditions = {
        mask: F.col("span").isin([n for n in spans if mask in select_masks(n)])
        for mask in masks
    }
    item_seeds = _generate_seeds(
        items, F.col("item_words"), ["item", "span"], mask_conditions
    ).drop("span")
    item_seeds = item_seeds.withColumnRenamed("position", "item_position")

    texts = docs.select("doc_id", *row_key(), text_or_empty().alias("text"))
    text_seeds = _generate_seeds(
        texts, terms(F.col("text")), ROW_KEY, dict.fromkeys(masks, F.lit(True))
    )
    hits = text_seeds.join(broadcast_if_small(item_seeds), "seed")
    alignments = hits.groupBy(
        *ROW_KEY, "item", (F.col("position") - F.col("item_position")).alias("shift")
    ).agg(
        F.min("item_position").alias("first_hit"),
        F.max("item_position").alias("last_hit"),
    )
    # Group by document so that each text is tokenized once for all of its hits.
    candidates = alignments.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("item", "shift", "first_hit", "last_hit")).alias(
            "alignments"
        )
    )
    candidates = texts.join(broadcast_if_small(candidates), ROW_KEY)
    return _verify_passages(
        materialize(_extract_passages(candidates)).join(items, "item")
    )


def _generate_seeds(
    rows: DataFrame, words: Column, keys: list[str], mask_conditions: dict[str, Column]
) -> DataFrame:
    """Emit ``keys`` and a ``seed`` for each word ``position`` and mask whose condition is true."""
    rows = with_column_computed_once(
        rows, "hashes", F.transform(words, lambda word: F.xxhash64(word))
    )
    rows = rows.select(
        *keys, "hashes", F.posexplode("hashes").alias("position", "hash")
    )

    def build_seed(mask_index: int, mask: str) -> Column:
        offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
        word_hashes = [
            F.get("hashes", F.col("position") + offset) for offset in offsets
        ]
        in_bounds = F.col("position") + len(mask) <= F.size("hashes")
        return F.when(
            mask_conditions[mask] & in_bounds,
            F.xxhash64(F.lit(mask_index), *word_hashes),
        )

    seeds = F.array(
        *(
            build_seed(mask_index, mask)
            for mask_index, mask in enumerate(mask_conditions)
        )
    )
    return rows.select(*keys, "position", F.explode(seeds).alias("seed")).dropna(
        subset="seed"
    )


def _extract_passages(candidates: DataFrame) -> DataFrame:
    """Extract the document ``words`` within one window of each alignment's hits."""
    df = with_column_computed_once(candidates, "words", terms(F.col("text")))
    df = df.select("doc_id", *ROW_KEY, "words", F.inline("alignments"))
    item_start = F.greatest(F.col("first_hit") - WINDOW, -F.col("shift"), F.lit(0))
    doc_start = item_start + F.col("shift")
    return df.select(
        "doc_id",
        *ROW_KEY,
        "item",
        item_start.alias("item_start"),
        doc_start.alias("start"),
        F.slice("words", doc_start + 1, F.col("last_hit") + WINDOW - item_start).alias(
            "words"
        ),
    ).distinct()


def _verify_passages(passages: DataFrame) -> DataFrame:
    """Compare each passage with its item and keep the span that meets the match threshold."""
    min_matches = F.get(
        F.lit([min_matching_words(span) for span in range(WINDOW + 1)]), F.col("span")
    )

    def index_if_match(word: Column, index: Column) -> Column:
        return F.when(word == F.get("item_words", F.col("item_start") + index), index)

    def find_overlap_positions(match_positions: Column) -> Column:
        def index_if_window_start(position: Column, index: Column) -> Column:
            return F.when(
                F.get(match_positions, index + min_matches - 1) - position < WINDOW,
                index,
            )

        def slice_overlap(window_starts: Column) -> Column:
            first = F.array_min(window_starts)
            last = F.array_max(window_starts)
            return F.slice(match_positions, first + 1, last - first + min_matches)

        return let(F.transform(match_positions, index_if_window_start), slice_overlap)

    positions = let(
        F.array_compact(F.transform("words", index_if_match)), find_overlap_positions
    )
    n_words = F.array_max("places") - F.array_min("places") + 1
    return (
        with_column_computed_once(passages, "places", positions)
        .filter(F.col("places").isNotNull())
        .select(
            "doc_id",
            *ROW_KEY,
            "item_id",
            (F.col("start") + F.array_min("places")).alias("first_word"),
            n_words.alias("n_words"),
            (n_words - F.size("places")).alias("n_substituted"),
        )
    )
