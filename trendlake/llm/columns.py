"""Column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a sequence of Unicode letters, combining marks and digits, in any script.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, dropping punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan_block(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(initial), accumulate), 1, F.size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(items) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_all_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan_block(totals, F.lit(0)), scan_block))

    return let(let(values, split_into_blocks), scan_all_blocks)


def count_while(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count items matching ``predicate`` by binary search. Matches must precede all other items."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(items, count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(31))]), F.lit(0), advance
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match an empty string.

    Each match is a struct with its ``value`` and its ``start`` and ``end`` offsets in code points.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(offset: Column, index: Column) -> Column:
            start = offset + F.length(gaps[index])
            return F.struct(
                values[index].alias("value"),
                start.alias("start"),
                (start + F.length(values[index])).alias("end"),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(exclusive_scan(strides, lambda a, b: a + b), build_match)

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
