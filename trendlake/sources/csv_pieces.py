"""Read CSV files of any size in byte-range splits (pieces) with the ``functions.csv_text`` grammar.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. A line can only start inside or outside quotes, so each split
is scanned for both states. Chaining the results from the start of the file then determines each
split's actual quote state and first record number.

Files are split at byte offsets, so the charset must encode quotes, commas and line endings the same
way as ASCII.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.csv_text import RECORD, split_fields, split_records
from trendlake.operators.tuning import with_column_computed_once
from trendlake.session import (
    scoped_settings,
    pickle_module_by_value,
    get_shuffle_partitions,
)
from trendlake.task_files import to_record_batches, open_file

pickle_module_by_value(__name__)

PIECE_BYTES = 8 * 2**20

# Let ``decode`` use any Java charset and replace malformed bytes instead of failing. Spark captures
# both settings when the expression is built, so they are only needed while defining the DataFrame.
_LENIENT_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

_RECORD_PATTERN = re.compile(RECORD.encode())
_LINE_PATTERN = re.compile(rb"[^\n]*+\n?")
_INITIAL_LOOKAHEAD_BYTES = 2**14
_UTF8_NAMES = ("UTF-8", "UTF8")
_PASSTHROUGH_COLUMNS = ("file_path", "region", "charset_name")
# Record count and final quote state, assuming the split starts outside (0) or inside (1) quotes.
_SCAN_RESULT_COLUMNS = ("records_0", "quoted_0", "records_1", "quoted_1")
_CHUNK_SCHEMA = "file_path string, region string, charset_name string, first_no long, content binary"


def read_records(files: DataFrame, piece_bytes: int | None = None) -> DataFrame:
    """Return one row per CSV record, decoded using its file's charset.

    ``files`` must have ``file_path``, ``region``, ``charset_name``, and either ``source_uri`` and
    ``size``, or ``content``. The output has ``file_path``, ``region``, ``record_no`` (0 for the
    header), the raw ``record`` and its parsed ``fields``. The split size, ``piece_bytes``, does not
    affect the result.
    """
    piece_bytes = piece_bytes or PIECE_BYTES
    num_partitions = get_shuffle_partitions(files.sparkSession)
    source_col = "source_uri" if "source_uri" in files.columns else "content"
    charset = F.coalesce("charset_name", F.lit("UTF-8"))
    files = files.withColumns({"source": F.col(source_col), "charset_name": charset})
    if source_col == "content" or files.isStreaming:
        # Inline content is already in one task, and streams cannot use the windows that chain splits.
        chunks = _read_ordered_chunks(files, piece_bytes).repartition(
            num_partitions, "file_path", "first_no"
        )
    else:
        splits = _plan_splits(files, piece_bytes, num_partitions).repartition(
            num_partitions, "source", "start"
        )
        chunks = splits.mapInArrow(
            lambda batches: to_record_batches(map(_read_chunk, _rows(batches))),
            _CHUNK_SCHEMA,
        )

    with scoped_settings(files.sparkSession, _LENIENT_DECODING_SETTINGS):
        chunks = chunks.withColumn("text", F.expr("decode(content, charset_name)"))
    records = chunks.select(
        "*", F.posexplode(split_records(F.col("text"))).alias("no", "record")
    )
    record_no = (F.col("first_no") + F.col("no")).alias("record_no")
    records = records.select("file_path", "region", record_no, "record")
    return with_column_computed_once(records, "fields", split_fields(F.col("record")))


def _plan_splits(files: DataFrame, piece_bytes: int, num_partitions: int) -> DataFrame:
    """Return byte-range splits, each with ``starts_quoted``, ``ends_quoted`` and ``first_no``."""

    def scan_both_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def add_scan_results(piece: dict) -> dict:
            results = [*_scan_split(piece, False), *_scan_split(piece, True)]
            return piece | dict(zip(_SCAN_RESULT_COLUMNS, results))

        return to_record_batches(map(add_scan_results, _rows(batches)))

    start = F.explode(F.sequence(F.lit(0), "size", F.lit(piece_bytes))).alias("start")
    splits = files.select(*_PASSTHROUGH_COLUMNS, "source", "size", start)
    splits = splits.withColumn("end", F.col("start") + piece_bytes)
    schema = ", ".join(
        [splits.schema.toDDL(), *(f"{name} long" for name in _SCAN_RESULT_COLUMNS)]
    )
    scanned_splits = splits.repartition(num_partitions, "source", "start").mapInArrow(
        scan_both_quote_states, schema
    )

    # A split preserves, toggles or resets the quote state. The window processes one row per split.
    running_window = Window.partitionBy("source").orderBy("start")
    state_if_unquoted = F.col("quoted_0")
    state_if_quoted = F.col("quoted_1")
    toggle_count = F.col("turns")
    last_reset = F.last(
        F.when(state_if_unquoted == state_if_quoted, state_if_unquoted + toggle_count),
        True,
    ).over(running_window)
    record_count = F.when(F.col("starts_quoted"), F.col("records_1")).otherwise(
        F.col("records_0")
    )
    return (
        scanned_splits.withColumn(
            "turns",
            F.count_if(state_if_unquoted > state_if_quoted).over(running_window),
        )
        .withColumn(
            "ends_quoted", (F.coalesce(last_reset, F.lit(0)) + toggle_count) % 2 == 1
        )
        .withColumn(
            "starts_quoted", F.lag("ends_quoted", 1, False).over(running_window)
        )
        .withColumn("first_no", F.sum(record_count).over(running_window) - record_count)
    )


def _read_ordered_chunks(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Chunk each file sequentially. Inline content that fits in one split stays in the JVM."""
    split_files = partial(_cut_in_order, piece_bytes)
    sources = files.select(*_PASSTHROUGH_COLUMNS, "source")
    if "source_uri" in files.columns:
        return sources.mapInArrow(split_files, _CHUNK_SCHEMA)
    source = F.col("source")
    bom = F.lit(codecs.BOM_UTF8)
    has_bom = F.upper("charset_name").isin(*_UTF8_NAMES) & F.startswith(source, bom)
    content = F.when(has_bom, F.substr(source, F.length(bom) + 1)).otherwise(source)
    small_files = sources.filter(F.length(source).between(1, piece_bytes))
    large_file_chunks = sources.filter(F.length(source) > piece_bytes).mapInArrow(
        split_files, _CHUNK_SCHEMA
    )
    return large_file_chunks.union(
        small_files.select(*_PASSTHROUGH_COLUMNS, F.lit(0), content)
    )


def _cut_in_order(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks(file_row: dict) -> Iterator[dict]:
        with open_file(file_row["source"]) as file:
            size, first_record_no, in_quotes = file.size(), 0, False
        for start in range(0, size, piece_bytes):
            piece = file_row | {
                "size": size,
                "start": start,
                "end": start + piece_bytes,
            }
            piece |= {"starts_quoted": in_quotes, "first_no": first_record_no}
            record_count, in_quotes = _scan_split(piece, in_quotes)
            first_record_no += record_count
            yield _read_chunk(piece | {"ends_quoted": in_quotes})

    return to_record_batches(
        chunk for file_row in _rows(batches) for chunk in iter_chunks(file_row)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist() if row["source"])


def _scan_split(piece: dict, starts_quoted: bool) -> tuple[int, int]:
    """Return the number of records starting in a split's lines, and the final quote state.

    The state is 1 inside quotes and 0 outside. The last split is skipped because no later split
    depends on its result.
    """
    if piece["end"] >= piece["size"]:
        return 0, 0
    content = b'"' * starts_quoted + _read_split_bytes(piece, False, False)
    record_ends = [match.end() for match in _RECORD_PATTERN.finditer(content)]
    return len(record_ends) - starts_quoted, int(record_ends[-1:] == [len(content)])


def _read_chunk(piece: dict) -> dict:
    """Read the complete records that start in a split."""
    content = _read_split_bytes(piece, piece["starts_quoted"], piece["ends_quoted"])
    return {name: piece[name] for name in (*_PASSTHROUGH_COLUMNS, "first_no")} | {
        "content": content
    }


def _read_split_bytes(piece: dict, starts_quoted: bool, ends_quoted: bool) -> bytes:
    with open_file(piece["source"]) as file:
        start = _find_record_boundary(file, piece["start"], starts_quoted)
        content = file.read_at(
            _find_record_boundary(file, piece["end"], ends_quoted) - start, start
        )
    may_have_bom = start == 0 and piece["charset_name"].upper() in _UTF8_NAMES
    return content.removeprefix(codecs.BOM_UTF8) if may_have_bom else content


def _find_record_boundary(file: pa.NativeFile, position: int, in_quotes: bool) -> int:
    """Return the offset of the first line starting at or after ``position``.

    If that line starts inside quotes, return the offset of the line after its record instead.
    """
    position = _find_match_end(_LINE_PATTERN, file, position - 1) if position else 0
    return (
        _find_match_end(
            _LINE_PATTERN, file, _find_match_end(_RECORD_PATTERN, file, position, b'"')
        )
        if in_quotes
        else position
    )


def _find_match_end(
    pattern: re.Pattern, file: pa.NativeFile, start: int, prefix: bytes = b""
) -> int:
    size = file.size()
    lookahead_bytes = _INITIAL_LOOKAHEAD_BYTES
    while start < size:
        length = pattern.match(
            prefix + file.read_at(lookahead_bytes, start)
        ).end() - len(prefix)
        if length < lookahead_bytes:
            return start + length
        lookahead_bytes *= 4
    return size
