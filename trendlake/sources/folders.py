"""Read a directory tree as a DataFrame with one row per file.

Spark's file sources skip zero-byte files and names starting with ``.`` or ``_``, and list files on
a single node. Batch jobs therefore list folders on the executors, using PyArrow filesystems.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from trendlake.schemas import BIGINT, INSTANT, TEXT
from trendlake.session import pickle_module_by_value, get_shuffle_partitions
from trendlake.sources.inputs import build_file_stream_reader
from trendlake.storage import Folder, checkpoint
from trendlake.task_files import to_record_batches, resolve_filesystem, open_file

pickle_module_by_value(__name__)

# Schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = (
    StructType()
    .add("path", TEXT)
    .add("modificationTime", INSTANT)
    .add("length", BIGINT)
    .add("content", BinaryType())
)
_LISTING_SCHEMA = "file_path string, is_folder boolean, size long, modified long"


def list_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the files in the given ``subfolders`` of ``root``. No other folder is listed.

    Returns ``file_path`` (relative to ``root``), ``source_uri``, ``size`` and ``modified_at``.
    """
    root_folder = Folder(spark, root)
    if not root_folder.exists():
        raise FileNotFoundError(f"There is no folder {root}.")
    folder = F.get(
        F.lit(list(subfolders)).cast("array<string>"), F.col("id").cast("int")
    )
    entries = spark.range(0, len(subfolders), 1, max(len(subfolders), 1))
    entries = entries.select(folder.alias("file_path"), F.lit(True).alias("is_folder"))
    # Distribute the first-level folders across partitions, then list each recursively in one task.
    entries = entries.mapInArrow(
        partial(_list_folders, root_folder.escaped_uri, False), _LISTING_SCHEMA
    )
    entries = entries.repartition(get_shuffle_partitions(spark), "file_path")
    entries = entries.mapInArrow(
        partial(_list_folders, root_folder.escaped_uri, True), _LISTING_SCHEMA
    )
    encoded_path = F.replace(F.url_encode("file_path"), F.lit("+"), F.lit("%20"))
    return checkpoint(entries.filter(~F.col("is_folder"))).select(
        "file_path",
        F.concat(F.lit(f"{root_folder.escaped_uri}/"), encoded_path).alias(
            "source_uri"
        ),
        "size",
        F.timestamp_micros("modified").alias("modified_at"),
    )


def _list_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(root_uri)

    def list_entries(folder: str) -> Iterator[dict]:
        selector = FileSelector(f"{root}/{folder}".rstrip("/"), True, recursive)
        for file_info in filesystem.get_file_info(selector):
            if file_info.type in (FileType.File, FileType.Directory):
                yield {
                    "file_path": file_info.path[len(root) + 1 :],
                    "is_folder": not file_info.is_file,
                    "size": file_info.size or 0,
                    "modified": (file_info.mtime_ns or 0) // 1000,
                }

    entries = (entry for batch in batches for entry in batch.to_pylist())
    listings = (
        list_entries(entry["file_path"]) if entry["is_folder"] else [entry]
        for entry in entries
    )
    return to_record_batches(entry for listing in listings for entry in listing)


def read_contents(files: DataFrame) -> DataFrame:
    """Read the files from :func:`list_files` into ``file_path``, ``modified_at`` and ``content``."""

    def read_file(file: dict) -> dict:
        with open_file(file.pop("source_uri")) as handle:
            return file | {"content": handle.read()}

    modified_micros = F.unix_micros("modified_at").alias("modified_at")
    file_metadata = files.select("file_path", modified_micros, "source_uri")
    contents = file_metadata.mapInArrow(
        lambda batches: to_record_batches(
            read_file(file) for batch in batches for file in batch.to_pylist()
        ),
        "file_path string, modified_at long, content binary",
    )
    return contents.withColumn("modified_at", F.timestamp_micros("modified_at"))


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files that Spark treats as data, with the same columns as :func:`stream_files`."""
    return _select_file_metadata(
        spark.read.format("binaryFile").load(root, recursiveFileLookup=True), root
    )


def stream_files(
    spark: SparkSession, root: str, pattern: str = "*", subfolder: str = ""
) -> DataFrame:
    """Stream the files under ``root/subfolder`` whose names match the glob ``pattern``.

    Each path is emitted once, with the columns of :func:`list_files` plus ``content``. A file is
    opened only if its content is used.
    """
    reader = build_file_stream_reader(spark, BINARY_FILE_SCHEMA).format("binaryFile")
    files = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        f"{root}/{subfolder}"
    )
    return _select_file_metadata(files, root)


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each scanned row's source file, relative to ``root``."""
    root_path = urlsplit(quote(Folder(spark, root).uri, safe=":/")).path
    depth = root_path.rstrip("/").count("/")
    root_pattern = f"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    return percent_decode_path(
        F.regexp_replace("_metadata.file_path", root_pattern, "")
    )


def percent_decode_path(path: Column) -> Column:
    """Percent-decode a path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _select_file_metadata(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        relative_path(files.sparkSession, root).alias("file_path"),
        F.col("_metadata.file_path").alias("source_uri"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
