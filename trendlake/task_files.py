"""File I/O helpers for Python tasks on executors, built on PyArrow filesystems."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem

from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BATCH_BYTES, _ROW_BYTES = 8 * 2**20, 1024

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and decoded path for a percent-encoded URI.

    Filesystems are cached by scheme and authority to avoid reconnecting.
    """
    parts = urlsplit(uri)
    base_uri = f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + unquote(parts.path)


def open_file(source: str | bytes) -> pa.NativeFile:
    """Open a file for reading from a URI or in-memory bytes."""
    if isinstance(source, bytes):
        return pa.BufferReader(source)
    filesystem, path = resolve_filesystem(source)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and move it to ``uri`` on success.

    This prevents a failed task from leaving a partial file at the destination.
    """
    filesystem, path = resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as output:
        yield output
    filesystem.move(temp_path, path)


def to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Yield Arrow record batches with bounded ``content`` size. Rows must not contain nulls."""
    buffered_rows, estimated_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        estimated_bytes += _ROW_BYTES + len(row.get("content", b""))
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows)
            buffered_rows, estimated_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows)
