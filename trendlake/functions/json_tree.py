"""Traverse arbitrarily nested JSON documents, processing each Arrow batch in slices.

Spark has no recursion within a row, and emulating it with folds over variants is several times
slower than these UDFs.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trendlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A sequence of object keys, with None representing an array element.
Path = tuple[str | None, ...]

# Limit slice size because parsed Python objects use far more memory than the JSON text.
_SLICE_BYTES = 2**19

_TYPE_NAMES = {
    type(None): "void",
    str: "string",
    bool: "boolean",
    int: "bigint",
    float: "double",
    list: "array",
    dict: "struct",
}


def count_json_paths(text: Column) -> Column:
    """Count the values nested in a JSON object by path and type. Return null for any other input.

    Each entry has a ``path`` (as a list), a ``field_path`` (e.g. ``items[].id``), a ``value_type``
    and an occurrence count, ``uses``. ``is_first`` marks one entry per field path, so that
    documents can be counted.
    """
    entry_ddl = (
        "path: array<string>, field_path: string, value_type: string, uses: bigint"
    )
    return _map_documents(
        _count_paths, f"array<struct<{entry_ddl}, is_first: boolean>>", text
    )


def flatten_items(text: Column) -> Column:
    """Flatten a document into a struct with either ``items`` and ``fields``, or an ``error``.

    Each item maps leaf field names to string values, or is null if it is not an object. ``fields``
    lists the document's distinct ``field_name`` and ``value_type`` pairs.
    """
    fields_ddl = "array<struct<field_name: string, value_type: string>>"
    return_type = (
        f"struct<error: string, items: array<map<string,string>>, fields: {fields_ddl}>"
    )
    return _map_documents(_flatten, return_type, text)


def _map_documents(
    func: Callable[[Any], Any], return_type: str, text: Column
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def walk_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slice_by_bytes(batch):
                yield pa.array(
                    [func(_try_parse_json(body)) for body in batch_slice.to_pylist()],
                    arrow_type,
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return walk_documents.asNondeterministic()(text)


def _slice_by_bytes(batch: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of the batch, ending each once it reaches ``_SLICE_BYTES``."""
    start, size_bytes = 0, 0
    for end, length in enumerate(pc.binary_length(batch).to_pylist(), start=1):
        size_bytes += length or 0
        if size_bytes >= _SLICE_BYTES or end == len(batch):
            yield batch[start:end]
            start, size_bytes = end, 0


def _try_parse_json(body: str | None) -> Any:
    """Parse strict JSON, returning the exception instead of raising it if parsing fails."""
    try:
        return json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError) as error:
        return error


def _count_paths(document: Any) -> list[tuple] | None:
    if not isinstance(document, dict):
        return None
    counts = Counter()
    stack = [((name,), value) for name, value in document.items()]
    while stack:
        path, value = stack.pop()
        counts[path, _type_name(value)] += 1
        if isinstance(value, dict):
            stack += [((*path, name), child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [((*path, None), element) for element in value]

    entries, seen_paths = [], set()
    for (path, value_type), count in counts.items():
        field_path = _encode_utf8(
            "".join("[]" if name is None else f".{name}" for name in path)[1:]
        )
        encoded_path = [name and _encode_utf8(name) for name in path]
        entries.append(
            (encoded_path, field_path, value_type, count, field_path not in seen_paths)
        )
        seen_paths.add(field_path)
    return entries


def _flatten(document: Any) -> dict[str, Any]:
    if isinstance(document, RecursionError):
        return {"error": "the body is nested too deeply to parse"}
    if isinstance(document, Exception):
        return {"error": "the body is not JSON"}
    items = document.get("items") if isinstance(document, dict) else None
    if not isinstance(items, list) or not items:
        return {"error": "the body is no object with a non-empty items array"}

    path_by_name, fields, rows = {}, set(), []
    for item in items:
        rows.append({} if isinstance(item, dict) else None)
        for path, value in _iter_leaves(item) if isinstance(item, dict) else ():
            name = _encode_utf8("_".join(path).lower())
            if path_by_name.setdefault(name, path) != path:
                return {"error": f"several fields flatten to {name.decode()}"}
            fields.add((name, _type_name(value)))
            rows[-1][name] = None if value is None else _encode_utf8(_to_text(value))
    return {"items": rows, "fields": sorted(fields)}


def _iter_leaves(item: dict) -> Iterator[tuple[Path, Any]]:
    stack = [((), item)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [((*path, name), child) for name, child in reversed(value.items())]
        else:
            yield path, value


def _type_name(value: Any) -> str:
    overflows_bigint = type(value) is int and not -(2**63) <= value < 2**63
    return "double" if overflows_bigint else _TYPE_NAMES[type(value)]


def _to_text(value: Any) -> str:
    if isinstance(value, list):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return value if isinstance(value, str) else repr(value).lower()


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates, which JSON allows but Arrow rejects."""
    return text.encode(errors="replace")
