"""Concatenate Parquet files with the same schema by copying row groups without decoding them.

Only the footer is rebuilt, with all offsets shifted. Arrow has no API for this, so the footer is
edited directly in its serialization format, the Thrift compact protocol, where a struct maps field
IDs to a type and a value.
"""

import io
from collections.abc import Iterable

import pyarrow as pa

from trendlake.session import pickle_module_by_value
from trendlake.task_files import open_file

pickle_module_by_value(__name__)

_MAGIC = b"PAR1"
_COPY_BUFFER_BYTES = 8 * 2**20

# Thrift compact protocol type IDs used in a Parquet footer.
_TRUE, _FALSE, _BYTE, _I16, _I32, _I64, _DOUBLE, _BINARY, _LIST = range(1, 10)
_STRUCT = 12
_FIXED_SIZES = {_TRUE: 0, _FALSE: 0, _BYTE: 1, _DOUBLE: 8}

# Parquet field IDs for FileMetaData, RowGroup, ColumnChunk and ColumnMetaData, respectively.
_ROW_COUNT, _ROW_GROUPS = 3, 4
_CHUNKS, _GROUP_OFFSET, _ORDINAL = 1, 5, 7
_CHUNK_OFFSET = 2
_METADATA = 3
_PAGE_INDEXES = (4, 5, 6, 7)
_PAGE_OFFSET_FIELD_IDS = (9, 10, 11, 14)


def concat_parquet_files(uris: Iterable[str], output: pa.NativeFile) -> None:
    """Write the row groups of one or more files to ``output``, dropping their page indexes."""
    position = output.write(_MAGIC)
    row_count = 0
    row_groups = []
    for uri in uris:
        with open_file(uri) as file:
            footer_size = int.from_bytes(file.read_at(4, file.size() - 8), "little")
            data_end = file.size() - 8 - footer_size
            footer = _read_thrift_value(
                io.BytesIO(file.read_at(footer_size, data_end)), _STRUCT
            )
            shift = position - len(_MAGIC)
            for start in range(len(_MAGIC), data_end, _COPY_BUFFER_BYTES):
                position += output.write(
                    file.read_at(min(_COPY_BUFFER_BYTES, data_end - start), start)
                )
        row_count += footer[_ROW_COUNT][1]
        for row_group in _get_list_field(footer, _ROW_GROUPS):
            _shift_offsets(row_group, shift, [_GROUP_OFFSET], [_ORDINAL])
            for column_chunk in _get_list_field(row_group, _CHUNKS):
                _shift_offsets(column_chunk, shift, [_CHUNK_OFFSET], _PAGE_INDEXES)
                _shift_offsets(
                    column_chunk[_METADATA][1], shift, _PAGE_OFFSET_FIELD_IDS, []
                )
            row_groups.append(row_group)
    footer |= {
        _ROW_COUNT: (_I64, row_count),
        _ROW_GROUPS: (_LIST, (_STRUCT, row_groups)),
    }
    footer_bytes = _encode_thrift_value(_STRUCT, footer)
    output.write(footer_bytes + len(footer_bytes).to_bytes(4, "little") + _MAGIC)


def _get_list_field(struct: dict, field_id: int) -> list:
    _, (_, elements) = struct[field_id]
    return elements


def _shift_offsets(
    struct: dict,
    shift: int,
    offset_field_ids: Iterable[int],
    drop_field_ids: Iterable[int],
) -> None:
    for field_id in offset_field_ids:
        if offset := struct.get(field_id, (_I64, 0))[1]:
            struct[field_id] = _I64, offset + shift
    for field_id in drop_field_ids:
        struct.pop(field_id, None)


def _read_thrift_value(source: io.BytesIO, type_id: int):
    if type_id in _FIXED_SIZES:
        return source.read(_FIXED_SIZES[type_id])
    if type_id in (_I16, _I32, _I64):
        zigzag = _read_varint(source)
        return (zigzag >> 1) ^ -(zigzag & 1)
    if type_id == _BINARY:
        return source.read(_read_varint(source))
    if type_id == _LIST:
        size, child_type = divmod(ord(source.read(1)), 16)
        size = _read_varint(source) if size == 15 else size
        return child_type, [_read_thrift_value(source, child_type) for _ in range(size)]
    if type_id != _STRUCT:
        raise ValueError(f"A Parquet footer holds the unknown type {type_id}.")
    fields, field_id = {}, 0
    while header := ord(source.read(1)):
        id_delta, child_type = divmod(header, 16)
        field_id = field_id + id_delta if id_delta else _read_thrift_value(source, _I16)
        fields[field_id] = child_type, _read_thrift_value(source, child_type)
    return fields


def _encode_thrift_value(type_id: int, value) -> bytes:
    if type_id in _FIXED_SIZES:
        return value
    if type_id in (_I16, _I32, _I64):
        return _encode_varint((value << 1) ^ (value >> 63))
    if type_id == _BINARY:
        return _encode_varint(len(value)) + value
    if type_id == _LIST:
        element_type, elements = value
        header = bytes([0xF0 | element_type]) + _encode_varint(len(elements))
        return header + b"".join(
            _encode_thrift_value(element_type, element) for element in elements
        )
    fields = (
        bytes([field[0]])
        + _encode_thrift_value(_I16, field_id)
        + _encode_thrift_value(*field)
        for field_id, field in value.items()
    )
    return b"".join(fields) + b"\0"


def _read_varint(source: io.BytesIO) -> int:
    byte = ord(source.read(1))
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(source)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([128 + low_bits]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
