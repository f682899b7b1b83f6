"""Vectorised decoding of bare Avro binary datums held in an Arrow column.

A log message carries one record as a bare Avro datum: the fields in schema
order, no container header and no registry prefix.  This module decodes a whole
Arrow batch of such payloads at once with numpy: every row keeps its own read
position, and each field is decoded for all rows together.  It is the body of a
``mapInArrow`` stage (see :mod:`logtally.sources.topic`); Spark partitions the
work, this code only turns one batch of bytes into one batch of columns.

Supported schemas are flat records whose fields are Avro primitives
(``null boolean int long float double bytes string``) or a union of ``null``
with one primitive.  Other schemas are refused up front.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import types as T

from logtally.sources.utf8 import as_text

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

_SPARK_TYPES = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
    "string": T.StringType(),
    "null": T.NullType(),
}

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
    "null": pa.null(),
}

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class AvroField:
    """One record field: its name, primitive type and whether it is ``[null, T]``."""

    name: str
    kind: str
    nullable: bool = False
    null_first: bool = True


class UnsupportedSchema(ValueError):
    """The schema is not a flat record of primitives this decoder handles."""


def _field_type(name: str, spec) -> AvroField:
    if isinstance(spec, dict) and spec.get("type") in PRIMITIVES and len(
        [k for k in spec if k not in ("type", "doc")]
    ) == 0:
        spec = spec["type"]
    if isinstance(spec, str):
        if spec not in PRIMITIVES:
            raise UnsupportedSchema(f"field {name!r} has unsupported type {spec!r}")
        return AvroField(name, spec)
    if isinstance(spec, list):
        branches = [b["type"] if isinstance(b, dict) else b for b in spec]
        if len(branches) == 2 and "null" in branches and all(b in PRIMITIVES for b in branches):
            other = branches[1] if branches[0] == "null" else branches[0]
            if other != "null":
                return AvroField(name, other, nullable=True, null_first=branches[0] == "null")
        raise UnsupportedSchema(f"field {name!r} has an unsupported union {spec!r}")
    raise UnsupportedSchema(f"field {name!r} has unsupported type {spec!r}")


def parse_record_schema(schema_json: str) -> list[AvroField]:
    """Parse an Avro record schema (JSON text) into its ordered field list."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise UnsupportedSchema("the schema must be an Avro record")
    fields = schema.get("fields")
    if not isinstance(fields, list) or not fields:
        raise UnsupportedSchema("the record has no fields")
    return [_field_type(f["name"], f["type"]) for f in fields]


def spark_type(field: AvroField) -> T.DataType:
    return _SPARK_TYPES[field.kind]


def arrow_type(field: AvroField) -> pa.DataType:
    return _ARROW_TYPES[field.kind]


def _binary_parts(values: pa.Array):
    """Return (row starts, row ends, data bytes, is-null mask) for a binary array."""
    n = len(values)
    if pa.types.is_large_binary(values.type):
        off_dtype = np.int64
    elif pa.types.is_binary(values.type):
        off_dtype = np.int32
    else:
        raise TypeError(f"expected a binary column, got {values.type}")
    buffers = values.buffers()
    offsets = np.frombuffer(buffers[1], dtype=off_dtype)[values.offset : values.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = (
        np.frombuffer(buffers[2], dtype=np.uint8)
        if buffers[2] is not None and buffers[2].size > 0
        else np.zeros(1, dtype=np.uint8)
    )
    is_null = np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return offsets[:-1], offsets[1:], data, is_null


def _read_varint(data, pos, end, live, max_bytes):
    """Decode one zigzag varint per live row starting at ``pos``.

    Returns (value as int64, bytes consumed, ok mask).  A row is not ok when the
    varint runs past ``end`` or is longer than ``max_bytes``.
    """
    n = len(pos)
    acc = np.zeros(n, dtype=np.uint64)
    used = np.zeros(n, dtype=np.int64)
    pending = live.copy()
    ok = live.copy()
    last = len(data) - 1
    for i in range(max_bytes):
        if not pending.any():
            break
        at = pos + i
        inside = at < end
        ok &= ~(pending & ~inside)
        pending &= inside
        byte = data[np.minimum(np.where(pending, at, 0), last)].astype(np.uint64)
        acc |= np.where(pending, (byte & np.uint64(0x7F)) << np.uint64(7 * i), np.uint64(0))
        finished = pending & (byte < 0x80)
        used[finished] = i + 1
        pending &= ~finished
    ok &= ~pending
    value = (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)
    return value, used, ok


def _slices(values: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given byte ranges of a binary column's data, which must be in order and apart, as a column.

    The ranges and the gaps between them are laid over the data as they lie, and
    only the ranges are copied.
    """
    large = pa.types.is_large_binary(values.type)
    if not len(starts):
        return pa.array([], values.type)
    bounds = np.empty(2 * len(starts), np.int64 if large else np.int32)
    bounds[::2], bounds[1::2] = starts, starts + lengths
    data = values.buffers()[2] or pa.py_buffer(b"")
    every = pa.Array.from_buffers(values.type, len(bounds) - 1, [None, pa.py_buffer(bounds), data])
    return every.take(pa.array(np.arange(0, len(bounds) - 1, 2)))


@dataclass
class DecodedBatch:
    """Result of decoding one Arrow batch."""

    ok: np.ndarray  # rows that decoded
    reason: list  # per row: None, 'null', 'empty' or 'malformed'
    columns: dict  # field name -> Arrow array over the ok rows only


def decode_datums(values: pa.Array, fields: list[AvroField], keep: set[str] | None = None) -> DecodedBatch:
    """Decode every payload of ``values`` against ``fields``.

    ``keep`` names the fields to return; the others are walked past but not
    copied, so whether a row decodes never depends on ``keep``.  Invalid UTF-8 in
    a string is repaired and rejects nothing.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    start, end, data, is_null = _binary_parts(values)
    n = len(start)
    empty = ~is_null & (end <= start)
    ok = ~is_null & ~empty
    pos = start.copy()
    slots = {}
    for field in fields:
        present = ok.copy()
        if field.nullable:
            branch, used, good = _read_varint(data, pos, end, ok, 10)
            ok &= good & ((branch == 0) | (branch == 1))
            pos = pos + np.where(ok, used, 0)
            value_branch = 1 if field.null_first else 0
            present = ok & (branch == value_branch)
        kind = field.kind
        if kind == "null":
            slots[field.name] = ("null", present)
            continue
        if kind in ("int", "long"):
            value, used, good = _read_varint(data, pos, end, present, 5 if kind == "int" else 10)
            bad = present & ~good
            if kind == "int":
                bad |= present & good & ((value < _INT32_MIN) | (value > _INT32_MAX))
            ok &= ~bad
            present &= ok
            pos = pos + np.where(present, used, 0)
            slots[field.name] = (kind, present, value)
        elif kind in ("bytes", "string"):
            length, used, good = _read_varint(data, pos, end, present, 10)
            body = pos + used
            bad = present & (~good | (length < 0) | (body + np.maximum(length, 0) > end))
            ok &= ~bad
            present &= ok
            pos = np.where(present, body + length, pos)
            slots[field.name] = (kind, present, body, np.where(present, length, 0))
        elif kind == "boolean":
            inside = present & (pos < end)
            ok &= ~(present & ~inside)
            present &= ok
            byte = data[np.minimum(np.where(present, pos, 0), len(data) - 1)]
            ok &= ~(present & (byte > 1))
            present &= ok
            pos = pos + np.where(present, 1, 0)
            slots[field.name] = (kind, present, byte == 1)
        else:  # float / double: little-endian IEEE 754
            width = 4 if kind == "float" else 8
            inside = present & (pos + width <= end)
            ok &= ~(present & ~inside)
            present &= ok
            idx = np.where(present, pos, 0)[:, None] + np.arange(width)
            raw = data[np.minimum(idx, len(data) - 1)].copy()
            value = raw.view("<f4" if width == 4 else "<f8").reshape(-1)
            pos = pos + np.where(present, width, 0)
            slots[field.name] = (kind, present, value)
    reason = [None] * n
    for i in np.flatnonzero(~ok):
        reason[i] = "null" if is_null[i] else ("empty" if empty[i] else "malformed")
    columns = {}
    wanted = [f for f in fields if keep is None or f.name in keep]
    for field in wanted:
        slot = slots[field.name]
        kind = slot[0]
        present = slot[1] & ok
        mask_null = ~present[ok] if field.nullable else None
        if kind in ("string", "bytes"):
            _, _, body, length = slot
            arr = _slices(values, body[present], length[present])
            if kind == "string":
                arr = as_text(arr)
            if field.nullable:
                arr = _null_where(arr, mask_null, present[ok])
            columns[field.name] = arr
        elif kind == "null":
            columns[field.name] = pa.nulls(int(ok.sum()))
        else:
            value = slot[2][ok]
            if kind == "int":
                value = value.astype(np.int32)
            columns[field.name] = pa.array(value, type=arrow_type(field), mask=mask_null)
    return DecodedBatch(ok=ok, reason=reason, columns=columns)


def _null_where(compact: pa.Array, mask_null: np.ndarray, present: np.ndarray) -> pa.Array:
    """Spread values of present rows over all decoded rows, null where absent."""
    if not mask_null.any():
        return compact
    index = np.full(len(present), -1, dtype=np.int64)
    index[present] = np.arange(int(present.sum()))
    return compact.take(pa.array(index, mask=index < 0))


# ---------------------------------------------------------------------------
# Encoding, used to build payloads for tests and for re-publishing events.


def _zigzag(value: int) -> bytes:
    z = (value << 1) ^ (value >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def encode_datum(fields: list[AvroField], record: dict) -> bytes:
    """Encode one record as a bare Avro datum (no header)."""
    import struct

    out = bytearray()
    for field in fields:
        value = record[field.name]
        if field.nullable:
            is_value = value is not None
            out += _zigzag(int(is_value) if field.null_first else int(not is_value))
            if not is_value:
                continue
        if field.kind == "null":
            continue
        if field.kind in ("int", "long"):
            out += _zigzag(int(value))
        elif field.kind == "string":
            raw = value.encode("utf-8")
            out += _zigzag(len(raw)) + raw
        elif field.kind == "bytes":
            out += _zigzag(len(value)) + bytes(value)
        elif field.kind == "boolean":
            out.append(1 if value else 0)
        elif field.kind == "float":
            out += struct.pack("<f", value)
        else:
            out += struct.pack("<d", value)
    return bytes(out)
