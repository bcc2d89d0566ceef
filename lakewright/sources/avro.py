"""Framed Avro messages: magic byte 0, a four-byte schema id, then one flat record of longs, doubles and strings.

Spark's Avro functions require a separate package and accept only one writer schema per column. The functions here are
vectorized: they process a batch of messages field by field, with no Python loop over rows.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.functions.evaluation import arrow_function

# Ordered mapping of field name to Avro type.
RecordSchema = Mapping[str, str]

HEADER_BYTES = 5
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}

_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)


def parse_record_schema(avro_json: str) -> RecordSchema:
    """Parse the field names and types from an Avro record schema, as returned by a schema registry."""
    fields = {field["name"]: field["type"] for field in json.loads(avro_json)["fields"]}
    if unsupported := [
        name for name, avro_type in fields.items() if avro_type not in list(ARROW_TYPES)
    ]:
        raise ValueError(
            f"fields {unsupported} are not of type {', '.join(ARROW_TYPES)}"
        )
    return fields


def has_valid_header(message: Column) -> Column:
    """Return whether a message has a complete header that starts with magic byte 0."""
    return (F.octet_length(message) >= HEADER_BYTES) & (
        F.substring(message, 1, 1) == F.lit(b"\x00")
    )


def schema_id(message: Column) -> Column:
    """Extract the big-endian schema id from a message header, or null if the header is invalid."""
    return F.when(
        has_valid_header(message),
        F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).try_cast("int"),
    )


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _FieldReader:
    """Reads one field at a time across a batch of messages. ``intact`` is false for truncated or malformed messages."""

    def __init__(self, messages: pa.Array):
        messages = messages.cast(pa.large_binary())
        _, offsets, data = messages.buffers()
        bounds = np.frombuffer(offsets, np.int64)[messages.offset :][
            : len(messages) + 1
        ]
        self.data = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]
        )
        self.at, self.end = bounds[:-1], bounds[1:]
        self.intact = np.ones(len(messages), bool)
        self._advance(HEADER_BYTES)

    def _advance(self, sizes: np.ndarray | int) -> np.ndarray:
        start = self.at
        self.intact &= (sizes >= 0) & (sizes <= self.end - start)
        self.at = start + sizes * self.intact
        return start

    def long(self) -> np.ndarray:
        """Read a zigzag-encoded varint."""
        bits = np.zeros(len(self.at), np.uint64)
        has_more = self.intact.copy()
        for shift in _VARINT_SHIFTS:
            byte = self.data[self._advance(has_more)] * has_more
            bits |= (byte & 0x7F).astype(np.uint64) << shift
            has_more = (byte >= 0x80) & self.intact
            if not has_more.any():
                break
        self.intact &= ~has_more
        return (bits >> 1).astype(np.int64) ^ -(bits & 1).astype(np.int64)

    def double(self) -> np.ndarray:
        """Read an eight-byte little-endian double."""
        return sliding_window_view(self.data, 8)[self._advance(8)].view("<f8").ravel()

    def string(self) -> pa.Array:
        """Read a length-prefixed UTF-8 string."""
        start = self._advance(self.long())
        sizes = self.at - start
        byte_indices = np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(
            sizes.sum()
        )
        raw = _to_binary_array(self.data[byte_indices], sizes)
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            sanitized = pa.array(
                [value.decode(errors="replace") for value in raw.to_pylist()]
            )
            self.intact &= pc.equal(sanitized.cast(raw.type), raw).to_numpy(
                zero_copy_only=False
            )
            return sanitized


def decode(
    message: Column,
    writer_id: Column,
    schemas: Mapping[int, RecordSchema],
    field_names: Sequence[str] | None = None,
) -> Column:
    """Decode each message into a struct, using the writer schema for ``writer_id``. Trailing bytes are ignored.

    The struct has the fields of all schemas, or only ``field_names`` if given. Fields missing from a message's writer
    schema are null. The whole struct is null if the schema id is unknown or the record is truncated or malformed.
    """
    all_fields = dict(
        chain.from_iterable(schema.items() for schema in schemas.values())
    )
    if any(
        all_fields[name] != avro_type
        for schema in schemas.values()
        for name, avro_type in schema.items()
    ):
        raise ValueError("a field has different types in different schemas")
    output_schema = pa.schema(
        (name, ARROW_TYPES[all_fields[name]]) for name in field_names or all_fields
    )

    def decode_with_schema(messages: pa.Array, schema: RecordSchema) -> pa.StructArray:
        reader = _FieldReader(messages)
        values = {
            name: getattr(reader, avro_type)() for name, avro_type in schema.items()
        }
        columns = [
            pa.array(values.get(field.name, pa.nulls(len(messages))), field.type)
            for field in output_schema
        ]
        return pa.StructArray.from_arrays(
            columns, fields=list(output_schema), mask=pa.array(~reader.intact)
        )

    def decode_batch(messages: pa.Array, writer_ids: pa.Array) -> pa.Array:
        ids = pc.if_else(messages.is_valid(), writer_ids, None).fill_null(-1).to_numpy()
        chunks = [pa.nulls(1, pa.struct(output_schema))]
        take_indices = np.zeros(len(ids), np.int64)
        for version in set(np.unique(ids).tolist()) & set(schemas):
            row_indices = np.flatnonzero(ids == version)
            take_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                len(row_indices)
            )
            chunks.append(
                decode_with_schema(messages.take(row_indices), schemas[version])
            )
        return pa.concat_arrays(chunks).take(take_indices)

    return arrow_function(decode_batch, from_arrow_schema(output_schema))(
        message, writer_id
    )


def _encode_longs(values: np.ndarray) -> pa.Array:
    groups = ((values << 1) ^ (values >> 63)).view(np.uint64)[:, None] >> _VARINT_SHIFTS
    used_mask = (groups > 0) | (_VARINT_SHIFTS == 0)
    encoded = (groups & 0x7F).astype(np.uint8) | np.where(
        groups > 0x7F, 0x80, 0
    ).astype(np.uint8)
    return _to_binary_array(encoded[used_mask], used_mask.sum(axis=1))


def _encode_field(values: pa.Array, avro_type: str) -> list[pa.Array]:
    if avro_type == "long":
        return [_encode_longs(values.to_numpy().astype(np.int64))]
    if avro_type == "double":
        doubles = np.where(
            np.isnan(values.to_numpy()), np.nan, values.to_numpy()
        ).astype("<f8")
        return [_to_binary_array(doubles.view(np.uint8), np.full(len(values), 8))]
    return [
        _encode_longs(pc.binary_length(values).to_numpy().astype(np.int64)),
        values.cast(pa.large_binary()),
    ]


def encode(record: Column, schema: RecordSchema, writer_id: int) -> Column:
    """Encode a struct as a framed Avro message. Fields must not be null. NaNs are normalized to the canonical NaN."""

    def encode_batch(records: pa.Array) -> pa.Array:
        header, separator = pa.array(
            [b"\x00" + writer_id.to_bytes(4, "big"), b""], pa.large_binary()
        )
        parts = (
            part
            for name, avro_type in schema.items()
            for part in _encode_field(records.field(name), avro_type)
        )
        return pc.binary_join_element_wise(header, *parts, separator).cast(pa.binary())

    return arrow_function(encode_batch, "binary")(record)
