"""Decode individual blocks of the OpenStreetMap PBF format. Used on executors by `map_extracts`.

Field numbers follow the format's public definition (fileformat.proto and osmformat.proto).
Numeric decoding is vectorized with NumPy, one column at a time. Malformed input raises one of `MALFORMED`.
"""

import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa

ENTITY_KINDS = ("node", "way", "relation")
MALFORMED = (ValueError, LookupError, TypeError, OverflowError, zlib.error)

_SUPPORTED_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
_DENSE_NODES_FIELD = 2
_KIND_BY_GROUP_FIELD = {1: "node", _DENSE_NODES_FIELD: "node", 3: "way", 4: "relation"}
_MAX_VARINT_BYTES = 10
_MAX_BLOCK_BYTES = 32 * 1024 * 1024


class _ProtobufMessage:
    """The fields of one protobuf message as raw bytes, keyed by field number. Numeric values stay encoded."""

    def __init__(self, data: bytes):
        self._fields: dict[int, list[bytes]] = {}
        position = 0
        while position < len(data):
            key, start = _read_varint(data, position)
            if key & 7 == 0:
                _, position = _read_varint(data, start)
            else:
                size, start = (
                    _read_varint(data, start)
                    if key & 7 == 2
                    else ({1: 8, 5: 4}[key & 7], start)
                )
                position = start + size
            self._fields.setdefault(key >> 3, []).append(data[start:position])
        if position > len(data):
            raise ValueError("a message is cut short")

    def all(self, number: int) -> list[bytes]:
        return self._fields.get(number, [])

    def one(self, number: int) -> bytes:
        return self._fields[number][-1]

    def joined(self, number: int) -> bytes:
        return b"".join(self.all(number))

    def integer(self, number: int, default: int | None = None) -> int | None:
        if number not in self._fields:
            return default
        value, _ = _read_varint(self.one(number), 0)
        return value - (1 << 64) if value >> 63 else value


class _Messages:
    """A batch of messages of one type. Parsing is vectorized: each iteration reads the next field of every message."""

    def __init__(self, data: bytes, bounds: np.ndarray):
        self._count = len(bounds) - 1
        self._bytes = np.frombuffer(data + bytes(2 * _MAX_VARINT_BYTES), np.uint8)
        message_indices = np.arange(self._count)
        positions = bounds[:-1]
        field_spans = [np.zeros((4, 0), np.int64)]
        while (has_more := positions < bounds[message_indices + 1]).any():
            message_indices = message_indices[has_more]
            keys, starts = _read_varints_at(self._bytes, positions[has_more])
            is_length_delimited = keys & 7 == 2
            is_varint = keys & 7 == 0
            sizes, varint_ends = _read_varints_at(
                self._bytes,
                np.where(is_length_delimited | is_varint, starts, len(data)),
            )
            starts = np.where(is_length_delimited, varint_ends, starts)
            wire_type_masks = [
                is_length_delimited,
                is_varint,
                keys & 7 == 1,
                keys & 7 == 5,
            ]
            positions = np.select(
                wire_type_masks,
                [varint_ends + sizes, varint_ends, starts + 8, starts + 4],
            )
            if ((positions < starts) | (positions > bounds[message_indices + 1])).any():
                raise ValueError("a message is cut short")
            field_spans.append(
                np.stack([keys >> 3, message_indices, starts, positions])
            )
        self._fields = np.hstack(field_spans)

    @classmethod
    def of(cls, messages: list[bytes]) -> "_Messages":
        return cls(b"".join(messages), np.cumsum([0, *map(len, messages)]))

    def joined(self, number: int) -> tuple[bytes, np.ndarray]:
        """Return the concatenated values of a field, and the byte offsets that delimit each message's slice."""
        field_spans = self._fields[1:, self._fields[0] == number]
        message_indices, starts, ends = field_spans[
            :, np.argsort(field_spans[0], kind="stable")
        ]
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        byte_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], ends - starts
        )
        return (
            self._bytes[byte_indices].tobytes(),
            offsets[np.searchsorted(message_indices, np.arange(self._count + 1))],
        )

    def lists(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-message offsets and the flattened values of a repeated varint field."""
        data, bounds = self.joined(number)
        return np.searchsorted(_find_varint_ends(data), bounds).astype(
            np.int32
        ), _decode_varints(data)

    def optional(self, number: int) -> np.ma.MaskedArray:
        offsets, values = self.lists(number)
        return np.ma.array(
            np.append(values, 0)[offsets[1:] - 1], mask=np.diff(offsets) == 0
        )

    def required(self, number: int) -> np.ndarray:
        values = self.optional(number)
        if values.mask.any():
            raise ValueError(f"a message lacks its field {number}")
        return values.data


def iter_data_block_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the offset and size of each data block in a file, seeking from one block header to the next."""
    end, has_header = 0, False

    def next_range(size: int) -> tuple[int, int]:
        nonlocal end
        end += size
        if not 0 <= size <= _MAX_BLOCK_BYTES or end > file.size():
            raise ValueError("the file is cut short or not in the PBF format")
        return end - size, size

    while end < file.size():
        header_size = int.from_bytes(read_range(file, *next_range(4)), "big")
        header = _ProtobufMessage(read_range(file, *next_range(header_size)))
        block_range = next_range(header.integer(3))
        if header.one(1) == b"OSMHeader":
            has_header = True
            if (
                unsupported := set(
                    _ProtobufMessage(
                        _decompress_blob(read_range(file, *block_range))
                    ).all(4)
                )
                - _SUPPORTED_FEATURES
            ):
                raise ValueError(f"the file requires {sorted(unsupported)}")
        elif header.one(1) == b"OSMData":
            yield block_range
    if not has_header:
        raise ValueError("the file has no header block")


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read a byte range, such as one yielded by `iter_data_block_ranges`."""
    return file.read_at(size, offset)


def entity_columns(
    blob: bytes, kinds: Collection[str] = ENTITY_KINDS, with_members: bool = True
) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Yield the columns of each entity group in a data block. Timestamps are in microseconds, coordinates in degrees.

    Only the given `kinds` are decoded, and member lists are skipped unless `with_members` is set.
    """
    block = _ProtobufMessage(_decompress_blob(blob))
    kind_by_field = {
        number: kind for number, kind in _KIND_BY_GROUP_FIELD.items() if kind in kinds
    }
    entity_groups = [
        (number, messages)
        for group in map(_ProtobufMessage, block.all(2))
        for number in kind_by_field
        if (messages := group.all(number))
    ]
    if not entity_groups:
        return
    strings = pa.array(_ProtobufMessage(block.one(1)).all(1), pa.binary()).cast(
        pa.string()
    )
    for number, messages in entity_groups:
        kind = kind_by_field[number]
        if number == _DENSE_NODES_FIELD:
            decoded = [
                _dense_nodes(_ProtobufMessage(dense), strings) for dense in messages
            ]
        else:
            decoded = [_entities(kind, _Messages.of(messages), strings, with_members)]
        for columns in decoded:
            if kind == "node":
                for axis, offset_field in (("lat", 19), ("lon", 20)):
                    columns[axis] = (
                        block.integer(offset_field, 0)
                        + block.integer(17, 100) * columns[axis]
                    ) / 1e9
            if "tstamp" in columns:
                columns["tstamp"] = columns["tstamp"] * (block.integer(18, 1000) * 1000)
            yield {"kind": pa.repeat(kind, len(columns["id"])), **columns}


def _entities(
    kind: str, messages: _Messages, strings: pa.Array, with_members: bool
) -> dict:
    offsets, keys, values = _decode_parallel_arrays(messages, 2, 3)
    info = _Messages(*messages.joined(4))
    tags = pa.MapArray.from_arrays(offsets, strings.take(keys), strings.take(values))
    columns = {
        "id": messages.required(1),
        "tags": tags,
        "version": info.optional(1),
        "tstamp": info.optional(2),
    }
    if kind == "node":
        columns |= {
            name: _decode_zigzag(messages.required(number))
            for name, number in (("id", 1), ("lat", 8), ("lon", 9))
        }
    elif with_members and kind == "way":
        offsets, id_deltas = messages.lists(8)
        columns["members"] = _members(
            offsets,
            pa.repeat("node", len(id_deltas)),
            id_deltas,
            pa.repeat("", len(id_deltas)),
        )
    elif with_members:
        offsets, roles, id_deltas, types = _decode_parallel_arrays(messages, 8, 9, 10)
        columns["members"] = _members(
            offsets, pa.array(ENTITY_KINDS).take(types), id_deltas, strings.take(roles)
        )
    return columns


def _members(
    offsets: np.ndarray, kinds: pa.Array, id_deltas: np.ndarray, roles: pa.Array
) -> pa.Array:
    """Build the member lists. Member ids are delta-encoded within each list."""
    prefix_sums = np.concatenate(([0], _decode_zigzag(id_deltas).cumsum()))
    ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    members = pa.StructArray.from_arrays(
        [kinds, ids, roles], ["member_type", "member_id", "member_role"]
    )
    return pa.ListArray.from_arrays(offsets, members)


def _dense_nodes(dense: _ProtobufMessage, strings: pa.Array) -> dict:
    dense_info = _ProtobufMessage(dense.joined(5))
    deltas = {"id": dense.joined(1), "lat": dense.joined(8), "lon": dense.joined(9)}
    columns = {
        name: _decode_zigzag(_decode_varints(packed)).cumsum()
        for name, packed in deltas.items()
    }
    if versions := dense_info.joined(1):
        columns["version"] = _decode_varints(versions)
    if timestamps := dense_info.joined(2):
        columns["tstamp"] = _decode_zigzag(_decode_varints(timestamps)).cumsum()
    if tags := dense.joined(10):
        columns["tags"] = _decode_dense_tags(_decode_varints(tags), strings)
    return columns


def _decode_dense_tags(string_ids: np.ndarray, strings: pa.Array) -> pa.Array:
    """Decode dense node tags. Each node has alternating key and value string ids, terminated by a 0 in key position."""
    zero_indices = np.flatnonzero(string_ids == 0)
    # Any 0 is followed by a key position, so a 0 at an odd distance from the previous one is a delimiter, not a value.
    delimiters = zero_indices[np.diff(zero_indices, prepend=-1) % 2 == 1]
    keys_and_values = strings.take(np.delete(string_ids, delimiters))
    offsets = np.concatenate(
        ([0], (delimiters - np.arange(len(delimiters))) // 2)
    ).astype(np.int32)
    return pa.MapArray.from_arrays(
        offsets, keys_and_values[0::2], keys_and_values[1::2]
    )


def _decode_parallel_arrays(
    messages: _Messages, *field_numbers: int
) -> list[np.ndarray]:
    """Decode repeated fields of equal length. Return their shared per-message offsets, then each field's values."""
    offsets, columns = zip(*map(messages.lists, field_numbers))
    if any((field_offsets != offsets[0]).any() for field_offsets in offsets):
        raise ValueError("parallel lists differ in length")
    return [offsets[0], *columns]


def _decompress_blob(blob: bytes) -> bytes:
    message = _ProtobufMessage(blob)
    if message.all(1):
        return message.one(1)
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(message.one(3), _MAX_BLOCK_BYTES)
    if not decompressor.eof:
        raise ValueError("a block is cut short or larger than the format allows")
    return data


def _read_varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while data[at] & 0x80:
        value |= (data[at] & 0x7F) << shift
        at, shift = at + 1, shift + 7
    return value | data[at] << shift, at + 1


def _read_varints_at(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Read one varint at each start offset. Return the values and their exclusive end offsets."""
    values = np.zeros(len(starts), np.int64)
    ends = starts.copy()
    pending = np.arange(len(starts))
    for shift in range(0, 7 * _MAX_VARINT_BYTES, 7):
        current_bytes = data[ends[pending]].astype(np.int64)
        values[pending] |= (current_bytes & 0x7F) << shift
        ends[pending] += 1
        pending = pending[current_bytes > 0x7F]
        if not len(pending):
            return values, ends
    raise ValueError("a number is too long")


def _find_varint_ends(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data, np.uint8) < 0x80)


def _decode_varints(data: bytes) -> np.ndarray:
    """Decode packed varints as 64-bit two's complement integers."""
    if data and data[-1] & 0x80:
        raise ValueError("a number is cut short")
    bounds = np.concatenate(([0], _find_varint_ends(data) + 1))
    byte_positions = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.bitwise_or.reduceat(
        (np.frombuffer(data, np.uint8) & 0x7F).astype(np.int64) << 7 * byte_positions,
        bounds[:-1],
    )


def _decode_zigzag(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)
