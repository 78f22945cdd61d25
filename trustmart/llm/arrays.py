"""NumPy helpers for ragged arrays, represented as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning zero for empty rows."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values within rows, plus row offsets into those runs."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may be of any length."""
    offsets = lengths_to_offsets(np.maximum((ends - starts + 7) >> 3, 1))
    span_indices = row_indices(offsets)
    positions = (starts - 8 * offsets[:-1])[span_indices] + np.arange(
        0, 8 * len(span_indices), 8
    )
    remaining_bytes = ends[span_indices] - positions
    blocks = (
        sliding_uint64_view(np.pad(data, (0, 8)))[positions]
        & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(mix64(mix64(blocks) + remaining_bytes.astype(np.uint64)))[
        offsets[1:] - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of ``texts``. Nulls are treated as empty strings."""
    binary_array = pc.fill_null(whole(texts).cast(pa.large_binary()), b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their byte offsets."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return points, np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of ``lists``. Nulls are treated as empty lists."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return whole(lists).flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def pack_columns(columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers, grouping bytes by significance (byte shuffle)."""
    downcast = np.ascontiguousarray(columns, np.min_scalar_type(columns.max(initial=0)))
    byte_planes = (
        downcast.view(np.uint8)
        .reshape(*downcast.shape, downcast.itemsize)
        .transpose(0, 2, 1)
    )
    return np.array(byte_planes.shape, "<u4").tobytes() + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpack_columns(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress columns serialized by :func:`pack_columns`."""
    num_columns, itemsize, num_rows = np.frombuffer(packed, "<u4", 3).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(packed[12:], num_columns * itemsize * num_rows, "zstd"), np.uint8
    )
    value_bytes = np.stack(
        list(byte_planes.reshape(num_columns, itemsize, num_rows).transpose(1, 0, 2)),
        axis=-1,
    )
    return (
        value_bytes.view(f"<u{itemsize}").reshape(num_columns, num_rows).astype(dtype)
    )


def unpack_all(packets: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Unpack multiple packets and concatenate their corresponding columns."""
    return np.hstack([unpack_columns(packet.as_py(), dtype) for packet in packets])
