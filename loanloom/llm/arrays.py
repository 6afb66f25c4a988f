"""NumPy views of Arrow arrays, for vectorized processing within a Spark task.

Variable-length values are stored contiguously in one array. Their *offsets* hold the start of each value, followed
by the end of the last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


IS_SPACE = byte_lookup_table(b" \t\n\v\f\r")


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened elements and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def list_offsets(values: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists into their flattened elements. Null lists are treated as empty."""
    return lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true mask elements between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find maximal runs of true elements within each value. Return their starts, ends and per-value offsets."""
    previous = np.concatenate([[False], mask])
    current = np.concatenate([mask, [False]])
    continues_run = previous & current
    continues_run[offsets] = False
    starts = np.flatnonzero(current ^ continues_run)
    return (
        starts,
        np.flatnonzero(previous ^ continues_run),
        np.searchsorted(starts, offsets),
    )


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_length``. Return the parts' starts, ends and per-range offsets."""
    counts = -((starts - ends) // max_length)
    part_starts = np.repeat(starts, counts) + max_length * concat_ranges(0, counts)
    return (
        part_starts,
        np.minimum(part_starts + max_length, np.repeat(ends, counts)),
        lengths_to_offsets(counts),
    )


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges as a binary array."""
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return to_binary_array(data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def iter_batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive values totaling at most ``max_elements``. An oversized value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slices(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split text batches with ``iter_batch_slices`` so memory usage doesn't depend on Spark's batch size."""
    for texts in batches:
        if len(texts):
            yield from (
                texts[batch_slice]
                for batch_slice in iter_batch_slices(to_buffers(texts)[1], max_bytes)
            )
