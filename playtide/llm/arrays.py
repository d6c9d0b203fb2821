"""NumPy helpers for runs, ranges and 64-bit hashes, shared by the corpus operators' tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position. Trailing windows are truncated."""
    combined = hashes.copy()
    for shift in range(1, min(width, len(hashes))):
        combined[:-shift] *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sort_within_runs(values: np.ndarray, keys: np.ndarray) -> None:
    """Sort ``values`` in place within each run of equal ``keys``."""
    for run in np.split(values, find_runs(keys)[0][1:]):
        run.sort()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def merge_spans_by(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` per group and return the group id, start and end of each merged span."""
    starts, ends = merge_spans((group_ids << 32) + starts, (group_ids << 32) + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def read_at_byte_offsets(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each segment of ``values`` as one Arrow binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert consecutive segments of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_span_lists(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect spans into ``n_groups`` lists, one per group. The spans must be sorted by group id."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.bincount(group_ids, minlength=n_groups))


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans from ``data`` and return one binary value per segment.

    The spans must be sorted and must not cross segment boundaries.
    """
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(data[keep_mask], offsets - removed_before)
