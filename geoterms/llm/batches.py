"""Helpers for resizing Arrow batches within a task and converting between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 32


def split_batches(
    batches: Batches, column: str = "text", limit: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about ``limit`` bytes of a string or binary column. Oversized values are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in pairwise(
            run_bounds(lengths_to_bounds(row_sizes)[:-1] // limit)
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`split_batches`, but also concatenate small batches until they reach ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in split_batches(batches, column, max(limit // 8, 1)):
        buffer.append(chunk)
        buffered_bytes += (
            pc.sum(pc.binary_length(chunk[column])).as_py() or 0
        ) + _ROW_BYTES * len(chunk)
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans batches. Yield each batch with its group bounds."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(*(rows[key].to_numpy() for key in keys))
        if len(bounds) > 2:
            yield rows.slice(0, bounds[-2]), bounds[:-1]
        pending = rows.slice(bounds[-2])
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. Empty segments sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    is_nonempty = bounds[:-1] < bounds[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary` into values and bounds. The values are a zero-copy view."""
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.binary())
    bounds = lengths_to_bounds(pc.binary_length(column).to_numpy())
    if not bounds[-1]:
        return np.zeros(0, dtype), bounds
    _, offsets, data = column.buffers()
    values = np.frombuffer(
        data.slice(np.frombuffer(offsets, "<i4")[column.offset], bounds[-1]), dtype
    )
    return values, bounds // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the values between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
