"""Views of Arrow batches as flat numpy arrays, for the work done inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Small enough for the arrays made from a chunk, at eight bytes a byte, to stay in the CPU's cache.
CHUNK_BYTES = 1 << 18


def iter_chunks(
    batches: Batches, column: str, size: int = CHUNK_BYTES, row_overhead: int = 16
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_overhead
        cuts = np.flatnonzero(
            mark_group_starts(lengths_to_offsets(lengths)[:-1] // size)
        )
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)
    # Workers outlive their tasks, and would keep the peak memory of every operator they have run.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of text or binary values end to end, and the bounds of each value."""
    _, bounds, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return one binary value for each stretch of ``values`` between consecutive bounds."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_fields(lists: pa.ListArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each field of lists of structs as a flat array, and the bounds of each list."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    return fields, lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of stretches with these lengths, laid end to end from 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of these lengths, return each element's stretch and its place in it."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - lengths_to_offsets(lengths)[owner]


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the one before in any column."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the maximal runs that half-open spans cover, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: str | bytes, spans: list[tuple[int, int]]) -> list:
    """Return the parts of ``text`` before, between and after ordered, disjoint spans."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2])]
