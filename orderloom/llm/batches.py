"""Helpers for processing Arrow batches as NumPy arrays on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 8 * 2**20


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the elements of `data` between consecutive `offsets`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an array of numeric vectors of length `dim` to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dim)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting the flattened `values` into rows of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values.ravel()
    )


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row index repeated `counts` times, and the zero-based position of each repeat within its row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about `slice_bytes`, so that memory use depends on byte size rather than row count."""
    _, offsets = to_byte_buffer(values)
    starts = np.unique(offsets[:-1] // slice_bytes, return_index=True)[1].tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to UTF-8 texts in slices of about `slice_bytes`, treating nulls as empty."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"")
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in iter_slices(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that the optimizer does not duplicate the call into filters on its result.
    return process_batch.asNondeterministic()(text_col)
