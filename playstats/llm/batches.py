"""Helpers for processing Arrow batches of text on executors."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

SLICE_BYTES = 4 * 2**20
STRETCH_BYTES = 2**18


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: DataType | str,
) -> Column:
    """Apply `func` to complete texts in slices of a few megabytes, regardless of Spark's batch size."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in slices(texts)])

    return arrow_udf(apply, return_type)(sanitize_text(text))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of complete texts. Each slice is under `size` bytes, excluding its last text."""
    _, offsets = byte_view(texts)
    for start, stop in runs(offsets, size):
        yield texts[start:stop]


def split_text(text: bytes, delimiter: bytes = rb"\s") -> Iterator[bytes]:
    """Split a text into one or more parts, ending each at the first `delimiter` regex match after `STRETCH_BYTES`."""
    start = 0
    while len(text) - start > STRETCH_BYTES and (
        match := re.compile(delimiter).search(text, start + STRETCH_BYTES)
    ):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose start offsets fall in the same bucket of width `size`."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the text offsets including the end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values, and the list offsets including the end offset. Null lists count as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, for a ragged array with these row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )
