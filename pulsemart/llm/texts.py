"""Vectorized helpers that process Arrow text batches as flat NumPy arrays, with no Python loop over bytes or words."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays can be dozens of times the size of their text, so batches are processed in slices.
SLICE_BYTES = 1 << 20

_SPACE = np.uint8(0x20)


def sanitize_text(column: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def apply_text_udf(
    column: Column | str,
    func: Callable[[pa.Array], Mapping],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a ``schema_ddl`` struct for each text. ``func`` maps a slice of texts to one sequence per field."""
    struct_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(struct_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(text_slice), arrow_schema)
            for text_slice in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter that reads its result.
    return F.arrow_udf(process_texts, struct_type).asNondeterministic()(
        sanitize_text(column)
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of whole texts, each about ``slice_bytes`` plus its last text. No text may be null."""
    texts = texts.cast(pa.large_string())
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, len(texts)]):
        # Copy the slice: Arrow's case conversion misreads an array whose first value is not at the start of its buffer.
        yield pa.concat_arrays([texts[start:end]])


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a large string or binary array and its value offsets, including the final end offset."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from UTF-8 bytes and value offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, where consecutive ``offsets`` delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive ``offsets``. An empty segment sums to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """The words of a batch of texts, each followed by one space, so any word span is a contiguous range of ``data``.

    Word ``i`` starts at byte ``starts[i]`` and text ``j`` at word ``bounds[j]``. Both include a final end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.LargeStringArray:
        """Return every word, including its trailing space."""
        return build_string_array(self.data, self.starts)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.data[self.starts[start] : self.starts[end]].tobytes().split()


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_white_space
) -> Words:
    """Split a slice of texts into words at the bytes matched by ``is_separator``, which must match all whitespace."""
    data, offsets = get_text_buffers(texts)
    data = np.insert(data, offsets[1:], _SPACE)
    separator_mask = is_separator(data)
    follows_separator = np.roll(separator_mask, 1)
    normalized = np.where(separator_mask, _SPACE, data)[
        ~(separator_mask & follows_separator)
    ]
    word_starts = np.flatnonzero(follows_separator & ~separator_mask)
    return Words(
        normalized,
        np.concatenate([[0], np.flatnonzero(normalized == _SPACE) + 1]),
        np.searchsorted(word_starts, offsets + np.arange(len(offsets))),
    )
