"""Helpers for processing Arrow batches as flat NumPy arrays.

A batch of texts is represented as one array of bytes or code points plus ``offsets``: text ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 1 << 19,
    max_rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows and ``max_bytes`` in ``column``, to bound task memory.

    A row larger than ``max_bytes`` is yielded in its own slice.
    """
    for batch in batches:
        _, offsets = to_byte_buffer(batch[column])
        start = 0
        while start < batch.num_rows:
            n_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(min(max(n_within_limit, 1), max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def as_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a batch or table column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = as_single_array(column).cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_code_points(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string column. The column must not contain nulls."""
    data, _ = to_byte_buffer(column)
    code_points = np.frombuffer(
        str(data, "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    return code_points, lengths_to_offsets(
        pc.utf8_length(as_single_array(column)).to_numpy()
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through ``func``, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct_points = np.flatnonzero(counts)
    lookup[distinct_points] = [
        func(chr(code_point)) for code_point in distinct_points.tolist()
    ]
    return lookup[code_points]


def hash_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and each text's offset into them. A word is a lower-cased alphanumeric run."""
    symbols = map_characters(code_points, _normalise_word_char, np.uint32)
    is_word_char = symbols > 0
    starts, ends = runs(is_word_char, offsets)
    return hash_sequences(symbols[is_word_char], ends - starts), np.searchsorted(
        starts, offsets
    )


def hash_sequences(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split the unsigned ``symbols`` into consecutive sequences of the given ``lengths`` and hash each to 64 bits."""
    positional_hashes = mix64(
        concat_ranges(lengths).view(np.uint64) << np.uint64(32) | symbols
    )
    return mix64(segment_sum(positional_hashes, lengths_to_offsets(lengths), np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: ``[2, 3]`` gives ``[0, 2, 5]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Convert offsets to the row index of each element: ``[0, 2, 5]`` gives ``[0, 0, 1, 1, 1]``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ranges of the given lengths: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first element is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def runs(mask: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal true runs in ``mask``, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(changes(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _normalise_word_char(character: str) -> int:
    is_word_char = character.isalnum() or unicodedata.category(character).startswith(
        "M"
    )
    return ord(character.lower()[0]) if is_word_char else 0
