"""NumPy views of the Arrow batches passed to tasks, and operations on ragged arrays.

A ragged array is a flat array plus `offsets`: row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index `vocabulary`, and `bounds` holds per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(
    flat: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(flat, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs that begin where `is_start` is true."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each integer using SplitMix64."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def multiplicative_hash(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Map unsigned integers to `2 ** num_bits` buckets with a fast multiplicative hash."""
    product = keys * np.uint64(0x9E3779B97F4A7C15)
    product >>= np.uint64(64 - num_bits)
    return product.view(np.int64)


def binary_to_ragged(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    offset_buffer = pa.array(offsets * flat.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(flat)]
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    return ragged_to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def binary_to_matrix(values: pa.Array, dtype: type | str) -> np.ndarray:
    """Convert `matrix_to_binary` output back to a matrix. Requires at least one row."""
    return binary_to_ragged(values)[0].view(dtype).reshape(len(values), -1)


def pack_bits(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a bit matrix into a binary value, padded to a multiple of 64 bits."""
    return matrix_to_binary(
        np.packbits(np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 64))), axis=1)
    )


def ragged_to_lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return ragged_to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert `matrix_to_lists` output back to a matrix. Requires at least one row."""
    return lists.flatten().to_numpy().astype(dtype, copy=False).reshape(len(lists), -1)


def overlap_matrix(lists: pa.Array) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of integer lists share an element."""
    rows = lists.value_parent_indices().to_numpy()
    unique_values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    bitmap_index = np.zeros((len(unique_values), -(-len(lists) // 64)), "<u8")
    np.bitwise_or.at(
        bitmap_index, (codes, rows // 64), np.uint64(1) << (rows % 64).astype(np.uint64)
    )
    overlaps = np.zeros((len(lists), bitmap_index.shape[1]), "<u8")
    np.bitwise_or.at(overlaps, rows, bitmap_index[codes])
    bits = np.unpackbits(
        overlaps.view(np.uint8), axis=1, count=len(lists), bitorder="little"
    )
    return bits.view(bool)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `text` each.

    This limits a task's working memory to the chunk size plus its longest text.
    """
    for batch in batches:
        text_starts = binary_to_ragged(batch["text"])[1][:-1]
        chunk_offsets = run_offsets(run_start_mask(text_starts // chunk_bytes))
        for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's pool retains freed memory that NumPy cannot use.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code >= 0:
        offsets -= np.searchsorted(np.flatnonzero(codes == empty_code), offsets)
        codes = codes[codes != empty_code]
    return TokenizedTexts(encoded.dictionary, codes, offsets)
