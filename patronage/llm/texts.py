"""Vectorised text operations on Arrow batches, avoiding Python loops over words or bytes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Whitespace matches ``bytes.split``: space and the five ASCII control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

# Odd multiplier used for Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_PADDING_BYTES = 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Start and end offsets of the words in a buffer. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer(NamedTuple):
    """UTF-8 texts in one buffer, each padded with eight spaces so a 64-bit read never reaches an adjacent text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self) -> WordSpans:
        """Return the spans of whitespace-delimited words."""
        is_space = (self.data == 32) | (self.data - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return WordSpans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a ``TextBuffer``, treating nulls as empty."""
    filled = column.cast(pa.binary()).fill_null(b"")
    lengths = pc.binary_length(filled).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths + _PADDING_BYTES)
    sentinel = pa.array([b""])
    parts = pa.ListArray.from_arrays(
        [0, len(filled) + 2], pa.concat_arrays([sentinel, filled, sentinel])
    )
    return TextBuffer(
        np.frombuffer(
            pc.binary_join(parts, b" " * _PADDING_BYTES)[0].as_buffer(), np.uint8
        ),
        ends - lengths,
        ends,
    )


def normalise_texts(column: pa.Array, digits: bool) -> TextBuffer:
    """Lowercase texts and replace everything except letters, combining marks and optionally digits with spaces."""
    allowed_classes = r"\pL\pM\pN" if digits else r"\pL\pM"
    texts = to_text_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(column), rf"[^\x00-\x7F{allowed_classes}]", " "
        )
    )
    is_allowed = bytes.isalnum if digits else bytes.isalpha
    table = bytes(
        code if code > 127 or is_allowed(bytes([code])) else 32 for code in range(256)
    )
    return texts._replace(
        data=np.frombuffer(texts.data.tobytes().translate(table), np.uint8)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size of at most ``limit`` plus the size of its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts((np.cumsum(sizes) - sizes) // limit), len(sizes)]
        )
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``limit`` bytes of ``column``, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def group_ids_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def wide_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a view of the buffer as overlapping integers, one starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    return wide_view(data)[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract possibly overlapping spans of ``TextBuffer`` data into a binary column."""
    lengths = ends - starts
    # An Arrow binary view stores a length and a four-byte prefix, then either the next eight bytes inline or a
    # buffer index and offset.
    views = np.empty((len(starts), 2), np.uint64)
    views[:, 0] = lengths.astype(np.uint64) | leading_bytes(data, starts, lengths) << 32
    views[:, 1] = starts << 32
    inline_idx = np.flatnonzero(lengths <= 12)
    views[inline_idx, 1] = leading_bytes(
        data,
        np.minimum(starts[inline_idx] + 4, ends[inline_idx]),
        lengths[inline_idx] - 4,
    )
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ values >> 32) * GOLDEN_RATIO
    values ^= values >> 29
    values *= GOLDEN_RATIO
    values ^= values >> 32
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each span."""
    lengths = ends - starts
    hashes = (
        leading_bytes(data, starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO
    )
    long_idx = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, extra_block_counts)
    offsets = concat_ranges(1, extra_block_counts) * 8
    blocks = leading_bytes(
        data, starts[span_idx] + offsets, lengths[span_idx] - offsets
    )
    np.add.at(
        hashes, span_idx, mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO)
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` hashes starting at each position. N-grams are truncated at the end of the array."""
    ngram_hashes = hashes.copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)
