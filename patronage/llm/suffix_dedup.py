"""Exact substring deduplication across documents, using a partitioned suffix array.

Suffixes are compared only up to the window length, and equal suffixes always share a minimiser. The suffix array
is therefore built per bucket with deep-shallow sorting, and suffixes with the same rank are duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.llm.deep_shallow import compute_suffix_ranks
from patronage.llm.frames import prepare_documents
from patronage.llm.repeats import RepeatSearch, remove_spans
from patronage.llm.texts import (
    GOLDEN_RATIO,
    TextBuffer,
    to_text_buffer,
    leading_bytes,
    rebatch_by_bytes,
    wide_view,
)


class _ByteUnits:
    def __init__(self, texts: TextBuffer):
        self.data, self.firsts, self.lasts = texts

    def spans(
        self, starts: np.ndarray, counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, starts + counts

    def grams(self, start: int, end: int, size: int) -> np.ndarray:
        blocks = wide_view(self.data)[start : end + size].copy()
        hashes = np.zeros(end - start, np.uint64)
        for offset in range(0, size, 8):
            block = blocks[offset : offset + len(hashes)]
            hashes += (
                block if size - offset >= 8 else block & (1 << 8 * (size - offset)) - 1
            )
            hashes *= GOLDEN_RATIO
        return hashes

    def glance(self, starts: np.ndarray, length: int) -> np.ndarray:
        head, tail = (
            leading_bytes(self.data, starts + offset, length)
            for offset in (0, max(length - 8, 0))
        )
        return (head * GOLDEN_RATIO + tail) * GOLDEN_RATIO


@dataclass(frozen=True)
class ByteWindowSearch(RepeatSearch):
    """Search for duplicate byte windows, keeping each in its first document and marking it in all later ones."""

    window: int = 50
    gram: int = 22
    passes: int = 3

    def units(self, texts: TextBuffer) -> _ByteUnits:
        return _ByteUnits(texts)

    def ranks(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        return compute_suffix_ranks(data, starts, ends, buckets)

    def is_repeat(
        self, occurrences: np.ndarray, in_first_document: np.ndarray
    ) -> np.ndarray:
        return ~in_first_document


def remove_seen_bytes(
    docs: DataFrame, search: ByteWindowSearch = ByteWindowSearch()
) -> DataFrame:
    """Remove byte spans that already appear in an earlier document.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, exclusive ``end``) and
    the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with a smaller id.
    Windows are matched against the original input and never cross document boundaries. A span may end inside a
    multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, text shorter than a window is unchanged, and there is no length limit. Rows are
    deduplicated by ``doc_id``, keeping the text that sorts first. Rows with a null id are dropped, and empty input
    produces empty output.
    """
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return search.marked(prepare_documents(docs)).mapInArrow(
        partial(_remove_marked_bytes, search=search), schema
    )


def _remove_marked_bytes(
    batches: Iterator[pa.RecordBatch], search: ByteWindowSearch
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = to_text_buffer(batch["text"])
        text_idx, starts, ends = search.covered(batch["marks"], _ByteUnits(texts))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.ends - texts.starts,
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(text_idx, np.arange(len(batch) + 1)), spans
                ),
                "kept": remove_spans(
                    texts,
                    text_idx,
                    texts.starts[text_idx] + starts,
                    texts.starts[text_idx] + ends,
                ),
            }
        )
