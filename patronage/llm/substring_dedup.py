"""Word-level substring deduplication using super-k-mer partitioning.

Consecutive word windows that share a minimiser form a super-k-mer, which is shuffled as a single string to the
minimiser's bucket. Sorting each bucket's windows by their words gives exact occurrence counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.frames import prepare_documents
from patronage.llm.repeats import RepeatSearch, remove_spans
from patronage.llm.texts import (
    GOLDEN_RATIO,
    TextBuffer,
    extract_spans,
    hash_ngrams,
    to_text_buffer,
    leading_bytes,
    rebatch_by_bytes,
    hash_spans,
)


class _WordUnits:
    def __init__(self, texts: TextBuffer):
        self.data = texts.data
        self.starts, self.ends, bounds = texts.words()
        self.firsts, self.lasts = bounds[:-1], bounds[1:]

    def spans(
        self, unit_starts: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[unit_starts], self.ends[unit_starts + lengths - 1]

    def grams(self, start: int, stop: int, size: int) -> np.ndarray:
        word_slice = slice(start, stop + size - 1)
        return hash_ngrams(
            hash_spans(self.data, self.starts[word_slice], self.ends[word_slice]), size
        )[: stop - start]

    def glance(self, unit_starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(unit_starts), np.uint64)
        for offset in np.linspace(0, length - 1, 4, dtype=int):
            starts, ends = self.spans(unit_starts + offset, 1)
            hashes = (
                hashes + leading_bytes(self.data, starts, ends - starts)
            ) * GOLDEN_RATIO
        return hashes


@dataclass(frozen=True)
class WordWindowSearch(RepeatSearch):
    """Word-level search that marks every occurrence of a duplicate window for removal, including the first."""

    window: int = 35
    gram: int = 5
    passes: int = 2

    def prepare(self, column: pa.Array) -> TextBuffer:
        return to_text_buffer(pc.binary_join(pc.ascii_split_whitespace(column), " "))

    def units(self, texts: TextBuffer) -> _WordUnits:
        return _WordUnits(texts)

    def ranks(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        return (
            pc.rank(extract_spans(data, starts, ends), tiebreaker="min")
            .to_numpy()
            .astype(np.int64)
            - 1
        )

    def is_repeat(
        self, occurrences: np.ndarray, in_first_document: np.ndarray
    ) -> np.ndarray:
        return occurrences > 1


def remove_repeated_passages(
    docs: DataFrame, search: WordWindowSearch = WordWindowSearch()
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``.

    A word and its trailing whitespace are removed if it lies in a window that also occurs elsewhere, including in
    the same document. Windows are compared on the original input, ignoring differences in whitespace between words.

    Null text is treated as empty, texts shorter than a window are unchanged, and there is no length limit. Rows are
    deduplicated by ``doc_id``, keeping the text that sorts first. Rows with a null ID are dropped, and an empty
    input returns no rows.
    """
    schema = "doc_id long, n_words long, n_removed long, text binary"
    deduplicated = search.marked(prepare_documents(docs)).mapInArrow(
        partial(_remove_marked_words, search=search), schema
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _remove_marked_words(
    batches: Iterator[pa.RecordBatch], search: WordWindowSearch
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = to_text_buffer(batch["text"])
        words = _WordUnits(texts)
        text_indices, starts, ends = search.covered(batch["marks"], words)
        byte_offsets = np.append(words.starts, len(texts.data))
        word_offsets = words.firsts[text_indices]
        remaining_text = remove_spans(
            texts,
            text_indices,
            byte_offsets[starts + word_offsets],
            np.minimum(byte_offsets[ends + word_offsets], texts.ends[text_indices]),
        )
        n_removed = np.bincount(text_indices, ends - starts, len(batch)).astype(
            np.int64
        )
        counts = {"n_words": words.lasts - words.firsts, "n_removed": n_removed}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **counts, "text": remaining_text}
        )
