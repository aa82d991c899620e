"""Word shingles and their circulant MinHash signatures (Li and Li, 2022).

An initial permutation maps shingles to positions in a fixed-size space. Circular shifts of a second permutation
produce the signature coordinates, so a shingle's values for all coordinates are contiguous in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from patronage.llm.texts import (
    hash_ngrams,
    to_text_buffer,
    run_starts,
    mix64,
    rebatch_by_bytes,
    hash_spans,
)

_SHINGLES_PER_CHUNK = 256


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``size``-word shingles. A shorter text has one shingle, or none if it is blank."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def hash_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield one array per text with a 64-bit hash of each shingle in its ``shingle_set``."""
    texts = to_text_buffer(pc.ascii_lower(column))
    starts, ends, bounds = texts.words()
    word_hashes = hash_spans(texts.data, starts, ends)
    ngram_hashes = hash_ngrams(word_hashes, size)
    for start, end in pairwise(bounds.tolist()):
        if end - start < size:
            yield hash_ngrams(word_hashes[start:end], end - start)[:1]
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - size + 1])
            yield sorted_hashes[run_starts(sorted_hashes)]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length ``bands * rows`` over a space of ``2 ** space_bits`` positions.

    With the defaults, the probability that two sets share no band is about 3e-6 at Jaccard similarity 0.8 and 2e-9
    at 0.85. The two permutations are broadcast and together use eight bytes per position.
    """

    bands: int = 42
    rows: int = 6
    space_bits: int = 20
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial and circulant permutations, the latter with wrap-around padding."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(1 << self.space_bits).astype(np.int32) for _ in range(2)
        )
        return initial_perm, np.pad(
            circulant_perm, (0, self.bands * self.rows - 1), mode="wrap"
        )

    def signatures(
        self,
        shingle_sets: list[np.ndarray],
        initial_perm: np.ndarray,
        circulant_perm: np.ndarray,
    ) -> np.ndarray:
        """Return a signature matrix with one row per set of shingle hashes."""
        shifts = sliding_window_view(circulant_perm, self.bands * self.rows)
        min_hashes = np.full(
            (len(shingle_sets), self.bands * self.rows), len(initial_perm), np.int32
        )
        for signature, hashes in zip(min_hashes, shingle_sets, strict=True):
            positions = initial_perm[hashes >> 64 - self.space_bits]
            for start in range(0, len(positions), _SHINGLES_PER_CHUNK):
                np.minimum(
                    signature,
                    shifts[positions[start : start + _SHINGLES_PER_CHUNK]].min(axis=0),
                    out=signature,
                )
        return min_hashes

    def band_buckets(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the LSH ``buckets`` (one hash per signature band) for each document."""
        permutations = docs.sparkSession.sparkContext.broadcast(self.permutations())

        def compute_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                shingle_sets = list(hash_shingles(batch["text"], shingle_words))
                bands = (
                    self.signatures(shingle_sets, *permutations.value)
                    .reshape(-1, self.rows)
                    .astype(np.uint64)
                )
                keys = np.tile(
                    np.arange(self.bands, dtype=np.uint64), len(shingle_sets)
                )
                for coordinate in bands.T:
                    keys = mix64(keys) + coordinate
                buckets = pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * self.bands, keys.view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": [*map(len, shingle_sets)],
                        "buckets": buckets,
                    }
                )

        return docs.select("doc_id", "text").mapInArrow(
            compute_buckets, "doc_id long, n_shingles long, buckets array<long>"
        )
