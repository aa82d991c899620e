"""A BM25 inverted index for batched threshold queries using block-max WAND (Ding and Suel, 2011).

Blocks are fixed ranges of entry ids, so summing the block maxima of a query's terms gives an upper bound per block.
Blocks whose bound is below the threshold are skipped. In the remaining blocks, cursors advance from pivot to pivot,
where a pivot is the first entry at which the cumulative sum of the cursors' maxima reaches the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from patronage.llm.texts import group_ids_from_counts, concat_ranges, run_starts

# An entry's score against its own words; rounding up can make it slightly higher. Integer scores keep bounds exact.
FULL_SCORE = 1 << 14

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_BLOCK_SIZE = 4
_CELLS_PER_CHUNK = 1 << 17


def count_terms(words: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """Count term frequencies from word hashes and entry lengths, as sorted ``term``, ``entry``, ``times`` rows."""
    pairs = pd.DataFrame({"term": words, "entry": group_ids_from_counts(lengths)})
    return pairs.groupby(["term", "entry"]).size().reset_index(name="times")


class InvertedIndex:
    """Posting lists for a subset of a collection's entries.

    ``doc_frequencies``, ``size`` and ``mean_length`` are statistics of the full collection.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        doc_frequencies: pd.Series,
        size: int,
        mean_length: float,
    ):
        postings = count_terms(words, lengths)
        term_ids, self.terms = pd.factorize(postings["term"])
        self.entries = postings["entry"].to_numpy()
        term_freq = postings["times"].to_numpy()
        doc_freq = doc_frequencies[self.terms].to_numpy()[term_ids]
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * lengths[self.entries] / mean_length
        )
        weights = (
            np.log1p((size - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * (_SATURATION + 1)
            / (term_freq + length_norm)
        )
        self.impacts = np.ceil(
            FULL_SCORE * weights / np.bincount(self.entries, weights)[self.entries]
        )

        # A run is the postings of one term in one block.
        self.blocks = -(-len(lengths) // _BLOCK_SIZE)
        run_keys = term_ids * self.blocks + self.entries // _BLOCK_SIZE
        starts = run_starts(run_keys)
        self.runs = pd.Index(run_keys[starts])
        self.run_bounds = np.append(starts, len(run_keys))
        self.maxima = np.maximum.reduceat(self.impacts, starts)
        run_terms, self.run_blocks = np.divmod(run_keys[starts], self.blocks)
        self.term_bounds = np.searchsorted(run_terms, np.arange(len(self.terms) + 1))

        # Wide terms occur in many blocks. Store their maxima densely so a matrix product can sum them.
        is_wide_term = np.diff(self.term_bounds) > self.blocks // 8 + 1
        self.wide_row = np.where(is_wide_term, np.cumsum(is_wide_term) - 1, -1)
        self.wide_maxima = np.zeros((is_wide_term.sum(), self.blocks), np.float32)
        is_wide_run = is_wide_term[run_terms]
        self.wide_maxima[
            self.wide_row[run_terms[is_wide_run]], self.run_blocks[is_wide_run]
        ] = self.maxima[is_wide_run]

    def search(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple]:
        """Yield every ``(query, entry, score)`` whose score is at least ``threshold``, which must be positive.

        Scores are normalised by the entry's score against itself.
        Query ``i`` is the set of the ``lengths[i]`` words beginning at ``starts[i]``.
        """
        term_ids = self.terms.get_indexer(words)
        vocab_size = len(self.terms)
        chunk_size = _CELLS_PER_CHUNK // max(self.wide_maxima.shape) + 1
        for offset in range(0, len(starts), chunk_size):
            query_lengths = lengths[offset : offset + chunk_size]
            terms = term_ids[
                concat_ranges(starts[offset : offset + chunk_size], query_lengths)
            ]
            query_term_keys = np.sort(
                (group_ids_from_counts(query_lengths) * vocab_size + terms).compress(
                    terms >= 0
                )
            )
            queries, terms = np.divmod(
                query_term_keys[run_starts(query_term_keys)], vocab_size
            )
            candidates = np.nonzero(
                self._block_bounds(queries, terms, len(query_lengths))
                >= threshold * FULL_SCORE
            )
            for query, entry, score in self._wand(
                queries, terms, *candidates, threshold * FULL_SCORE
            ):
                yield offset + query, entry, min(score / FULL_SCORE, 1.0)

    def _block_bounds(
        self, queries: np.ndarray, terms: np.ndarray, num_queries: int
    ) -> np.ndarray:
        is_wide = self.wide_row[terms] >= 0
        query_matrix = np.zeros((num_queries, len(self.wide_maxima)), np.float32)
        query_matrix[queries[is_wide], self.wide_row[terms[is_wide]]] = 1
        queries = queries[~is_wide]
        terms = terms[~is_wide]
        run_counts = self.term_bounds[terms + 1] - self.term_bounds[terms]
        runs = concat_ranges(self.term_bounds[terms], run_counts)
        cells = np.repeat(queries * self.blocks, run_counts) + self.run_blocks[runs]
        return query_matrix @ self.wide_maxima + np.bincount(
            cells, self.maxima[runs], num_queries * self.blocks
        ).reshape(num_queries, -1)

    def _wand(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        candidate_queries: np.ndarray,
        candidate_blocks: np.ndarray,
        min_score: float,
    ) -> Iterator[tuple]:
        """Run one WAND scan per candidate (query, block) pair, in lockstep, with a cursor per query term in the block."""
        starts, ends = (
            np.searchsorted(queries, candidate_queries, side)
            for side in ("left", "right")
        )
        scan_ids = group_ids_from_counts(ends - starts)
        num_scans = len(candidate_queries)
        runs = self.runs.get_indexer(
            terms[concat_ranges(starts, ends - starts)] * self.blocks
            + candidate_blocks[scan_ids]
        )
        scan_ids = scan_ids[runs >= 0]
        runs = runs[runs >= 0]
        cursors = self.run_bounds[runs]
        while len(scan_ids):
            bounds = np.bincount(
                scan_ids * _BLOCK_SIZE + self.entries[cursors] % _BLOCK_SIZE,
                self.maxima[runs],
                num_scans * _BLOCK_SIZE,
            )
            pivots = (
                bounds.reshape(num_scans, _BLOCK_SIZE).cumsum(axis=1) < min_score
            ).sum(axis=1)
            scan_ids, runs, cursors = self._skip(scan_ids, runs, cursors, pivots)
            on_pivot = self.entries[cursors] % _BLOCK_SIZE == pivots[scan_ids]
            scores = np.bincount(scan_ids, self.impacts[cursors] * on_pivot, num_scans)
            hits = np.flatnonzero(scores >= min_score)
            yield from zip(
                candidate_queries[hits],
                candidate_blocks[hits] * _BLOCK_SIZE + pivots[hits],
                scores[hits],
                strict=True,
            )
            scan_ids, runs, cursors = self._skip(scan_ids, runs, cursors, pivots + 1)

    def _skip(
        self,
        scan_ids: np.ndarray,
        runs: np.ndarray,
        cursors: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Advance cursors to the first posting at or after their scan's target in the block, dropping exhausted ones."""
        active = np.flatnonzero(
            self.entries[self.run_bounds[runs + 1] - 1] % _BLOCK_SIZE
            >= targets[scan_ids]
        )
        scan_ids = scan_ids[active]
        runs = runs[active]
        cursors = cursors[active]
        lagging = np.arange(len(cursors))
        while len(
            lagging := lagging[
                self.entries[cursors[lagging]] % _BLOCK_SIZE
                < targets[scan_ids[lagging]]
            ]
        ):
            cursors[lagging] += 1
        return scan_ids, runs, cursors
