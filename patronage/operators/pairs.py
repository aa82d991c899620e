"""Count pairwise co-occurrences in sets of integer item ids without generating a row per occurrence."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate number of pairs a task generates per chunk. Partial counts are flushed at four times this size.
MAX_PAIRS_PER_CHUNK = 1 << 22

_PAIR_COUNTS_SCHEMA = "number int, partners array<int>, counts array<long>"


def count_cooccurrences(
    itemsets_df: DataFrame, at_once: int = MAX_PAIRS_PER_CHUNK
) -> DataFrame:
    """For each item ``number``, return its co-occurring ``partners``, their ``counts`` and its ``total`` set count.

    Each row's ``numbers`` must be distinct, ascending and non-negative. Partners are sorted by descending count, then
    by item id. Each task pre-aggregates its own partition and shuffles one list of partial counts per item.
    """
    partial_counts_df = itemsets_df.select("numbers").mapInArrow(
        partial(_compute_partial_counts, at_once=at_once), _PAIR_COUNTS_SCHEMA
    )
    return (
        partial_counts_df.repartition("number")
        .sortWithinPartitions("number")
        .mapInArrow(_merge_partial_counts, f"{_PAIR_COUNTS_SCHEMA}, total long")
    )


def _generate_packed_pairs(
    itemsets: pa.ListArray, at_once: int
) -> Iterator[np.ndarray]:
    """Pair each item with itself and all later items in its set, packed into the high and low 32 bits of an int64."""
    item_ids = itemsets.flatten().to_numpy().astype(np.int64)
    sizes = itemsets.value_lengths().to_numpy()
    pairs_per_item = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(item_ids))
    pair_offsets = np.cumsum(pairs_per_item) - pairs_per_item
    for start, end in pairwise(_find_run_boundaries(pair_offsets // at_once)):
        chunk = slice(start, end)
        partner_indices = np.repeat(
            np.arange(start, end) - pair_offsets[chunk], pairs_per_item[chunk]
        )
        partner_indices += np.arange(
            pair_offsets[start], pair_offsets[start] + len(partner_indices)
        )
        yield np.repeat(item_ids[chunk] << 32, pairs_per_item[chunk]) | item_ids[
            partner_indices
        ]


def _count_pairs_in_chunks(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer = []
    for pairs in (
        pairs
        for batch in batches
        for pairs in _generate_packed_pairs(batch["numbers"], at_once)
    ):
        buffer.append(pairs)
        if sum(map(len, buffer)) >= at_once:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    pairs = counts = empty = np.empty(0, np.int64)
    for new_pairs, new_counts in _count_pairs_in_chunks(batches, at_once):
        pairs, counts = _sum_counts_by_pair(
            np.append(pairs, new_pairs), np.append(counts, new_counts)
        )
        if len(pairs) >= 4 * at_once:
            yield from _emit_symmetric_counts(pairs, counts)
            pairs = counts = empty
    yield from _emit_symmetric_counts(pairs, counts)


def _emit_symmetric_counts(
    pairs: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield _to_adjacency_batch(pairs, counts)
    swapped_pairs = pairs << 32 | pairs >> 32
    order = np.argsort(swapped_pairs)
    order = order[(swapped_pairs != pairs)[order]]
    yield _to_adjacency_batch(swapped_pairs[order], counts[order])


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts sorted by item id. The last item in a batch may continue in the next batch."""
    pairs = counts = np.empty(0, np.int64)
    for batch in batches:
        shifted_ids = batch["number"].to_numpy().astype(np.int64) << 32
        partners = batch["partners"].flatten().to_numpy()
        sizes = batch["partners"].value_lengths().to_numpy()
        pairs = np.append(pairs, np.repeat(shifted_ids, sizes) | partners)
        pairs, counts = _sum_counts_by_pair(
            pairs, np.append(counts, batch["counts"].flatten().to_numpy())
        )
        carryover_start = np.searchsorted(pairs, shifted_ids[-1])
        yield _build_ranked_batch(pairs[:carryover_start], counts[:carryover_start])
        pairs = pairs[carryover_start:]
        counts = counts[carryover_start:]
    yield _build_ranked_batch(pairs, counts)


def _build_ranked_batch(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    is_self_pair = pairs >> 32 == pairs & 0xFFFFFFFF
    order = np.lexsort((-counts, pairs >> 32))
    order = order[~is_self_pair[order]]
    batch = _to_adjacency_batch(pairs[order], counts[order])
    self_pair_indices = np.searchsorted(
        pairs[is_self_pair] >> 32, batch["number"].to_numpy()
    )
    return batch.append_column(
        "total", pa.array(counts[is_self_pair][self_pair_indices])
    )


def _sum_counts_by_pair(
    pairs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # The pairs arrive in sorted runs, so the stable sort only has to merge them.
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    run_starts = _find_run_boundaries(pairs)[:-1]
    return pairs[run_starts], np.add.reduceat(counts[order], run_starts)


def _to_adjacency_batch(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    item_ids = (pairs >> 32).astype(np.int32)
    offsets = _find_run_boundaries(item_ids)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (pairs.astype(np.int32), counts)
    ]
    return pa.record_batch(
        [item_ids[offsets[:-1]], *list_arrays], names=["number", "partners", "counts"]
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.append(
        np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)]),
        len(values),
    )
