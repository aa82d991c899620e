"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all groups.

Multikey quicksort partitions the suffixes of each bucket up to a shallow depth. The remaining groups share long
prefixes, and each is sorted with a blind trie: inserting a suffix tests only the bits at which earlier suffixes
differ, and needs a full comparison with just one leaf.

Suffixes are read in seven-byte digits. The eighth byte of a digit stores the remaining length, capped at eight, so
that a suffix sorts before any longer suffix it is a prefix of, regardless of the bytes that follow.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from patronage.llm.texts import extract_spans, leading_bytes, run_starts

_DIGIT_BYTES = 7
_NO_DIFFERENCE = np.iinfo(np.int64).max


class _Suffixes(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def digits(self, suffix_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        ends = self.ends[suffix_ids]
        starts = np.minimum(self.starts[suffix_ids] + _DIGIT_BYTES * depths, ends)
        remaining = np.minimum(ends - starts, _DIGIT_BYTES + 1)
        return leading_bytes(
            self.data, starts, np.minimum(remaining, _DIGIT_BYTES)
        ).byteswap() | remaining.view(np.uint64)

    def bits(self, suffix_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self.digits(suffix_ids, bit_indices >> 6).view(np.int64)
            >> 63 - (bit_indices & 63)
            & 1
        )

    def first_differences(
        self, left_ids: np.ndarray, right_ids: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pair's first differing bit, searching from ``depths``, or ``_NO_DIFFERENCE``."""
        unequal = pc.not_equal(
            *(
                extract_spans(self.data, self.starts[ids], self.ends[ids])
                for ids in (left_ids, right_ids)
            )
        )
        bit_indices = np.full(len(left_ids), _NO_DIFFERENCE)
        active = np.flatnonzero(unequal)
        depths = depths[active]
        while len(active):
            digits = self.digits(left_ids[active], depths)
            diff_bits = digits ^ self.digits(right_ids[active], depths)
            differs = diff_bits != 0
            bit_indices[active[differs]] = 64 * depths[differs] + _count_leading_zeros(
                diff_bits[differs]
            )
            unresolved = ~differs & ~_is_last_digit(digits)
            active = active[unresolved]
            depths = depths[unresolved] + 1
        return bit_indices


def compute_suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = 2,
    max_trie_size: int = 16,
) -> np.ndarray:
    """Compute the inverse suffix array: for each suffix of a ``TextBuffer``, the number of smaller suffixes.

    Suffixes are truncated at ``ends`` and ordered by bucket, a small non-negative integer, and then by their bytes.
    Equal suffixes share a rank. Quicksort covers the first ``shallow_depth`` digits, and continues beyond that only
    for groups of more than ``max_trie_size`` suffixes.
    """
    suffixes = _Suffixes(data, starts, ends)
    sizes = np.bincount(buckets)
    ranks = (np.cumsum(sizes) - sizes)[buckets]
    depths = np.zeros(len(buckets), np.int64)
    deep_ids = _multikey_quicksort(
        suffixes, ranks, sizes[buckets], depths, shallow_depth, max_trie_size
    )
    if len(deep_ids):
        deep_ids = np.sort(ranks[deep_ids] << 32 | deep_ids) & 0xFFFFFFFF
        tries = _BlindTries(
            _Suffixes(data, starts[deep_ids], ends[deep_ids]),
            run_starts(ranks[deep_ids]),
            depths[deep_ids],
        )
        ranks[deep_ids] += tries.ranks()
    return ranks


def _multikey_quicksort(
    suffixes: _Suffixes,
    ranks: np.ndarray,
    sizes: np.ndarray,
    depths: np.ndarray,
    shallow_depth: int,
    max_trie_size: int,
) -> np.ndarray:
    """Refine ``ranks`` and ``depths`` in place and return the suffixes to sort by trie. Ranks serve as group ids."""
    rng = np.random.default_rng(0)
    pivots = np.empty(len(ranks), np.uint64)
    partition_sizes = np.zeros(3 * len(ranks), np.int64)
    # Buckets of size two skip quicksort because their trie needs only one comparison.
    active = np.flatnonzero(sizes > 2)
    deep_ids = [np.flatnonzero(sizes == 2)]
    sizes = sizes[active]
    while len(active):
        groups, depth = ranks[active], depths[active]
        digits = suffixes.digits(active, depth)
        # Sample a random pivot for each group, falling back to its last member if none is sampled.
        sampled = np.flatnonzero(rng.random(len(active), np.float32) * sizes < 1)
        pivots[groups] = digits
        pivots[groups[sampled]] = digits[sampled]
        pivot = pivots[groups]
        equal, greater = digits == pivot, digits > pivot
        offsets = 3 * groups
        partitions = offsets + equal + 2 * greater
        np.add.at(partition_sizes, partitions, 1)
        ranks[active] = (
            groups
            + (equal | greater) * partition_sizes[offsets]
            + greater * partition_sizes[offsets + 1]
        )
        depths[active] = depth = depth + equal
        sizes = partition_sizes[partitions]
        partition_sizes[partitions] = 0

        unsorted = (sizes > 1) & ~(equal & _is_last_digit(digits))
        use_trie = (depth >= shallow_depth) & (sizes <= max_trie_size)
        deep_ids.append(active.compress(unsorted & use_trie))
        remaining = np.flatnonzero(unsorted & ~use_trie)
        active = active[remaining]
        sizes = sizes[remaining]
    return np.concatenate(deep_ids)


class _BlindTries:
    """One binary Patricia trie per group of consecutive suffixes, with groups beginning at ``group_starts``.

    Given n suffixes, suffix i is leaf i. Inserting it creates internal node n + i, whose children are in slots 2i and
    2i + 1 of ``links``. The first suffix of a group creates no internal node, so its first slot stores the root.
    """

    def __init__(
        self, suffixes: _Suffixes, group_starts: np.ndarray, depths: np.ndarray
    ):
        self.suffixes = suffixes
        self.firsts = group_starts
        self.leaves = len(depths)
        self.links = np.zeros(2 * self.leaves, np.int64)
        self.links[2 * group_starts] = group_starts
        self.tested_bit = np.full(2 * self.leaves, _NO_DIFFERENCE)
        self.leaf_of = np.arange(self.leaves)
        sizes = np.diff(group_starts, append=self.leaves)
        for offset in range(1, sizes.max()):
            active_starts = group_starts[sizes > offset]
            self._add(active_starts + offset, 2 * active_starts, depths[active_starts])

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its trie: the number of suffixes to the left of its leaf."""
        levels, nodes = [], self.links[2 * self.firsts]
        while len(nodes := nodes[nodes >= self.leaves]):
            left, right = (
                self.links[2 * (nodes - self.leaves) + side] for side in (0, 1)
            )
            levels.append((nodes, left, right))
            nodes = np.concatenate([left, right])
        subtree_sizes = np.bincount(self.leaf_of, minlength=len(self.links))
        offsets = np.zeros_like(self.links)
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        for nodes, left, right in levels:
            offsets[left], offsets[right] = (
                offsets[nodes],
                offsets[nodes] + subtree_sizes[left],
            )
        return offsets[self.leaf_of]

    def _add(
        self, suffix_ids: np.ndarray, root_slots: np.ndarray, depths: np.ndarray
    ) -> None:
        nearest = self.links[
            self._descend(
                suffix_ids, root_slots, np.full(len(suffix_ids), _NO_DIFFERENCE)
            )
        ]
        split_bit = self.suffixes.first_differences(suffix_ids, nearest, depths)
        is_duplicate = split_bit == _NO_DIFFERENCE
        self.leaf_of[suffix_ids[is_duplicate]] = nearest[is_duplicate]
        suffix_ids = suffix_ids[~is_duplicate]
        split_bit = split_bit[~is_duplicate]
        slots = self._descend(suffix_ids, root_slots[~is_duplicate], split_bit)
        side = self.suffixes.bits(suffix_ids, split_bit)
        self.tested_bit[self.leaves + suffix_ids] = split_bit
        self.links[2 * suffix_ids + side], self.links[2 * suffix_ids + 1 - side] = (
            suffix_ids,
            self.links[slots],
        )
        self.links[slots] = self.leaves + suffix_ids

    def _descend(
        self, suffix_ids: np.ndarray, root_slots: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Return the slot of the first node on each suffix's path that does not test a bit before ``stop_bit``."""
        slots = root_slots.copy()
        active = np.arange(len(suffix_ids))
        while len(
            active := active[
                self.tested_bit[self.links[slots[active]]] < stop_bit[active]
            ]
        ):
            nodes = self.links[slots[active]]
            slots[active] = 2 * (nodes - self.leaves) + self.suffixes.bits(
                suffix_ids[active], self.tested_bit[nodes]
            )
        return slots


def _is_last_digit(digits: np.ndarray) -> np.ndarray:
    return digits & 0xFF <= _DIGIT_BYTES


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return 64 - np.bitwise_count(values)
