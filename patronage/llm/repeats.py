"""Minimiser-based detection of duplicate text windows, shared by word-level and byte-level deduplication.

A window's minimiser is its n-gram with the smallest hash, so identical windows have the same minimiser at the same
offset. Consecutive windows that share a minimiser are packed into one piece (a super-k-mer) and shuffled to that
minimiser's bucket. Each bucket is sorted, first by piece and then by window, and duplicates are marked per document.

Pieces overlap, so their total size is several times that of the input, and most contain no duplicates. They are
therefore prefiltered by shuffling only a sketch: hashes of the minimiser and of its two half-window flanks. Every
window fully contains one flank, so a piece is shuffled only if it shares its minimiser and a flank with another.

A minimiser shared by few pieces is assigned a route (the ``venue`` column) derived from one of their documents. The
pieces of a copied passage and its original thus share a route and are shuffled as two passages, without overlaps.

Three measures prevent task skew, even for a passage that occurs in a third of all documents. Identical pieces are
merged before the shuffle. Very common n-grams are chosen last, so windows around the passage are partitioned by their
other words. A bucket that still exceeds a batch is sorted in parts, whose distinct windows are then reshuffled.
"""

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import (
    serialise_blocks,
    deserialise_records,
    map_bins,
    coalesce_batches,
    packed,
    unpacked,
    iter_bin_batches,
)
from patronage.llm.frames import collect_most_frequent, checkpoint_to_storage
from patronage.llm.texts import (
    GOLDEN_RATIO,
    TextBuffer,
    extract_spans,
    to_text_buffer,
    group_ids_from_counts,
    slice_by_size,
    concat_ranges,
    run_starts,
    mix64,
    rebatch_by_bytes,
    hash_spans,
)
from patronage.operators.joins import union_by_name

# A record represents ``windows`` consecutive windows of a document, starting at ``place``. A piece holds their
# ``text``, with the minimiser ``key`` at ``offset``. A mark has no text: its windows are duplicates or, if ``offset``
# is nonzero, are duplicates if and only if the windows ``offset`` units earlier in the same document are.
# A passage holds the text of several pieces, with its route as ``key`` and a null ``offset``.
_RECORD_FIELDS = "doc_id array<long>, place array<int>, windows array<int>, offset array<int>, text array<binary>"
_SENT = f"bin long, key array<long>, {_RECORD_FIELDS}"
_JUDGED = f"bin long, {_RECORD_FIELDS}"

# A sketch uses 32 bits for the minimiser and 16 for each flank.
_SKETCH_FIELDS = {
    "sketch": np.int64,
    "doc_id": np.int64,
    "place": np.int32,
    "windows": np.int16,
}
_SKETCH_SCHEMA = ", ".join(
    ["bin long", *(f"{name} array<binary>" for name in _SKETCH_FIELDS)]
)
_ROUTE_SCHEMA = "bin long, doc_id array<long>, place array<int>, windows array<short>, venue array<int>"
_LEFT_SIDE, _RIGHT_SIDE = 0xFFFF0000, 0xFFFF
# Sentinel that replaces a sketch already known to have a duplicate.
_SHARED_ROUTE = 0
# A minimiser with at least this many pieces is a hot key and gets no route. Its pieces are merged before the shuffle
# and partitioned by minimiser.
_CROWD, _NO_VENUE = 16, 0
# A long document provides one route ID per this many units.
_ROUTE_UNITS = 1 << 15

# A bin receives the records for about one batch of text. Bins with more than this many batches are read in parts.
_MAX_BATCHES = 8

# Minimisers are computed in chunks small enough to fit in the CPU cache and to use 16-bit positions.
_STRETCH, _STRETCHES_AT_ONCE = 1 << 15, 16
# Common n-grams affect only partitioning, never the result, so estimating them from a sample is sufficient.
_SAMPLED_SHARE, _LEAST_SAMPLED_COUNT = 1 / 128, 4
_MAX_COMMON_GRAMS = 1 << 18


class TextUnits(Protocol):
    """The words or bytes of a batch of texts, indexed consecutively. Text ``i`` spans ``firsts[i]:lasts[i]``."""

    firsts: np.ndarray
    lasts: np.ndarray

    def spans(
        self, unit_starts: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end buffer offsets of each run of units."""

    def grams(self, start: int, stop: int, size: int) -> np.ndarray:
        """Hash the ``size``-unit n-gram at each position in a range. The high bits are the best distributed."""

    def glance(self, unit_starts: np.ndarray, length: int) -> np.ndarray:
        """Cheaply hash each run of ``length`` units, possibly by sampling. The high bits are the best distributed."""


class _MinimiserRuns(NamedTuple):
    """Runs of windows sharing a minimiser: text index, first unit, window count, minimiser hash and offset."""

    text: np.ndarray
    begins: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Base class for finding duplicate windows of ``window`` units using minimisers of ``gram`` units.

    Buckets are processed in ``passes`` passes, each of which reads the texts and shuffles its share of the
    pieces; more passes use less disk. The pass count is scaled down by the fraction of pieces that need
    shuffling. A task sorts about ``slab_bytes`` of pieces at a time.
    """

    window: int
    gram: int
    passes: int
    slab_bytes: int = 1 << 22

    def prepare(self, column: pa.Array) -> TextBuffer:
        """Normalise the texts so that equal windows are byte-identical."""
        return to_text_buffer(column)

    @abstractmethod
    def units(self, texts: TextBuffer) -> TextUnits:
        """Tokenise the texts into the units that make up a window."""

    @abstractmethod
    def ranks(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Return each span's zero-based sort rank, using the minimum for ties. Equal spans must share a bucket."""

    @abstractmethod
    def is_repeat(
        self, occurrences: np.ndarray, in_first_document: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the window occurrences to remove."""

    def marked(self, docs: DataFrame) -> DataFrame:
        """Add the ``marks`` column read by ``covered`` to the documents (unique ``doc_id``, ``text``)."""
        if not 0 < self.gram <= self.window < _STRETCH:
            raise ValueError(
                f"A window must be shorter than {_STRETCH} units and hold its gram."
            )
        spark = docs.sparkSession
        common = spark.sparkContext.broadcast(self._common_grams(docs))
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        # Each task writes one block per bin, so tying bins to shuffle partitions would make the block count quadratic.
        bins = max(
            text_bytes // self.slab_bytes, 4 * spark.sparkContext.defaultParallelism
        )
        passages, shuffle_fraction = self._shared_passages(docs, common, bins)
        passes = max(math.ceil(self.passes * shuffle_fraction), 1)
        # A deterministic order ensures that a retried task merges the same pieces as the failed attempt.
        sorted_docs = docs.join(passages, "doc_id").sortWithinPartitions("doc_id")
        marks = []
        for pass_index in range(passes):
            pieces = sorted_docs.mapInArrow(
                partial(
                    self._send, common=common, turn=pass_index, passes=passes, bins=bins
                ),
                _SENT,
            )
            for attempt in count():
                receive = partial(
                    self._receive, common=common, bins=bins, attempt=attempt
                )
                results = checkpoint_to_storage(map_bins(pieces, receive, _JUDGED))
                marks.append(results.filter(F.col("text").isNull()).drop("text"))
                pending = results.filter(F.col("text").isNotNull())
                if pending.count() == 0:
                    break
                pieces = pending.mapInArrow(
                    partial(self._resend, bins=bins * self.window << attempt), _SENT
                )
        return docs.join(
            self._per_document(union_by_name(marks), "marks"), "doc_id", "left"
        )

    def covered(
        self, marks: pa.ListArray, units: TextUnits
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the maximal unit ranges covered by duplicate windows: text index, and start and end in that text."""
        # Pad each text with one unused position so that runs cannot merge across texts.
        text_starts = units.firsts + np.arange(len(marks))
        mark_counts = marks.value_lengths().fill_null(0).to_numpy() // 3
        positions, window_counts, offsets = marks.flatten().to_numpy().reshape(-1, 3).T
        positions = positions + np.repeat(text_starts, mark_counts)
        is_duplicate = np.zeros(units.lasts[-1] + len(marks), bool)
        is_direct = offsets == 0
        is_duplicate[concat_ranges(positions[is_direct], window_counts[is_direct])] = (
            True
        )
        if not is_direct.all():
            parents = np.arange(len(is_duplicate), dtype=np.int32)
            indirect = concat_ranges(positions[~is_direct], window_counts[~is_direct])
            parents[indirect] = concat_ranges(
                (positions - offsets)[~is_direct], window_counts[~is_direct]
            )
            while not np.array_equal(
                parents[indirect], ancestors := parents[parents[indirect]]
            ):
                parents[indirect] = ancestors
            is_duplicate[indirect] = is_duplicate[ancestors]
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[0::2]
        ends = edges[1::2] + self.window - 1
        mergeable = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, mergeable + 1)
        ends = np.delete(ends, mergeable)
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        return (
            text_indices,
            starts - text_starts[text_indices],
            ends - text_starts[text_indices],
        )

    def _common_grams(self, docs: DataFrame) -> np.ndarray:
        def iter_gram_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                units = self.units(to_text_buffer(batch["text"]))
                for start, stop in zip(
                    units.firsts, units.lasts - self.gram + 1, strict=True
                ):
                    if start < stop:
                        yield pa.record_batch(
                            {"gram": units.grams(start, stop, self.gram).view(np.int64)}
                        )

        gram_counts = (
            docs.sample(_SAMPLED_SHARE, seed=0)
            .mapInArrow(iter_gram_hashes, "gram long")
            .groupBy("gram")
            .count()
        )
        top_grams = collect_most_frequent(
            checkpoint_to_storage(
                gram_counts.filter(F.col("count") >= _LEAST_SAMPLED_COUNT)
            ),
            "gram",
            _MAX_COMMON_GRAMS,
        )
        table = np.zeros(8 << len(top_grams).bit_length(), bool)
        table[_hash_slots(top_grams["gram"].to_numpy().view(np.uint64), table)] = True
        return table

    def _shared_passages(
        self, docs: DataFrame, common: Broadcast, bins: int
    ) -> tuple[DataFrame, float]:
        """Return the ``passages`` to shuffle per document, and their approximate size as a fraction of all pieces."""
        seen, sent = (docs.sparkSession.sparkContext.accumulator(0) for _ in range(2))
        send_sketches = partial(self._send_sketches, common=common, bins=bins)
        sketches = docs.sortWithinPartitions("doc_id").mapInArrow(
            send_sketches, _SKETCH_SCHEMA
        )
        # A deterministic order ensures that a retried task assigns the same routes as the failed attempt.
        sort_keys = [F.col(name)[0] for name in ("windows", "place", "doc_id")]
        candidates = map_bins(
            sketches,
            partial(self._sift, bins=bins, seen=seen, sent=sent),
            _ROUTE_SCHEMA,
            *sort_keys,
        )
        passages = checkpoint_to_storage(self._per_document(candidates, "passages"))
        overlap_units = (
            (passages.agg(F.sum(F.size("passages"))).first()[0] or 0)
            // 3
            * (self.window - 1)
        )
        return passages, min((sent.value + overlap_units) / max(seen.value, 1), 1)

    def _per_document(self, blocks: DataFrame, output_col: str) -> DataFrame:
        """Flatten the other fields of each document's records into one array. Blocks must be binned by ``doc_id``."""

        def collect_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records, _ in iter_bin_batches(batches, self.slab_bytes, sys.maxsize):
                doc_ids, *fields = (
                    field.to_numpy()
                    for field in _merge_adjacent_records(records).columns
                )
                starts = run_starts(doc_ids)
                bounds = np.append(starts, len(doc_ids)) * len(fields)
                values = np.column_stack(fields).ravel()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[starts],
                        output_col: pa.ListArray.from_arrays(bounds, values),
                    }
                )

        return map_bins(
            blocks, collect_records, f"doc_id long, {output_col} array<int>"
        )

    def _runs(self, units: TextUnits, common: np.ndarray) -> Iterator[_MinimiserRuns]:
        stops = np.maximum(units.lasts - self.window + 1, units.firsts)
        is_boundary = np.zeros(units.lasts[-1] + 1, bool)
        is_boundary[units.firsts] = is_boundary[stops] = True
        end = units.lasts[-1] - self.window + 1

        def find_chunk_runs(chunk_start: int) -> tuple[np.ndarray, ...]:
            """Return the start, window count, minimiser hash and minimiser offset of each run in a chunk."""
            chunk_end = min(chunk_start + _STRETCH, end)
            gram_hashes = units.grams(
                chunk_start, chunk_end + self.window - self.gram, self.gram
            )
            minimisers = _find_minimisers(
                gram_hashes, common, self.window - self.gram + 1
            )
            starts = np.flatnonzero(
                is_boundary[chunk_start:chunk_end]
                | np.append(True, minimisers[1:] != minimisers[:-1])
            )
            anchors = minimisers[starts].astype(np.int64) & 0xFFFF
            return (
                chunk_start + starts,
                np.diff(starts, append=chunk_end - chunk_start),
                gram_hashes[anchors],
                anchors - starts,
            )

        for chunk_starts in batched(
            range(units.firsts[0], end, _STRETCH), _STRETCHES_AT_ONCE
        ):
            starts, window_counts, gram_hashes, offsets = map(
                np.concatenate, zip(*map(find_chunk_runs, chunk_starts), strict=True)
            )
            text_indices = group_ids_from_counts(
                np.diff(np.searchsorted(starts, units.firsts), append=len(starts))
            )
            in_bounds = starts < stops[text_indices]
            yield _MinimiserRuns(
                *(
                    field[in_bounds]
                    for field in (
                        text_indices,
                        starts,
                        window_counts,
                        mix64(gram_hashes).view(np.int64),
                        offsets,
                    )
                )
            )

    def _sketches(
        self, batch: pa.RecordBatch, common: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        units = self.units(to_text_buffer(batch["text"]))
        doc_ids = batch["doc_id"].to_numpy()
        flank_size = (self.window - self.gram + 1) // 2

        def hash_flanks(flank_starts: np.ndarray) -> np.ndarray:
            """Hash each flank, including the nearest unit of the minimiser so that it is never empty."""
            return (units.glance(flank_starts, flank_size + 1) >> 48).view(np.int64)

        for text_indices, starts, window_counts, keys, offsets in self._runs(
            units, common
        ):
            # No window contains a flank that extends past its piece, so any part of the piece can be hashed instead.
            anchors = starts + offsets
            last_units = starts + window_counts + self.window - 2
            left = np.maximum(anchors - flank_size, starts)
            right = np.minimum(anchors + self.gram - 1, last_units - flank_size)
            sketches = keys << 32 | hash_flanks(left) << 16 | hash_flanks(right)
            positions = starts - units.firsts[text_indices]
            columns = [
                sketches,
                doc_ids[text_indices],
                positions.astype(np.int32),
                window_counts.astype(np.int16),
            ]
            yield pa.record_batch(columns, names=list(_SKETCH_FIELDS))

    def _send_sketches(
        self, batches: Iterator[pa.RecordBatch], common: Broadcast, bins: int
    ) -> Iterator[pa.RecordBatch]:
        """Bin sketches by minimiser. Identical sketches beyond the hot-key threshold are binned by document."""
        sketch_batches = (
            records
            for batch in rebatch_by_bytes(batches)
            for records in self._sketches(batch, common.value)
        )
        for records in coalesce_batches(sketch_batches, 4 * self.slab_bytes):
            sketches = records["sketch"].to_numpy().copy()
            (order, _), keys = _group_equal_values(sketches), sketches >> 32
            starts = run_starts(sketches[order])
            excess = np.diff(starts, append=len(order)) - _CROWD
            excess_indices = order[
                concat_ranges(starts[excess > 0] + _CROWD, excess[excess > 0])
            ]
            sketches[excess_indices], keys[excess_indices] = (
                _SHARED_ROUTE,
                records["doc_id"].to_numpy()[excess_indices],
            )
            yield serialise_blocks(
                packed(records.set_column(0, "sketch", pa.array(sketches)), keys, bins)
            )

    def _sift(
        self,
        batches: Iterator[pa.RecordBatch],
        bins: int,
        seen: Accumulator,
        sent: Accumulator,
    ) -> Iterator[pa.RecordBatch]:
        """Keep sketches with a matching flank and assign their routes. A bin read in parts cannot be filtered."""

        def iter_candidates() -> Iterator[pa.RecordBatch]:
            for records, is_whole_bin in iter_bin_batches(
                batches, self.slab_bytes, _MAX_BATCHES * self.slab_bytes
            ):
                records = deserialise_records(records, _SKETCH_FIELDS)
                candidates = (
                    records.filter(_has_matching_flank(records["sketch"].to_numpy()))
                    if is_whole_bin
                    else records
                )
                routes = (
                    _assign_routes(candidates)
                    if is_whole_bin
                    else np.full(len(candidates), _NO_VENUE, np.int32)
                )
                seen.add(
                    int(
                        records["windows"].to_numpy().sum()
                        + (self.window - 1) * len(records)
                    )
                )
                sent.add(
                    int(
                        candidates["windows"].to_numpy().sum()
                        + (self.window - 1) * np.sum(routes == _NO_VENUE)
                    )
                )
                yield candidates.drop_columns("sketch").append_column(
                    "venue", pa.array(routes)
                )

        for records in coalesce_batches(iter_candidates(), 4 * self.slab_bytes):
            yield packed(records, records["doc_id"].to_numpy(), bins)

    def _send(
        self,
        batches: Iterator[pa.RecordBatch],
        common: Broadcast,
        turn: int,
        passes: int,
        bins: int,
    ) -> Iterator[pa.RecordBatch]:
        candidates = (
            records
            for batch in rebatch_by_bytes(batches)
            for records in self._travellers(batch, common.value)
        )
        pass_batches = (
            records.filter(records["key"].to_numpy() % passes == turn)
            for records in candidates
        )
        for records in coalesce_batches(pass_batches, 4 * self.slab_bytes):
            passages = records.filter(records["offset"].is_null())
            records = pa.concat_batches(
                [passages, *self._merge_pieces(records.drop_null())]
            )
            yield packed(records, records["key"].to_numpy(), bins)

    def _resend(
        self, batches: Iterator[pa.RecordBatch], bins: int
    ) -> Iterator[pa.RecordBatch]:
        """Repartition the windows from split buckets by a hash of each window's full text."""
        for windows in rebatch_by_bytes(map(unpacked, batches), limit=self.slab_bytes):
            keys = hash_spans(*to_text_buffer(windows["text"])).view(np.int64)
            yield packed(windows.add_column(0, "key", pa.array(keys)), keys, bins)

    def _travellers(
        self, batch: pa.RecordBatch, common: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the shared passages of a batch of documents: intact if they have a route, otherwise as pieces."""
        texts = self.prepare(batch["text"])
        text_indices = group_ids_from_counts(
            batch["passages"].value_lengths().to_numpy() // 3
        )
        positions, window_counts, routes = (
            batch["passages"].flatten().to_numpy().astype(np.int64).reshape(-1, 3).T
        )
        units = self.units(texts)
        columns = (
            routes,
            batch["doc_id"].to_numpy()[text_indices],
            positions,
            window_counts,
        )
        starts, ends = units.spans(
            units.firsts[text_indices] + positions, window_counts + self.window - 1
        )
        for chunk in slice_by_size(ends - starts, self.slab_bytes):
            spans = extract_spans(texts.data, starts[chunk], ends[chunk])
            is_unrouted = routes[chunk] == _NO_VENUE
            passages = _build_record_batch(
                *(column[chunk] for column in columns), pa.nulls(len(spans)), spans
            )
            yield passages.filter(~is_unrouted)
            yield from self._pieces(passages.filter(is_unrouted), common)

    def _pieces(
        self, passages: pa.RecordBatch, common: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes([passages]):
            texts = to_text_buffer(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            units = self.units(texts)
            shifts = batch["place"].to_numpy() - units.firsts
            for text_indices, unit_starts, window_counts, keys, offsets in self._runs(
                units, common
            ):
                columns = (
                    keys,
                    doc_ids[text_indices],
                    unit_starts + shifts[text_indices],
                    window_counts,
                    offsets,
                )
                starts, ends = units.spans(unit_starts, window_counts + self.window - 1)
                for chunk in slice_by_size(ends - starts, self.slab_bytes):
                    yield _build_record_batch(
                        *(column[chunk] for column in columns),
                        extract_spans(texts.data, starts[chunk], ends[chunk]),
                    )

    def _receive(
        self,
        batches: Iterator[pa.RecordBatch],
        common: Broadcast,
        bins: int,
        attempt: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks of marks (null ``text``) and blocks of pending windows that need another shuffle."""
        # The size limit grows with each attempt, so even windows that fill a whole part are eventually compared.
        max_bytes = self.slab_bytes << attempt
        bin_batches = iter_bin_batches(batches, max_bytes, _MAX_BATCHES * max_bytes)
        results = (
            records
            for batch, is_whole_bin in bin_batches
            for records in self._judge(batch, common.value, is_whole_bin, max_bytes)
        )
        for records in coalesce_batches(results, 4 * self.slab_bytes):
            records, is_mark = records.drop_columns("key"), records["text"].is_null()
            marks = _merge_adjacent_records(
                records.drop_columns("text").filter(is_mark)
            )
            pending = records.drop_null()
            blocks = packed(marks, marks["doc_id"].to_numpy(), bins)
            yield blocks.append_column(
                "text", pa.nulls(len(blocks), pa.list_(pa.binary()))
            )
            yield packed(pending, pending["doc_id"].to_numpy(), bins)

    def _judge(
        self,
        batch: pa.RecordBatch,
        common: np.ndarray,
        is_whole_bin: bool,
        max_bytes: int,
    ) -> Iterator[pa.RecordBatch]:
        yield batch.filter(batch["text"].is_null())
        passages = batch.filter(batch["offset"].is_null())
        keys = hash_spans(*to_text_buffer(passages["text"])).view(np.int64)
        marks, passages = self._merge_pieces(
            passages.set_column(0, "key", pa.array(keys))
        )
        yield marks
        batch = pa.concat_batches([batch.drop_null(), *self._pieces(passages, common)])
        sorted_batch = batch.take(np.argsort(batch["key"].to_numpy()))
        for records, split_key in _iter_bucket_batches(
            rebatch_by_bytes([sorted_batch], limit=max_bytes), max_bytes
        ):
            marks, pieces = self._merge_pieces(records)
            yield marks
            buckets = _encode_bucket_keys(pieces)
            is_split = np.isin(pieces["key"].to_numpy(), split_key) | (not is_whole_bin)
            is_candidate = (np.bincount(buckets)[buckets] > 1) | is_split
            yield from self._merge_windows(
                pieces.filter(is_candidate), is_split[is_candidate]
            )

    def _merge_pieces(
        self, pieces: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Deduplicate pieces by text, returning the duplicate marks and the first occurrence of each piece."""
        buckets = _encode_bucket_keys(pieces)
        keep_mask = np.bincount(buckets)[buckets] == 1
        candidates = pieces.filter(~keep_mask)
        ranks = self.ranks(*to_text_buffer(candidates["text"]), buckets[~keep_mask])
        marks, is_first = self._mark(
            ranks,
            *(candidates[name].to_numpy() for name in ("doc_id", "place", "windows")),
        )
        keep_mask[np.flatnonzero(~keep_mask)[is_first]] = True
        return marks, pieces.filter(keep_mask)

    def _merge_windows(
        self, pieces: pa.RecordBatch, is_split: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield marks for duplicate windows and, for split buckets, the first occurrence of each distinct window."""
        texts = to_text_buffer(pieces["text"])
        window_counts = pieces["windows"].to_numpy()
        units = self.units(texts)
        piece_indices = group_ids_from_counts(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        starts, ends = units.spans(
            units.firsts[piece_indices] + window_offsets, self.window
        )
        buckets = (
            _encode_bucket_keys(pieces) * self.window + pieces["offset"].to_numpy()
        )[piece_indices] - window_offsets
        doc_ids = pieces["doc_id"].to_numpy()[piece_indices]
        positions = pieces["place"].to_numpy()[piece_indices] + window_offsets
        marks, is_first = self._mark(
            self.ranks(texts.data, starts, ends, buckets),
            doc_ids,
            positions,
            np.ones_like(window_offsets),
        )
        yield marks
        pending = np.flatnonzero(is_first & is_split[piece_indices])
        for chunk in slice_by_size(ends[pending] - starts[pending], self.slab_bytes):
            indices = pending[chunk]
            zeros = np.zeros_like(pending[chunk])
            yield _build_record_batch(
                zeros,
                doc_ids[indices],
                positions[indices],
                zeros + 1,
                zeros,
                extract_spans(texts.data, starts[indices], ends[indices]),
            )

    def _mark(
        self,
        ranks: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        window_counts: np.ndarray,
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return marks for spans of equal rank, merging adjacent ones, and a mask of the first span of each rank."""
        first_doc, first_position = np.full((2, len(ranks)), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, ranks, doc_ids)
        in_first_document = doc_ids == first_doc[ranks]
        np.minimum.at(
            first_position,
            ranks[in_first_document],
            positions[in_first_document].astype(np.int64),
        )
        offsets = positions - first_position[ranks]
        is_first = in_first_document & (offsets == 0)
        is_duplicate = self.is_repeat(np.bincount(ranks)[ranks], in_first_document)
        offsets[is_duplicate] = 0

        marked = np.flatnonzero(is_duplicate | ~is_first)
        doc_ids = doc_ids[marked]
        positions = positions[marked]
        window_counts = window_counts[marked]
        offsets = offsets[marked]
        run_heads = _find_run_heads(doc_ids, positions, window_counts, offsets)
        shuffle_keys = mix64(
            mix64(doc_ids[run_heads].view(np.uint64))
            + positions[run_heads].astype(np.uint64)
        ).view(np.int64)
        lengths = np.add.reduceat(window_counts, run_heads)
        null_texts = pa.nulls(len(run_heads), pa.binary())
        return (
            _build_record_batch(
                shuffle_keys,
                doc_ids[run_heads],
                positions[run_heads],
                lengths,
                offsets[run_heads],
                null_texts,
            ),
            is_first,
        )


def remove_spans(
    texts: TextBuffer, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove buffer spans from the texts. Spans must be sorted, each within the text given by ``text_indices``."""
    gaps = extract_spans(
        texts.data,
        np.sort(np.append(texts.starts, ends)),
        np.sort(np.append(starts, texts.ends)),
    )
    row_indices = np.arange(len(texts.starts) + 1)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, row_indices) + row_indices, gaps
        ),
        b"",
    )


def _hash_slots(gram_hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (gram_hashes >> 65 - len(table).bit_length()).view(np.int64)


def _find_minimisers(
    gram_hashes: np.ndarray, common: np.ndarray, width: int
) -> np.ndarray:
    """Return the leftmost minimum of each sliding window of ``width`` n-grams.

    Each result packs a 1-bit common n-gram flag, 15 hash bits and 16 position bits.
    """
    sort_keys = (gram_hashes >> 33).astype(np.uint32) & 0x7FFF0000
    sort_keys |= common.take(_hash_slots(gram_hashes, common)).astype(np.uint32) << 31
    sort_keys |= np.arange(len(gram_hashes), dtype=np.uint32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_width += step
    return sort_keys


def _has_matching_flank(sketches: np.ndarray) -> np.ndarray:
    """Return a mask of the sketches that match another on the minimiser and at least one flank."""
    has_match = sketches == _SHARED_ROUTE
    candidates = _find_duplicate_indices(sketches >> 32)
    for ignored_bits in (_LEFT_SIDE, _RIGHT_SIDE):
        has_match[
            candidates[_find_duplicate_indices(sketches[candidates] | ignored_bits)]
        ] = True
    return has_match


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once, with very rare false positives."""
    order, sizes = _group_equal_values(values)
    return order[np.repeat(sizes > 1, sizes)]


def _group_equal_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups equal values, and the group sizes. Very rare hash collisions merge groups."""
    # Sorting hashes with the index packed into the low bits is several times faster than argsort.
    index_bits = len(values).bit_length()
    sorted_keys = np.sort(
        values.view(np.uint64) * GOLDEN_RATIO >> index_bits << index_bits
        | np.arange(len(values), dtype=np.uint64)
    )
    return sorted_keys.view(np.int64) & (1 << index_bits) - 1, np.diff(
        run_starts(sorted_keys >> index_bits), append=len(values)
    )


def _assign_routes(candidates: pa.RecordBatch) -> np.ndarray:
    """Assign each sketch the smallest route ID among the documents with its minimiser. Hot keys get no route."""
    sketches, doc_ids, positions = (
        candidates[name].to_numpy() for name in ("sketch", "doc_id", "place")
    )
    route_ids = (
        mix64(
            doc_ids.view(np.uint64) * GOLDEN_RATIO
            + (positions // _ROUTE_UNITS).astype(np.uint64)
        )
        >> 33
    )
    (order, sizes), routes = _group_equal_values(sketches >> 32), np.empty(
        len(candidates), np.int32
    )
    min_route_ids = np.maximum(
        np.minimum.reduceat(route_ids[order], np.cumsum(sizes) - sizes), _NO_VENUE + 1
    )
    routes[order] = np.repeat(np.where(sizes < _CROWD, min_route_ids, _NO_VENUE), sizes)
    routes[sketches >> 32 == _SHARED_ROUTE] = _NO_VENUE
    return routes


def _merge_adjacent_records(records: pa.RecordBatch) -> pa.RecordBatch:
    """Group (``doc_id``, ``place``, ``windows``, label) records by document and merge adjacent ones by label."""
    doc_indices = (
        records["doc_id"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    order = np.argsort(doc_indices << 32 | records["place"].to_numpy())
    doc_ids, positions, window_counts, labels = (
        field.to_numpy()[order] for field in records.columns
    )
    run_heads = _find_run_heads(doc_ids, positions, window_counts, labels)
    columns = [
        doc_ids[run_heads],
        positions[run_heads],
        np.add.reduceat(window_counts, run_heads, dtype=np.int32),
        labels[run_heads],
    ]
    return pa.record_batch(columns, names=records.column_names)


def _find_run_heads(
    doc_ids: np.ndarray,
    positions: np.ndarray,
    window_counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the start index of each run of contiguous records with the same document and label."""
    continues_run = (
        (np.diff(doc_ids) == 0)
        & (np.diff(positions) == window_counts[:-1])
        & (np.diff(labels) == 0)
    )
    return np.flatnonzero(np.append(True, ~continues_run)[: len(positions)])


def _build_record_batch(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    window_counts: np.ndarray,
    offsets: ArrayLike,
    texts: pa.Array,
) -> pa.RecordBatch:
    columns = [
        keys,
        doc_ids,
        *(
            pc.cast(column, pa.int32())
            for column in (positions, window_counts, offsets)
        ),
        texts,
    ]
    return pa.record_batch(
        columns, names=["key", "doc_id", "place", "windows", "offset", "text"]
    )


def _encode_bucket_keys(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["key"].dictionary_encode().indices.to_numpy().astype(np.int64)


def _iter_bucket_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch key-sorted rows on key boundaries, yielding each batch with the key that had to be split, if any."""
    buffered, split_key = [], []
    for batch in coalesce_batches(batches, max_bytes):
        rows = pa.concat_batches([*buffered, batch])
        keys = rows["key"].to_numpy()
        boundary = np.searchsorted(keys, keys[-1])
        if boundary == 0 and buffered:
            boundary, split_key = len(keys), [keys[0]]
        yield rows[:boundary], split_key
        buffered = [rows[boundary:]] if boundary < len(keys) else []
    for rows in buffered:
        yield rows, split_key
