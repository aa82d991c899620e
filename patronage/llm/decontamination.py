"""Benchmark decontamination: find documents that contain benchmark items.

The items are indexed with BM25, and every passage of every document is run as a query against the index. Each item
that meets the score threshold is then verified by the word n-gram overlap of its question and answer with the text
around that passage. Case and punctuation are ignored throughout.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patronage.llm import bm25
from patronage.llm.frames import valid_utf8_text, checkpoint_to_storage, broadcast_model
from patronage.llm.texts import (
    normalise_texts,
    group_ids_from_counts,
    concat_ranges,
    rebatch_by_bytes,
    hash_spans,
)
from patronage.operators.joins import union_by_name

# Maximum number of words per index entry. Passages are twice this long and use it as their stride,
# so any occurrence of an entry is fully contained in one passage.
_ENTRY_WORDS = 64
_METRIC_FIELDS = dict.fromkeys(
    ("score", "question_overlap", "answer_overlap"), pa.float64()
)
_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.string(), **_METRIC_FIELDS}))


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    A passage must reach ``least_score``, as a fraction of the item's BM25 score against itself. The overlap of a part
    (question or answer) is the fraction of its words covered by n-grams of length ``run_words`` found in the document.
    Parts that reach ``least_overlap`` must have at least ``least_words`` covered words in total, so a generic answer
    alone is not a leak. Shorter items must match in full, and items shorter than one n-gram are too common to flag.
    """

    least_score: float = 0.4
    least_overlap: float = 0.5
    run_words: int = 5
    least_words: int = 10

    def words_needed(self, item_length: int) -> int:
        """Return the number of matching words required to flag an item of the given length."""
        return min(self.least_words, max(item_length, self.run_words))


def split_question_answer(items: DataFrame) -> DataFrame:
    """Return ``item_id``, ``question`` and ``answer`` by splitting off the last sentence of ``text`` as the answer."""
    question = F.regexp_extract("text", r"(?s)^(.*[.?!]\s+)\S", 1)
    has_answer = F.length(question) > 0
    answer = F.when(has_answer, F.substr("text", F.length(question) + 1)).alias(
        "answer"
    )
    return items.select(
        "item_id",
        F.when(has_answer, question).otherwise(F.col("text")).alias("question"),
        answer,
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` (as a string), ``score``, ``question_overlap`` and ``answer_overlap`` per leak.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns and is broadcast in shards of about ``shard_bytes``,
    with one pass over the documents per shard. Scores use global statistics, so sharding does not affect the result.

    Each row of ``docs`` is searched in full, even if its id is null or duplicated. Items are deduplicated. Null and
    empty texts match nothing, a question or answer with no words has a null overlap, and empty input returns no rows.
    """
    shard_results = (
        docs.select("doc_id", F.inline(leaks))
        for leaks in _build_shard_searches(items, rule, shard_bytes)
    )
    return union_by_name(shard_results)


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag and return the rest unchanged. The documents are not shuffled."""
    for shard_index, leaks in enumerate(
        _build_shard_searches(items, rule, shard_bytes)
    ):
        # Checkpoint between shards so that a task never holds more than one shard in memory.
        docs = (checkpoint_to_storage(docs) if shard_index else docs).where(
            F.size(leaks) == 0
        )
    return docs


class _BenchmarkItems:
    """Word hashes for a batch of benchmark items, and the index entries they are split into."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["item_id"].to_pylist()
        interleaved_order = np.arange(2 * len(rows)).reshape(2, -1).T.ravel()
        self.words, self.part_bounds = _hash_words(
            pa.concat_arrays([rows["question"], rows["answer"]]).take(interleaved_order)
        )
        item_lengths = np.diff(self.part_bounds[::2])
        entry_counts = -(-item_lengths // _ENTRY_WORDS)
        self.item_of = group_ids_from_counts(entry_counts)
        self.entry_lengths = (
            item_lengths[self.item_of] + concat_ranges(0, entry_counts)
        ) // entry_counts[self.item_of]

    def parts(self, item: int) -> list[list[int]]:
        return [
            self.words[start:end].tolist()
            for start, end in pairwise(self.part_bounds[2 * item : 2 * item + 3])
        ]


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = normalise_texts(column, digits=True)
    starts, ends, bounds = texts.words()
    return hash_spans(texts.data, starts, ends).view(np.int64), bounds


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "question"):
        items = _BenchmarkItems(batch)
        counts = bm25.count_terms(items.words, items.entry_lengths)
        entries = counts.pop("entry")
        counts["opens_entry"], counts["shard"] = (
            ~entries.duplicated(),
            batch["shard"].to_numpy()[items.item_of[entries]],
        )
        yield pa.record_batch(counts).replace_schema_metadata()


def _build_shard_searches(
    items: DataFrame, rule: LeakRule, shard_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark shard, evaluating to a document's leaks from that shard."""
    text_cols = (valid_utf8_text(name).alias(name) for name in ("question", "answer"))
    items = checkpoint_to_storage(
        items.select(F.col("item_id").cast("string"), *text_cols).distinct()
    )
    num_shards = (
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")))).first()[0] or 0
    ) // shard_bytes + 1
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
    )
    postings = checkpoint_to_storage(
        items.mapInArrow(
            _build_postings, "term long, times long, opens_entry boolean, shard long"
        )
    )
    num_entries, num_words, non_empty_shards = postings.agg(
        F.count_if("opens_entry"), F.sum("times"), F.collect_set("shard")
    ).first()
    term_stats = checkpoint_to_storage(
        postings.groupBy("term").agg(
            F.count("*").alias("entries"), F.collect_set("shard").alias("shards")
        )
    )
    if not non_empty_shards:
        yield F.array().cast(from_arrow_type(_LEAKS_TYPE))
    for shard in non_empty_shards:
        shard_items = _BenchmarkItems(
            pa.concat_batches(
                items.where(F.col("shard") == shard).toArrow().to_batches()
            )
        )
        shard_terms = (
            term_stats.where(F.array_contains("shards", shard))
            .select("term", "entries")
            .toArrow()
            .to_pandas()
        )
        index = bm25.InvertedIndex(
            shard_items.words,
            shard_items.entry_lengths,
            shard_terms.set_index("term")["entries"],
            num_entries,
            num_words / num_entries,
        )
        yield _search_shard(
            broadcast_model(items.sparkSession, (shard_items, index)), rule
        )


def _search_shard(shard: Broadcast, rule: LeakRule) -> Column:
    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            [
                leaks
                for batch in batches
                for leaks in _find_batch_leaks(batch["text"], *shard.value, rule)
            ],
            _LEAKS_TYPE,
        )

    return find_leaks_udf(valid_utf8_text())


def _find_batch_leaks(
    texts: pa.Array, items: _BenchmarkItems, index: bm25.InvertedIndex, rule: LeakRule
) -> list[list[tuple]]:
    words, bounds = _hash_words(texts)
    passage_counts = np.maximum(-(-np.diff(bounds) // _ENTRY_WORDS) - 1, 1)
    doc_indices = group_ids_from_counts(passage_counts)
    starts = bounds[doc_indices] + concat_ranges(0, passage_counts) * _ENTRY_WORDS
    lengths = np.minimum(bounds[doc_indices + 1] - starts, 2 * _ENTRY_WORDS)
    candidates = defaultdict(list)
    for passage, entry, score in index.search(words, starts, lengths, rule.least_score):
        candidates[doc_indices[passage], items.item_of[entry]].append(
            (starts[passage], score)
        )

    leaks = [[] for _ in texts]
    for (row, item), hits in candidates.items():
        parts = items.parts(item)
        margin, doc_start, doc_end = sum(map(len, parts)), bounds[row], bounds[row + 1]
        ranges = [
            (
                max(start - margin, doc_start),
                min(start + 2 * _ENTRY_WORDS + margin, doc_end),
            )
            for start, _ in sorted(hits)
        ]
        windows = [words[start:end].tolist() for start, end in _merge_ranges(ranges)]
        covered_counts = [
            _count_covered_words(part, windows, min(rule.run_words, len(part)))
            for part in parts
        ]
        overlaps = [
            count / len(part) if part else None
            for count, part in zip(covered_counts, parts, strict=True)
        ]
        qualifying_counts = (
            count
            for count, overlap in zip(covered_counts, overlaps)
            if count and overlap >= rule.least_overlap
        )
        if sum(qualifying_counts) >= rule.words_needed(sum(map(len, parts))):
            leaks[row].append(
                (items.ids[item], max(score for _, score in hits), *overlaps)
            )
    return leaks


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = ranges[:1]
    for start, end in ranges[1:]:
        merged.append((merged.pop()[0] if start <= merged[-1][1] else start, end))
    return merged


def _count_covered_words(part: list[int], windows: list[list[int]], size: int) -> int:
    """Count the words in ``part`` covered by an n-gram of length ``size`` that also occurs in one of the windows."""

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(size)))

    window_ngrams = {ngram for window in windows for ngram in iter_ngrams(window)}
    return len(
        {
            start + offset
            for start, ngram in enumerate(iter_ngrams(part))
            if ngram in window_ngrams
            for offset in range(size)
        }
    )
