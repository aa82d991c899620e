import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from patronage.llm.bm25 import InvertedIndex
from patronage.llm.decontamination import split_question_answer, drop_leaks, find_leaks
from tests.llm.corpus import (
    mutate_text,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.15, 0.4, 0.9])
def test_index_search_matches_brute_force_bm25(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, size) % 900 for size in rng.integers(1, 30, 150)]
    words = np.concatenate([rng.zipf(1.3, 3000) % 900, *entries[:20]])
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([*map(len, entries)])

    def compute_bm25_weights(entry) -> dict:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        idf = {
            term: math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in entry
        }
        return {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }

    query_starts = np.arange(0, len(words) - 60, 30)
    expected_scores = {
        (query_id, entry_id): sum(
            weights.get(term, 0) for term in set(words[start : start + 60])
        )
        / sum(weights.values())
        for entry_id, weights in enumerate(map(compute_bm25_weights, entries))
        for query_id, start in enumerate(query_starts)
    }
    index = InvertedIndex(
        np.concatenate(entries),
        np.array([*map(len, entries)]),
        pd.Series(doc_freqs),
        150,
        avg_length,
    )
    actual_scores = {
        hit[:2]: hit[2]
        for hit in index.search(
            words, query_starts, np.full(len(query_starts), 60), threshold
        )
    }
    assert actual_scores and set(actual_scores) >= {
        pair for pair, score in expected_scores.items() if score >= threshold
    }
    assert all(
        threshold <= score == pytest.approx(expected_scores[pair], abs=0.002)
        for pair, score in actual_scores.items()
    )


def test_leaks_are_verified_by_question_and_answer_regardless_of_sharding(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 12)
    long_question = generate_text(3, 300)
    item_rows = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, "Yes"),
        (3, None, None),
        (None, "ka", ""),
    ]
    items_df = spark.createDataFrame(
        item_rows + [(seed, generate_text(seed, 25), None) for seed in range(10, 40)],
        ITEMS_SCHEMA,
    )
    texts = [
        f"{generate_text(50, 64 * 40 + offset)} {question} {answer} {generate_text(51, 70)}"
        for offset in range(0, 64, 9)
    ]
    texts += [
        question.upper().replace(" ", "… “"),
        f"{mutate_text(long_question, 0, 6)}? Yes.",
    ]
    texts += [" ".join(sorted(question.split())), "Yes", generate_text(60, 500)]
    docs_df = make_docs_df(spark, texts)
    leaks = find_leaks(docs_df, items_df).toArrow()
    matches_by_doc = {
        doc_id: (item_id, *overlaps) for doc_id, item_id, _, *overlaps in rows(leaks)
    }
    full_matches = dict.fromkeys(range(8), ("1", 1, 1))
    assert matches_by_doc == {
        **full_matches,
        8: ("1", 1, 0),
        9: ("2", pytest.approx(0.97, abs=0.02), 1),
    }
    assert len(leaks) == 10 and rows(
        find_leaks(docs_df, items_df, shard_bytes=4000)
    ) == rows(leaks)
    assert collect_sorted_ids(drop_leaks(docs_df, items_df, shard_bytes=4000)) == [
        10,
        11,
        12,
    ]


def test_short_item_leak_requires_full_match(spark):
    question = "Which river runs through Velmora?"
    answer = "The Oss"
    item_rows = [(1, question, answer), (2, "Is it?", "Yes"), (3, None, None)]
    items_df = spark.createDataFrame(
        item_rows + [(seed, generate_text(seed, 25), None) for seed in range(10, 40)],
        ITEMS_SCHEMA,
    )
    snippets = [
        f"{question} {answer}.",
        f"Q: {question.upper()} A: {answer}",
        question,
        answer,
        "Is it? Yes.",
    ]
    snippets += ["The Oss, which runs through Velmora, is a river."]
    docs_df = make_docs_df(
        spark,
        [
            f"{generate_text(50, 100)} {snippet} {generate_text(51, 100)}"
            for snippet in snippets
        ],
    )
    leaks_df = find_leaks(docs_df, items_df).drop("score")
    assert rows(leaks_df) == [(0, "1", 1, 1), (1, "1", 1, 1)]
    assert collect_sorted_ids(drop_leaks(docs_df, items_df)) == [2, 3, 4, 5]


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    items_df = make_docs_df(
        spark, ["Ka ki. Ku ma?\nMi mu.", "Ka ki.", None]
    ).withColumnRenamed("doc_id", "item_id")
    assert rows(split_question_answer(items_df)) == [
        (0, "Ka ki. Ku ma?\n", "Mi mu."),
        (1, "Ka ki.", None),
        (2, None, None),
    ]


def test_decontamination_handles_edge_case_rows_and_empty_inputs(spark):
    docs_df = make_edge_case_df(spark)
    suffix = " ".join(generate_text(2, 60_000).split()[-20:])
    items_df = spark.createDataFrame(
        [(1, suffix, None), (2, generate_text(3, 60), None)], ITEMS_SCHEMA
    )
    clean_df = drop_leaks(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_ids(clean_df) == [1, 1, 2, 3, 4, 5, 5]
    assert (
        find_leaks(make_docs_df(spark, []), items_df).count()
        == find_leaks(docs_df, items_df.limit(0)).count()
        == 0
    )
