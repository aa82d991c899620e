import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.deep_shallow import compute_suffix_ranks
from patronage.llm.substring_dedup import WordWindowSearch, remove_repeated_passages
from patronage.llm.suffix_dedup import ByteWindowSearch, remove_seen_bytes
from patronage.llm.texts import (
    extract_spans,
    to_text_buffer,
    group_ids_from_counts,
    concat_ranges,
)
from tests.llm.corpus import (
    collect_by_id,
    mutate_text,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"abababab", b"a" * 15]), max_size=8
).map(b"".join)


def make_repetitive_texts() -> list[str]:
    passage = generate_text(0, 80)
    line = generate_text(1, 9)
    texts = [
        f"{generate_text(seed, 30)} {line} {generate_text(-seed - 500, 30)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{generate_text(seed, seed % 40)}\n{passage} {generate_text(seed + 1, 5, 'cc')}"
        for seed in range(100, 130)
    ]
    texts += [mutate_text(passage, seed, 1) for seed in range(20)] + [
        passage.replace(" ", " \t")
    ]
    texts += [
        "la " * 35,
        "lu " * 36,
        "z" * 400,
        "z" * 49,
        "é" * 90,
        "é" * 25,
        f"{generate_text(2, 40)} " * 3,
        generate_text(2, 40),
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(BYTE_STRINGS, max_size=8), st.integers(0, 3), st.sampled_from([1, 4, 1000])
)
def test_suffix_ranks_match_naive_sort(strings, shallow_depth, trie_size):
    data, starts, ends = to_text_buffer(pa.array(strings, pa.binary()))
    starts, ends = (
        concat_ranges(starts, ends - starts + 1),
        ends[group_ids_from_counts(ends - starts + 1)],
    )
    suffixes = [
        string[offset:] for string in strings for offset in range(len(string) + 1)
    ]
    assert extract_spans(data, starts, ends).to_pylist() == suffixes
    keys = list(zip((starts % 2).tolist(), suffixes, strict=True))
    sorted_keys = sorted(keys)
    expected = [bisect_left(sorted_keys, key) for key in keys]
    assert (
        compute_suffix_ranks(
            data, starts, ends, starts % 2, shallow_depth, trie_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "search",
    [WordWindowSearch(), WordWindowSearch(window=4, gram=1, passes=1, slab_bytes=2000)],
)
def test_removed_words_match_brute_force_window_counts(spark, search):
    texts = make_repetitive_texts()
    windows = [
        list(zip(*(text.split()[offset:] for offset in range(search.window))))
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = collect_by_id(
        remove_repeated_passages(make_docs_df(spark, texts), search)
    )
    for doc_id, text in enumerate(texts):
        duplicate_starts = [
            start for start, window in enumerate(windows[doc_id]) if counts[window] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(search.window)
        }
        assert (results[doc_id]["n_words"], results[doc_id]["n_removed"]) == (
            len(text.split()),
            len(removed_indices),
        )
        assert results[doc_id]["text"].split() == [
            word for i, word in enumerate(text.split()) if i not in removed_indices
        ]
        assert removed_indices or results[doc_id]["text"] == text


@pytest.mark.parametrize(
    "search",
    [
        ByteWindowSearch(),
        ByteWindowSearch(window=14, gram=3, passes=1, slab_bytes=4000),
    ],
)
def test_removed_bytes_match_brute_force_window_scan(spark, search):
    texts = make_repetitive_texts()
    seen_windows = set()
    results = collect_by_id(remove_seen_bytes(make_docs_df(spark, texts), search))
    for doc_id, text in enumerate(map(str.encode, texts)):
        windows = [
            text[start : start + search.window]
            for start in range(len(text) - search.window + 1)
        ]
        removed_mask = np.zeros(len(text), bool)
        for start, window in enumerate(windows):
            removed_mask[start : start + search.window] |= window in seen_windows
        seen_windows.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        assert [
            offset for span in results[doc_id]["spans"] for offset in span.values()
        ] == boundaries
        assert (
            results[doc_id]["kept"]
            == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        )


def test_duplicate_rows_are_not_repeated_passages_and_long_texts_are_fully_scanned(
    spark,
):
    suffix = " ".join(generate_text(2, 60_000).split()[-40:])
    docs_df = make_edge_case_df(spark).unionByName(
        make_docs_df(spark, [suffix] * 2, ids=[7, 7]), allowMissingColumns=True
    )
    word_results = collect_by_id(
        remove_repeated_passages(
            docs_df.filter("doc_id IS NULL OR doc_id != 2"), WordWindowSearch(passes=1)
        )
    )
    assert {doc_id: row["n_removed"] for doc_id, row in word_results.items()} == {
        -6: 40,
        1: 0,
        3: 0,
        4: 0,
        5: 0,
        7: 40,
    }
    byte_results = collect_by_id(remove_seen_bytes(docs_df, ByteWindowSearch(passes=1)))
    assert {doc_id for doc_id, row in byte_results.items() if row["spans"]} == {2, 7}
    assert [byte_results[doc_id]["kept"] for doc_id in (2, 3, 4, 5, 7)] == [
        b"",
        b"",
        b"",
        b"ka kima",
        b"",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(
            make_docs_df(spark, []), WordWindowSearch(passes=1)
        ).count()
        == 0
    )
    assert (
        remove_seen_bytes(make_docs_df(spark, []), ByteWindowSearch(passes=1)).count()
        == 0
    )


def test_keeps_only_first_occurrence_of_passage_regardless_of_duplicate_count(spark):
    passages = [
        generate_text(n_copies, 60)
        for n_copies in (2, 15, 16, 17, 33, 120)
        for _ in range(n_copies)
    ]
    passages += [generate_text(0, 15_000)] * 3
    random.Random(0).shuffle(passages)
    texts = passages + [
        passage[len(passage) // 2 :][:50] for passage in dict.fromkeys(passages)
    ]
    results = collect_by_id(remove_seen_bytes(make_docs_df(spark, texts)))
    first_occurrences = {passages.index(passage): passage for passage in passages}
    assert {
        doc_id: row["kept"].decode() for doc_id, row in results.items() if row["kept"]
    } == first_occurrences
