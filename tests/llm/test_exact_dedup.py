import random
import re

from patronage.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    collect_by_id,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
)


def test_duplicate_groups_match_full_text_comparison(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé \t", k=rng.randint(0, 9))) for _ in range(600)]
    texts += ["ab" * size for size in range(9)] + [
        "abcd",
        "cdab",
        "a b",
        "a b",
        "a\r\n\x0b\x0cb",
        "a\0",
        "a",
    ]
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(doc_id)
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "keep_id": group[0],
            "group_size": len(group),
            "kept": doc_id == group[0],
        }
        for group in groups.values()
        for doc_id in group
    }
    assert (
        collect_by_id(find_exact_duplicates(make_docs_df(spark, texts), block_bytes=2))
        == expected
    )


def test_dedup_keeps_one_row_per_text_and_all_null_id_rows(spark):
    docs_df = make_edge_case_df(spark)
    deduped_df = drop_exact_duplicates(docs_df, block_bytes=100_000)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_ids(deduped_df) == [-6, 1, 3, 5, None]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).count() == 0
