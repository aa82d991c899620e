from collections import Counter

import pytest

from patronage.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    collect_by_id,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)
from tests.support import collect_records

SOURCES = ["a"] * 200 + ["B"] * 60 + ["é"] * 4 + [None] * 36


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs_df(
        spark,
        [generate_text(seed, 10).replace(" ", " \n", 1) for seed in range(300)],
        source=SOURCES,
    )


def test_word_budgets_are_met_exactly_regardless_of_partitioning(docs):
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    assert {row["source"]: row["weight"] for row in collect_records(weights_df)} == {
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }
    plan_df = plan_mix(docs, weights_df, share=0.999)
    plan_by_id = collect_by_id(plan_df)
    # "é" is capped at three epochs of 40 words; the remaining 2,877 words are split 1:2:1.
    targets = {"B": 719.25, "a": 1438.5, "é": 120, None: 719.25}
    for source, target in targets.items():
        rows = [row for doc_id, row in plan_by_id.items() if SOURCES[doc_id] == source]
        assert {row["target"] for row in rows} == {target}
        assert sum(row["taken"] for row in rows) == int(target + 0.5)
        assert (
            max(row["taken"] for row in rows) - min(row["taken"] for row in rows) <= 10
        )
        assert sum(row["taken"] % 10 > 0 for row in rows) <= 1
    assert (
        collect_by_id(plan_mix(docs.repartition(7, "source"), weights_df, share=0.999))
        == plan_by_id
    )
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_mix_upsamples_rows_and_truncates_one_text_per_source(spark, docs):
    weights_df = spark.sql(
        "VALUES ('a', 1.0), ('B', 6.0), ('é', 0.0), ('absent', 5.0) AS given(source, weight)"
    )
    originals = collect_by_id(docs)
    words_by_source = Counter()
    mixed_rows = collect_records(mix_sources(docs, weights_df, share=0.5))
    for row in mixed_rows:
        assert originals[row["doc_id"]]["text"].startswith(row["text"])
        assert len(row["text"].split()) == row["n_words"]
        words_by_source[row["source"]] += row["n_words"]
    assert words_by_source == {"a": 214, "B": 1286}
    assert sorted(
        (row["source"], row["epoch"]) for row in mixed_rows if row["truncated"]
    ) == [("B", 3), ("a", 1)]


def test_mix_counts_duplicate_ids_once_and_handles_column_name_collisions(spark):
    docs_df = make_edge_case_df(spark)
    mixed_rows = collect_records(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,)))
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == {1: 3, 2: 3, 5: 3, -6: 1}
    assert sum(row["n_words"] for row in mixed_rows) == 60_122
    assert {(row["taken"], row["dotted.name"]) for row in mixed_rows} == {
        ("extra", "extra")
    }
    assert {row["epoch"] for row in mixed_rows} == {1, 2, 3}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_plan_allocates_no_words_for_empty_or_blank_input(spark, texts):
    docs_df = make_docs_df(spark, texts, source=["a"] * len(texts))
    assert [
        row["taken"]
        for row in collect_records(
            plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2)))
        )
    ] == [0] * len(texts)
