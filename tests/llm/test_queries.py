import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from patronage.llm import queries, queries_sql
from tests.llm.corpus import collect_by_id
from tests.support import assert_matches_sql, to_pandas


@pytest.fixture(scope="module")
def documents(sample_source):
    return (
        pq.read_table(f"{sample_source}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["exact", "near", "passages"],
)
def test_query_results_match_reference_sql(spark, sample_source, query, sql):
    assert_matches_sql(query(spark, sample_source), sql, sample_source)


def test_identifies_language_of_held_out_documents(spark, sample_source, documents):
    predictions = to_pandas(queries.document_languages(spark, sample_source)).join(
        documents, on="doc_id"
    )
    assert predictions["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.97
    assert (
        len(predictions) == len(documents) and predictions["score"].between(0, 1).all()
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_source
):
    scores = to_pandas(queries.language_model_scores(spark, sample_source))
    assert set(scores["train_tokens"]) == {
        scores["n_tokens"][~scores["held_out"]].sum()
    }
    assert (scores["score"] > scores["base_score"])[scores["held_out"]].mean() > 0.9


def test_secret_digest_covers_known_pattern_spans(spark, sample_source):
    results = collect_by_id(queries.secret_spans(spark, sample_source)).values()
    for row in results:
        pattern_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(pattern_spans)
    assert any(row["n_assign"] for row in results)


def test_leaks_are_exactly_the_documents_containing_benchmark_text(
    spark, sample_source, documents
):
    items = pq.read_table(f"{sample_source}/benchmark.parquet").to_pylist()
    texts = documents["text"].items()
    expected = {
        (doc_id, str(item["item_id"]))
        for doc_id, text in texts
        for item in items
        if item["text"] in text
    }
    leaks = to_pandas(queries.benchmark_leaks(spark, sample_source))
    assert (
        expected
        and set(zip(leaks["doc_id"], leaks["item_id"], strict=True)) == expected
    )
