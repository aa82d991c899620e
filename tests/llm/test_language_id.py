import numpy as np
import pytest

from patronage.llm.language_id import (
    estimate_mixtures,
    fit_language_identifier,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 30 + ["bb"] * 5 + ["cc"] * 5
    texts = [
        generate_text(seed, 100, language) for seed, language in enumerate(languages)
    ]
    return fit_language_identifier(
        make_docs_df(
            spark,
            [*texts, "unlabelled", None, "123"],
            lang=[*languages, None, "aa", "dd"],
        )
    )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = [*SYLLABLES] * 20
    docs_df = make_docs_df(
        spark,
        [
            generate_text(100 + seed, 8, language).title()
            for seed, language in enumerate(languages)
        ],
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert model.languages == ["aa", "bb", "cc"]
    assert [predictions[doc_id]["mixture"] for doc_id in range(60)] == [
        [(language, 1.0)] for language in languages
    ]


def test_estimates_language_proportions_from_full_text(spark, model):
    texts = [
        f"{generate_text(1, 20_000)} {generate_text(2, 50_000, 'bb')} {generate_text(3, 30_000, 'cc')}",
        generate_text(4, 30),
        "日本語",
    ]
    predictions = collect_by_id(identify_languages(make_docs_df(spark, texts), model))
    assert predictions[0]["lang_pred"] == "bb"
    assert dict(predictions[0]["mixture"]) == pytest.approx(
        {"aa": 0.2, "bb": 0.5, "cc": 0.3}, abs=0.01
    )
    assert (
        predictions[2]["mixture"] == [("und", 1.0)] and predictions[2]["score"] < 0.01
    )
    assert collect_sorted_ids(
        filter_by_language_score(make_docs_df(spark, texts), model)
    ) == [1]


def test_penalty_controls_inclusion_of_second_language():
    likelihoods = np.array(
        [[1.0] * 18 + [0.001] * 2, [0.001] * 18 + [1.0] * 2], np.float32
    )
    for penalty, expected in ((1.0, [0.9, 0.1]), (5.0, [1.0, 0.0])):
        assert estimate_mixtures(likelihoods, np.array([20]), penalty)[1][
            :, 0
        ] == pytest.approx(expected, abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        identify_languages(make_docs_df(spark, [None, "", " 12 €… 😀", "́"]), model)
    )
    assert {(row["lang_pred"], row["score"]) for row in predictions.values()} == {
        ("und", 0.0)
    }


def test_edge_case_rows_are_filtered_independently(spark):
    docs_df = make_edge_case_df(spark)
    filtered_df = filter_by_language_score(docs_df, fit_language_identifier(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_ids(filtered_df) == [-6, 1, 1, 2, 5, 5, None]


def test_fit_handles_empty_input_and_rejects_too_many_languages(spark):
    empty_df = make_docs_df(spark, [], lang=[])
    empty_model = fit_language_identifier(empty_df)
    assert identify_languages(empty_df, empty_model).count() == 0
    assert (
        identify_languages(make_docs_df(spark, ["ka"]), empty_model).first()[
            "lang_pred"
        ]
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_identifier(
            make_docs_df(spark, ["a", "b"], lang=["aa", "bb"]), max_languages=1
        )
