import math
from collections import Counter

import numpy as np
import pytest

from patronage.llm import gru
from patronage.llm.lm_scoring import fit_language_model, score_documents
from tests.llm.corpus import (
    collect_by_id,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)

SMALL_SHAPE = gru.NetworkShape(hidden=3, classes=2, width=4)


@pytest.fixture
def network():
    return gru.GRUNetwork(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(
            0, 0.7, len(gru.GRUNetwork(SMALL_SHAPE).weights)
        ),
    )


def reference_log_likelihood(network: gru.GRUNetwork, symbols) -> float:
    state = np.zeros(3)
    prev_symbol = SMALL_SHAPE.symbols
    log_likelihood = 0.0
    for symbol in symbols:
        input_proj = network.inputs[prev_symbol].reshape(3, 3)
        hidden_proj = (network.recurrent @ state).reshape(3, 3)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        for weights, target in (
            (network.to_class, symbol // 4),
            (network.to_member[symbol // 4], symbol % 4),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
        prev_symbol = symbol
    return log_likelihood


def test_windowed_log_likelihoods_match_single_pass(network):
    sequences = [
        np.random.default_rng(size).integers(0, 8, size) for size in (1, 9000, 40, 3000)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([*map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences], rel=1e-5
    )


def test_backpropagation_agrees_with_finite_differences(network):
    sequences = [[1, 5, 5, 2, 7], [0, 6, 3]]

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -sum(
                reference_log_likelihood(
                    gru.GRUNetwork(SMALL_SHAPE, network.weights + delta), seq
                )
                for seq in sequences
            )
            / 8
        )

    (gradient,) = network.gradients(
        np.concatenate(sequences), np.array([5, 3]), window=8
    )
    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_model_beats_unigram_baseline_on_unseen_texts_and_counts_are_exact(spark):
    texts = [
        generate_text(seed, 150, ("aa", "bb", "cc")[seed % 3]) + " The END Ö"
        for seed in range(330)
    ]
    train_texts = texts[:300]
    test_texts = [*texts[300:], "never seen", ""]
    model = fit_language_model(
        make_docs_df(spark, train_texts), gru.NetworkShape(8, 16, 16), lexicon_size=200
    )
    results = collect_by_id(score_documents(make_docs_df(spark, test_texts), model))

    counts = Counter(
        token
        for text in train_texts
        for token in [*text.encode().lower().split(), None]
    )
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    assert model.lexicon.value.masses.sum() == model.total + 0.5 * (
        model.distinct + 128
    )
    for doc_id, text in enumerate(test_texts):
        token_counts = [
            counts[token] for token in [*text.encode().lower().split(), None]
        ]
        unigram_score = sum(
            math.log10((count + 0.5) / (model.total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (results[doc_id]["n_tokens"], results[doc_id]["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert results[doc_id]["base_score"] == pytest.approx(unigram_score, rel=1e-12)
    # Inferring which of the three languages a text uses improves its log-likelihood by log10(3), about 0.48, per word.
    assert all(
        results[doc_id]["score"] > results[doc_id]["base_score"] + 0.3 * 150
        for doc_id in range(30)
    )


def test_scores_all_edge_case_rows_and_handles_empty_training_data(spark):
    docs_df = make_edge_case_df(spark)
    empty_df = make_docs_df(spark, [])
    scored_df = score_documents(docs_df, fit_language_model(docs_df))
    assert collect_sorted_ids(scored_df.filter("score < 0 AND n_known = n_tokens")) == [
        -6,
        1,
        1,
        2,
        3,
        4,
        5,
        5,
        None,
    ]
    empty_model = fit_language_model(empty_df)
    assert score_documents(empty_df, empty_model).count() == 0
    (row,) = score_documents(make_docs_df(spark, ["ka"]), empty_model).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
        2,
        0,
        0,
    ) and -10 < row["score"] < 0


@pytest.mark.parametrize("lexicon_size", [128, 1000])
def test_single_letter_word_is_one_token_regardless_of_trailing_whitespace(
    spark, lexicon_size
):
    frequent_words = " ".join(f"w{i}" for i in range(150))
    docs_df = make_docs_df(
        spark,
        [
            f"{frequent_words} {frequent_words} a{whitespace}w0"
            for whitespace in " \t\n\v\f\r"
        ],
    )
    model = fit_language_model(
        docs_df, gru.NetworkShape(8, 16, 16), lexicon_size=lexicon_size
    )
    assert (model.total, model.distinct) == (6 * 303, 152)
    (row,) = score_documents(make_docs_df(spark, ["a"]), model).collect()
    assert (row["n_tokens"], row["n_known"]) == (2, 2)
    assert row["base_score"] == pytest.approx(
        2 * math.log10(6.5 / (6 * 303 + 0.5 * 153)), rel=1e-12
    )
