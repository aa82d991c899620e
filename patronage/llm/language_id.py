"""Language identification using a mixture model.

Each document is modelled as a mixture in which every word is drawn from one language, with a likelihood based on the
word's byte n-grams. Expectation-maximisation (EM) estimates the proportions. Languages are then selected greedily, in
descending order of proportion, while each improves the log-likelihood by more than a penalty. An extra background
component with a uniform n-gram distribution accounts for words in languages not seen in training.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.frames import valid_utf8_text, broadcast_model
from patronage.llm.texts import (
    TextBuffer,
    normalise_texts,
    slice_by_size,
    concat_ranges,
    rebatch_by_bytes,
    wide_view,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_POOLED_WEIGHT = 0.05
_EM_STEPS, _REFIT_STEPS = 6, 2
# Size limit for a scoring batch, measured as text bytes times languages.
_MAX_CELLS = 1 << 21
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.map_(pa.string(), pa.float64()),
    }
)


class LanguageModel(NamedTuple):
    """Sorted languages and their relative log-likelihoods per n-gram bucket, plus a column for unknown languages."""

    languages: list[str]
    evidence: np.ndarray


def fit_language_identifier(
    labelled_docs: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the letter n-grams of ``text``, skipping rows whose ``lang`` is null or ``UNDETERMINED``.

    The model uses 0.5 MB per language regardless of corpus size. Exceeding ``max_languages`` raises ``ValueError``.
    """
    train_df = labelled_docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).filter(F.col("lang") != UNDETERMINED)
    if train_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    partial_counts = train_df.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    frequencies = np.zeros((1 << _BUCKET_BITS, len(languages)), np.float32)
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    frequencies[totals["bucket"].to_numpy(), language_indices.to_numpy()] = totals[
        "count"
    ].to_numpy()
    frequencies /= frequencies.sum(axis=0)
    frequencies = np.pad(
        frequencies, [(0, 0), (0, 1)], constant_values=1 / len(frequencies)
    )
    ratios = frequencies / frequencies.mean(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log((1 - _POOLED_WEIGHT) * ratios + _POOLED_WEIGHT) / len(_NGRAM_ORDERS),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, its ``score`` and the language ``mixture`` for each row.

    The score is the primary language's proportion in a fit over all languages. The mixture maps the selected languages
    to proportions that sum to 1, using ``UNDETERMINED`` for the unknown component. An additional language is selected
    only if it improves the log-likelihood by more than ``penalty * log(1 + word count)``.

    Each row is scored independently on its full text, even if its id is null or duplicated. Ties are broken by
    language sort order. Null texts and texts without letters are ``UNDETERMINED`` with score 0, as are all texts if
    the model has no languages. Empty input returns no rows.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model, penalty).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return the rows, unchanged, whose ``identify_languages`` score is at least ``min_score``. Does not shuffle."""
    return docs.filter(
        _predict_language(docs.sparkSession, model, penalty=np.inf)["score"]
        >= min_score
    )


def estimate_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (language, document) proportions fitted over all languages and over each document's selected languages.

    ``likelihoods`` has shape (languages, words). ``word_counts`` has one entry per document, each at least 1.
    """
    n_languages = len(likelihoods)
    doc_indices = np.arange(len(word_counts))
    full_mixture = _run_em(
        likelihoods,
        word_counts,
        np.ones((n_languages, len(word_counts)), np.float32),
        _EM_STEPS,
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    selected_mixture = (ranks == 0).astype(np.float32)
    best_loglik = _log_likelihood(likelihoods, word_counts, selected_mixture)
    min_gain = penalty * np.log1p(word_counts)
    upper_bound = np.add.reduceat(
        np.log(likelihoods.max(axis=0)), np.cumsum(word_counts) - word_counts
    )
    active = upper_bound - best_loglik > min_gain
    for n_selected in range(2, n_languages + 1):
        if not active.any():
            break
        likelihoods = likelihoods.compress(np.repeat(active, word_counts), axis=1)
        doc_indices = doc_indices[active]
        word_counts = word_counts[active]
        best_loglik = best_loglik[active]
        min_gain = min_gain[active]
        candidate_mixture = _run_em(
            likelihoods,
            word_counts,
            (full_mixture * (ranks < n_selected))[:, doc_indices],
            _REFIT_STEPS,
        )
        loglik = _log_likelihood(likelihoods, word_counts, candidate_mixture)
        active = loglik - best_loglik > min_gain
        best_loglik = loglik
        selected_mixture[:, doc_indices[active]] = candidate_mixture[:, active]
    return full_mixture, selected_mixture


def _run_em(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    proportions: np.ndarray,
    steps: int,
) -> np.ndarray:
    for _ in range(steps):
        responsibilities = np.repeat(proportions, word_counts, axis=1)
        responsibilities *= likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        proportions = np.add.reduceat(
            responsibilities, np.cumsum(word_counts) - word_counts, axis=1
        ) / word_counts.astype(np.float32)
        # Zero out tiny proportions before they become subnormal floats, which slow down arithmetic.
        proportions[proportions < 1e-9] = 0
    return proportions


def _log_likelihood(
    likelihoods: np.ndarray, word_counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    mixture_likelihoods = (
        np.repeat(proportions, word_counts, axis=1) * likelihoods
    ).sum(axis=0)
    return np.add.reduceat(
        np.log(mixture_likelihoods), np.cumsum(word_counts) - word_counts
    )


def _ngram_buckets(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per order, the hash buckets of the n-grams starting at each word's leading space and each of its bytes."""
    fourgrams = wide_view(data, "<u4")[concat_ranges(starts - 1, ends - starts + 1)]
    for order in _NGRAM_ORDERS:
        yield (fourgrams & np.uint32((1 << 8 * order) - 1)) * np.uint32(
            0x9E3779B1
        ) >> 32 - _BUCKET_BITS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in rebatch_by_bytes(batches):
        for language in batch["lang"].unique().to_pylist():
            texts = normalise_texts(
                batch["text"].filter(pc.equal(batch["lang"], language)), digits=False
            )
            starts, ends, _ = texts.words()
            for chunk in slice_by_size(ends - starts, _MAX_CELLS):
                for buckets in _ngram_buckets(texts.data, starts[chunk], ends[chunk]):
                    counts[language] += np.bincount(
                        buckets, minlength=1 << _BUCKET_BITS
                    )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )


def _compute_word_likelihoods(
    texts: TextBuffer, bucket_logliks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (language, word) likelihoods relative to each word's most likely language, and word counts per text."""
    starts, ends, bounds = texts.words()
    ngram_counts = ends - starts + 1
    word_logliks = np.empty((bucket_logliks.shape[1], len(starts)), np.float32)
    for chunk in slice_by_size(ngram_counts * len(word_logliks), _MAX_CELLS // 8):
        scores = sum(
            bucket_logliks.take(buckets, axis=0)
            for buckets in _ngram_buckets(texts.data, starts[chunk], ends[chunk])
        )
        word_logliks[:, chunk] = np.add.reduceat(
            scores, np.cumsum(ngram_counts[chunk]) - ngram_counts[chunk]
        ).T
    return np.exp(np.maximum(word_logliks - word_logliks.max(axis=0), -30)), np.diff(
        bounds
    )


def _judge(column: pa.Array, model: LanguageModel, penalty: float) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(column)
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(column, r"\pL"))
    if model.languages and len(rows_with_letters):
        word_stats = _compute_word_likelihoods(
            normalise_texts(column.take(rows_with_letters), digits=False),
            model.evidence,
        )
        full_mixture, selected_mixture = estimate_mixtures(*word_stats, penalty)
        known_proportions = full_mixture[:-1]
        labels = [*model.languages, UNDETERMINED]
        for row, best_index, score, proportions in zip(
            rows_with_letters,
            known_proportions.argmax(axis=0),
            known_proportions.max(axis=0),
            selected_mixture.T.tolist(),
        ):
            mixture = [
                (label, proportion)
                for label, proportion in zip(labels, proportions)
                if proportion > 0
            ]
            predictions[row] = (
                model.languages[best_index],
                min(float(score), 1.0),
                mixture,
            )
    return predictions


def _predict_language(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    model_broadcast = broadcast_model(spark, model)

    @F.arrow_udf("lang_pred string, score double, mixture map<string, double>")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = model_broadcast.value
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})],
            limit=_MAX_CELLS // local_model.evidence.shape[1],
        )
        return pa.array(
            [
                prediction
                for batch in batches
                for prediction in _judge(batch["text"], local_model, penalty)
            ],
            _PREDICTION_TYPE,
        )

    return predict(valid_utf8_text())
