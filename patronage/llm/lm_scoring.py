"""Document scoring with a GRU language model trained on the full corpus.

Tokens are ASCII-lowercased words, plus an empty end-of-document token. The most frequent tokens get dedicated
network symbols. All other tokens are bucketed into shared symbols by prefix and ending, and each symbol's probability
is split among its tokens by corpus count, so the model defines a distribution over all words.

Training runs for a single epoch. In each phase, every task starts from the global weights and trains on its own
partition with truncated backpropagation through time. The weights are then averaged across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.frames import (
    collect_most_frequent,
    checkpoint_to_storage,
    broadcast_model,
    text_or_empty,
)
from patronage.llm.gru import GRUNetwork, NetworkShape
from patronage.llm.optimiser import Adam
from patronage.llm.texts import extract_spans, to_text_buffer, mix64, rebatch_by_bytes

# Per phase: the document hash buckets (out of 8) to train on, and the learning rate.
_TRAINING_SCHEDULE = (((0,), 0.03), ((1,), 0.02), ((2, 3), 0.01), ((4, 5, 6, 7), 0.004))
_SMOOTHING = 0.5
_BATCH_BYTES = 1 << 21
# Tokens are classified by their last byte: sentence punctuation, clause punctuation, digit or other.
_ENDING_CLASSES = (b".!?", b",;:", b"0123456789")
_ENDING_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_ENDING_CLASSES)
                if byte in chars
            ),
            3,
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens`` in rank order, their ``counts``, and the smoothed count per symbol (``masses``).

    The first half of the symbols are shared. The second half are dedicated to the top-ranked tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def read(
        self, column: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts into tokens, vocabulary indices (-1 if missing), symbols and the token count of each text."""
        n_shared = len(self.masses) // 2
        tokens, shared_symbols, lengths = _tokenise(column, n_shared)
        vocab_indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        symbols = np.where(
            (vocab_indices >= 0) & (vocab_indices < n_shared),
            n_shared + vocab_indices,
            shared_symbols,
        )
        return (
            tokens,
            vocab_indices,
            symbols.astype(np.min_scalar_type(len(self.masses))),
            lengths,
        )


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network with its per-token training ``counts`` and the ``total`` and ``distinct`` number of tokens."""

    shape: NetworkShape
    weights: np.ndarray
    lexicon: Broadcast
    counts: DataFrame
    total: int
    distinct: int


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    window: int = 16,
    lexicon_size: int = 1 << 16,
) -> RecurrentModel:
    """Count tokens and train the model on ``text``. Nulls are treated as empty, and rows are not deduplicated.

    Backpropagation is truncated to ``window`` tokens. Only ``lexicon_size`` tokens of at most 64 bytes are
    broadcast. All other token counts stay distributed, so increasing ``lexicon_size`` does not affect scores.
    """
    texts = docs.select(text_or_empty().alias("text"))
    n_shared = shape.symbols // 2
    partial_counts = texts.mapInArrow(
        partial(_count_tokens, symbols=n_shared),
        "token binary, shared long, count long",
    )
    counts = checkpoint_to_storage(
        partial_counts.groupBy("token", "shared").agg(F.sum("count").alias("count"))
    )
    top_tokens = collect_most_frequent(
        counts.filter(F.length("token") <= 64), "token", max(lexicon_size, n_shared)
    )
    tokens, shared_symbols, frequencies = (
        column.combine_chunks() for column in top_tokens.columns
    )
    symbol_stats = counts.groupBy("shared").agg(F.sum("count"), F.count("*")).toArrow()
    symbol_ids, totals, distinct_counts = (
        column.to_numpy() for column in symbol_stats.columns
    )

    masses = np.zeros(shape.symbols)
    dedicated_masses = frequencies[:n_shared].to_numpy() + _SMOOTHING
    masses[:n_shared] = _SMOOTHING
    masses[symbol_ids] += totals + _SMOOTHING * distinct_counts
    np.subtract.at(masses, shared_symbols[:n_shared].to_numpy(), dedicated_masses)
    masses[n_shared : n_shared + len(dedicated_masses)] = dedicated_masses
    lexicon = broadcast_model(
        docs.sparkSession, Vocabulary(tokens, frequencies.to_numpy(), masses)
    )

    weights = GRUNetwork.untrained(shape, masses).weights
    for buckets, learning_rate in _TRAINING_SCHEDULE:
        phase_texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(8)).isin(*buckets))
        train = partial(
            _train_partition,
            shape=shape,
            weights=weights,
            lexicon=lexicon,
            rate=learning_rate,
            window=window,
        )
        weights = _average_weights(
            phase_texts.mapInArrow(train, "tokens long, weights array<float>"), weights
        )
    return RecurrentModel(
        shape, weights, lexicon, counts, int(totals.sum()), int(distinct_counts.sum())
    )


def score_documents(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    ``score`` is the log10 probability of the full, untruncated text, including the end token. ``base_score`` is the
    same under a unigram model with add-0.5 smoothing. Every row is scored, even if its id is null or duplicated.
    A null or empty text is scored as just the end token. Empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    score = partial(
        _score_partition,
        shape=model.shape,
        weights=model.weights,
        lexicon=model.lexicon,
    )
    schema = "doc_id long, n_tokens long, listed long, log_counts double, log_scales double, rare array<binary>"
    scored = checkpoint_to_storage(
        texts.mapInArrow(score, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare_tokens = scored.select("row", F.explode("rare").alias("token")).join(
        model.counts.hint("shuffle_hash"), "token"
    )
    correction = F.sum(F.log10(1 + F.col("count") / _SMOOTHING))
    rare_token_stats = rare_tokens.groupBy("row").agg(
        F.count("*").alias("found"), correction.alias("gain")
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(model.total + _SMOOTHING * (model.distinct + 1))
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("listed") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_scales")).alias("score"),
    )


def _tokenise(
    column: pa.Array, symbols: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tokens, the shared symbol of each token, and the token count of each text."""
    texts = to_text_buffer(pc.ascii_lower(column))
    starts, ends, bounds = texts.words()
    # Represent the end token as an empty span in the padding before its text.
    starts, ends = (
        np.insert(offsets, bounds[1:], texts.starts - 2) for offsets in (starts, ends)
    )
    symbols_per_class = symbols // (len(_ENDING_CLASSES) + 1)
    bucket_by_prefix = (
        mix64(np.arange(1 << 16, dtype=np.uint64)) % symbols_per_class
    ).astype(np.int64)
    # A single-byte token must map to the same symbol regardless of the whitespace that follows it.
    second_bytes = np.where(ends - starts > 1, texts.data[starts + 1], ord(" "))
    prefix_buckets = bucket_by_prefix[
        second_bytes.astype(np.int64) << 8 | texts.data[starts]
    ]
    shared_symbols = (
        _ENDING_CLASS_BY_BYTE[texts.data[ends - 1]] * symbols_per_class + prefix_buckets
    )
    return extract_spans(texts.data, starts, ends), shared_symbols, np.diff(bounds) + 1


def _count_tokens(
    batches: Iterator[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(
        tokens: pa.Array,
        shared_symbols: np.ndarray,
        frequencies: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        symbol_by_code = np.empty(len(encoded.dictionary), np.int64)
        symbol_by_code[codes] = shared_symbols
        counts = np.bincount(codes, frequencies).astype(np.int64)
        return pa.record_batch(
            {"token": encoded.dictionary, "shared": symbol_by_code, "count": counts}
        )

    for batch in rebatch_by_bytes(batches, limit=8 * _BATCH_BYTES):
        partial_counts = [
            aggregate_counts(*_tokenise(chunk["text"], symbols)[:2])
            for chunk in rebatch_by_bytes([batch], limit=_BATCH_BYTES)
        ]
        yield aggregate_counts(*pa.concat_batches(partial_counts).columns)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    weights: np.ndarray,
    lexicon: Broadcast,
    rate: float,
    window: int,
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = GRUNetwork(shape, weights), 0
    optimiser = Adam(network.weights, rate)
    for batch in batches:
        encoded = [
            lexicon.value.read(chunk["text"])[2:]
            for chunk in rebatch_by_bytes([batch], limit=_BATCH_BYTES)
        ]
        symbols, lengths = map(np.concatenate, zip(*encoded, strict=True))
        for gradient in network.gradients(symbols, lengths, window):
            optimiser.step(gradient)
        n_tokens += len(symbols)
    if n_tokens:
        yield pa.record_batch({"tokens": [n_tokens], "weights": [network.weights]})


def _average_weights(
    task_weights: DataFrame, previous_weights: np.ndarray
) -> np.ndarray:
    """Average the task weights, weighted by token count. Return ``previous_weights`` if no tokens were processed."""
    exploded = task_weights.select(
        "tokens", F.posexplode("weights").alias("place", "weight")
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    means = (
        exploded.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        means["weight"].to_numpy().astype(np.float32)
        if len(means)
        else previous_weights
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    weights: np.ndarray,
    lexicon: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Compute score terms, where P(token) = smoothed count * scale and scale = P(symbol) / symbol mass.

    Out-of-vocabulary tokens are treated as unseen here and emitted in ``rare`` for a later join with the full counts.
    """
    network = GRUNetwork(shape, weights)
    vocab = lexicon.value
    log_counts = np.log10(np.append(vocab.counts, 0) + _SMOOTHING)
    log_masses = np.log10(np.maximum(vocab.masses, _SMOOTHING))

    def encode_chunk(chunk: pa.RecordBatch) -> tuple:
        tokens, vocab_indices, symbols, lengths = vocab.read(chunk["text"])
        terms = (vocab_indices >= 0, log_counts[vocab_indices], log_masses[symbols])
        n_in_vocab, doc_log_counts, doc_log_masses = (
            np.add.reduceat(term, np.cumsum(lengths) - lengths) for term in terms
        )
        rare_tokens = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths - n_in_vocab)),
            tokens.filter(vocab_indices < 0),
        )
        return rare_tokens, symbols, lengths, n_in_vocab, doc_log_counts, doc_log_masses

    for batch in batches:
        rare_tokens, *numeric_arrays = zip(
            *map(encode_chunk, rebatch_by_bytes([batch], limit=_BATCH_BYTES)),
            strict=True
        )
        symbols, lengths, n_in_vocab, doc_log_counts, doc_log_masses = map(
            np.concatenate, numeric_arrays
        )
        log_scales = (
            network.log_likelihoods(symbols, lengths) / math.log(10) - doc_log_masses
        )
        columns = {
            "n_tokens": lengths,
            "listed": n_in_vocab,
            "log_counts": doc_log_counts,
            "log_scales": log_scales,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **columns,
                "rare": pa.concat_arrays(rare_tokens),
            }
        )
