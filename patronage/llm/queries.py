"""Queries that run each corpus operator on the full tables in a source directory and return compact results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    near_dedup,
    secret_scan,
    substring_dedup,
    suffix_dedup,
)
from patronage.llm.frames import prepare_documents
from patronage.sources.files import escape_glob
from patronage.sources.inputs import get_input_path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def read_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<source>/<table_name>.parquet``."""
    return spark.read.parquet(escape_glob(get_input_path(source, table_name)))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, source)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with a third of the documents (``held_out``) excluded from training."""
    docs = read_table(spark, source)
    model = language_id.fit_language_identifier(docs.filter(~_is_held_out(folds=3)))
    predictions = language_id.identify_languages(docs, model)
    mixture = F.to_json("mixture").alias("mixture")
    return predictions.select(
        "doc_id", _is_held_out(folds=3).alias("held_out"), "lang_pred", "score", mixture
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of those matching known patterns."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _format_and_join(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return secret_scan.find_secrets(read_table(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(
            format_spans(filter_spans_by_kind(*secret_scan.SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, and add a hash of the normalised text."""
    docs = read_table(spark, source)
    digest = F.sha2(exact_dedup.normalise_whitespace(F.col("text")), 256).alias(
        "text_sha256"
    )
    return exact_dedup.find_exact_duplicates(docs).join(
        prepare_documents(docs).select("doc_id", digest), "doc_id"
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Identify the document to keep in each near-duplicate cluster (word bigram Jaccard similarity of at least 80%)."""
    return near_dedup.find_near_duplicates(read_table(spark, source), shingle_words=2)


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Count the words removed from each document as duplicated 35-word passages, and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(read_table(spark, source))
    digest = F.sha2(F.trim(exact_dedup.normalise_whitespace(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def seen_byte_removal(spark: SparkSession, source: str) -> DataFrame:
    """Count the bytes removed from each document as 50-byte substrings seen in earlier documents, and hash the rest."""
    return suffix_dedup.remove_seen_bytes(read_table(spark, source)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return documents that contain an item from the ``benchmark`` table, with the matched item and evidence."""
    items = decontamination.split_question_answer(
        read_table(spark, source, "benchmark")
    )
    return decontamination.find_leaks(read_table(spark, source), items)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability, with a fifth of the documents (``held_out``) excluded from training."""
    docs = read_table(spark, source)
    model = lm_scoring.fit_language_model(docs.filter(~_is_held_out(folds=5)))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        _is_held_out(folds=5).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)


def _format_and_join(items: Column, formatter: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(items, formatter), ",")
