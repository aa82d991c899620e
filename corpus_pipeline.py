"""Build a training mix from raw documents: ``python corpus_pipeline.py SOURCE TARGET``.

The source directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage processes the full output
of the previous stage, and its result is written to Parquet before the next one starts.

Every stage reads full texts, treats null text as empty, preserves extra columns regardless of their names, and returns
empty output for empty input. Duplicate rows and rows with a null id are kept unless a stage states otherwise.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from patronage.llm.queries import SOURCE_WEIGHT_CYCLE, read_table
from patronage.scratch import new_run_dir
from patronage.session import build_session
from patronage.sources.files import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus's ``lang`` labels and keep documents mainly in one of those languages.

    Texts that are null or contain no letters are dropped. A corpus with no labels is returned unchanged.
    """
    model = language_id.fit_language_identifier(docs)
    return (
        language_id.filter_by_language_score(docs, model) if model.languages else docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest id in each cluster.

    A duplicate id is kept once, and texts with no words never match another document.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the source's benchmark. An empty benchmark drops nothing."""
    return decontamination.drop_leaks(
        docs,
        decontamination.split_question_answer(read_table(spark, sf_dir, "benchmark")),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, using the remaining word count as the total budget.

    Returns one row per document and ``epoch``, for up to three epochs. Rows with a null id or no words are
    excluded, and a duplicate id counts once. A null source is treated as a separate source.
    The added columns ``epoch``, ``n_words`` and ``truncated`` overwrite existing columns with those names.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages and return the training mix.

    Each stage writes a new subdirectory of ``target``, which defaults to a new shared directory.
    """
    output_dir = target or new_run_dir(spark)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="the folder of the input tables")
    parser.add_argument("target", help="the folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.source, options.target)
