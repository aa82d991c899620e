"""Weighted source mixing with exact word budgets, using only DataFrame functions.

Each document gets a pseudorandom hash key. Each source's key space is split into fixed ranges that are sorted and
summed independently, so even the largest source is distributed across the cluster. Adding the totals of preceding
ranges gives each document its cumulative word offset. A budget is filled with full epochs, followed by a partial
epoch in key order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.llm.frames import (
    prepare_documents,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from patronage.llm.texts import NON_SPACE, SPACE
from patronage.operators.ranking import with_rank

_RANGE_BITS = 12


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    ranked = with_rank(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    cycle_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), cycle_index).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``, and ``taken`` (words
    sampled). The total budget is ``share`` times the corpus word count, split across sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. The words sampled from a source, including repeats, sum exactly to its rounded target.
    The sample depends on the seed but not on the partitioning.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null and empty texts
    have size 0, and a long text may be truncated. Rows are deduplicated by ``doc_id``, keeping the text that sorts
    first. Rows with a null id are dropped. Empty input returns no rows.
    """
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    doc_sizes = checkpoint_to_storage(
        prepare_documents(docs, "source").select(
            "doc_id",
            _source_key(),
            F.regexp_count("text", F.lit(f"{NON_SPACE}+")).cast("long").alias("size"),
            sort_key.alias("key"),
            F.shiftright(sort_key, 64 - _RANGE_BITS).alias("range"),
        )
    )
    range_totals = doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("size"))
    ranges = checkpoint_to_storage(
        range_totals.withColumn(
            "offset",
            _cumulative_size_before(Window.partitionBy("source").orderBy("range")),
        )
    )
    budgets = ranges.drop("size").join(
        _compute_source_targets(ranges, weights, share, max_epochs), "source"
    )

    word_offset = F.col("offset") + _cumulative_size_before(
        Window.partitionBy("source", "range").orderBy("key", "doc_id")
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(budget % epoch_size - word_offset, F.lit(0)), "size"
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    docs_with_budgets = doc_sizes.join(budgets, ["source", "range"])
    return docs_with_budgets.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix``, returning one row per document for each ``epoch`` (1-based) in which it is sampled.

    ``n_words`` is the row's word count. At most one row per source is truncated to fit the budget, and is flagged
    by ``truncated``. These three columns overwrite input columns of the same name; all others pass through.
    """
    plan = (
        plan_mix(docs, weights, share, max_epochs, seed)
        .filter(F.col("taken") > 0)
        .select("doc_id", "size", "taken")
    )
    unique_docs = (
        deduplicate_by_id(docs)
        .drop("epoch", "n_words", "truncated")
        .select("doc_id", F.struct("*").alias("row"))
    )
    epochs = F.sequence(F.lit(1), F.ceil(F.try_divide("taken", "size")).cast("int"))
    epoch_rows = unique_docs.join(
        checkpoint_to_storage(plan).hint("shuffle_hash"), "doc_id"
    ).withColumn("epoch", F.explode(epochs))

    n_words = F.least(F.col("taken") - (F.col("epoch") - 1) * F.col("size"), "size")
    is_truncated = n_words < F.col("size")
    words_with_whitespace = F.split("row.text", f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = F.when(
        is_truncated,
        F.array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), ""),
    )
    row = F.col("row").withField("text", truncated_text.otherwise(F.col("row.text")))
    sampled_rows = epoch_rows.select(
        row.alias("row"),
        "epoch",
        n_words.alias("n_words"),
        is_truncated.alias("truncated"),
    )
    return sampled_rows.select("row.*", "epoch", "n_words", "truncated")


def _source_key() -> Column:
    # Wrap the source in a struct to get a null-safe join key: null struct fields compare as equal.
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _cumulative_size_before(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")


def _compute_source_targets(
    ranges: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's size and target, raising the words per unit weight until no more sources hit their cap."""
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_to_storage(source_sizes.join(source_weights, "source", "left"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = remaining_words / remaining_weight
