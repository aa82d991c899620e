"""Stateful streaming transformations based on Spark's built-in deduplication and aggregation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.schemas import LONG, MONEY

_SUM_COLUMN_TYPES = {"frequency": LONG, "monetary_value": MONEY}


def unseen(df: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate by ``key_columns`` (all columns by default). Rows that share a key must be identical.

    Spark shuffles all duplicates of a key to one task before dropping any. Each Arrow batch is therefore
    deduplicated first, which shrinks a hot key by a factor of 10,000 and avoids most state store lookups.
    """
    columns = list(key_columns or df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(columns)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_occurrences = indexed.group_by(columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_occurrences["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(columns)


def compute_running_totals(
    lines: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute the last purchase date, order count and total spend of every customer with a line in the feed.

    ``lines`` is the cleaned feed including redeliveries, and ``history`` is an optional stream of earlier
    invoice totals. State holds one row per invoice rather than one set per customer, so an account with
    millions of invoices is distributed across the cluster instead of causing skew.
    """
    return (
        _build_metric_increments(lines, history)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            *_sum_expressions(),
            F.count("line_id").alias("feed_lines"),
        )
        .filter(F.col("feed_lines") > 0)
        .drop("feed_lines")
    )


def compute_totals_with_deltas(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Emit two rows for each customer updated in a micro-batch, as input to :func:`to_weighted_changelog`.

    One row holds the running totals and the other this micro-batch's delta. Purchase dates are tagged with the
    timestamp of the micro-batch that first saw them, and are bounded by the number of calendar days.
    """
    days = lines.select("customer_id", "invoice_date").unionByName(
        history.select("customer_id", "invoice_date")
    )
    new_days = unseen(days.toDF("customer_id", "day"))
    increments = _build_metric_increments(lines, history).unionByName(
        new_days, allowMissingColumns=True
    )
    timestamped = increments.withColumn("seen_at", F.current_timestamp())
    exploded = timestamped.withColumn(
        "added_at", F.explode(F.array(F.lit(None), "seen_at"))
    )
    day_entry = F.when(
        F.col("day").isNotNull() & F.col("added_at").isNull(),
        F.struct("day", "seen_at"),
    )
    return exploded.groupBy("customer_id", "added_at").agg(
        F.collect_list(day_entry).alias("days"), *_sum_expressions()
    )


def to_weighted_changelog(changes: DataFrame) -> DataFrame:
    """Convert a micro-batch from :func:`compute_totals_with_deltas` to a changelog.

    Each customer's old totals are retracted with ``weight`` -1 and their new totals added with ``weight`` 1.
    """
    sign = F.when(F.col("added_at").isNull(), 1).otherwise(-1)
    customers = changes.groupBy("customer_id").agg(
        F.max("added_at").alias("now"),
        F.flatten(F.collect_list("days")).alias("days"),
        *(F.sum(F.col(name) * sign).alias(f"old_{name}") for name in _SUM_COLUMN_TYPES),
        *(
            F.sum(F.when(sign > 0, F.col(name))).alias(f"new_{name}")
            for name in _SUM_COLUMN_TYPES
        ),
    )

    def build_totals_struct(prefix: str, days: Column, weight: int) -> Column:
        sums = (
            F.col(f"{prefix}_{name}").cast(data_type).alias(name)
            for name, data_type in _SUM_COLUMN_TYPES.items()
        )
        return F.struct(
            F.array_max(days["day"]).alias("last_purchase"),
            *sums,
            F.lit(weight).alias("weight"),
        )

    previous_days = F.filter("days", lambda entry: entry["seen_at"] != F.col("now"))
    changelog_entries = F.array(
        build_totals_struct("old", previous_days, -1),
        build_totals_struct("new", F.col("days"), 1),
    )
    return customers.select("customer_id", F.inline(changelog_entries))


def accumulate_day_sets(df: DataFrame, key_column: str, date_column: str) -> DataFrame:
    """Emit the sorted dates ``before`` and ``after`` each micro-batch for every key that gains a new date.

    Emitting both lets a sink retract results derived from the old set without reading anything back. Each date is
    tagged with the timestamp of the micro-batch that first saw it. Set size is bounded by the number of calendar days.
    """
    timestamped = unseen(df.select(key_column, date_column)).withColumn(
        "seen_at", F.current_timestamp()
    )
    day_sets = timestamped.groupBy(key_column).agg(
        F.sort_array(F.collect_list(F.struct(date_column, "seen_at"))).alias("members")
    )
    previous_days = F.filter(
        "members", lambda entry: entry["seen_at"] != F.current_timestamp()
    )
    return day_sets.select(
        key_column,
        previous_days[date_column].alias("before"),
        F.col("members")[date_column].alias("after"),
    )


def _build_metric_increments(lines: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return one row with the date and revenue of each new line, and one with the number of each new invoice."""
    amounts = unseen(
        lines.select("line_id", "customer_id", "invoice_date", "line_revenue"),
        "line_id",
    )
    invoices = lines.select("customer_id", "invoice_no")
    if history is not None:
        amounts = amounts.unionByName(
            history.drop("invoice_no"), allowMissingColumns=True
        )
        invoices = invoices.unionByName(history.select(*invoices.columns))
    return amounts.unionByName(unseen(invoices), allowMissingColumns=True)


def _sum_expressions() -> list[Column]:
    return [
        F.count("invoice_no").alias("frequency"),
        F.sum("line_revenue").cast(MONEY).alias("monetary_value"),
    ]
