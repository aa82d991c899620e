"""Aggregate purchase lines into recency, frequency and monetary value (RFM) per customer.

Lines are pre-aggregated by customer and invoice before the shuffle. This limits skew: a trade
account with a third of all lines is distributed across the cluster by invoice.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import whole_days_until
from patronage.schemas import MONEY


def customer_totals(
    lines_df: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate lines to ``(*by, customer_id, last_purchase, frequency, monetary_value)`` plus any ``extra_aggs``."""
    return lines_df.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_revenue").cast(MONEY).alias("monetary_value"),
        *extra_aggs,
    )


def aggregate_invoice_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and invoice, preserving the result of :func:`customer_totals`."""
    return lines_df.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("invoice_date"),
        F.sum("line_revenue").cast(MONEY).alias("line_revenue"),
    )


def aggregate_totals_by_view(
    lines_df: DataFrame, view_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute :func:`customer_totals` for a few overlapping views of the lines in one scan.

    ``view_filters`` maps each view name to its predicate. Returns one row per ``view`` and customer with a
    matching line. Each view is aggregated in its own columns, which avoids duplicating lines per view.
    """
    invoice_aggs, customer_aggs = [], []
    for index, (name, predicate) in enumerate(view_filters.items()):
        date_column = f"day_{index}"
        spend_column = f"spend_{index}"
        invoice_aggs.append(
            F.max(F.when(predicate, F.col("invoice_date"))).alias(date_column)
        )
        invoice_aggs.append(
            F.sum(F.when(predicate, F.col("line_revenue"))).alias(spend_column)
        )
        view_totals = F.struct(
            F.lit(name).alias("view"),
            F.col("customer_id"),
            F.max(date_column).alias("last_purchase"),
            F.count(F.when(F.col(spend_column).isNotNull(), F.col("invoice_no"))).alias(
                "frequency"
            ),
            F.sum(spend_column).cast(MONEY).alias("monetary_value"),
        )
        customer_aggs.append(view_totals)
    return (
        lines_df.groupBy("customer_id", "invoice_no")
        .agg(*invoice_aggs)
        .groupBy("customer_id")
        .agg(F.array(*customer_aggs).alias("views"))
        .select(F.inline("views"))
        .filter(F.col("monetary_value").isNotNull())
    )


def with_recency(totals_df: DataFrame, snapshot: date | Column) -> DataFrame:
    """Replace ``last_purchase`` with ``recency_days``, which is null for a customer with no dated line."""
    recency = whole_days_until(snapshot, F.col("last_purchase")).alias("recency_days")
    return totals_df.select(
        *[recency if name == "last_purchase" else name for name in totals_df.columns]
    )


def compute_customer_metrics(
    lines_df: DataFrame, snapshot: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute days since the last purchase, distinct invoice count and total spend per customer."""
    return with_recency(customer_totals(lines_df, by=by), snapshot)


def compute_metrics_as_of(lines_df: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Compute point-in-time customer metrics for each ``snapshot``, using only lines dated before it.

    The lines are scanned once regardless of the number of snapshots. They are aggregated to one row
    per customer and period between snapshots, then accumulated into running totals.
    """
    snapshot_dates = sorted(set(snapshots))
    invoice_date = F.col("invoice_date")
    period = F.coalesce(
        *[
            F.when(invoice_date < snapshot, index)
            for index, snapshot in enumerate(snapshot_dates, 1)
        ]
    )
    is_first_invoice_period = F.col("invoice_no").isNotNull() & (
        F.col("period")
        == F.min("period").over(Window.partitionBy("customer_id", "invoice_no"))
    )
    period_totals_df = (
        lines_df.filter(invoice_date < snapshot_dates[-1])
        .groupBy("customer_id", "invoice_no", period.alias("period"))
        .agg(
            F.max(invoice_date).alias("last_purchase"),
            F.sum("line_revenue").alias("spend"),
        )
        .withColumn("opens_invoice", is_first_invoice_period)
        .groupBy("customer_id", "period")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("opens_invoice").alias("orders"),
            F.sum("spend").cast(MONEY).alias("spend"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    num_snapshots_covered = F.lead("period", default=len(snapshot_dates) + 1).over(
        customer_window
    ) - F.col("period")
    running_totals_df = period_totals_df.select(
        F.slice(F.lit(snapshot_dates), F.col("period"), num_snapshots_covered).alias(
            "snapshot"
        ),
        "customer_id",
        "last_purchase",
        F.sum("orders").over(customer_window).alias("frequency"),
        F.sum("spend").over(customer_window).cast(MONEY).alias("monetary_value"),
    )
    return with_recency(
        running_totals_df.withColumn("snapshot", F.explode("snapshot")),
        F.col("snapshot"),
    )
