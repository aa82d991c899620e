"""Reports on scored customers.

Broadcasts and unpartitioned windows are only applied to aggregates with one row per segment.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.rounding import percentage, divide_and_round
from patronage.operators.joins import join_lookup_table
from patronage.operators.quantiles import with_running_totals, value_counts
from patronage.profiles import SEGMENTS, Rounding
from patronage.schemas import MONEY


def segment_counts(scores_df: DataFrame) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return (
        scores_df.groupBy("segment")
        .agg(F.count("*").alias("customers"))
        .orderBy(F.desc("customers"), "segment")
    )


def aggregate_group_totals(
    customers_df: DataFrame, group_key: str = "segment"
) -> DataFrame:
    """Aggregate the exact sums and counts used to derive each group's means and shares."""
    return customers_df.groupBy(group_key).agg(
        F.count("*").alias("customers"),
        F.count("recency_days").alias("dated_customers"),
        F.sum("recency_days").alias("days"),
        F.sum("frequency").alias("orders"),
        F.sum("monetary_value").cast(MONEY).alias("revenue"),
    )


def mean_metric_columns(rounding: Rounding = Rounding.HALF_EVEN) -> list[Column]:
    """Return ``avg_recency``, ``avg_frequency`` and ``avg_monetary`` for :func:`aggregate_group_totals` output."""
    return [
        divide_and_round(F.col("days"), F.col("dated_customers"), 2, rounding).alias(
            "avg_recency"
        ),
        divide_and_round(F.col("orders"), F.col("customers"), 2, rounding).alias(
            "avg_frequency"
        ),
        divide_and_round(F.col("revenue"), F.col("customers"), 2, rounding).alias(
            "avg_monetary"
        ),
    ]


def summarize_segments(
    scores_df: DataFrame, rounding: Rounding = Rounding.HALF_EVEN
) -> DataFrame:
    """Return the customer count, mean metrics, revenue and shares of each non-empty segment."""
    return aggregate_group_totals(scores_df).select(
        "segment",
        F.col("customers").alias("customer_count"),
        *mean_metric_columns(rounding),
        F.col("revenue").alias("total_revenue"),
        _percent_of_total("revenue", rounding).alias("revenue_share_pct"),
        _percent_of_total("customers", rounding).alias("customer_share_pct"),
    )


def build_revenue_report(
    scores_df: DataFrame, rounding: Rounding = Rounding.HALF_UP
) -> DataFrame:
    """Summarize segments by descending revenue, with mean recency and order count rounded to one decimal."""
    customer_count = F.col("customers")
    return (
        aggregate_group_totals(scores_df)
        .select(
            "segment",
            customer_count.alias("customer_count"),
            _percent_of_total("customers", rounding).alias("customer_pct"),
            divide_and_round(
                F.col("days"), F.col("dated_customers"), 1, rounding
            ).alias("avg_recency_days"),
            divide_and_round(F.col("orders"), customer_count, 1, rounding).alias(
                "avg_orders"
            ),
            divide_and_round(F.col("revenue"), customer_count, 2, rounding).alias(
                "avg_spend"
            ),
            F.col("revenue").alias("total_revenue"),
            _percent_of_total("revenue", rounding).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("total_revenue"), "segment")
    )


def compute_segment_shares(
    scores_df: DataFrame, rounding: Rounding = Rounding.HALF_EVEN
) -> DataFrame:
    """Compute each segment's share of customers and revenue, highest tier first."""
    return with_all_segments(
        aggregate_group_totals(scores_df).select(
            "segment",
            "customers",
            "revenue",
            _percent_of_total("customers", rounding).alias("cust_pct"),
            _percent_of_total("revenue", rounding).alias("rev_pct"),
        )
    )


def with_all_segments(report_df: DataFrame) -> DataFrame:
    """Include all four segments with their ``position``, adding a row of nulls for each missing segment."""
    exploded_df = report_df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.lit(list(SEGMENTS)))
    )
    segments_df = exploded_df.select(
        F.col("col").alias("segment"), (F.col("pos") + 1).alias("position")
    )
    return segments_df.join(F.broadcast(report_df), "segment", "left").orderBy(
        "position"
    )


def filter_by_segment(scores_df: DataFrame, segment: str) -> DataFrame:
    """Return the customers in the given segment."""
    if segment not in SEGMENTS:
        raise ValueError(
            f"Unknown segment {segment!r}; expected one of {', '.join(SEGMENTS)}"
        )
    return scores_df.filter(F.col("segment") == segment)


def with_spend_rank(scores_df: DataFrame) -> DataFrame:
    """Add ``spend_rank`` within each segment, highest spend first. Ties share a rank."""
    counts_df = value_counts(scores_df, ["monetary_value"], ["segment"])
    ranks_df = with_running_totals(
        counts_df, {"rows": F.col("copies")}, ["segment"], descending=True
    ).select(
        "segment",
        F.col("value").alias("monetary_value"),
        (F.col("rows_before") + 1).alias("spend_rank"),
    )
    return join_lookup_table(scores_df, ranks_df, ["segment", "monetary_value"]).select(
        *scores_df.columns, "spend_rank"
    )


def compute_revenue_concentration(
    metrics_df: DataFrame, rounding: Rounding = Rounding.HALF_EVEN
) -> DataFrame:
    """Compute cumulative revenue for the top 1%, 2%, ... 100% of customers by spend."""
    spend = F.col("value")
    occurrences = F.col("copies")
    measures = {"rows": occurrences, "spend": (spend * occurrences).cast(MONEY)}
    cumulative_df = with_running_totals(
        value_counts(metrics_df, ["monetary_value"]), measures, descending=True
    )
    # The range of top_pct values whose lowest-spending customer has exactly this spend.
    first_pct = F.expr("rows_before * 100 div rows_total") + 1
    last_pct = F.expr("(rows_before + copies) * 100 div rows_total")
    customer_count = F.expr("(rows_total * top_pct + 99) div 100")
    revenue = (
        F.col("spend_before")
        + (spend * (customer_count - F.col("rows_before"))).cast(MONEY)
    ).cast(MONEY)
    return (
        cumulative_df.filter(first_pct <= last_pct)
        .withColumn("top_pct", F.explode(F.sequence(first_pct, last_pct)))
        .select(
            F.col("top_pct").cast("int"),
            customer_count.alias("customers"),
            revenue.alias("revenue"),
            spend.alias("min_spend"),
            percentage(revenue, F.col("spend_total"), 1, rounding).alias(
                "revenue_share_pct"
            ),
        )
    )


def sample(scores_df: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Uniformly sample up to ``size`` customers per segment and add each row's sampling ``weight``.

    Selecting the lowest customer ID hashes makes the sample independent of row order. Customers
    are prefiltered by hash so only likely candidates are ranked. The oversampling margin exceeds
    ten standard deviations, so the probability of undersampling a segment is below 1 in 10**20.
    """
    customer_hash = F.xxhash64("customer_id", F.lit(seed))
    oversample_size = size + 12 * math.sqrt(size) + 100
    segment_sizes_df = scores_df.groupBy("segment").agg(
        F.count("*").alias("segment_size")
    )
    segment_window = Window.partitionBy("segment")
    return (
        scores_df.join(F.broadcast(segment_sizes_df), "segment")
        .filter(
            (customer_hash / 2.0**64 + 0.5) * F.col("segment_size") <= oversample_size
        )
        .withColumn(
            "place",
            F.row_number().over(segment_window.orderBy(customer_hash, "customer_id")),
        )
        .filter(F.col("place") <= size)
        .select(
            *scores_df.columns,
            (F.col("segment_size") / F.count("*").over(segment_window)).alias("weight"),
        )
    )


def _percent_of_total(column: str, rounding: Rounding) -> Column:
    return percentage(
        F.col(column), F.sum(column).over(Window.partitionBy()), 1, rounding
    )
