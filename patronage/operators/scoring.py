"""Quartile-based recency, frequency and monetary (RFM) scoring and customer segmentation."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import scores
from patronage.operators.cleaning import clean_lines
from patronage.operators.joins import join_lookup_table
from patronage.operators.metrics import compute_customer_metrics
from patronage.operators.quantiles import (
    PERCENTILE_TYPE,
    QUARTILES,
    compute_percentiles,
    value_counts,
)
from patronage.operators.ranking import with_rank
from patronage.profiles import MAIN, Profile
from patronage.schemas import METRIC_COLUMNS, TEXT, table
from patronage.scratch import materialize

# Maps each metric name to its three quartile edges.
QuartileEdges = Mapping[str, Sequence[Column]]

QUARTILE_SCHEMA = table(
    metric=TEXT, p25=PERCENTILE_TYPE, p50=PERCENTILE_TYPE, p75=PERCENTILE_TYPE
)
_QUARTILE_COLUMNS = QUARTILE_SCHEMA.names[1:]


def segment_customers(raw_df: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Clean raw invoice lines and return one scored and segmented row per customer."""
    return score_purchases(clean_lines(raw_df, profile), profile)


def score_purchases(lines_df: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Aggregate cleaned invoice lines into one scored and segmented row per customer."""
    return score_customers(
        compute_customer_metrics(lines_df, profile.snapshot), profile
    )


def score_customers(
    metrics_df: DataFrame, profile: Profile = MAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Add the RFM scores, total, code and segment, using separate quartiles for each ``by`` group.

    The metrics are computed once and materialized, so the result is cheap to reuse.
    """
    if profile.score_by_threshold:
        customers_df = materialize(metrics_df)
        customers_df, edges = _attach_quartiles(
            customers_df,
            compute_quartiles(customers_df, METRIC_COLUMNS, by),
            METRIC_COLUMNS,
            by,
        )
        return with_scores(
            customers_df,
            build_threshold_scores(edges),
            profile,
            keep=metrics_df.columns,
        )

    value_metrics = ["recency_days", "monetary_value"]
    customers_df = with_rank(metrics_df, [*by, *frequency_sort_keys(profile)])
    quartiles_df = compute_quartiles(customers_df, value_metrics, by).unionByName(
        _compute_rank_quartiles(customers_df, by)
    )
    customers_df, edges = _attach_quartiles(
        customers_df, quartiles_df, [*value_metrics, "rank"], by
    )
    score_exprs = (
        scores.score_at_most(F.col("recency_days"), edges["recency_days"]),
        scores.score_above(F.col("rank"), edges["rank"]),
        scores.score_above(F.col("monetary_value"), edges["monetary_value"]),
    )
    return with_scores(customers_df, score_exprs, profile, keep=metrics_df.columns)


def frequency_sort_keys(profile: Profile = MAIN) -> list[Column]:
    """Return keys that sort customers by order count, breaking ties by customer ID."""
    customer_id = F.col("customer_id")
    return [
        F.col("frequency"),
        *(
            scores.numeric_id_order(customer_id)
            if profile.numeric_id_order
            else [customer_id]
        ),
    ]


def build_threshold_scores(edges: QuartileEdges) -> tuple[Column, Column, Column]:
    """Build the three RFM score expressions from quartile thresholds. Each row is scored independently."""
    return (
        scores.score_at_most(F.col("recency_days"), edges["recency_days"]),
        scores.score_at_least(F.col("frequency"), edges["frequency"]),
        scores.score_at_least(F.col("monetary_value"), edges["monetary_value"]),
    )


def with_scores(
    customers_df: DataFrame,
    score_exprs: Sequence[Column],
    profile: Profile = MAIN,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Select the ``keep`` columns and add the given R, F and M scores with their total, code and segment."""
    score_names = ("r_score", "f_score", "m_score")
    r_score, f_score, m_score = map(F.col, score_names)
    total = r_score + f_score + m_score
    scored_df = customers_df.select(
        *keep,
        *[
            score.alias(name)
            for score, name in zip(score_exprs, score_names, strict=True)
        ],
    )
    return scored_df.withColumns(
        {
            "rfm_total": total,
            "rfm_code": (r_score * 100 + f_score * 10 + m_score).cast("string"),
            "segment": scores.assign_segment(total, profile.tier_floors),
        }
    )


def compute_quartiles(
    metrics_df: DataFrame,
    columns: Sequence[str] = METRIC_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exact quartiles as ``(*by, metric, p25, p50, p75)``."""
    return compute_percentiles(
        value_counts(metrics_df, columns, by), QUARTILES, by
    ).drop("value_count")


def collect_quartile_edges(quartiles_df: DataFrame) -> QuartileEdges:
    """Collect ungrouped :func:`compute_quartiles` output (one row per metric) as literals.

    A metric with no values maps to an empty list.
    """
    return defaultdict(
        list,
        {
            row["metric"]: [F.lit(row[quartile]) for quartile in _QUARTILE_COLUMNS]
            for row in quartiles_df.collect()
        },
    )


def _compute_rank_quartiles(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute rank quartiles from each group's min and max rank, since its ranks are consecutive.

    Bucketing on these edges differs from ``ntile(4)``: six customers score 1, 1, 2, 3, 4, 4.
    """
    min_rank, max_rank = F.min("rank"), F.max("rank")
    edges = (
        min_rank + (max_rank - min_rank) * (Decimal(percent) / 100)
        for percent in QUARTILES
    )
    quartile_exprs = [
        edge.cast(PERCENTILE_TYPE).alias(name)
        for edge, name in zip(edges, _QUARTILE_COLUMNS, strict=True)
    ]
    return ranked_df.groupBy(*by).agg(F.lit("rank").alias("metric"), *quartile_exprs)


def _attach_quartiles(
    customers_df: DataFrame,
    quartiles_df: DataFrame,
    metric_names: Sequence[str],
    by: Sequence[str],
) -> tuple[DataFrame, QuartileEdges]:
    """Return the customers and their quartile edges: joined columns if grouped, otherwise literals."""
    if not by:
        return customers_df, collect_quartile_edges(quartiles_df)
    pivot_exprs = {
        f"{metric}_{quartile}": F.max(
            F.when(F.col("metric") == metric, F.col(quartile))
        )
        for metric in metric_names
        for quartile in _QUARTILE_COLUMNS
    }
    group_edges_df = quartiles_df.groupBy(*by).agg(
        *[edge.alias(name) for name, edge in pivot_exprs.items()]
    )
    edges = {
        metric: [F.col(f"{metric}_{quartile}") for quartile in _QUARTILE_COLUMNS]
        for metric in metric_names
    }
    return join_lookup_table(customers_df, group_edges_df, by), edges
