"""Compare customer segments over time and across rule profiles."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.rounding import percentage
from patronage.operators.cleaning import all_of, cleaning_rules, line_value
from patronage.operators.joins import union_by_name
from patronage.operators.metrics import (
    compute_metrics_as_of,
    aggregate_totals_by_view,
    with_recency,
)
from patronage.operators.scoring import score_customers
from patronage.profiles import MAIN, Profile
from patronage.schemas import MONEY
from patronage.scratch import materialize
from patronage.session import run_concurrently


def build_segment_validity_periods(
    lines_df: DataFrame, snapshots: Sequence[date], profile: Profile = MAIN
) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and run of consecutive snapshots in a segment.

    The current row has a null ``valid_to``. All snapshots are scored together, each with its own quartiles and ranks.
    """
    scores_df = score_customers(
        compute_metrics_as_of(lines_df, snapshots), profile, by=["snapshot"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot")
    return (
        scores_df.select(
            "customer_id",
            "snapshot",
            "segment",
            F.lag("segment").over(customer_window).alias("previous"),
        )
        .filter(~F.col("segment").eqNullSafe(F.col("previous")))
        .select(
            "customer_id",
            F.col("snapshot").alias("valid_from"),
            F.lead("snapshot").over(customer_window).alias("valid_to"),
            "segment",
        )
    )


def compute_segment_migration(
    lines_df: DataFrame, baseline_date: date, profile: Profile = MAIN
) -> DataFrame:
    """Aggregate customers and revenue by segment at ``baseline_date`` (``New`` if none) and current segment."""
    is_current = F.col("view") == "now"
    totals_df = aggregate_totals_by_view(
        lines_df, {"then": F.col("invoice_date") < baseline_date, "now": F.lit(True)}
    )
    metrics_df = with_recency(
        totals_df, F.when(is_current, profile.snapshot).otherwise(baseline_date)
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        score_customers(metrics_df, profile, by=["view"])
        .groupBy("customer_id")
        .agg(
            _segment_for_view("then", "New").alias("from_segment"),
            _segment_for_view("now", None).alias("to_segment"),
            F.max(F.when(is_current, F.col("monetary_value"))).alias("spend"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"), F.sum("spend").cast(MONEY).alias("revenue")
        )
        .withColumn(
            "share_pct",
            percentage(F.col("customers"), from_segment_total, 1, profile.rounding),
        )
    )


def compare_profile_segments(
    raw_df: DataFrame, profiles: Mapping[str, Profile]
) -> DataFrame:
    """Count customers per ``<name>_segment`` combination, using ``Absent`` where a profile drops all their lines.

    The raw lines are scanned once for all profiles.
    """
    view_filters = {
        name: all_of(cleaning_rules(profile).values())
        for name, profile in profiles.items()
    }
    lines_df = raw_df.filter(reduce(or_, view_filters.values())).withColumn(
        "line_revenue", line_value()
    )
    totals_df = materialize(aggregate_totals_by_view(lines_df, view_filters))

    def score_profile(name: str, profile: Profile) -> DataFrame:
        profile_totals_df = totals_df.filter(F.col("view") == name)
        if not profile.keep_precision:
            profile_totals_df = profile_totals_df.withColumn(
                "last_purchase", F.to_date("last_purchase")
            )
        return score_customers(
            with_recency(profile_totals_df, profile.snapshot), profile
        )

    segment_columns = {name: f"{name}_segment" for name in profiles}
    return (
        union_by_name(
            run_concurrently(
                raw_df.sparkSession,
                *[partial(score_profile, *item) for item in profiles.items()],
            )
        )
        .groupBy("customer_id")
        .agg(
            *[
                _segment_for_view(name, "Absent").alias(column)
                for name, column in segment_columns.items()
            ]
        )
        .groupBy(*segment_columns.values())
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "all_agree",
            F.size(F.array_distinct(F.array(*segment_columns.values()))) == 1,
        )
    )


def _segment_for_view(view: str, default: str | None) -> Column:
    """Return an aggregate expression for a customer's segment in ``view``, or ``default`` if they have none."""
    return F.coalesce(
        F.max(F.when(F.col("view") == view, F.col("segment"))), F.lit(default)
    )
