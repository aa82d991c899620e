"""Jobs that score customers and report on their segments."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import movement, segments
from patronage.operators.metrics import compute_customer_metrics
from patronage.operators.ranking import with_rank
from patronage.operators.scoring import frequency_sort_keys, score_customers
from patronage.plans import stages
from patronage.plans.common import (
    get_customer_metrics,
    get_cleaned_lines,
    get_raw_lines,
    get_customer_scores,
)
from patronage.profiles import EXPLORATORY, MAIN, STRICT, Profile
from patronage.scratch import materialize
from patronage.sources.workspace import Target, Workspace


def rfm_metrics(spark: SparkSession, source: str, profile: Profile = MAIN) -> DataFrame:
    """Return each customer's days since last purchase, invoice count and total spend."""
    return get_customer_metrics(spark, source, profile)


def rfm_scores(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Store the cleaned lines, then every customer's quartile scores and segment."""
    workspace = Workspace.at(spark, target)
    lines = workspace.store(
        "cleaned_transactions", get_cleaned_lines(spark, source, profile), profile
    )
    return stages.score(workspace, lines, profile)


def strict_rfm_scores(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = STRICT
) -> DataFrame:
    """Store scores based on quartile thresholds, so customers with equal metrics get equal scores."""
    return stages.score(
        Workspace.at(spark, target), get_cleaned_lines(spark, source, profile), profile
    )


def notebook_rfm_scores(
    spark: SparkSession, source: str, profile: Profile = EXPLORATORY
) -> DataFrame:
    """Score customers with the exploratory profile: fewer filters, timestamp-based recency, numeric ID tie-breaks."""
    return get_customer_scores(spark, source, profile)


def rfm_by_country(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Score customers against per-country quartiles. Different spellings count as separate countries."""
    lines = get_cleaned_lines(spark, source, replace(profile, country=None))
    return score_customers(
        compute_customer_metrics(lines, profile.snapshot, by=["country"]),
        profile,
        by=["country"],
    )


def frequency_rank(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Assign each customer a unique rank by ascending order count, breaking ties by customer ID."""
    customers = get_customer_metrics(spark, source, profile).select(
        "customer_id", "frequency"
    )
    return with_rank(customers, frequency_sort_keys(profile)).withColumnRenamed(
        "rank", "frequency_rank"
    )


def segment_summary(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Summarize each segment's size, average RFM metrics and revenue share."""
    return segments.summarize_segments(
        get_customer_scores(spark, source, profile), profile.rounding
    )


def segment_counts(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Count the customers in each segment, largest first."""
    return segments.segment_counts(get_customer_scores(spark, source, profile))


def segment_members(
    spark: SparkSession,
    source: str,
    profile: Profile = MAIN,
    segment: str = "Champions",
) -> DataFrame:
    """Return the scored customers in the given segment."""
    return segments.filter_by_segment(
        get_customer_scores(spark, source, profile), segment
    )


def segment_revenue_report(
    spark: SparkSession, source: str, profile: Profile = STRICT
) -> DataFrame:
    """Report customer count, mean metrics and revenue per segment with the strict profile, highest revenue first."""
    report = segments.build_revenue_report(
        get_customer_scores(spark, source, profile), profile.rounding
    )
    return report.withColumnRenamed("customer_count", "customers").drop("customer_pct")


def segment_shares(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return the customer and revenue shares of all four segments, highest tier first."""
    return segments.compute_segment_shares(
        get_customer_scores(spark, source, profile), profile.rounding
    )


def ranked_customers(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Rank customers by spend within their segment, and export one member list per segment."""
    scores = get_customer_scores(spark, source, profile)
    ranked = materialize(
        segments.with_spend_rank(
            scores.select("customer_id", "segment", "rfm_code", "monetary_value")
        )
    )
    sort_keys = [F.desc("monetary_value"), "customer_id"]
    Workspace.at(spark, target).exports.replace(
        "segment_members", ranked, sort_keys, split_by="segment"
    )
    return ranked


def revenue_concentration(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute the cumulative revenue share of the top 1%, 2%, ... 100% of customers by spend."""
    return segments.compute_revenue_concentration(
        get_customer_metrics(spark, source, profile), profile.rounding
    )


def variant_disagreement(spark: SparkSession, source: str) -> DataFrame:
    """Count customers for each combination of segments assigned by the main, strict and exploratory profiles."""
    return movement.compare_profile_segments(
        get_raw_lines(spark, source),
        {"main": MAIN, "strict": STRICT, "notebook": EXPLORATORY},
    )


def segment_history(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = MAIN,
    snapshots: Sequence[date] | None = None,
) -> DataFrame:
    """Store each customer's segment history as validity periods (SCD Type 2).

    By default, segments are computed for the profile's snapshot date and the first day of each
    month of that year up to that date. Each snapshot uses only the lines dated before it.
    """
    end_date = profile.snapshot
    snapshots = snapshots or [
        *(date(end_date.year, month, 1) for month in range(1, end_date.month + 1)),
        end_date,
    ]
    periods = movement.build_segment_validity_periods(
        get_cleaned_lines(spark, source, profile), snapshots, profile
    )
    return Workspace.at(spark, target).folders.replace("segment_history", periods)


def segment_migration(
    spark: SparkSession, source: str, profile: Profile = MAIN, days: int = 90
) -> DataFrame:
    """Report customer and revenue migration between segments over the ``days`` before the snapshot date."""
    return movement.compute_segment_migration(
        get_cleaned_lines(spark, source, profile),
        profile.snapshot - timedelta(days),
        profile,
    )
