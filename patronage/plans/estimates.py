"""Approximate jobs that trade a small, documented error for lower cost on very large customer bases."""

from pyspark.sql import DataFrame, SparkSession

from patronage.models import validation
from patronage.models.features import with_scaled_features
from patronage.operators import estimates
from patronage.plans.common import (
    get_customer_metrics,
    get_cleaned_lines,
    get_customer_scores,
)
from patronage.plans.distributions import REPORTED_PERCENTILES
from patronage.profiles import MAIN, Profile
from patronage.schemas import METRIC_COLUMNS
from patronage.sources.workspace import Target, Workspace


def approx_rfm_quantiles(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Estimate score edges and chart caps in one pass, with a rank error of at most 0.01%."""
    metrics_df = get_customer_metrics(spark, source, profile)
    return estimates.approximate_percentiles(
        metrics_df, METRIC_COLUMNS, REPORTED_PERCENTILES
    )


def approx_rfm_scores(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Score and segment customers without sorting them. Each score edge has a rank error of at most 0.1%."""
    return estimates.approximate_scores(
        get_customer_metrics(spark, source, profile), profile
    )


def approx_cohort_retention(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Estimate retention using mergeable sketches for customer counts. Cohorts and month indexes are exact."""
    return estimates.estimate_retention(
        estimates.build_cohort_sketches(get_cleaned_lines(spark, source, profile)),
        profile,
    )


def approx_distinct_counts(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Write daily summaries and use only those to estimate distinct customers and invoices by day, month and overall."""
    summaries_df = estimates.build_daily_summaries(
        get_cleaned_lines(spark, source, profile)
    )
    return estimates.estimate_period_counts(
        Workspace.at(spark, target).folders.replace("daily_summaries", summaries_df)
    )


def approx_segment_silhouette(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Estimate the mean silhouette score per segment and overall, in time linear in the number of customers."""
    return validation.segment_silhouettes(
        with_scaled_features(get_customer_scores(spark, source, profile))
    )
