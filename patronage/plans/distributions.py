"""Jobs that describe the distributions of the RFM metrics."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import distributions, segments
from patronage.operators.quantiles import describe_columns, build_percentile_table
from patronage.plans.common import get_customer_metrics, get_customer_scores
from patronage.profiles import MAIN, Profile
from patronage.schemas import METRIC_COLUMNS

# The quartiles used as score edges, and the percentiles used to cap chart values.
REPORTED_PERCENTILES = (25, 50, 75, 95, 97, 99)


def describe_rfm(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each RFM metric."""
    return describe_columns(
        get_customer_metrics(spark, source, profile), METRIC_COLUMNS
    )


def rfm_quantiles(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute the exact, linearly interpolated percentiles used for score edges and chart caps."""
    return build_percentile_table(
        get_customer_metrics(spark, source, profile),
        METRIC_COLUMNS,
        REPORTED_PERCENTILES,
    )


def metric_histograms(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute a 40-bin equal-width histogram per metric, capping outliers at the 99th percentile for readability."""
    return distributions.compute_histograms(
        get_customer_metrics(spark, source, profile)
    )


def segment_scatter(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return one scatter plot point per customer, with spend capped at their segment's 97th percentile."""
    return distributions.build_scatter_points(
        get_customer_scores(spark, source, profile)
    )


def segment_sample(
    spark: SparkSession, source: str, profile: Profile = MAIN, size: int = 500
) -> DataFrame:
    """Return a reproducible, weighted sample stratified by segment, for datasets too large to plot in full."""
    return segments.sample(
        get_customer_scores(spark, source, profile).select(
            "customer_id", *METRIC_COLUMNS, "segment"
        ),
        size,
    )


def segment_medians(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute the median per segment and metric, after capping values at the overall 95th percentile."""
    return distributions.compute_medians(
        distributions.count_capped_values(get_customer_scores(spark, source, profile))
    )


def segment_density(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the capped values per segment and metric, for violin plots."""
    return distributions.estimate_densities(
        distributions.count_capped_values(get_customer_scores(spark, source, profile))
    )
