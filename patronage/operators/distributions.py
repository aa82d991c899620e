"""Build the data for distribution charts: histograms, scatter points, medians and violin plots.

All statistics are computed from value counts rather than customer rows. Broadcast tables have one
row per metric, segment or (segment, metric) pair, so at most twelve rows.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.quantiles import compute_percentiles, value_counts
from patronage.schemas import METRIC_COLUMNS
from patronage.scratch import materialize

# Densities below this are reported as 0.
NEGLIGIBLE_DENSITY = 1e-100

_GROUP_KEYS = ["segment", "metric"]


def compute_histograms(
    metrics_df: DataFrame, bins: int = 40, cap_percentile: int = 99
) -> DataFrame:
    """Compute equal-width bins for each metric from its minimum to ``cap_percentile``, including empty bins.

    Values above the percentile count in the last bin. A constant metric is given a range of 1.
    """
    counts_df = materialize(value_counts(metrics_df, METRIC_COLUMNS))
    min_value = F.col("p0")
    cap = F.col(f"p{cap_percentile}")
    padding = F.when(min_value == cap, F.lit(Decimal("0.5"))).otherwise(0)
    ranges_df = materialize(
        compute_percentiles(counts_df, (0, cap_percentile)).select(
            "metric",
            cap.alias("cap"),
            (min_value - padding).alias("start"),
            (cap - min_value + padding * 2).alias("span"),
        )
    )
    # Use integer division on decimals so a value on a bin edge always falls in the upper bin.
    raw_bin_index = F.expr(f"(least(value, cap) - start) * {bins} div span")
    bin_counts_df = (
        counts_df.join(F.broadcast(ranges_df), "metric")
        .groupBy(
            "metric", F.least(raw_bin_index, F.lit(bins - 1)).cast("int").alias("bin")
        )
        .agg(F.sum("copies").alias("customers"))
    )
    start = F.col("start")
    span = F.col("span")
    bin_index = F.col("bin").cast("decimal(6,0)")
    return (
        ranges_df.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(bin_counts_df, ["metric", "bin"], "left")
        .select(
            "metric",
            "bin",
            ((start * bins + span * bin_index).cast("double") / bins).alias("lo"),
            ((start * bins + span * (bin_index + 1)).cast("double") / bins).alias("hi"),
            F.coalesce("customers", F.lit(0)).alias("customers"),
        )
    )


def build_scatter_points(scores_df: DataFrame, cap_percentile: int = 97) -> DataFrame:
    """Return each customer's metrics, with spend capped at their segment's ``cap_percentile``."""
    counts_df = value_counts(scores_df, ["monetary_value"], ["segment"])
    caps_df = compute_percentiles(counts_df, [cap_percentile], ["segment"])
    capped_spend = F.least("monetary_value", f"p{cap_percentile}").cast("double")
    return scores_df.join(F.broadcast(caps_df), "segment").select(
        "customer_id",
        "segment",
        "recency_days",
        "frequency",
        capped_spend.alias("capped_spend"),
    )


def count_capped_values(scores_df: DataFrame, cap_percentile: int = 95) -> DataFrame:
    """Return ``(segment, metric, cap, value, copies)`` after capping each metric at its global percentile."""
    counts_df = materialize(value_counts(scores_df, METRIC_COLUMNS, ["segment"]))
    caps_df = compute_percentiles(counts_df, [cap_percentile]).select(
        "metric", F.col(f"p{cap_percentile}").alias("cap")
    )
    return materialize(
        counts_df.join(F.broadcast(caps_df), "metric")
        .groupBy(
            *_GROUP_KEYS,
            "cap",
            F.least("value", "cap").cast("decimal(24,4)").alias("value"),
        )
        .agg(F.sum("copies").alias("copies"))
    )


def compute_medians(capped_counts_df: DataFrame) -> DataFrame:
    """Compute the median per segment and metric from the output of :func:`count_capped_values`."""
    return compute_percentiles(capped_counts_df, [50], ["segment", "cap"]).select(
        *_GROUP_KEYS,
        F.col("value_count").alias("customers"),
        F.col("cap").cast("double"),
        F.col("p50").cast("double").alias("median"),
    )


def estimate_densities(capped_counts_df: DataFrame, num_points: int = 100) -> DataFrame:
    """Compute a Gaussian kernel density estimate per segment and metric from :func:`count_capped_values`.

    The density is evaluated at ``num_points`` evenly spaced points over the group's range, using Scott's
    rule for the bandwidth. Groups with a single distinct value have zero variance and are omitted.
    """
    value = F.col("value")
    weight = F.col("copies")
    count = F.col("count")
    group_stats_df = (
        capped_counts_df.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(weight).alias("count"),
            (F.sum(value * weight).cast("double") / F.sum(weight)).alias("mean"),
            F.min(value).alias("low"),
            (F.max(value) - F.min(value)).cast("double").alias("span"),
        )
        .filter(F.col("span") > 0)
    )
    variance = F.sum(weight * (value - F.col("mean")) ** 2) / (count - 1)
    bandwidths_df = (
        capped_counts_df.join(F.broadcast(group_stats_df), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "count", "low", "span")
        .agg((F.sqrt(variance) * count**-0.2).alias("bandwidth"))
    )
    grid_offset = F.col("span") * (F.col("point") / (num_points - 1))
    scaled_distance = (grid_offset - F.col("offset")) / F.col("bandwidth")
    density = F.col("mass") / (count * F.col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        capped_counts_df.join(F.broadcast(bandwidths_df), _GROUP_KEYS)
        .withColumns(
            {
                "offset": (value - F.col("low")).cast("double"),
                "low": F.col("low").cast("double"),
            }
        )
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .groupBy(*_GROUP_KEYS, "count", "low", "span", "bandwidth", "point")
        .agg(
            F.sum(weight * F.exp(-scaled_distance * scaled_distance / 2)).alias("mass")
        )
        .select(
            *_GROUP_KEYS,
            "point",
            (F.col("low") + grid_offset).alias("x"),
            F.when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density"),
        )
    )
