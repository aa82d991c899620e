"""Exact order statistics for counts and monetary amounts.

Spark's ``percentile`` collects every distinct value of a group in one task. To avoid this, equal
values are first aggregated into one row, and the cumulative count is computed in two stages:
within fixed-width value blocks, and across the block totals.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.functions.rounding import (
    to_hundredths,
    divide_and_round,
    round_decimal,
    exact_sample_stddev,
)
from patronage.schemas import MONEY
from patronage.scratch import materialize

# With two decimal places, a block of this width holds at most 100,000 distinct values.
BLOCK_WIDTH = 1000

QUARTILES = (25, 50, 75)
PERCENTILE_TYPE = DecimalType(26, 6)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value per column in one scan, returning ``(*by, metric, value, copies)``."""
    return (
        df.unpivot(list(by), list(columns), "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*by, "metric", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("value", F.col("value").cast(MONEY))
    )


def with_running_totals(
    counts_df: DataFrame,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a running total and a group total per measure to the output of :func:`value_counts`.

    ``<name>_before`` sums the measure over the preceding values of the same metric and group, and
    ``<name>_total`` sums it over all of their values.
    """
    sort_order = F.desc if descending else F.asc
    group_keys = [*by, "metric"]
    # Make the join key non-nullable. Otherwise Spark adds a null filter to one side, which prevents scan reuse.
    block_id = F.coalesce(
        F.floor(F.col("value").cast("double") / BLOCK_WIDTH), F.lit(0)
    )
    blocks_df = counts_df.withColumns(
        {"_block": block_id, **{f"_{name}": expr for name, expr in measures.items()}}
    )
    group_window = Window.partitionBy(*group_keys)
    cross_block_window = group_window.orderBy(sort_order("_block"))
    offsets_df = (
        blocks_df.groupBy(*group_keys, "_block")
        .agg(*[F.sum(f"_{name}").alias(name) for name in measures])
        .select(
            *group_keys,
            "_block",
            *[
                (F.sum(name).over(cross_block_window) - F.col(name)).alias(
                    f"_{name}_offset"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    block_window = (
        Window.partitionBy(*group_keys, "_block")
        .orderBy(sort_order("value"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (
            F.col(f"_{name}_offset")
            + F.sum(f"_{name}").over(block_window)
            - F.col(f"_{name}")
        ).alias(f"{name}_before")
        for name in measures
    ]
    group_totals = [f"{name}_total" for name in measures]
    return blocks_df.join(offsets_df, [*group_keys, "_block"]).select(
        *counts_df.columns, *running_totals, *group_totals
    )


def compute_percentiles(
    counts_df: DataFrame, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact decimal percentiles from :func:`value_counts` as ``(*by, metric, value_count, p<percent>...)``.

    Each percentile is linearly interpolated at the zero-based position ``(n - 1) * percent / 100``.
    This equals the mean of the sorted values over a one-row-wide interval starting at that position,
    so each value is weighted by the overlap between its row range and the interval.
    """
    start = F.col("rows_before") * 100
    end = start + F.col("copies") * 100

    def interpolate_percentile(percent: int) -> Column:
        position = (F.col("rows_total") - 1) * percent
        overlap = F.least(end, position + 100) - F.greatest(start, position)
        weight = overlap.cast("decimal(3,0)") * Decimal("0.01")
        return (
            F.sum(F.when(overlap > 0, F.col("value") * weight))
            .cast(PERCENTILE_TYPE)
            .alias(f"p{percent}")
        )

    return (
        with_running_totals(counts_df, {"rows": F.col("copies")}, by)
        .groupBy(*by, "metric")
        .agg(
            F.sum("copies").alias("value_count"),
            *map(interpolate_percentile, percentiles),
        )
    )


def build_percentile_table(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(metric, percentile, value)`` per column and percentile. Columns with no values yield nulls."""
    wide_df = _add_missing_metrics(
        columns, compute_percentiles(value_counts(df, columns), percentiles)
    )
    percentile_structs = [
        F.struct(
            F.lit(percent).alias("percentile"),
            F.col(f"p{percent}").cast("double").alias("value"),
        )
        for percent in percentiles
    ]
    return wide_df.select("metric", F.inline(F.array(*percentile_structs)))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and quartiles, exact to 2 decimals."""
    counts_df = materialize(value_counts(df, columns))
    hundredths = to_hundredths(F.col("value"))
    occurrences = F.col("copies")
    sums_df = counts_df.groupBy("metric").agg(
        F.sum(hundredths * occurrences).alias("total"),
        F.sum(hundredths * hundredths * occurrences).alias("squares"),
    )
    percentiles = {"minimum": 0, "q1": 25, "median": 50, "q3": 75, "maximum": 100}
    count = F.col("value_count")
    total = F.col("total")
    return _add_missing_metrics(
        columns,
        compute_percentiles(counts_df, list(percentiles.values())).join(
            sums_df, "metric"
        ),
    ).select(
        "metric",
        F.coalesce(count, F.lit(0)).alias("value_count"),
        divide_and_round(total / 100, count, 2).alias("mean"),
        exact_sample_stddev(count, total, F.col("squares")).alias("std"),
        *[
            round_decimal(F.col(f"p{percent}"), 2).cast(MONEY).alias(name)
            for name, percent in percentiles.items()
        ],
    )


def _add_missing_metrics(metric_names: Sequence[str], stats_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each metric missing from ``stats_df``."""
    names_df = stats_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(metric_names))).alias("metric")
    )
    return names_df.join(stats_df, "metric", "left")
