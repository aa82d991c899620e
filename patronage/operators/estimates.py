"""Low-cost approximate aggregations with known error, built on sketches that merge across partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import scores
from patronage.functions.dates import format_month
from patronage.operators.cohorts import CELL_KEYS, build_customer_months, with_retention
from patronage.operators.quantiles import QUARTILES
from patronage.operators.scoring import with_scores
from patronage.profiles import MAIN, Profile
from patronage.schemas import MONEY, RETENTION_SCHEMA
from patronage.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# 2**15 registers give distinct counts a standard error of 0.6%, in 16 kB or less per sketch.
HLL_LG_CONFIG_K = 15


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate ``(metric, percentile, value_count, value)`` in one pass, with no sort or large shuffle."""
    agg_exprs = [
        F.struct(
            F.count(name).alias("n"),
            _approx_percentile_expr(name, percentiles).alias("cuts"),
        ).alias(name)
        for name in columns
    ]
    row_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(percentile).alias("percentile"),
            F.col(name)["n"].alias("value_count"),
            F.col(name)["cuts"][index].cast("double").alias("value"),
        )
        for name in columns
        for index, percentile in enumerate(percentiles)
    ]
    return df.agg(*agg_exprs).select(F.inline(F.array(*row_structs)))


def approximate_scores(
    metrics_df: DataFrame, profile: Profile = MAIN, rank_error: float = 0.001
) -> DataFrame:
    """Assign approximate scores and segments without ranking, sorting or reshuffling the customers.

    Recency and spend are compared with approximate quartiles. Frequency, with the customer id as a
    tie-breaker, is compared with three cutoffs whose relative rank error is at most ``rank_error``.
    """
    customers_df = materialize(metrics_df)
    customer_count, recency_quartiles, spend_quartiles = customers_df.agg(
        F.count("*"),
        _approx_percentile_expr("recency_days", QUARTILES),
        _approx_percentile_expr("monetary_value", QUARTILES),
    ).first()
    ranks = [(customer_count - 1) * percentile // 100 + 1 for percentile in QUARTILES]
    buckets = _find_rank_buckets(
        customers_df,
        [rank for rank in ranks if 0 < rank < customer_count],
        rank_error * customer_count,
    )
    sort_key = _build_sort_key(F.col("frequency"), F.col("customer_id"))
    frequency_cutoffs = [
        _build_sort_key(F.lit(bucket.frequency), F.lit(bucket.stem))
        for bucket in buckets
    ]
    score_exprs = (
        scores.score_at_most(
            F.col("recency_days"), [F.lit(cutoff) for cutoff in recency_quartiles or ()]
        ),
        scores.score_at_least(sort_key, frequency_cutoffs),
        scores.score_above(
            F.col("monetary_value"), [F.lit(cutoff) for cutoff in spend_quartiles or ()]
        ),
    )
    return with_scores(customers_df, score_exprs, profile)


def _build_sort_key(frequency: Column, customer_id: Column) -> Column:
    """Build a (frequency, binary id) sort key. UTF-8 bytes sort in code point order and can be cut at any offset."""
    return F.struct(
        frequency.cast("long").alias("frequency"),
        customer_id.cast("binary").alias("id"),
    )


@dataclass(frozen=True)
class _PrefixBucket:
    """A bucket of ``size`` customers sharing a frequency and id prefix ``stem``, starting at rank ``before``."""

    frequency: int
    stem: bytes
    before: int
    size: int


def _find_rank_buckets(
    customers_df: DataFrame, ranks: Sequence[int], tolerance: float
) -> list[_PrefixBucket]:
    """Find a small bucket containing each zero-based rank, ordering customers by frequency and id.

    Counts per frequency locate the tie group for each rank; n invoices allow only about sqrt(2n) distinct
    frequencies. Each further pass splits that group by two more bytes of the id prefix, producing at most
    65,793 rows, until the bucket size is within the tolerance.
    """
    id_bytes = F.col("customer_id").cast("binary")
    frequency_counts = [
        (frequency, b"", count)
        for frequency, count in customers_df.groupBy("frequency").count().collect()
    ]
    buckets = [_find_containing_bucket(rank, frequency_counts, 0) for rank in ranks]
    prefix_length = 0
    while oversized_buckets := {
        bucket for bucket in buckets if bucket.size > max(tolerance, 1)
    }:
        prefix_length += 2
        predicates = [
            (F.col("frequency") == b.frequency) & F.startswith(id_bytes, F.lit(b.stem))
            for b in oversized_buckets
        ]
        counts_df = (
            customers_df.filter(reduce(or_, predicates))
            .groupBy("frequency", F.substring(id_bytes, 1, prefix_length))
            .count()
        )
        prefix_counts = [
            (frequency, bytes(prefix), count)
            for frequency, prefix, count in counts_df.collect()
        ]
        for index, bucket in enumerate(buckets):
            if bucket in oversized_buckets:
                child_counts = [
                    entry
                    for entry in prefix_counts
                    if entry[0] == bucket.frequency and entry[1].startswith(bucket.stem)
                ]
                buckets[index] = _find_containing_bucket(
                    ranks[index], child_counts, bucket.before
                )
    return buckets


def _find_containing_bucket(
    place: int, prefix_counts: Sequence[tuple[int, bytes, int]], start_rank: int
) -> _PrefixBucket:
    for frequency, prefix, size in sorted(prefix_counts):
        if place < start_rank + size:
            return _PrefixBucket(frequency, prefix, start_rank, size)
        start_rank += size
    raise ValueError(f"There is no customer at place {place}")


def _approx_percentile_expr(column: str, percentiles: Sequence[int]) -> Column:
    return F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )


def build_daily_summaries(lines_df: DataFrame) -> DataFrame:
    """Aggregate line count, revenue, and customer and invoice HLL sketches per day. Undated lines form one group."""
    return lines_df.groupBy(F.col("invoice_date").alias("day")).agg(
        F.count("*").alias("line_count"),
        F.sum("line_revenue").cast(MONEY).alias("revenue"),
        _build_hll_sketch("customer_id").alias("customers"),
        _build_hll_sketch("invoice_no").alias("invoices"),
    )


def estimate_period_counts(summaries_df: DataFrame) -> DataFrame:
    """Roll up :func:`build_daily_summaries` into daily, monthly and overall totals and approximate distinct counts."""
    period_exprs = {
        "day": F.date_format("day", "yyyy-MM-dd"),
        "month": format_month("day"),
    }
    measures = [
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("customers", "invoices")
        ],
    ]
    grains = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in period_exprs.items()
    ]
    period_totals_df = (
        summaries_df.filter(F.col("day").isNotNull())
        .select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(*measures)
    )
    return period_totals_df.unionByName(
        summaries_df.agg(
            F.lit("all").alias("grain"), F.lit("all").alias("period"), *measures
        )
    )


def build_cohort_sketches(lines_df: DataFrame) -> DataFrame:
    """Build an HLL sketch of the ``customers`` in each retention cell.

    Unlike counts, sketches can be merged with ``hll_union_agg`` to count the customers active in any
    range of months, such as a quarter, without rescanning the lines.
    """
    sketches_df = (
        build_customer_months(lines_df)
        .groupBy(*CELL_KEYS)
        .agg(_build_hll_sketch("customer_id").alias("customers"))
    )
    return sketches_df.withColumn("cohort_month", format_month("cohort_month"))


def estimate_retention(sketches_df: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Estimate the retention table from the output of :func:`build_cohort_sketches`."""
    counts_df = sketches_df.select(
        *CELL_KEYS, F.hll_sketch_estimate("customers").alias("customer_count")
    )
    return with_retention(counts_df, profile).select(*RETENTION_SCHEMA.names)


def _build_hll_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which are valid values here, so add a prefix to count them.
    return F.hll_sketch_agg(F.concat(F.lit("#"), column), HLL_LG_CONFIG_K)
