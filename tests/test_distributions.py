import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import distributions, segments
from patronage.operators.quantiles import compute_percentiles, value_counts
from patronage.plans.common_sql import CUSTOMER_SCORES
from patronage.plans.distributions import segment_sample
from patronage.schemas import CUSTOMER_METRICS_SCHEMA, METRIC_COLUMNS, TEXT, table
from patronage.session import create_small_dataframe
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    rows,
    run_sql,
    settings,
)


def make_customers_df(spark, customers):
    """Build a customer DataFrame from ``(recency, frequency, spend, segment)`` tuples."""
    records = [
        (str(index), recency, frequency, Decimal(spend), segment)
        for index, (recency, frequency, spend, segment) in enumerate(customers)
    ]
    return create_small_dataframe(
        spark, records, table(CUSTOMER_METRICS_SCHEMA, segment=TEXT)
    )


def test_percentiles_interpolate_without_rounding(spark):
    customers_df = make_customers_df(
        spark, [(1, 1, spend, "Loyal") for spend in ("1.10", "2.20", "3.33", "9.99")]
    )
    percentiles_df = compute_percentiles(
        value_counts(customers_df, ["monetary_value"]), [0, 25, 50, 75, 100]
    )
    assert rows(percentiles_df) == [
        (
            "monetary_value",
            4,
            *map(Decimal, ("1.10", "1.925", "2.765", "4.995", "9.99")),
        )
    ]


def test_grouped_percentiles_match_numpy_across_blocks_signs_and_ties(spark):
    rng = random.Random(3)
    percents = [1, 25, 50, 97, 99]
    groups = {
        "wide": [Decimal(rng.randrange(-(10**7), 10**7)) / 100 for _ in range(700)],
        "tied": [Decimal(rng.choice([0, 0, 0, 1000, 999, -1000])) for _ in range(301)],
        "pair": [Decimal(1), Decimal(10**15)],
        "lone": [Decimal(7)],
    }
    customers_df = make_customers_df(
        spark,
        [(None, 1, spend, name) for name, spends in groups.items() for spend in spends],
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        counts_df = value_counts(
            customers_df, ["monetary_value", "recency_days"], ["segment"]
        )
        actual = rows(compute_percentiles(counts_df, percents, ["segment"]))
    assert len(actual) == len(groups)
    for name, _, count, *percentiles in actual:
        assert count == len(groups[name])
        expected = np.percentile(np.array(groups[name], float), percents)
        assert list(map(float, percentiles)) == pytest.approx(expected, rel=1e-12)


def test_histogram_assigns_edges_to_upper_bin_and_centers_constant_metric(spark):
    spends = ["0.10", "0.40", "0.70", "4.10", "4.10"]
    histograms_df = distributions.compute_histograms(
        make_customers_df(spark, [(None, 3, spend, "Loyal") for spend in spends])
    )
    assert histograms_df.count() == 80
    assert rows(histograms_df.where("customers > 0")) == [
        ("frequency", 20, 3.0, 3.025, 5),
        ("monetary_value", 0, 0.1, 0.2, 1),
        ("monetary_value", 3, 0.4, 0.5, 1),
        ("monetary_value", 6, 0.7, 0.8, 1),
        ("monetary_value", 39, 4.0, 4.1, 2),
    ]


def test_zero_variance_group_has_median_but_no_density(spark):
    customers_df = make_customers_df(
        spark, [(5, 1, 10, "Dormant"), (9, 1, 10, "Dormant"), (99, 7, 80, "Loyal")]
    )
    capped_counts_df = distributions.count_capped_values(customers_df)
    assert distributions.compute_medians(capped_counts_df).count() == 6
    point_counts_df = (
        distributions.estimate_densities(capped_counts_df)
        .groupBy("segment", "metric")
        .count()
    )
    assert rows(point_counts_df) == [("Dormant", "recency_days", 100)]


def test_segment_sample_is_weighted_and_representative(spark, sample_source):
    sample = segment_sample(spark, sample_source).toArrow().to_pandas()
    population = run_sql(CUSTOMER_SCORES, sample_source).to_pandas()
    assert sample["customer_id"].is_unique
    assert len(sample.merge(population)) == len(sample) < len(population)
    for segment, stratum in population.groupby("segment"):
        stratum_sample = sample[sample["segment"] == segment]
        assert len(stratum_sample) == min(500, len(stratum))
        assert set(stratum_sample["weight"]) == {len(stratum) / len(stratum_sample)}
        for metric in METRIC_COLUMNS:
            values, sampled = stratum[metric].astype(float), stratum_sample[
                metric
            ].astype(float)
            assert (
                max(
                    abs((values <= x).mean() - (sampled <= x).mean())
                    for x in values.unique()
                )
                < 0.12
            )


def test_large_segment_sample_is_full_size_uniform_and_independent_of_row_order(spark):
    population_df = spark.range(100_000).selectExpr(
        "string(id) AS customer_id", "id", "'Loyal' AS segment"
    )
    sample_df = segments.sample(population_df)
    assert_rows_equal(
        sample_df,
        segments.sample(
            population_df.repartition(7).sortWithinPartitions(F.desc("id"))
        ),
    )
    ids = np.sort([row["id"] for row in sample_df.collect()])
    assert len(ids) == 500
    assert np.abs(ids / 100_000 - np.arange(500) / 500).max() < 0.08
