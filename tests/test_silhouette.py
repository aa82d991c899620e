from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from patronage.models import distance_sums, silhouette, validation
from patronage.models.features import FEATURES, with_scaled_features
from patronage.plans.clustering import customer_silhouette
from patronage.plans.common import get_customer_scores
from patronage.plans.estimates import approx_segment_silhouette
from patronage.profiles import MAIN, SEGMENTS
from patronage.schemas import CUSTOMER_METRICS_SCHEMA, TEXT, table
from patronage.scratch import materialize
from patronage.session import create_small_dataframe
from tests import brute_force
from tests.support import rows, to_pandas

RNG = np.random.default_rng(7)


def generate_customers(count: int, days: int, orders: int, pence: int) -> list[tuple]:
    """Generate random customers whose segment is loosely correlated with their spend."""
    spends = RNG.integers(1, pence, count)
    segment_indices = np.clip(spends * 4 // pence + RNG.integers(-1, 2, count), 0, 3)
    return list(
        zip(
            RNG.integers(0, days, count),
            RNG.integers(0, orders, count),
            spends,
            segment_indices,
            strict=True,
        )
    )


# Each customer is a (recency, frequency, spend in pence, segment index) tuple.
POPULATIONS = {
    "two pairs": [(1, 1, 0, 0), (1, 1, 100, 0), (1, 1, 400, 1), (1, 1, 500, 1)],
    "one segment": [(1, 1, 5, 2), (2, 1, 9, 2)],
    "a lone member": [(1, 1, 5, 0), (2, 1, 9, 3), (7, 2, 9, 3)],
    "everyone alike": [(1, 1, 5, 0)] * 3 + [(1, 1, 5, 1)] * 2,
    "crowded strips": generate_customers(1500, days=3, orders=3, pence=40_000),
    "squashed by an outlier": [
        *generate_customers(1200, days=4, orders=2, pence=900),
        (40_000, 9000, 10**7, 0),
    ],
    "spread in all directions": generate_customers(
        1200, days=300, orders=300, pence=10**7
    ),
    "beside a huge cheap account": [
        *generate_customers(5000, days=370, orders=9, pence=10**5),
        (1, 2_000_000, 2 * 10**8, 0),
    ],
}


def make_scores_df(spark, customers):
    records = [
        (
            str(customer_id),
            int(recency),
            int(frequency),
            Decimal(int(spend_pence)) / 100,
            SEGMENTS[segment_index],
        )
        for customer_id, (recency, frequency, spend_pence, segment_index) in enumerate(
            customers
        )
    ]
    return create_small_dataframe(
        spark, records, table(CUSTOMER_METRICS_SCHEMA, segment=TEXT)
    )


def assert_matches_brute_force(scores_df, exact_df, approx_df):
    customers = to_pandas(with_scaled_features(scores_df)).sort_values("customer_id")
    expected = brute_force.compute_silhouettes(
        customers[list(FEATURES)].to_numpy(), customers["segment"].factorize()[0]
    )
    actual = to_pandas(exact_df).sort_values("customer_id")
    assert np.array_equal(
        *(pdf[["customer_id", "segment"]] for pdf in (actual, customers))
    )
    np.testing.assert_allclose(
        actual[["own_distance", "other_distance"]], expected[:, :2], rtol=1e-10
    )
    np.testing.assert_allclose(actual["silhouette"], expected[:, 2], atol=1e-10)
    segment_means = rows(approx_df)
    assert [segment for segment, _, _ in segment_means] == sorted(
        {"All", *customers["segment"]}
    )
    for segment, count, mean in segment_means:
        values = expected[(customers["segment"] == segment) | (segment == "All"), 2]
        assert count == len(values)
        assert mean == (
            None if np.isnan(values).all() else pytest.approx(values.mean(), abs=0.005)
        )


@pytest.mark.parametrize("name", POPULATIONS)
def test_silhouettes_match_brute_force_on_synthetic_data(spark, monkeypatch, name):
    monkeypatch.setattr(silhouette, "TILE_POINTS", 250)
    monkeypatch.setattr(distance_sums, "BOX_PLACES", 40)
    monkeypatch.setattr(distance_sums, "BAND_PLACES", 700)
    scores_df = make_scores_df(spark, POPULATIONS[name])
    exact_df = validation.customer_silhouettes(scores_df)
    approx_df = validation.segment_silhouettes(with_scaled_features(scores_df))
    assert_matches_brute_force(scores_df, exact_df, approx_df)


@pytest.mark.parametrize("name", ["sample_source", "odd_source"])
def test_silhouette_jobs_match_brute_force(spark, request, name):
    source = request.getfixturevalue(name)
    exact_df = customer_silhouette(spark, source)
    approx_df = approx_segment_silhouette(spark, source)
    assert_matches_brute_force(
        get_customer_scores(spark, source, MAIN), exact_df, approx_df
    )


def test_distance_computations_scale_subquadratically_with_extreme_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(
        distance_sums,
        "direct_sums",
        lambda targets, sources, _: np.ones((len(targets), 1)) * len(sources),
    )

    def count_distance_computations(num_customers: int) -> float:
        rng = np.random.default_rng(num_customers)
        recency = rng.integers(0, 374, num_customers)
        frequency = rng.geometric(0.3, num_customers)
        spend = rng.lognormal(6, 1.2, num_customers)
        columns = dict(
            zip(FEATURES, (recency / 373, frequency / 2e6, spend / 2e6), strict=True),
            weight=np.ones(num_customers),
        )
        points_df = materialize(spark.createDataFrame(pa.table(columns)).coalesce(1))
        counts_df = distance_sums.sum_weighted_distances(
            points_df, ["weight"], ["distances"], (1 / 373, 1 / 2e6, 0)
        )
        return counts_df.groupBy().sum("distances").first()[0]

    assert (
        count_distance_computations(100_000)
        < 6 * count_distance_computations(25_000)
        < 2 * 25_000**2
    )


def test_distances_are_not_squared(spark):
    segment_means = rows(
        validation.segment_silhouettes(
            with_scaled_features(make_scores_df(spark, POPULATIONS["two pairs"]))
        )
    )
    assert segment_means[0] == ("All", 4, pytest.approx(0.746032, abs=1e-6))


def test_empty_input_produces_no_overall_row(spark, empty_source):
    assert rows(approx_segment_silhouette(spark, empty_source)) == []
