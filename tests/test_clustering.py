from functools import partial
from math import comb

import numpy as np
import pandas as pd
import pytest

from patronage.models import kmeans
from patronage.models.features import CENTROID_COLUMNS, FEATURES
from patronage.plans import clustering
from patronage.plans.clustering_sql import SCALED_METRICS
from patronage.plans.common_sql import (
    CUSTOMER_SCORES,
    HISTORY_AND_FEED,
    customer_metrics_sql,
)
from patronage.plans.segmentation_sql import SEGMENT_SHARES
from patronage.profiles import SEGMENTS
from patronage.scratch import materialize
from patronage.session import run_concurrently
from patronage.sources.workspace import Workspace
from tests import brute_force
from tests.shop import write_input_tables, make_line, make_feed_line
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    rows,
    run_sql,
    to_pandas,
)

AXES = list(FEATURES)
CENTRES = list(CENTROID_COLUMNS)


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def load_customer_features(source: str) -> pd.DataFrame:
    return run_sql(
        f"FROM ({SCALED_METRICS}) JOIN ({CUSTOMER_SCORES}) USING (customer_id)", source
    ).to_pandas()


def make_weighted_points_df(spark, points: np.ndarray, weights=1):
    return spark.createDataFrame(
        pd.DataFrame(points, columns=AXES).assign(weight=weights)
    )


def test_min_max_scaling_has_exact_bounds_and_excludes_undated_customers(
    spark, tmp_path
):
    lines = [
        make_line("low", price="0.10"),
        make_line("high", price="0.40"),
        make_line("undated", None, price="99"),
    ]
    features_df = clustering.rfm_features(
        spark, write_input_tables(tmp_path, raw_transactions=lines)
    )
    assert rows(features_df) == [("high", 1.0, 0.0, 1.0), ("low", 1.0, 0.0, 0.0)]


@pytest.mark.parametrize("seed", [98, 334, 478, 497])
def test_fit_avoids_poor_local_optima_on_small_datasets(spark, seed):
    rng = np.random.default_rng(seed)
    points = rng.random((rng.integers(6, 25), 3)) ** rng.integers(1, 4)
    assert kmeans.fit(make_weighted_points_df(spark, points), [4])[
        4
    ].inertia <= 1.01 * brute_force.best_inertia(points, 4)


def test_clusters_converge_with_inertia_close_to_best_reference_run(spark, source):
    clusters_pdf = to_pandas(clustering.kmeans_clusters(spark, source))
    assert sorted(clusters_pdf["customer_id"]) == sorted(
        load_customer_features(source)["customer_id"]
    )
    points = clusters_pdf[AXES].to_numpy()
    groups = clusters_pdf.groupby("cluster")
    centroids = groups[CENTRES].first().to_numpy()
    assert list(groups.groups) == [0, 1, 2, 3]
    assert np.array_equal(clusters_pdf[CENTRES], centroids[clusters_pdf["cluster"]])
    assert np.array_equal(
        clusters_pdf["cluster"],
        brute_force.pairwise_distances(points, centroids).argmin(axis=1),
    )
    assert (
        np.linalg.norm(groups[AXES].mean().to_numpy() - centroids, axis=1).max() < 0.005
    )
    assert (
        (points - centroids[clusters_pdf["cluster"]]) ** 2
    ).sum() <= 1.02 * brute_force.best_inertia(points, 4)


def test_sweep_reports_correct_sizes_inertia_and_silhouette(spark, source):
    points = load_customer_features(source)[AXES].to_numpy()
    sweep_by_k = (
        to_pandas(clustering.kmeans_sweep(spark, source))
        .sort_values("cluster")
        .groupby("k")
    )
    assert list(sweep_by_k.groups) == list(range(2, 9))
    for k, fit_pdf in sweep_by_k:
        distances = brute_force.pairwise_distances(points, fit_pdf[CENTRES].to_numpy())
        labels = distances.argmin(axis=1)
        inertia = (distances.min(axis=1) ** 2).sum()
        assert list(fit_pdf["customers"]) == list(np.bincount(labels, minlength=k))
        assert fit_pdf["customers"].min() > 0
        assert list(fit_pdf["inertia"]) == pytest.approx([inertia] * k)
        assert inertia <= 1.05 * brute_force.best_inertia(points, k)
        silhouette = brute_force.compute_silhouettes(points, labels)[:, 2].mean()
        assert list(fit_pdf["silhouette"]) == pytest.approx([silhouette] * k, abs=0.005)


def test_fit_finds_dense_weighted_clusters_despite_distant_outlier(spark):
    rng = np.random.default_rng(5)
    true_centroids = np.array([[0, 0, 0], [0.001, 0, 0], [0, 0.001, 0.001]])
    points = np.vstack(
        [
            *(centroid + rng.normal(0, 1e-5, (1500, 3)) for centroid in true_centroids),
            [1, 1, 1],
        ]
    )
    fit = kmeans.fit(make_weighted_points_df(spark, points, [1000] * 4500 + [1]), [4])[
        4
    ]
    assert sorted(fit.sizes) == [1, 1_500_000, 1_500_000, 1_500_000]
    assert (
        brute_force.pairwise_distances(true_centroids, fit.centres).min(axis=1).max()
        < 2e-6
    )


def test_fit_is_independent_of_partitioning(spark):
    points_df = make_weighted_points_df(
        spark, np.random.default_rng(1).random((3000, 3))
    )
    first, second = run_concurrently(
        spark,
        *[
            partial(kmeans.fit, materialize(points_df.repartition(n)), [5])
            for n in (1, 5)
        ],
    )
    assert first[5].centres == pytest.approx(second[5].centres, abs=1e-12)


def test_fit_returns_k_clusters_despite_empty_initial_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_starting_centres", lambda *_: np.array([[0.0, 0, 0], [9, 9, 9]])
    )
    points_df = make_weighted_points_df(
        spark, np.array([[0.0, 0, 0], [0.1, 0, 0], [1, 0, 0]])
    )
    assert list(kmeans.fit(points_df, [2])[2].sizes) == [2, 1]


def test_cluster_count_is_capped_at_distinct_point_count(spark, tmp_path):
    lines = [
        make_line(str(index), price=price)
        for index, price in enumerate(["1", "1", "1", "2", "9"])
    ]
    source = write_input_tables(tmp_path, raw_transactions=lines)
    profile_df = clustering.kmeans_validation(spark, source).select(
        "cluster", "customers", "avg_monetary", "inertia"
    )
    assert rows(profile_df) == [(0, 1, 9, 0.0), (1, 1, 2, 0.0), (2, 3, 1, 0.0)]
    assert rows(clustering.kmeans_sweep(spark, source).select("k").distinct()) == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    "job",
    [
        clustering.kmeans_clusters,
        clustering.kmeans_sweep,
        clustering.kmeans_validation,
        clustering.kmeans_from_segments,
        clustering.cluster_segment_agreement,
        clustering.assign_saved_clusters,
        clustering.customer_silhouette,
    ],
)
def test_jobs_return_no_rows_without_dated_customers(spark, tmp_path, job):
    source = write_input_tables(
        tmp_path,
        raw_transactions=[make_line(day=None)],
        invoice_feed=[make_feed_line(1, "2012-01-01", make_line())],
    )
    assert rows(job(spark, source)) == []


def test_validation_profiles_four_cluster_fit_from_its_sweep(spark, odd_source):
    workspace = Workspace(spark)
    profile_pdf = to_pandas(
        clustering.kmeans_validation(spark, odd_source, workspace)
    ).sort_values("cluster")
    sweep_pdf = to_pandas(workspace.reports.read("kmeans_sweep"))
    k4_pdf = sweep_pdf[sweep_pdf["k"] == 4].sort_values("cluster")
    customers_pdf = load_customer_features(odd_source)
    labels = brute_force.pairwise_distances(
        customers_pdf[AXES].to_numpy(), k4_pdf[CENTRES].to_numpy()
    ).argmin(axis=1)
    expected_means = (
        customers_pdf[["recency_days", "frequency", "monetary_value"]]
        .astype(float)
        .groupby(labels)
        .mean()
    )
    actual_means = profile_pdf[["avg_recency", "avg_frequency", "avg_monetary"]].astype(
        float
    )
    assert set(sweep_pdf["k"]) == set(range(2, 9))
    assert actual_means.to_numpy() == pytest.approx(
        expected_means.to_numpy(), abs=0.00501
    )
    assert np.array_equal(
        *(pdf[["customers", "inertia", "silhouette"]] for pdf in (profile_pdf, k4_pdf))
    )
    assert_matches_sql(
        workspace.reports.read("segment_shares"), SEGMENT_SHARES, odd_source
    )


def test_kmeans_from_segments_matches_reference_lloyd(spark, source):
    customers_pdf = load_customer_features(source)
    initial_centroids = (
        customers_pdf.groupby("segment")[AXES].mean().reindex(SEGMENTS).dropna()
    )
    labels, _ = brute_force.run_lloyd_kmeans(
        customers_pdf[AXES].to_numpy(), initial_centroids.to_numpy()
    )
    expected = zip(
        customers_pdf["customer_id"],
        customers_pdf["segment"],
        initial_centroids.index[labels],
        strict=True,
    )
    assert rows(clustering.kmeans_from_segments(spark, source)) == sorted(
        (*row, row[1] != row[2]) for row in expected
    )


def test_refinement_assigns_ties_to_first_centroid_and_leaves_empty_cluster_unchanged(
    spark,
):
    points_df = make_weighted_points_df(spark, np.array([[0.25, 0, 0], [0.75, 0, 0]]))
    fit = kmeans.refine_centroids(
        points_df, np.array([[0.5, 0, 0], [0.5, 0, 0], [9, 9, 9]])
    )
    assert list(fit.sizes) == [2, 0, 0]
    assert fit.centres[2].tolist() == [9, 9, 9]


def test_adjusted_rand_index_matches_contingency_table(spark, odd_source):
    agreement_pdf = to_pandas(clustering.cluster_segment_agreement(spark, odd_source))
    segment_sizes = load_customer_features(odd_source)["segment"].value_counts()
    joint_pairs, segment_pairs, cluster_pairs = (
        sum(
            comb(int(size), 2) for size in agreement_pdf.groupby(key)["customers"].sum()
        )
        for key in (["segment", "cluster"], "segment", "cluster")
    )
    chance_pairs = segment_pairs * cluster_pairs / comb(int(segment_sizes.sum()), 2)
    assert list(agreement_pdf["segment_customers"]) == list(
        segment_sizes[agreement_pdf["segment"]]
    )
    expected = (joint_pairs - chance_pairs) / (
        (segment_pairs + cluster_pairs) / 2 - chance_pairs
    )
    assert agreement_pdf["adjusted_rand"].to_numpy() == pytest.approx(expected)


def test_adjusted_rand_index_is_one_for_single_customer(spark, tmp_path):
    source = write_input_tables(tmp_path, raw_transactions=[make_line()])
    assert rows(clustering.cluster_segment_agreement(spark, source)) == [
        ("At-Risk", 0, 1, 1, 1.0)
    ]


def test_recent_customers_are_assigned_using_model_trained_on_history(
    spark, odd_source, tmp_path
):
    assigned_df = clustering.assign_saved_clusters(spark, odd_source, str(tmp_path))
    actual_pdf = to_pandas(assigned_df).sort_values("customer_id")
    recent_metrics_sql = customer_metrics_sql(HISTORY_AND_FEED, "DATE '2012-06-09'")
    recent_metrics_sql += " HAVING count(line_id) FILTER (invoice_date IS NOT NULL) > 0"
    expected_pdf = (
        run_sql(recent_metrics_sql, odd_source)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
        .astype(float)
    )
    history_pdf = load_customer_features(odd_source)[expected_pdf.columns].astype(float)
    scaled = (
        (expected_pdf - history_pdf.min()) / (history_pdf.max() - history_pdf.min())
    ).to_numpy() * [-1, 1, 1] + [1, 0, 0]
    centroids = (
        to_pandas(clustering.kmeans_clusters(spark, odd_source))
        .groupby("cluster")[CENTRES]
        .first()
        .to_numpy()
    )
    assert list(actual_pdf["customer_id"]) == list(expected_pdf.index)
    assert actual_pdf[AXES].to_numpy() == pytest.approx(scaled)
    assert actual_pdf[CENTRES].to_numpy() == pytest.approx(
        centroids[brute_force.pairwise_distances(scaled, centroids).argmin(axis=1)]
    )
    reassigned_df = clustering.place_recent_customers(spark, odd_source, str(tmp_path))
    assert_rows_equal(
        reassigned_df.drop("model_id", "distance"), assigned_df.drop(*CENTRES)
    )
