"""Validation of the rule-based segments against customer clusters."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.scores import segment_rank
from patronage.models import kmeans, silhouette
from patronage.models.features import (
    CENTROID_COLUMNS,
    FEATURES,
    Scaling,
    distinct_points,
    weighted_centroid,
)
from patronage.models.kmeans import Clustering
from patronage.models.passes import checkpoint_and_cache
from patronage.operators.joins import join_lookup_table
from patronage.operators.quantiles import BLOCK_WIDTH
from patronage.operators.segments import aggregate_group_totals, mean_metric_columns
from patronage.profiles import SEGMENTS
from patronage.schemas import DOUBLE, INT, LONG, table
from patronage.session import create_small_dataframe

SWEEP_KS = range(2, 9)
SWEEP_SCHEMA = table(
    k=INT,
    cluster=INT,
    customers=LONG,
    **dict.fromkeys(CENTROID_COLUMNS, DOUBLE),
    inertia=DOUBLE,
    silhouette=DOUBLE
)


def sweep_cluster_counts(
    customers: DataFrame, k_values: Sequence[int] = SWEEP_KS
) -> DataFrame:
    """Run k-means on scaled customers and return elbow and silhouette metrics for every feasible k."""
    with checkpoint_and_cache(distinct_points(customers)) as points:
        return filter_feasible_k(
            evaluate_clusterings(points, kmeans.fit(points, k_values))
        )


def filter_feasible_k(metrics: DataFrame) -> DataFrame:
    """Drop any k for which there were too few distinct points to form k clusters."""
    num_clusters = F.count("*").over(Window.partitionBy("k"))
    return (
        metrics.withColumn("found", num_clusters)
        .filter(F.col("found") == F.col("k"))
        .drop("found")
    )


def evaluate_clusterings(
    points: DataFrame, fits: Mapping[int, Clustering]
) -> DataFrame:
    """Return one row per k and cluster, with its size and centroid and the inertia and silhouette for that k."""
    if not any(len(fit.centres) for fit in fits.values()):
        return create_small_dataframe(points.sparkSession, [], SWEEP_SCHEMA)
    cells = silhouette.estimate_silhouettes(
        kmeans.assign_clusters_per_fit(points, fits), max(fits)
    )
    silhouette_by_k = dict(
        cells.groupBy("grouping").agg(silhouette.mean_silhouette()).collect()
    )
    rows = [
        (k, cluster, round(size), *centroid, fit.inertia, silhouette_by_k[k])
        for k, fit in fits.items()
        for cluster, (size, centroid) in enumerate(
            zip(fit.sizes.tolist(), fit.centres.tolist(), strict=True)
        )
    ]
    return create_small_dataframe(points.sparkSession, rows, SWEEP_SCHEMA)


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Return the size and mean unscaled metrics of each cluster."""
    return aggregate_group_totals(clustered, "cluster").select(
        "cluster", "customers", *mean_metric_columns()
    )


def segment_inertia(customers: DataFrame) -> DataFrame:
    """Return each segment's centroid and inertia (sum of squared distances to it), plus the total inertia."""
    inertia = sum((F.var_pop(name) for name in FEATURES), F.lit(0.0)) * F.count("*")
    centroid = [
        F.avg(feature).alias(name)
        for feature, name in zip(FEATURES, CENTROID_COLUMNS, strict=True)
    ]
    return (
        customers.groupBy("segment")
        .agg(F.count("*").alias("customers"), *centroid, inertia.alias("inertia"))
        .withColumn("total_inertia", F.sum("inertia").over(Window.partitionBy()))
    )


def cluster_from_segments(customers: DataFrame) -> DataFrame:
    """Run k-means seeded with the segment centroids, naming each ``cluster`` after its seed segment."""
    seeds = (
        customers.withColumn("weight", F.lit(1))
        .groupBy("segment")
        .agg(*weighted_centroid())
        .collect()
    )
    seeds.sort(key=lambda row: SEGMENTS.index(row["segment"]))
    centroids = np.array([row[1:] for row in seeds]).reshape(-1, 3)
    if seeds:
        with checkpoint_and_cache(distinct_points(customers)) as points:
            centroids = kmeans.refine_centroids(points, centroids).centres
    names = F.lit([row["segment"] for row in seeds]).cast("array<string>")
    clustered = customers.select(
        "customer_id",
        "segment",
        F.get(names, kmeans.nearest_centroid(centroids)).alias("cluster"),
    )
    return clustered.withColumn("moved", F.col("cluster") != F.col("segment"))


def compute_segment_agreement(clustered: DataFrame) -> DataFrame:
    """Count customers per segment and cluster, and add the adjusted Rand index of the two groupings."""
    count = F.col("customers")
    global_window = Window.partitionBy()

    def count_ordered_pairs(group_size: Column) -> Column:
        """Count ordered pairs of customers in the same group, i.e. twice the number of unordered pairs."""
        return F.sum(count.cast("double") * (group_size - 1)).over(global_window)

    joint_pairs, segment_pairs, cluster_pairs, total_pairs = map(
        F.col, ("both", "in_segment", "in_cluster", "pairs")
    )
    expected = segment_pairs * cluster_pairs
    ari = F.try_divide(
        joint_pairs * total_pairs - expected,
        (segment_pairs + cluster_pairs) / 2 * total_pairs - expected,
    )
    return (
        clustered.groupBy("segment", "cluster")
        .agg(F.count("*").alias("customers"))
        .withColumn("all_customers", F.sum(count).over(global_window))
        .withColumn(
            "segment_customers", F.sum(count).over(Window.partitionBy("segment"))
        )
        .withColumn(
            "cluster_customers", F.sum(count).over(Window.partitionBy("cluster"))
        )
        .withColumns(
            {
                "both": count_ordered_pairs(count),
                "in_segment": count_ordered_pairs(F.col("segment_customers")),
                "in_cluster": count_ordered_pairs(F.col("cluster_customers")),
                "pairs": count_ordered_pairs(F.col("all_customers")),
            }
        )
        .withColumn("adjusted_rand", F.coalesce(ari, F.lit(1.0)))
        .select("segment", "cluster", "customers", "segment_customers", "adjusted_rand")
    )


def customer_silhouettes(scores: DataFrame) -> DataFrame:
    """Compute every scored customer's exact silhouette, using segments as the labels."""
    scaling = Scaling.fit(scores)
    recency_range, frequency_range, spend_range = scaling.ranges
    # A strip must be no longer than one day or one order in scaled units, and hold a bounded number of distinct spends.
    strip_length = min(
        1 / recency_range, 1 / frequency_range, BLOCK_WIDTH / spend_range
    )
    customers = _with_segment_labels(scaling.apply(scores))
    points = distinct_points(customers, "grouping", "label")
    silhouettes = silhouette.exact(
        points,
        len(SEGMENTS),
        strip_length,
        steps=(1 / recency_range, 1 / frequency_range, 0.0),
    )
    return join_lookup_table(
        customers, silhouettes, ["grouping", "label", *FEATURES]
    ).select("customer_id", "segment", "own_distance", "other_distance", "silhouette")


def segment_silhouettes(customers: DataFrame) -> DataFrame:
    """Estimate the mean silhouette of each segment, with an ``All`` row for the overall mean."""
    cells = silhouette.estimate_silhouettes(
        _with_segment_labels(customers).withColumn("weight", F.lit(1)), len(SEGMENTS)
    )
    segment_name = F.coalesce(F.get(F.lit(list(SEGMENTS)), "label"), F.lit("All"))
    return (
        cells.rollup("label")
        .agg(F.sum("weight").alias("customers"), silhouette.mean_silhouette())
        .select(segment_name.alias("segment"), "customers", "silhouette")
    )


def _with_segment_labels(customers: DataFrame) -> DataFrame:
    label_columns = [
        F.lit(0).alias("grouping"),
        (segment_rank("segment") - 1).alias("label"),
    ]
    return customers.select("customer_id", "segment", *FEATURES, *label_columns)
