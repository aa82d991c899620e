"""Silhouette scores using Euclidean distance. Spark ML's evaluator uses squared distance, a different metric.

A point's silhouette compares its mean distance to its own group with that to the nearest other
group. By definition that involves every pair of points. The exact method computes distances
directly only between near neighbours and to isolated points, and interpolates all others, so it
runs in O(n log n). The estimate compares all pairs of cells in a grid of nearly constant size.

Input rows are weighted points with a zero-based ``label`` (their group) and a ``grouping``, so that
one estimate can evaluate several groupings of the same customers. The exact method supports only one.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from patronage.models.distance_sums import direct_sums, sum_weighted_distances
from patronage.models.features import (
    CENTROID_COLUMNS,
    FEATURES,
    squared_distance,
    weighted_centroid,
)
from patronage.models.passes import as_matrix
from patronage.schemas import DOUBLE, INT, table
from patronage.scratch import materialize

# Interpolation nodes per strip. Each node cuts the error about fourfold, down to 1e-10 of the strip length.
NUM_NODES = 16

# Grid cell width, relative to the group's spread or the cell's distance from the centroid.
CELL_WIDTH = 0.15

# Points per side of a distance matrix tile, the unit of work and memory when summing distances.
TILE_POINTS = 5000

_GROUP_KEYS = ["grouping", "label"]
_POINT_KEYS = ["grouping", *FEATURES]
_STRIP_KEYS = ["grouping", "r_scaled", "f_scaled", "strip"]


def exact(
    points: DataFrame, num_labels: int, strip_length: float, steps: Sequence[float]
) -> DataFrame:
    """Add ``own_distance``, ``other_distance`` and the exact ``silhouette`` to every distinct point.

    Recency and frequency are integers, so the points lie on parallel lines along the spend axis.
    The lines are split into strips, whose length must not exceed the distance between two lines. From
    anywhere outside a strip, the distance to a point in it is then smooth enough in spend that
    a few Chebyshev nodes can represent any number of points, to within rounding error. Inside a strip,
    distances are differences in spend, computed from running sums. The nodes, and the points of sparse
    strips, are passed to :func:`sum_weighted_distances` with ``steps``, the spacing of each feature's values.
    """
    spend = F.col("m_scaled")
    binned = _with_label_weights(points, num_labels).withColumn(
        "strip", F.floor(spend / strip_length) * strip_length
    )
    is_dense = F.count("*").over(Window.partitionBy(*_STRIP_KEYS)) > NUM_NODES
    binned = materialize(
        binned.withColumns({"crowded": is_dense, **_sums_within_strip(num_labels)})
    )
    point_nodes = binned.select("*", F.inline(_interpolation_nodes(strip_length)))
    lagrange_weight = F.col("share")
    nodes = materialize(
        point_nodes.groupBy(*_STRIP_KEYS, F.col("node").alias("m_scaled"))
        .agg(
            *[
                F.sum(lagrange_weight * F.col(name)).alias(name)
                for name in _label_column_names("weight", num_labels)
            ]
        )
        .withColumns(_sums_within_strip(num_labels))
    )
    # Subtract each node's within-strip distances here; each point adds back its exact within-strip sum below.
    far_columns = [
        (F.col(f"sum_{label}") - F.col(f"near_{label}")).alias(f"far_{label}")
        for label in range(num_labels)
    ]
    sums = sum_weighted_distances(
        nodes,
        _label_column_names("weight", num_labels),
        _label_column_names("sum", num_labels),
        steps,
    )
    far_sums = nodes.join(sums, list(FEATURES)).select(
        *_STRIP_KEYS, spend.alias("node"), *far_columns
    )
    totals = [
        (F.max(f"near_{label}") + F.sum(lagrange_weight * F.col(f"far_{label}"))).alias(
            f"sum_{label}"
        )
        for label in range(num_labels)
    ]
    distance_sums = (
        point_nodes.join(far_sums, [*_STRIP_KEYS, "node"])
        .groupBy(*_POINT_KEYS, "label", "weight")
        .agg(*totals)
    )
    return _with_silhouette(distance_sums, binned, num_labels)


def estimate_silhouettes(points: DataFrame, num_labels: int) -> DataFrame:
    """Return weighted grid cells whose mean ``silhouette`` per label is within about 0.005 of the exact value.

    Each group is aggregated on a grid that is fine near its centroid and coarser further from it.
    Cells are therefore always small relative to the mean distances they contribute to, regardless of the
    group's scale or outliers, and the number of cells per axis is logarithmic in the group's extent.
    No sampling is used; ``points`` is scanned three times.
    """
    weight = F.col("weight")
    centroid = list(map(F.col, CENTROID_COLUMNS))
    # Both broadcasts have one row per segment or cluster.
    with_centroids = points.join(
        F.broadcast(points.groupBy(*_GROUP_KEYS).agg(*weighted_centroid())), _GROUP_KEYS
    )
    spread = F.sum(weight * F.sqrt(squared_distance(centroid))) / F.sum(weight)
    group_stats = with_centroids.groupBy(*_GROUP_KEYS, *CENTROID_COLUMNS).agg(
        spread.alias("spread")
    )
    cell_keys = [
        F.floor(
            F.asinh(F.try_divide(F.col(name) - mean, F.col("spread"))) / CELL_WIDTH
        ).alias(f"cell_{name}")
        for name, mean in zip(FEATURES, centroid, strict=True)
    ]
    by_cell = points.join(F.broadcast(group_stats), _GROUP_KEYS).groupBy(
        *_GROUP_KEYS, *cell_keys
    )
    cells = materialize(
        _with_label_weights(
            by_cell.agg(*weighted_centroid(FEATURES), F.sum(weight).alias("weight")),
            num_labels,
        )
    )
    return _with_silhouette(
        cells.join(_sum_distances_by_label(cells, num_labels), _POINT_KEYS),
        cells,
        num_labels,
    )


def mean_silhouette() -> Column:
    """Aggregate the output of :func:`exact` or :func:`estimate_silhouettes` into a customer-weighted mean."""
    return (F.sum(F.col("weight") * F.col("silhouette")) / F.sum("weight")).alias(
        "silhouette"
    )


def _label_column_names(prefix: str, num_labels: int) -> list[str]:
    return [f"{prefix}_{label}" for label in range(num_labels)]


def _with_label_weights(points: DataFrame, num_labels: int) -> DataFrame:
    """Add a ``weight_<label>`` column per label: the point's weight for its own label, otherwise 0."""
    weight = F.col("weight").cast("double")
    columns = {
        f"weight_{label}": F.when(F.col("label") == label, weight).otherwise(0.0)
        for label in range(num_labels)
    }
    return points.withColumns(columns)


def _interpolation_nodes(strip_length: float) -> Column:
    """Return a point's Chebyshev nodes and Lagrange weights, or the point itself if its strip is sparse."""
    spend = F.col("m_scaled")
    strip_start = F.col("strip")
    angle = F.acos(
        F.greatest(
            F.lit(-1.0),
            F.least(F.lit(1.0), (spend - strip_start) * 2 / strip_length - 1),
        )
    )

    def dirichlet_kernel(theta: Column) -> Column:
        """Evaluate the Dirichlet kernel. At Chebyshev nodes, a Lagrange weight is a scaled sum of two of these."""
        return F.coalesce(
            F.try_divide(F.sin(theta * (NUM_NODES - 0.5)), F.sin(theta / 2)),
            F.lit(2.0 * NUM_NODES - 1),
        )

    def build_node(node_angle: Column) -> Column:
        weight = (
            dirichlet_kernel(angle - node_angle) + dirichlet_kernel(angle + node_angle)
        ) / (2 * NUM_NODES)
        return F.struct(
            (strip_start + (F.cos(node_angle) + 1) * (strip_length / 2)).alias("node"),
            weight.alias("share"),
        )

    chebyshev_nodes = F.transform(
        F.lit([(index + 0.5) * math.pi / NUM_NODES for index in range(NUM_NODES)]),
        build_node,
    )
    original_point = F.array(F.struct(spend.alias("node"), F.lit(1.0).alias("share")))
    return F.when(F.col("crowded"), chebyshev_nodes).otherwise(original_point)


def _sums_within_strip(num_labels: int) -> dict[str, Column]:
    """Build ``near_<label>`` columns: each row's weighted distance sum to that label's points in the same strip."""
    strip_window = Window.partitionBy(*_STRIP_KEYS)
    running_window = strip_window.orderBy("m_scaled")
    offset = F.col("m_scaled") - F.col("strip")

    def signed_sum(value: Column) -> Column:
        return F.sum(value).over(running_window) * 2 - F.sum(value).over(strip_window)

    weights = map(F.col, _label_column_names("weight", num_labels))
    return {
        f"near_{label}": offset * signed_sum(weight) - signed_sum(weight * offset)
        for label, weight in enumerate(weights)
    }


def _sum_distances_by_label(cells: DataFrame, num_labels: int) -> DataFrame:
    """Compute ``sum_<label>``, the weighted distance sum per label, for each point in the materialized ``cells``.

    Points are hashed into buckets, and each tile sums the distances between two buckets. The computation
    is quadratic in the number of cells, and memory per task is fixed.
    """
    weight_columns = _label_column_names("weight", num_labels)
    sum_columns = _label_column_names("sum", num_labels)
    (max_cells,) = cells.groupBy("grouping").count().agg(F.max("count")).first()
    num_buckets = math.ceil((max_cells or 1) / TILE_POINTS)
    num_partitions = max(
        cells.sparkSession.sparkContext.defaultParallelism, num_buckets
    )
    points = cells.groupBy(*_POINT_KEYS).agg(
        *[F.sum(name).alias(name) for name in weight_columns]
    )

    def group_by_tile(
        columns: list[str], hash_axis: str, replica_axis: str
    ) -> GroupedData:
        bucket = F.pmod(F.xxhash64(*FEATURES), num_buckets).cast("int").alias(hash_axis)
        replicated = points.select(
            *columns,
            bucket,
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(replica_axis),
        )
        tile_keys = ["grouping", "row", "column"]
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return (
            replicated.toDF(*replicated.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def sum_tile_distances(targets: pa.Table, sources: pa.Table) -> pa.Table:
        target_points, source_points = (
            as_matrix(side.select(FEATURES)) for side in (targets, sources)
        )
        sums = direct_sums(
            target_points, source_points, as_matrix(sources.select(weight_columns))
        )
        return pa.table(
            [*targets.select(_POINT_KEYS).columns, *sums.T],
            names=[*_POINT_KEYS, *sum_columns],
        )

    tiles = group_by_tile(_POINT_KEYS, "row", "column").cogroup(
        group_by_tile([*_POINT_KEYS, *weight_columns], "column", "row")
    )
    partial_sums = tiles.applyInArrow(
        sum_tile_distances,
        table(grouping=INT, **dict.fromkeys([*FEATURES, *sum_columns], DOUBLE)),
    )
    return partial_sums.groupBy(*_POINT_KEYS).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


def _with_silhouette(
    distance_sums: DataFrame, points: DataFrame, num_labels: int
) -> DataFrame:
    """Compute each row's mean distances and silhouette from ``sum_<label>`` and the label weights in ``points``."""
    # One row per grouping, so it is safe to broadcast.
    sizes = points.groupBy("grouping").agg(
        *[F.sum(f"weight_{n}").alias(f"size_{n}") for n in range(num_labels)]
    )
    label = F.col("label")
    null = F.lit(None).cast("double")
    own_means, other_means = [null], [null]
    for label_id in range(num_labels):
        total = F.abs(F.col(f"sum_{label_id}"))
        size = F.col(f"size_{label_id}")
        own_means.append(F.when(label == label_id, F.try_divide(total, size - 1)))
        other_means.append(F.when(label != label_id, F.try_divide(total, size)))
    intra_dist = F.col("own_distance")
    inter_dist = F.col("other_distance")
    score = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    return (
        distance_sums.join(F.broadcast(sizes), "grouping")
        .withColumns(
            {
                "own_distance": F.least(*own_means),
                "other_distance": F.least(*other_means),
            }
        )
        .select(
            *_POINT_KEYS,
            "label",
            "weight",
            intra_dist,
            inter_dist,
            F.when(inter_dist.isNotNull(), score).alias("silhouette"),
        )
    )
