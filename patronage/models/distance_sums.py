"""Weighted sums of Euclidean distances from each point to all others, in O(n log n) and to within rounding error.

Space is partitioned into an octree of boxes. Each target point expands the dense boxes that touch its own and sums
its distances to the source points in their children. Sparse children are summed directly, and dense children that
touch the target's box are deferred to the next level. For the remaining dense children, the distance function is
smooth enough that a small grid of Chebyshev nodes can act as a proxy for all their points.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from patronage.models.features import FEATURES
from patronage.models.passes import as_matrix
from patronage.operators.joins import join_lookup_table
from patronage.schemas import DOUBLE, LONG, table
from patronage.scratch import materialize

# A box with more points than this is considered dense.
BOX_PLACES = 400

# Target number of points per band, the hash bucket that a task processes at one time.
BAND_PLACES = 5000

# Nodes are added along an axis until the last one changes a distance by less than this fraction of the box width.
_TOLERANCE = 1e-9

# A box is keyed by its level and its index along each axis. The level 0 width is large enough to cover all points.
_ROOT_BOX_WIDTH = 4.0
_BOX_KEY_TYPE = ArrayType(LONG)


def sum_weighted_distances(
    points: DataFrame,
    weights: Sequence[str],
    output_cols: Sequence[str],
    steps: Sequence[float],
) -> DataFrame:
    """Return each point's features and, in ``output_cols``, one weighted distance sum per column in ``weights``.

    ``points`` must be distinct and materialised. ``steps`` gives the spacing of each feature that takes evenly
    spaced values, and 0 for all other features.
    """
    entries = points.select(
        *FEATURES,
        *weights,
        F.explode(F.sequence(F.lit(0), F.lit(_find_tree_depth(points)))).alias("level"),
    )
    entries = entries.withColumn("box", _box_key(F.col("level")))
    dense_boxes = _find_dense_boxes(entries)
    neighbours = dense_boxes.select(
        _explode_neighbour_boxes().alias("box"),
        F.struct(F.col("box").alias("opened"), "bands").alias("tile"),
    )
    tiles_by_box = neighbours.groupBy("box").agg(F.collect_list("tile").alias("tiles"))
    targets_df = join_lookup_table(entries, tiles_by_box, ["box"]).select(
        *FEATURES, F.inline("tiles")
    )
    targets_df = targets_df.select("opened", _hash_band(F.col("bands")), *FEATURES)

    parent_key = F.transform(
        "box", lambda x, i: F.when(i == 0, x - 1).otherwise(F.shiftright(x, 1))
    )
    children = _build_proxy_points(
        entries.filter(F.col("level") > 0), dense_boxes, weights, steps
    ).withColumn("opened", parent_key)
    sources_df = join_lookup_table(
        children, dense_boxes.select(F.col("box").alias("opened"), "bands"), ["opened"]
    )
    sources_df = sources_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    )

    def sum_tile_distances(
        key: tuple, targets: pa.Table, sources: pa.Table
    ) -> pa.Table:
        sums = _sum_distances_in_box(
            as_matrix(targets.select(FEATURES)),
            sources,
            weights,
            _box_width(key[0][0].as_py() + 1),
        )
        return pa.table(
            [*targets.select(FEATURES).columns, *sums.T],
            names=[*FEATURES, *output_cols],
        )

    tiles = _repartition_and_group(targets_df, points, "opened", "band").cogroup(
        _repartition_and_group(sources_df, points, "opened", "band")
    )
    partial_sums = tiles.applyInArrow(
        sum_tile_distances, table(**dict.fromkeys([*FEATURES, *output_cols], DOUBLE))
    )
    return partial_sums.groupBy(*FEATURES).agg(
        *[F.sum(name).alias(name) for name in output_cols]
    )


def direct_sums(
    targets: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum each target's distances to all sources by brute force, weighted by each column of ``weights``."""
    source_coords = np.ascontiguousarray(sources.T)
    sums = np.zeros((len(targets), weights.shape[1]))
    # Process targets in small chunks so that their distances fit in the CPU cache.
    chunk_size = 32_768 // max(len(sources), 1) + 1
    for start in range(0, len(targets), chunk_size):
        deltas = targets[start : start + chunk_size, :, None] - source_coords
        sums[start : start + chunk_size] = (
            np.sqrt(np.einsum("ijk,ijk->ik", deltas, deltas)) @ weights
        )
    return sums


def _box_width(level: int) -> float:
    return _ROOT_BOX_WIDTH / 2.0**level


def _box_key(level: Column) -> Column:
    return F.array(
        level.cast("long"),
        *[
            F.floor(F.col(name) * F.pow(2.0, level) / _ROOT_BOX_WIDTH)
            for name in FEATURES
        ],
    )


def _explode_neighbour_boxes() -> Column:
    """Generate one row for the box itself and one for each of its 26 neighbours."""
    offsets = F.from_json(
        F.lit(str([[0, *offset] for offset in product((-1, 0, 1), repeat=3)])),
        ArrayType(_BOX_KEY_TYPE),
    )
    return F.explode(
        F.transform(
            offsets,
            lambda offset: F.zip_with("box", offset, lambda x, delta: x + delta),
        )
    )


def _hash_band(bands: Column) -> Column:
    return F.pmod(F.xxhash64(*FEATURES), bands).alias("band")


def _repartition_and_group(
    rows: DataFrame, points: DataFrame, *key: str
) -> GroupedData:
    """Group by ``key`` with a fixed partition count, so Spark does not coalesce small but CPU-heavy partitions."""
    num_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        8 * points.rdd.getNumPartitions(),
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of a cogroup.
    return rows.toDF(*rows.columns).repartition(num_partitions, *key).groupBy(*key)


def _find_tree_depth(points: DataFrame) -> int:
    """Return the first level, starting from 1, that has no dense boxes."""
    depth = 1
    while True:
        levels = points.withColumn(
            "level", F.explode(F.sequence(F.lit(depth), F.lit(depth + 11)))
        )
        dense_boxes = (
            levels.groupBy(_box_key(F.col("level")).alias("box"))
            .count()
            .filter(F.col("count") > BOX_PLACES)
        )
        max_dense_level = (
            dense_boxes.agg(F.max(F.col("box")[0])).first()[0] or depth - 1
        )
        if max_dense_level < depth + 11:
            return max_dense_level + 1
        depth += 12


def _find_dense_boxes(entries: DataFrame) -> DataFrame:
    """Return each dense box with its ``count``, its bounds and the number of ``bands`` to split its targets into.

    Level 0 boxes are always included.
    """
    bounds = (
        F.array(*map(agg_func, FEATURES)).alias(name)
        for name, agg_func in (("lows", F.min), ("highs", F.max))
    )
    box_stats = entries.groupBy("box").agg(F.count("*").alias("count"), *bounds)
    dense_boxes = materialize(
        box_stats.filter((F.col("count") > BOX_PLACES) | (F.col("box")[0] == 0))
    )
    neighbours = dense_boxes.select(
        _explode_neighbour_boxes().alias("box"), "count"
    ).groupBy("box")
    return materialize(
        dense_boxes.join(
            neighbours.agg(F.ceil(F.sum("count") / BAND_PLACES).alias("bands")), "box"
        )
    )


def _build_proxy_points(
    entries: DataFrame,
    dense_boxes: DataFrame,
    weights: Sequence[str],
    steps: Sequence[float],
) -> DataFrame:
    """Return the weighted source points for each ``box``.

    Dense boxes, flagged as ``crowded``, use interpolation nodes if that reduces the point count. All other boxes
    keep their original points.
    """
    columns = [*FEATURES, *weights]

    def compress_points(rows: pa.Table) -> pa.Table:
        box, count, minima, maxima = (
            rows[name][0].as_py() for name in ("box", "count", "lows", "highs")
        )
        points = as_matrix(rows.select(columns))
        nodes, bases = zip(
            *map(
                _interpolate_axis,
                points.T,
                minima,
                maxima,
                steps,
                [_box_width(box[0])] * 3,
            ),
            strict=True,
        )
        if math.prod(map(len, nodes)) < count:
            factors = np.einsum("pi,pj->ijp", *bases[:2]), np.einsum(
                "pk,pw->pkw", bases[2], points[:, 3:]
            )
            points = np.hstack(
                [
                    list(product(*nodes)),
                    np.tensordot(*factors, axes=1).reshape(-1, len(weights)),
                ]
            )
        return pa.table(
            [pa.repeat(box, len(points)), *points.T], names=["box", *columns]
        )

    joined_df = join_lookup_table(entries, dense_boxes, ["box"], "left")
    banded_df = joined_df.filter(F.col("count").isNotNull()).withColumn(
        "band", _hash_band(F.ceil(F.col("count") / BAND_PLACES))
    )
    partial_df = banded_df.groupBy("box", "band").applyInArrow(
        compress_points, table(box=_BOX_KEY_TYPE, **dict.fromkeys(columns, DOUBLE))
    )
    dense_df = partial_df.groupBy("box", *FEATURES).agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    sparse_df = joined_df.filter(F.col("count").isNull()).select(
        "box", *columns, F.lit(False).alias("crowded")
    )
    return sparse_df.unionByName(dense_df.withColumn("crowded", F.lit(True)))


def _interpolate_axis(
    values: np.ndarray, low: float, high: float, step: float, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolation nodes along one box axis and each value's weight at each node.

    The number of nodes is chosen for targets at least ``gap`` away from the box.
    """
    if low == high:
        return np.array([low]), np.ones((len(values), 1))
    midpoint = (low + high) / 2
    half_width = (high - low) / 2
    order = max(math.ceil(-math.log(_TOLERANCE) / math.asinh(gap / half_width)), 2)
    if step and (grid_size := round((high - low) / step) + 1) <= order:
        return (
            np.linspace(low, high, grid_size),
            np.eye(grid_size)[np.rint((values - low) / step).astype(int)],
        )
    vandermonde = chebvander(chebpts1(order), order - 1)
    return midpoint + half_width * chebpts1(order), chebvander(
        (values - midpoint) / half_width, order - 1
    ) @ np.linalg.inv(vandermonde)


def _sum_distances_in_box(
    targets: np.ndarray, children: pa.Table, weights: Sequence[str], side: float
) -> np.ndarray:
    """Sum each target's weighted distances to a box's children, skipping dense ones that touch the target's box."""
    sources = as_matrix(children.select(FEATURES))
    source_weights = as_matrix(children.select(weights))
    is_dense = children["crowded"].to_numpy()
    source_boxes = (
        children["box"].combine_chunks().flatten().to_numpy().reshape(-1, 4)[:, 1:]
    )
    sums = direct_sums(targets, sources[~is_dense], source_weights[~is_dense])
    target_boxes = np.floor(targets / side)
    for box in np.unique(source_boxes[is_dense], axis=0):
        in_box = (source_boxes == box).all(axis=1)
        is_far = np.abs(target_boxes - box).max(axis=1) > 1
        sums[is_far] += direct_sums(
            targets[is_far], sources[in_box], source_weights[in_box]
        )
    return sums
