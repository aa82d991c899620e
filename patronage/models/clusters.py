"""A clustering model of fitted feature scaling and centroids that can be saved and applied later."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from patronage.models import kmeans
from patronage.models.features import Scaling, distinct_points
from patronage.models.passes import checkpoint_and_cache
from patronage.schemas import DOUBLE, INT, table
from patronage.session import create_small_dataframe

# Matches the number of segments so that clusters and segments can be compared.
NUM_CLUSTERS = 4

MODEL_SCHEMA = table(
    cluster=INT,
    centre=ArrayType(DOUBLE),
    minima=ArrayType(DOUBLE),
    ranges=ArrayType(DOUBLE),
)


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Assigns customers to clusters from their unscaled metrics."""

    scaling: Scaling
    centres: np.ndarray
    model_id: int | None = None

    @classmethod
    def fit(cls, metrics: DataFrame, k: int = NUM_CLUSTERS) -> "ClusterModel":
        """Fit the scaling and centroids. The input is read twice, so it should be stored or materialised."""
        scaling = Scaling.fit(metrics)
        with checkpoint_and_cache(distinct_points(scaling.apply(metrics))) as points:
            return cls(scaling, kmeans.fit(points, [k])[k].centres)

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Add scaled features, the nearest cluster and its centroid, dropping customers with null recency."""
        return kmeans.assign(self.scaling.apply(metrics), self.centres)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per cluster, suitable for any table store."""
        scaling = (self.scaling.minima, self.scaling.ranges)
        rows = [
            (cluster, centroid, *scaling)
            for cluster, centroid in enumerate(self.centres.tolist())
        ]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ClusterModel":
        """Load a model written by :meth:`to_table`. One fitted on empty data has no centroids and assigns no rows."""
        rows = sorted(model_df.collect())
        minima, ranges = (
            (rows[0]["minima"], rows[0]["ranges"]) if rows else ([0.0] * 3, [1.0] * 3)
        )
        return cls(
            Scaling(tuple(minima), tuple(ranges)),
            np.array([row["centre"] for row in rows]).reshape(-1, 3),
        )

    @classmethod
    def newest_usable(cls, archive_df: DataFrame) -> "ClusterModel":
        """Load the most recently saved valid model from an archive, breaking ties by highest id.

        A model is valid if it has at least one centroid, all its values are finite and its divisors are positive.
        If none is valid, return an empty model that assigns no rows.
        """
        metrics = ("recency", "frequency", "monetary")
        minima, divisors = (
            F.array(*(f"{metric}_{suffix}" for metric in metrics))
            for suffix in ("min", "divisor")
        )
        centroids = F.transform(
            "centres",
            lambda centroid: F.array(centroid["r"], centroid["f"], centroid["m"]),
        )
        all_finite = F.forall(
            F.concat(minima, divisors, F.flatten(centroids)),
            lambda x: F.abs(x) < np.inf,
        )
        valid_df = archive_df.filter(
            (F.size("centres") > 0) & all_finite & (F.array_min(divisors) > 0)
        )
        sorted_df = valid_df.orderBy(F.desc("saved_at"), F.desc("model_id")).select(
            "model_id", minima, divisors, centroids
        )
        model_id, min_values, ranges, coordinates = sorted_df.first() or (
            None,
            [0.0] * 3,
            [1.0] * 3,
            [],
        )
        return cls(
            Scaling(tuple(min_values), tuple(ranges)),
            np.array(coordinates).reshape(-1, 3),
            model_id,
        )
