"""Customer clustering features: the three RFM metrics min-max scaled to [0, 1], where higher is better."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.schemas import METRIC_COLUMNS

FEATURES = ("r_scaled", "f_scaled", "m_scaled")
CENTROID_COLUMNS = ("centre_r", "centre_f", "centre_m")


@dataclass(frozen=True)
class Scaling:
    """Min-max scaling parameters for each metric. A constant metric uses a range of 1."""

    minima: tuple[float, ...]
    ranges: tuple[float, ...]

    @classmethod
    def fit(cls, metrics: DataFrame) -> "Scaling":
        """Compute each metric's minimum and range over customers with non-null recency."""
        min_exprs = [F.min(name).cast("double") for name in METRIC_COLUMNS]
        # Subtract as doubles, matching `apply`, so that the maximum scales to exactly 1.
        range_exprs = [
            F.max(name).cast("double") - minimum
            for name, minimum in zip(METRIC_COLUMNS, min_exprs, strict=True)
        ]
        minima, ranges = (
            _drop_null_recency(metrics)
            .agg(F.array(*min_exprs), F.array(*range_exprs))
            .first()
        )
        return cls(
            tuple(minimum or 0.0 for minimum in minima),
            tuple(value_range or 1.0 for value_range in ranges),
        )

    def apply(self, metrics: DataFrame) -> DataFrame:
        """Add scaled features, dropping customers with null recency. Values are not clipped to [0, 1]."""
        recency, frequency, monetary = (
            (F.col(name).cast("double") - minimum) / value_range
            for name, minimum, value_range in zip(
                METRIC_COLUMNS, self.minima, self.ranges, strict=True
            )
        )
        return _drop_null_recency(metrics).withColumns(
            dict(zip(FEATURES, (1 - recency, frequency, monetary), strict=True))
        )


def with_scaled_features(metrics: DataFrame) -> DataFrame:
    """Fit and apply min-max scaling. The input is read twice, so it should be stored or materialised."""
    return Scaling.fit(metrics).apply(metrics)


def distinct_points(customers: DataFrame, *label_cols: str) -> DataFrame:
    """Return one row per distinct combination of labels and features, with the customer count as ``weight``."""
    return customers.groupBy(*label_cols, *FEATURES).agg(F.count("*").alias("weight"))


def squared_distance(centroid: Sequence[Column | float]) -> Column:
    """Return the squared Euclidean distance from a row's features to a centroid given as three columns or numbers."""
    deltas = [
        F.col(name) - coordinate
        for name, coordinate in zip(FEATURES, centroid, strict=True)
    ]
    return deltas[0] * deltas[0] + deltas[1] * deltas[1] + deltas[2] * deltas[2]


def weighted_centroid(output_cols: Sequence[str] = CENTROID_COLUMNS) -> list[Column]:
    """Return aggregate expressions for the weighted mean of each feature, aliased to ``output_cols``."""
    means = (
        F.try_divide(F.sum(F.col("weight") * F.col(feature)), F.sum("weight"))
        for feature in FEATURES
    )
    return [mean.alias(name) for mean, name in zip(means, output_cols, strict=True)]


def _drop_null_recency(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("recency_days").isNotNull())
