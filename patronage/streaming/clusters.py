"""Streaming job that incrementally updates cluster centroids as customer metrics change."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import kmeans
from patronage.models.clusters import MODEL_SCHEMA, ClusterModel
from patronage.models.features import CENTROID_COLUMNS, FEATURES, weighted_centroid
from patronage.operators.metrics import compute_customer_metrics, with_recency
from patronage.profiles import MAIN, Profile
from patronage.schemas import DOUBLE, INT, LONG, table
from patronage.scratch import materialize
from patronage.session import create_small_dataframe
from patronage.sources.workspace import Target, Workspace
from patronage.streaming.common import (
    get_or_create_invoice_history,
    read_purchase_stream,
    get_or_create_history_table,
)
from patronage.streaming.runtime import write_stream_updates
from patronage.streaming.state import to_weighted_changelog, compute_totals_with_deltas

# Resolution of the summary grid used to update the centroids, in cells per unit of a scaled metric.
GRID_STEPS = 100

_CELL_KEY_COLUMNS = [f"cell_{name}" for name in FEATURES]
GRID_SCHEMA = table(
    **dict.fromkeys(_CELL_KEY_COLUMNS, LONG),
    **dict.fromkeys(FEATURES, DOUBLE),
    weight=LONG,
)
CENTROIDS_SCHEMA = table(
    cluster=INT, customers=LONG, **dict.fromkeys(CENTROID_COLUMNS, DOUBLE), drift=DOUBLE
)


def stream_cluster_update(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Update the four cluster centroids incrementally as the feed changes customer metrics.

    The scaling and initial centroids are fitted once, on the history. All customers are then aggregated
    into a fine grid. Each micro-batch reassigns only its own customers to cells, deriving their previous
    cells from the streaming state, then refines the centroids on the grid, warm-starting from their last values.

    Recency is always measured from the history's snapshot date, since elapsed time shifts all customers
    equally. Newer purchases have a scaled value above 1.

    Returns each cluster's customer count, centroid and ``drift`` (the distance from its initial centroid).
    """
    workspace = Workspace.at(spark, target)
    history_table = get_or_create_invoice_history(workspace, source, profile)
    grid_table = workspace.batch_table("cluster_grid", GRID_SCHEMA)
    centroids_table = workspace.batch_table("cluster_centres", CENTROIDS_SCHEMA)

    def fit_initial_model() -> DataFrame:
        return ClusterModel.fit(
            materialize(
                compute_customer_metrics(history_table.read(), profile.snapshot)
            )
        ).to_table(spark)

    model = ClusterModel.from_table(
        get_or_create_history_table(
            workspace, "cluster_start", MODEL_SCHEMA, fit_initial_model
        ).read()
    )

    def update_clusters(changes: DataFrame, batch_id: int) -> None:
        deltas = model.scaling.apply(
            with_recency(to_weighted_changelog(changes), profile.snapshot)
        )
        cells = grid_table.write(
            _apply_grid_deltas(grid_table.read_latest(before=batch_id), deltas),
            batch_id,
        )
        centroids_table.write(
            _update_centroids(
                cells, centroids_table.read_latest(before=batch_id), model.centres
            ),
            batch_id,
        )

    totals = compute_totals_with_deltas(
        read_purchase_stream(spark, source, profile), history_table.stream_batch(0)
    )
    write_stream_updates(totals, workspace, "cluster_moves", update_clusters)
    return centroids_table.read_latest()


def _apply_grid_deltas(cells: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each grid cell's point count and mean after applying removals (weight -1) and additions (weight 1)."""
    cell_keys = {
        key_column: F.floor(F.col(feature) * GRID_STEPS)
        for key_column, feature in zip(_CELL_KEY_COLUMNS, FEATURES, strict=True)
    }
    weighted_points = (
        deltas.select(*FEATURES, "weight").withColumns(cell_keys).unionByName(cells)
    )
    merged = weighted_points.groupBy(*_CELL_KEY_COLUMNS).agg(
        *weighted_centroid(FEATURES), F.sum("weight").alias("weight")
    )
    return merged.filter(F.col("weight") > 0)


def _update_centroids(
    cells: DataFrame, previous: DataFrame, initial_centroids: np.ndarray
) -> DataFrame:
    """Refine the centroids on the grid, starting from ``previous``, or from ``initial_centroids`` on the first batch."""
    if not len(initial_centroids):
        return previous
    latest_centroids = [
        [row[name] for name in CENTROID_COLUMNS] for row in sorted(previous.collect())
    ]
    refined = kmeans.refine_centroids(
        cells, np.array(latest_centroids) if latest_centroids else initial_centroids
    )
    drifts = np.linalg.norm(refined.centres - initial_centroids, axis=1)
    rows = [
        (cluster, round(size), *centroid, drift)
        for cluster, (size, centroid, drift) in enumerate(
            zip(refined.sizes, refined.centres, drifts, strict=True)
        )
    ]
    return create_small_dataframe(cells.sparkSession, rows, CENTROIDS_SCHEMA)
