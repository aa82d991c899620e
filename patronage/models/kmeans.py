"""K-means over all customers, sharing each table scan across all initialisations and values of k.

Ten initialisations for each of seven values of k would need seventy Spark ML fits and well over a
thousand scans. Here one scan advances every run by an iteration, and a sweep usually takes under ten scans.
Spark ML also does not accept initial centroids, which :func:`refine_centroids` requires.

Initialisation follows k-means|| (Bahmani et al., 2012): sample a fixed number of candidates, favouring
distant points, then run k-means++ on them, weighted by the number of customers nearest to each.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.features import CENTROID_COLUMNS, FEATURES, squared_distance
from patronage.models.passes import as_matrix, slice_batch, sum_kernel
from patronage.schemas import DOUBLE, INT, table

MAX_ITERATIONS = 300

# A run has converged when the sum of squared centroid shifts falls below this fraction of the variance.
TOLERANCE = 1e-4

# These bound the data collected to the driver: 1,200 candidates and five sums per centroid.
CANDIDATE_DRAWS = 3
CANDIDATES_PER_DRAW = 400

# Column indices. A point matrix holds coordinates and a weight. Cluster stats hold the weighted coordinate sums,
# the total weight and the weighted sum of squared distances for each centroid.
_PLACE, _WEIGHT, _SCATTER = slice(0, 3), 3, 4


@dataclass(frozen=True, eq=False)
class Clustering:
    """A k-means result: centroids (one per row), customer count per cluster and total squared distance."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def fit(
    points: DataFrame, ks: Sequence[int], starts: int = 10, seed: int = 42
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering of distinct weighted points for each k, highest-spend cluster first.

    If there are fewer than k points, each point forms its own cluster.
    """
    rows = points.select(*FEATURES, "weight")
    candidates = _sample_candidates(rows, seed)
    if not len(candidates):
        return {k: Clustering(candidates, np.zeros(0), 0.0) for k in ks}
    (candidate_stats,) = _aggregate_cluster_stats(rows, [candidates])
    coreset = np.column_stack(
        [_update_centroids(candidate_stats, candidates), candidate_stats[:, _WEIGHT]]
    )
    threshold = (
        TOLERANCE
        * np.cov(coreset[:, _PLACE].T, aweights=coreset[:, _WEIGHT], ddof=0).trace()
        / 3
    )
    # Deduplicate initialisations that converge to the same centroids on the candidates.
    runs = {}
    for k in ks:
        for init_idx in range(starts):
            centres = _choose_initial_centroids(
                coreset,
                min(k, len(coreset)),
                np.random.default_rng([seed, k, init_idx]),
            )
            runs[centres.tobytes()] = centres
    results = _run_lloyd(rows, list(runs.values()), threshold, spares=candidates)
    return {
        k: min(
            (run for run in results if len(run.centres) == min(k, len(coreset))),
            key=lambda run: run.inertia,
        )
        for k in ks
    }


def refine_centroids(points: DataFrame, centres: np.ndarray) -> Clustering:
    """Iterate from the given centroids until assignments stop changing. Empty clusters keep their centroids."""
    (clustering,) = _run_lloyd(
        points.select(*FEATURES, "weight"), [centres], threshold=0.0
    )
    return clustering


def nearest_centroid(centres: np.ndarray) -> Column:
    """Return the index of the centroid nearest to a row's features, breaking ties by lowest index."""
    distances = F.array(
        *[squared_distance(centre) for centre in centres.tolist()]
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign(customers: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each customer's nearest ``cluster`` and its centroid. Return no rows if ``centres`` is empty."""
    coordinates = {
        name: F.get(F.lit(axis_values).cast("array<double>"), "cluster")
        for name, axis_values in zip(CENTROID_COLUMNS, centres.T.tolist(), strict=True)
    }
    return (
        customers.filter(F.lit(len(centres) > 0))
        .withColumn("cluster", nearest_centroid(centres))
        .withColumns(coordinates)
    )


def assign_clusters_per_fit(
    points: DataFrame, fits: Mapping[int, Clustering]
) -> DataFrame:
    """Return one row per point and fit, with the fit's k as ``grouping`` and the nearest cluster as ``label``."""
    rows = points.select(*FEATURES, "weight")
    centres_by_k = {k: clustering.centres for k, clustering in fits.items()}

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch)
            for k, centres in centres_by_k.items():
                labels = (
                    _squared_distances(matrix, centres).argmin(axis=1).astype(np.int32)
                )
                grouping = pa.array(np.full_like(labels, k))
                yield batch.append_column("grouping", grouping).append_column(
                    "label", pa.array(labels)
                )

    return rows.mapInArrow(assign_labels, table(rows.schema, grouping=INT, label=INT))


def _run_lloyd(
    rows: DataFrame,
    runs: list[np.ndarray],
    threshold: float,
    spares: np.ndarray | None = None,
) -> list[Clustering]:
    """Run Lloyd's algorithm on multiple centroid sets at once, with one scan per iteration.

    If ``spares`` is given, an empty cluster is reinitialised at the spare point farthest from its nearest centroid.
    """
    results = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        active_runs = []
        for centres, stats in zip(
            runs, _aggregate_cluster_stats(rows, runs), strict=True
        ):
            new_centres = _update_centroids(stats, centres)
            sizes = stats[:, _WEIGHT]
            needs_reinit = spares is not None and not sizes.all()
            if needs_reinit:
                new_centres[sizes.argmin()] = spares[
                    _squared_distances(spares, new_centres).min(axis=1).argmax()
                ]
            if iteration < MAX_ITERATIONS and (
                needs_reinit or ((new_centres - centres) ** 2).sum() > threshold
            ):
                active_runs.append(new_centres)
            else:
                results.append(
                    Clustering(centres, sizes, float(stats[:, _SCATTER].sum()))
                )
        if not active_runs:
            break
        runs = active_runs
    return results


def _aggregate_cluster_stats(
    rows: DataFrame, runs: list[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate :func:`_compute_cluster_stats` over the whole table for each centroid set."""
    totals = sum_kernel(
        rows,
        lambda matrix: np.vstack(
            [_compute_cluster_stats(matrix, centres) for centres in runs]
        ),
    )
    return np.split(
        totals.reshape(-1, _SCATTER + 1),
        np.cumsum([len(centres) for centres in runs])[:-1],
    )


def _compute_cluster_stats(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's three weighted feature sums, total weight and weighted sum of squared distances."""
    distances = _squared_distances(matrix, centres)
    labels = distances.argmin(axis=1)
    weights = matrix[:, _WEIGHT]
    terms = (*matrix[:, _PLACE].T, 1.0, distances[np.arange(len(matrix)), labels])
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def _update_centroids(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sizes = stats[:, [_WEIGHT]]
    return np.divide(stats[:, _PLACE], sizes, out=centres.copy(), where=sizes > 0)


def _squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((matrix[:, axis, None] - centres[:, axis]) ** 2 for axis in range(3))


def _sample_candidates(rows: DataFrame, seed: int) -> np.ndarray:
    """Sample points without replacement, in proportion to weight times squared distance to earlier candidates.

    Each point gets an exponentially distributed sort key with that rate, derived from a hash of its coordinates,
    and the smallest keys are selected. The sample is therefore deterministic across partitionings and retries.
    """
    candidates = np.zeros((0, 3))
    for round_idx in range(CANDIDATE_DRAWS):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(*FEATURES, F.lit(seed), F.lit(round_idx)), 12
            )
            + 0.5
        ) / 2.0**52
        if round_idx:
            distances_df = rows.mapInArrow(
                partial(_with_min_squared_distance, candidates),
                table(rows.schema, gap=DOUBLE),
            )
        else:
            distances_df = rows.withColumn("gap", F.lit(1.0))
        sampled_rows = (
            distances_df.filter(F.col("gap") > 0)
            .orderBy(-F.log(uniform) / (F.col("weight") * F.col("gap")))
            .limit(CANDIDATES_PER_DRAW)
            .collect()
        )
        candidates = np.vstack([candidates, *[row[_PLACE] for row in sampled_rows]])
        if len(sampled_rows) < CANDIDATES_PER_DRAW:
            break
    return candidates


def _with_min_squared_distance(
    drawn: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch):
            yield chunk.append_column(
                "gap", pa.array(_squared_distances(as_matrix(chunk), drawn).min(axis=1))
            )


def _choose_initial_centroids(
    coreset: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia initialisation.

    Small inputs get more attempts, because their local optima vary widely and each attempt is cheap.
    """
    attempts = (
        _starting_centres(coreset, k, rng)
        for _ in range(min(300 // len(coreset) + 1, 8))
    )
    return min(
        attempts,
        key=lambda centres: _compute_cluster_stats(coreset, centres)[:, _SCATTER].sum(),
    )


def _starting_centres(
    coreset: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ on the weighted candidates, iterate to convergence and sort by descending spend."""
    points = coreset[:, _PLACE]
    weights = coreset[:, _WEIGHT]
    centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        min_sq_dist = _squared_distances(points, centres).min(axis=1)
        trials = points[
            rng.choice(
                len(points),
                2 + int(np.log(k)),
                p=weights * min_sq_dist / (weights @ min_sq_dist),
            )
        ]
        trial_inertias = weights @ np.minimum(
            min_sq_dist[:, None], _squared_distances(points, trials)
        )
        centres = np.vstack([centres, trials[trial_inertias.argmin()]])
    for _ in range(MAX_ITERATIONS):
        previous = centres
        centres = _update_centroids(_compute_cluster_stats(coreset, centres), centres)
        if np.array_equal(previous, centres):
            break
    return centres[np.lexsort(-centres.T)]
