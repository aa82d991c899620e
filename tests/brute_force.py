"""Single-machine reference implementations of the models, used to validate the Spark jobs."""

from math import exp, lgamma, log

import numpy as np


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm and return the final cluster labels and inertia."""
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, pairwise_distances(points, centroids).argmin(
            axis=1
        )
        if np.array_equal(previous_labels, labels):
            break
        centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else centroid
                for k, centroid in enumerate(centroids)
            ]
        )
    return labels, float(((points - centroids[labels]) ** 2).sum())


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        inertias.append(run_lloyd_kmeans(points, centroids)[1])
    return min(inertias)


def compute_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each point's mean intra-cluster and nearest-cluster distances and silhouette, or NaN where undefined."""
    results = []
    for point, label in zip(points, labels, strict=True):
        distances, peer_count = (
            np.linalg.norm(points - point, axis=1),
            (labels == label).sum() - 1,
        )
        intra_dist = (
            distances[labels == label].sum() / peer_count if peer_count else np.nan
        )
        nearest_dist = min(
            (distances[labels == cluster].mean() for cluster in set(labels) - {label}),
            default=np.nan,
        )
        is_defined = peer_count and max(intra_dist, nearest_dist) > 0
        results.append(
            (
                intra_dist,
                nearest_dist,
                (
                    np.nan
                    if np.isnan(nearest_dist)
                    else (
                        (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
                        if is_defined
                        else 0
                    )
                ),
            )
        )
    return np.array(results)


def log_beta(a: float, b: float) -> float:
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def log_likelihood_terms(parameters, x: int, t: int, age: int) -> tuple[float, float]:
    """Return the logs of the two BG/NBD likelihood terms: still active, and churned after the last purchase."""
    r, alpha, a, b = parameters
    common_term = lgamma(r + x) + r * log(alpha) - lgamma(r) - log_beta(a, b)
    active_term = common_term + log_beta(a, b + x) - (r + x) * log(alpha + age)
    return active_term, (
        common_term + log_beta(a + 1, b + x - 1) - (r + x) * log(alpha + t)
        if x
        else -np.inf
    )


def expected_purchases_if_active(
    parameters, x: int, age: int, horizon: int = 365
) -> float:
    """Evaluate the published BG/NBD closed form, summing its hypergeometric series term by term."""
    r, alpha, a, b = parameters
    z = horizon / (alpha + age + horizon)
    c = a + b + x - 1
    indices = np.arange(200_000)
    ratios = (r + x + indices) * (b + x + indices) / ((c + indices) * (indices + 1)) * z
    log_first_term = (r + x) * log(1 - z)
    series = (
        exp(log_first_term)
        + np.sign(c) * np.exp(log_first_term + np.log(np.abs(ratios)).cumsum()).sum()
    )
    return c / (a - 1) * (1 - series)


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
