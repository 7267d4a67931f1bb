"""Brute-force reference implementations of library metrics that cannot be expressed in SQL."""

import json
from pathlib import Path

import numpy as np

KM_PER_DEGREE = np.array([110.57, 111.32 * np.cos(np.radians(40.75))])


def read_json(*path: str):
    return json.loads(Path(*path).read_text(encoding="utf-8"))


def get_modification_times(*path: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(*path).rglob("*")
        if file.is_file()
    }


def positions(sites) -> np.ndarray:
    """Convert a list of ``struct<lat, lon>`` values to an array with one row per site."""
    return np.array([[site["lat"], site["lon"]] for site in sites])


def nearest_center_distance_km(points, centers) -> np.ndarray:
    """Return the haversine distance from each ``(lat, lon)`` row to the nearest center."""
    a = np.radians(np.asarray(points))[:, None]
    b = np.radians(np.asarray(centers))[None]
    sin_sq = np.sin((a - b) / 2) ** 2
    haversine = sin_sq[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * sin_sq[..., 1]
    return (2 * 6371 * np.arcsin(np.sqrt(haversine))).min(axis=1)


def squared_distances(points, centers, scale) -> np.ndarray:
    """Return squared distances after scaling each axis, with shape ``(n_points, n_centers)``."""
    return (
        ((np.asarray(points)[:, None] - np.asarray(centers)[None]) * scale) ** 2
    ).sum(axis=2)


def run_lloyd_iterations(
    points, weights, centers, scale, iterations: int = 80
) -> np.ndarray:
    centers = np.array(centers)
    for _ in range(iterations):
        labels = squared_distances(points, centers, scale).argmin(axis=1)
        previous = centers.copy()
        for label in set(labels):
            centers[label] = np.average(
                points[labels == label], 0, weights[labels == label]
            )
        if np.abs(centers - previous).max() < 1e-12:
            break
    return centers


def median_kmeans_inertia(points, weights, k: int, scale) -> float:
    """Return the median inertia of three independent k-means++ fits."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(3):
        sampling_weights, init_centers = weights, []
        while len(init_centers) < k and sampling_weights.sum() > 0:
            init_centers.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(
                points, init_centers, scale
            ).min(axis=1)
        centers = run_lloyd_iterations(
            points, weights, init_centers, scale, iterations=30
        )
        inertias.append(weights @ squared_distances(points, centers, scale).min(axis=1))
    return float(np.median(inertias))


def silhouette(points, centers, scale) -> float:
    """Compute the mean silhouette score from all pairwise squared distances."""
    labels = squared_distances(points, centers, scale).argmin(axis=1)
    scores = []
    for distances, label in zip(squared_distances(points, points, scale), labels):
        n_other_members = (labels == label).sum() - 1
        within = distances[labels == label].sum() / max(n_other_members, 1)
        between = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (between - within) / max(within, between) if n_other_members else 0.0
        )
    return float(np.mean(scores))


def elastic_net_predictions(
    features, labels, l1: float = 0.1, l2: float = 0.1
) -> np.ndarray:
    """Fit an elastic net on standardized features and return its in-sample predictions.

    Minimizes ``MSE / 2 + l1 * sum(|w|) + l2 * sum(w * w)`` by coordinate descent.
    """
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    weights = np.zeros(scaled.shape[1])
    residuals = labels - labels.mean()
    for _ in range(50):
        for j, column in enumerate(scaled.T):
            rho = column @ residuals / len(residuals) + weights[j]
            new_weight = np.sign(rho) * max(abs(rho) - l1, 0) / (1 + 2 * l2)
            residuals -= column * (new_weight - weights[j])
            weights[j] = new_weight
    return labels - residuals


def regression_metrics(labels, predictions) -> list[float]:
    """Return MAE, MSE, MSLE, median absolute error, R squared and explained variance."""
    errors = np.asarray(labels - predictions)
    log_errors = np.log(1 + labels) - np.log(1 + np.maximum(predictions, 0))
    means = [np.mean(values) for values in (abs(errors), errors**2, log_errors**2)]
    explained = [
        1 - unexplained / np.var(labels) for unexplained in (means[1], np.var(errors))
    ]
    return [*means, np.median(abs(errors)), *explained]
