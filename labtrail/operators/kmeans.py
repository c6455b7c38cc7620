"""Weighted k-means with no empty clusters.

MLlib's k-means ignores weights during initialization and may produce empty clusters. Both matter
here because points are deduplicated and represent very different numbers of rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.workspace import MaterializedStage

# Initial centroid candidates are sampled over several rounds, with a fixed number per centroid in each round.
SAMPLING_ROUNDS = 3
SAMPLES_PER_CENTROID = 4
NUM_INITIALIZATIONS = 16
CANDIDATES_PER_CENTROID = 8


def fit_centroids(
    df: DataFrame, point_col: str, k: int, seed: int = 0, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit ``k`` centroids to the array column ``point_col``, or fewer if there are fewer distinct points.

    Each iteration of Lloyd's algorithm is one aggregation over all points. An empty cluster is reseeded
    at the point with the largest weighted squared error. Fitting stops only when an iteration would
    reduce the squared error by a fraction of at most ``tolerance``.
    """
    points = MaterializedStage(
        df.groupBy(F.col(point_col).alias("point")).agg(F.expr("count(*) AS weight")),
        "points",
    )
    centroids = _candidates(points.rows, k, seed)
    if len(centroids) > k:
        centroids = _initialize_centroids(
            *_run_lloyd_iteration(points.rows, centroids)[:2],
            k,
            np.random.default_rng(seed),
        )
        centroids = refine_centroids(points.rows, centroids, tolerance)
    points.discard()
    return centroids


def refine_centroids(
    points: DataFrame, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence. Requires at least as many distinct weighted points as centroids."""
    previous_error = np.inf
    while True:
        means, weights, error = _run_lloyd_iteration(points, centroids)
        if len(means) < len(centroids):
            error_desc = F.expr(
                f"-weight * {_nearest_centroid_sql('point', means)}.distance"
            )
            means = np.vstack(
                [
                    means,
                    *_take_ordered_points(
                        points, error_desc, len(centroids) - len(means)
                    ),
                ]
            )
        elif (
            weights @ np.square(means - centroids).sum(axis=1) <= tolerance * error
            or error >= previous_error
        ):
            return centroids
        centroids, previous_error = means, error


def nearest_centroid(point_col: str, centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to the array column ``point_col``."""
    return F.expr(f"{_nearest_centroid_sql(point_col, centroids)}.cluster")


def _nearest_centroid_sql(point_col: str, centroids: np.ndarray) -> str:
    literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids.tolist()
    )
    distance = f"aggregate(zip_with({point_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    distance_lambda = (
        f"(centre, index) -> struct({distance} AS distance, index AS cluster)"
    )
    return f"array_min(transform(CAST(array({literals}) AS array<array<double>>), {distance_lambda}))"


def _run_lloyd_iteration(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the mean and weight of each non-empty cluster, and the total squared error for ``centroids``."""
    mean_sql = ", ".join(
        f"sum(point[{axis}] * weight) / sum(weight)"
        for axis in range(centroids.shape[1])
    )
    clusters = sorted(
        points.selectExpr(
            "*", f"{_nearest_centroid_sql('point', centroids)} AS nearest"
        )
        .groupBy("nearest.cluster")
        .agg(
            F.expr(f"array({mean_sql})"),
            F.expr("sum(weight)"),
            F.expr("sum(nearest.distance * weight)"),
        )
        .collect()
    )
    _, means, weights, errors = zip(*clusters, strict=True)
    return np.array(means), np.array(weights), sum(errors)


def _candidates(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample candidates by weight times squared distance to the nearest earlier candidate (Bahmani et al., 2012)."""
    samples = []
    for round_no in range(SAMPLING_ROUNDS):
        distance = (
            f"{_nearest_centroid_sql('point', np.array(samples))}.distance"
            if samples
            else "1"
        )
        sort_key = F.expr(
            f"-ln((pmod(xxhash64(point, {seed:d}, {round_no}), {2**52}) + 1) / {2**52}) / (weight * gap)"
        )
        samples += _take_ordered_points(
            points.selectExpr("*", f"{distance} AS gap").filter("gap > 0"),
            sort_key,
            SAMPLES_PER_CENTROID * k,
        )
    return np.array(samples)


def _take_ordered_points(
    points: DataFrame, order: Column, limit: int
) -> list[list[float]]:
    return [
        row.point
        for row in points.select("point", order.alias("place"))
        .orderBy("place", "point")
        .take(limit)
    ]


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best of several greedy k-means++ initializations (Arthur and Vassilvitskii, 2007)."""

    def seed_centroids() -> tuple[float, list[int]]:
        selected = []
        distances = np.full(len(points), np.inf)
        costs = weights
        for _ in range(k):
            candidates = rng.choice(
                len(points),
                CANDIDATES_PER_CENTROID if selected else 1,
                p=costs / costs.sum(),
            )
            candidate_distances = np.minimum(
                distances, np.square(points - points[candidates, None]).sum(axis=2)
            )
            best = (candidate_distances @ weights).argmin()
            selected.append(candidates[best])
            distances = candidate_distances[best]
            costs = candidate_distances[best] * weights
        return costs.sum(), selected

    return points[min(seed_centroids() for _ in range(NUM_INITIALIZATIONS))[1]]
