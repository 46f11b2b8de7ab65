"""Brute-force reference implementations used to verify the Spark jobs."""

import numpy as np


def compute_recency_counters(visits):
    """Return the four recency counters keyed by ``visit_seq``, processing each customer's visits in order."""
    counters, state = {}, {}
    for row in sorted(visits, key=lambda row: (row["dia_visita"], row["visit_seq"])):
        last_day, values, events = state.get(
            row["id"], (0, (0, 0, 0), (False, False, False))
        )
        gap = row["dia_visita"] - last_day
        values = tuple(
            0 if event else value + gap for value, event in zip(values, events)
        )
        counters[row["visit_seq"]] = (gap, *values)
        is_purchase = row["incidencia_compra"] == 1
        is_promo = row["cantidad"] != 0 and any(
            row[f"promo_marca_{brand}"] == 1 for brand in range(1, 6)
        )
        state[row["id"]] = (
            row["dia_visita"],
            values,
            (is_purchase, is_promo, is_purchase and not is_promo),
        )
    return counters


def squared_distances(points, others):
    return np.array([((others - point) ** 2).sum(axis=1) for point in points])


def silhouette_scores(distances, labels):
    """Return each point's silhouette score and nearest other segment, given a pairwise distance matrix."""
    segments, own_idx = np.unique(labels, return_inverse=True)
    members = labels[:, None] == segments
    sizes = members.sum(axis=0)
    totals = distances @ members
    a = totals[members] / np.maximum(sizes[own_idx] - 1, 1)
    other_means = np.where(members, np.inf, totals / sizes)
    b = other_means.min(axis=1)
    return (
        np.where(sizes[own_idx] > 1, (b - a) / np.maximum(a, b), 0),
        segments[other_means.argmin(axis=1)],
    )


def lloyd_step(points, centroids):
    """Run one k-means iteration. Return the labels and inertia for ``centroids``, and the updated centroids."""
    distances = squared_distances(centroids, points)
    labels = distances.argmin(axis=0)
    means = [
        points[labels == i].mean(axis=0) if i in labels else centroid
        for i, centroid in enumerate(centroids)
    ]
    return labels, distances.min(axis=0).sum(), np.array(means)


def min_inertia(points, k, n_init=10):
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            min_distances = squared_distances(centroids, points).min(axis=0)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        for _ in range(15):
            _, inertia, centroids = lloyd_step(points, centroids)
        best = min(best, inertia)
    return best


def logistic_sse(x, y, a, b):
    z = np.asarray(a)[..., None] + np.asarray(b)[..., None] * x
    return ((1 / (1 + np.exp(np.clip(z, -700, 700))) - y) ** 2).sum(axis=-1)


def min_logistic_sse(x, y):
    """Return the lowest sum of squared errors from a coarse-to-fine grid search over midpoints and slopes."""
    midpoint = np.median(x)
    log_slope = 1.0
    radius = np.array([np.ptp(x), 6.0])
    for _ in range(25):
        steps = np.linspace(-1, 1, 21)
        midpoints, log_slopes = np.meshgrid(
            midpoint + radius[0] * steps, log_slope + radius[1] * steps
        )
        errors = logistic_sse(x, y, midpoints * np.exp(log_slopes), -np.exp(log_slopes))
        midpoint = midpoints.flat[errors.argmin()]
        log_slope = log_slopes.flat[errors.argmin()]
        radius = radius * 0.6
    return errors.min()


def sum_leaf_values(trees, row):
    total = 0.0
    for tree in trees:
        node = tree[0]
        while node.feature is not None:
            node = tree[
                (
                    node.left_node
                    if row[node.feature] <= node.threshold
                    else node.right_node
                )
            ]
        total += node.leaf_value
    return total
