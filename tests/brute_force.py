"""Brute-force reference implementations for validating the distributed algorithms."""

import itertools
import statistics
from collections import defaultdict

import numpy as np


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def connected_components(nodes, edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def near_duplicate_clusters(trips):
    key_cols = ("fleet", "pu_location_id", "do_location_id", "trip_distance")
    required_cols = (*key_cols, "pickup_ts", "dropoff_ts")
    valid_trips = [
        row for row in trips if all(row[name] is not None for name in required_cols)
    ]
    for key, rows in group_rows(valid_trips, *key_cols).items():
        times = sorted((row["pickup_ts"], row["dropoff_ts"]) for row in rows)
        edges = [
            (i, j)
            for i, j in itertools.combinations(range(len(times)), 2)
            if all(
                abs((a - b).total_seconds()) <= 30 for a, b in zip(times[i], times[j])
            )
        ]
        for cluster in connected_components(range(len(times)), edges):
            if (size := len(cluster)) > 1:
                yield *key, *times[min(cluster)], times[max(cluster)][0], size, key[
                    3
                ] * (size - 1)


def compute_pooling_stats(trips):
    """Return the solo trip count, pooled pair count and miles saved per fleet and year."""
    route_cols = ("fleet", "pu_location_id", "do_location_id")
    solo_trips = [
        row
        for row in trips
        if row["passenger_count"] == 1
        and (row["trip_distance"] or 0) > 0
        and all(row[name] is not None for name in (*route_cols, "pickup_ts"))
    ]
    yearly_totals = defaultdict(lambda: [0, 0, 0.0])
    for (fleet, _, _), rows in group_rows(solo_trips, *route_cols).items():
        unpaired_trip = None
        for pickup, miles in sorted(
            (row["pickup_ts"], row["trip_distance"]) for row in rows
        ):
            yearly_totals[fleet, pickup.year][0] += 1
            if unpaired_trip and (pickup - unpaired_trip[0]).total_seconds() <= 300:
                yearly_totals[fleet, unpaired_trip[0].year][1] += 1
                yearly_totals[fleet, unpaired_trip[0].year][2] += min(
                    miles, unpaired_trip[1]
                )
                unpaired_trip = None
            else:
                unpaired_trip = pickup, miles
    return [(*key, *totals) for key, totals in yearly_totals.items()]


def compute_clipped_stats(values):
    """Apply iterative 4-sigma clipping and summarize the result.

    Return the number of iterations that removed outliers, the retained and removed counts,
    and the mean, standard deviation, minimum and maximum of the retained values.
    """
    retained, iterations = list(values), 0
    while len(retained) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [
            value
            for value in retained
            if abs(value - mean) <= 4 * stddev or stddev == 0
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    counts = iterations, len(retained), len(values) - len(retained)
    return *counts, statistics.fmean(retained), stddev, min(retained), max(retained)


def build_adjacency_matrix(edges, absent):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), absent, dtype=float)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def page_rank(edges):
    nodes, weights = build_adjacency_matrix(edges, absent=0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    size = len(nodes)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )
    return list(zip(nodes, scores.tolist()))


def shortest_paths(edges):
    nodes, distances = build_adjacency_matrix(edges, absent=np.inf)
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[[k]])
    reachable_pairs = np.argwhere(np.isfinite(distances))
    return [
        (nodes[i], nodes[j], float(distances[i, j]))
        for i, j in reachable_pairs
        if i != j
    ]


def level_bounds(values, n_segs, min_length):
    """Return the segment bounds that minimize squared error, preferring the earliest on ties.

    Pass exact numbers, such as fractions, so that rounding does not affect ties.
    """
    size = len(values)
    all_bounds = [
        [0, *cuts, size] for cuts in itertools.combinations(range(1, size), n_segs - 1)
    ]

    def cost(bounds):
        segments = [values[start:end] for start, end in itertools.pairwise(bounds)]
        return sum(statistics.pvariance(segment) * len(segment) for segment in segments)

    return min(
        (bounds for bounds in all_bounds if min(np.diff(bounds)) >= min_length),
        key=cost,
    )
