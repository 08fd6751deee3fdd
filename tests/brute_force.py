"""Brute-force spatial reference implementations using pairwise distances between ``(name, latitude, longitude)``."""

from collections import Counter

import numpy as np


def haversine_distances(origins, destinations):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians([point[1:3] for point in points]).T
        for points in (origins, destinations)
    )
    lat_a, lon_a = lat_a[:, None], lon_a[:, None]
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def connected_components(neighbours):
    """Map each node of an adjacency list to the smallest node in its connected component."""
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def _find_neighbours(sites, radius_m):
    names = np.array([site[0] for site in sites], dtype=object)
    return {
        name: set(names[row <= radius_m]) - {name}
        for name, row in zip(names, haversine_distances(sites, sites))
    }


def distance_clusters(sites, max_distance_m):
    cluster_ids = connected_components(_find_neighbours(sites, max_distance_m))
    sizes = Counter(cluster_ids.values())
    return sorted(
        (name, cluster_id, sizes[cluster_id])
        for name, cluster_id in cluster_ids.items()
    )


def density_clusters(sites, radius_m, min_neighbours):
    neighbours = _find_neighbours(sites, radius_m)
    cores = {name for name in neighbours if len(neighbours[name]) >= min_neighbours}
    cluster_ids = connected_components(
        {name: neighbours[name] & cores for name in cores}
    )

    def classify_site(name):
        nearby_ids = [cluster_ids[core] for core in neighbours[name] & cores]
        return (
            ("core", cluster_ids[name])
            if name in cores
            else ("border", min(nearby_ids)) if nearby_ids else ("isolated", None)
        )

    return sorted(
        (name, *classify_site(name), len(neighbours[name])) for name in neighbours
    )


def hops_to_goal(sites, goals, max_hop_m):
    neighbours = _find_neighbours(sites, max_hop_m)
    visited = frontier = {name: (0, name) for name in neighbours if name in goals}
    while frontier:
        candidates = {
            name: [frontier[other] for other in neighbours[name] & frontier.keys()]
            for name in neighbours.keys() - visited
        }
        frontier = {
            name: (min(routes)[0] + 1, min(routes)[1])
            for name, routes in candidates.items()
            if routes
        }
        visited = visited | frontier
    return sorted((name, *visited.get(name, (None, None))) for name in neighbours)


def nearest_neighbours(query_points, sites, k, max_distance_m):
    rows = []
    for point, distances in zip(query_points, haversine_distances(query_points, sites)):
        ranked = sorted(
            (distance, site[0])
            for distance, site in zip(distances, sites)
            if distance <= max_distance_m
        )
        rows += [
            (point[0], rank, name, distance)
            for rank, (distance, name) in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)
