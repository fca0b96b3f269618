"""Tests comparing the network jobs with dense linear algebra references on small graphs."""

import random
from collections import defaultdict
from statistics import median_low

import numpy as np
import pytest

from fareloom.plans.network import flow_rank, service_areas, travel_times
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_concurrently,
    trip,
    write_source,
)

JOBS = {"rank": flow_rank.run, "times": travel_times.run, "areas": service_areas.run}


def generate_town_trips():
    """Generate (origin, destination, duration) tuples for a synthetic town.

    The graph has three districts, a hub with a third of all trips, a disconnected component,
    a sink node and edge-case records.
    """
    rng = random.Random(3)
    districts = [range(first_id, first_id + 6) for first_id in (10, 20, 30)]
    routes = [rng.choices(rng.choice(districts), k=2) for _ in range(500)]
    routes += [(10, rng.choice(rng.choice(districts))) for _ in range(250)]
    routes += [
        (-1, 2**31 - 1),
        (2**31 - 1, -1),
        (35, 40),
        (50, 50),
        (None, 10),
        (10, None),
    ] * 3
    return [
        (*route, rng.choice([30, 300, 300, 600, 600.5, 900, None])) for route in routes
    ]


GRAPHS = {
    "town": generate_town_trips(),
    "one_way_ring": [(node, node % 5 + 1, 60 + node) for node in range(6)] * 3,
    "empty": [],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    calls = {}
    for graph, edges in GRAPHS.items():
        trips = [
            trip(seconds=duration, pulocationid=src, dolocationid=dst)
            for src, dst, duration in edges
        ]
        source = write_source(tmp_path_factory.mktemp(graph), trips=trips)
        calls |= {(job, graph): (run, spark, source) for job, run in JOBS.items()}
    return run_concurrently(calls)


def build_trip_matrix(edges):
    routes = [(src, dst) for src, dst, _ in edges if None not in (src, dst)]
    ids = sorted({node for route in routes for node in route})
    counts = np.zeros((len(ids), len(ids)), dtype=int)
    for src, dst in routes:
        counts[ids.index(src), ids.index(dst)] += 1
    return ids, counts


def modularity(adjacency, communities):
    degrees = adjacency.sum(1)
    same_community = np.equal.outer(communities, communities)
    return (adjacency - np.outer(degrees, degrees) / adjacency.sum())[
        same_community
    ].sum() / adjacency.sum()


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results, job):
    assert results[job, "empty"].result().num_rows == 0


@pytest.mark.parametrize("graph", ["town", "one_way_ring"])
def test_flow_rank_matches_pagerank_stationary_distribution(results, graph):
    ids, counts = build_trip_matrix(GRAPHS[graph])
    trips_out = counts.sum(1, keepdims=True)
    transition_matrix = np.where(
        trips_out > 0, counts / np.maximum(trips_out, 1), 1 / len(ids)
    )
    stationary_distribution = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(ids), 500
    )[0]

    ranked = results["rank", graph].result().sort_by("location_id")
    expected = list(zip(ids, counts.sum(1), counts.sum(0), strict=True))
    assert collect_rows(ranked, "location_id", "trips_out", "trips_in") == expected
    assert (
        np.abs(ranked["flow_rank"].to_numpy() - stationary_distribution).sum() < 1e-10
    )


@pytest.mark.parametrize("graph", ["town", "one_way_ring"])
def test_travel_times_match_shortest_paths_with_fewest_hops(results, graph):
    durations = defaultdict(list)
    for src, dst, duration in GRAPHS[graph]:
        if None not in (src, dst, duration) and src != dst and duration >= 60:
            durations[src, dst].append(int(duration))
    edge_weights = {
        route: median_low(times)
        for route, times in durations.items()
        if len(times) >= 3
    }

    shortest = {route: (duration, 1) for route, duration in edge_weights.items()}
    for via in {src for src, _ in edge_weights}:
        for src in [src for src, dst in shortest if dst == via]:
            for dst in [dst for start, dst in shortest if start == via and dst != src]:
                path_cost = tuple(
                    map(sum, zip(shortest[src, via], shortest[via, dst], strict=True))
                )
                shortest[src, dst] = min(path_cost, shortest.get((src, dst), path_cost))

    expected = [
        (*route, *path_cost, edge_weights.get(route))
        for route, path_cost in shortest.items()
    ]
    assert_same_rows(collect_rows(results["times", graph].result()), expected)


@pytest.mark.parametrize("graph", ["town", "one_way_ring"])
def test_service_area_modularity_is_locally_optimal(results, graph):
    ids, counts = build_trip_matrix(
        [edge for edge in GRAPHS[graph] if edge[0] != edge[1]]
    )
    adjacency = counts + counts.T
    areas = results["areas", graph].result().sort_by("location_id")
    labels = areas["community_id"].to_numpy()

    assert collect_rows(areas, "location_id", "trip_ends") == list(
        zip(ids, adjacency.sum(1), strict=True)
    )
    assert all(label == np.array(ids)[labels == label].min() for label in labels)
    assert areas["modularity"].to_numpy() == pytest.approx(
        modularity(adjacency, labels)
    )
    move_masks = [
        *(labels == label for label in set(labels)),
        *np.eye(len(ids), dtype=bool),
    ]
    alternatives = (
        np.where(mask, label, labels) for mask in move_masks for label in set(labels)
    )
    best_alternative = max(
        modularity(adjacency, alternative) for alternative in alternatives
    )
    assert best_alternative <= modularity(adjacency, labels) + 1e-3


def test_service_areas_match_generated_districts(results):
    area_by_location = dict(
        collect_rows(results["areas", "town"].result(), "location_id", "community_id")
    )
    district_areas = [
        {area_by_location[first_id + offset] for offset in range(6)}
        for first_id in (10, 20, 30)
    ]
    assert district_areas == [{10}, {20}, {30}]
