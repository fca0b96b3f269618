"""Tests that trips are linked into valid cab runs, minimizing the run count via maximum matching."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import islice, pairwise

from fareloom.operators.chains import compute_chain_positions
from fareloom.operators.matching import match_fifo
from fareloom.plans.demand.cab_runs import build_cab_runs
from fareloom.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    collect_rows,
    count_scanned_rows,
    trip,
)

START = at("2024-03-09 22:00")
HOUR = timedelta(hours=1)


def max_matching_size(adjacency):
    """Return the size of a maximum bipartite matching, computed with augmenting paths."""
    matches = {}

    def try_augment(node, visited):
        for neighbor in adjacency[node]:
            if neighbor not in visited:
                visited.add(neighbor)
                if neighbor not in matches or try_augment(matches[neighbor], visited):
                    matches[neighbor] = node
                    return True
        return False

    return sum(try_augment(node, set()) for node in adjacency)


def test_match_fifo_finds_maximum_matching_with_small_blocks(spark):
    rng = random.Random(1)
    supplies, demands = (
        [(min(n % 5, 1), START + HOUR / 4 * rng.randrange(250), n) for n in range(200)]
        for _ in range(2)
    )
    adjacency = {
        supply_id: [n for k, t, n in demands if k == key and time <= t <= time + HOUR]
        for key, time, supply_id in supplies
    }
    schema = "key int, time timestamp_ntz, id long"
    input_dfs = (
        spark.createDataFrame(events, schema).coalesce(1)
        for events in (supplies, demands)
    )
    pairs = collect_rows(match_fifo(*input_dfs, patience_seconds=3600, block_rows=6))
    assert all(demand in adjacency[supply] for supply, demand in pairs)
    assert [len(set(ids)) for ids in zip(*pairs)] == [len(pairs)] * 2
    assert len(pairs) == max_matching_size(adjacency)


def test_runs_are_contiguous_and_run_count_is_minimal(spark):
    rng = random.Random(2)
    trips = [
        trip(START + timedelta(minutes=rng.randrange(900)), 300 + n, **locations)
        for n in range(150)
        for locations in [
            {"pulocationid": rng.randint(1, 3), "dolocationid": rng.randint(1, 3)}
        ]
    ]
    invalid_trips = [trip(None), trip(seconds=59), trip(pulocationid=None)]
    run_rows = collect_rows(
        build_cab_runs(
            create_dataframe(spark, "trips", trips + trips[:9] + invalid_trips)
        )
    )

    def can_follow(earlier, later):
        return earlier[4] == later[3] and earlier[2] <= later[1] <= earlier[2] + HOUR

    runs = defaultdict(list)
    for *trip_fields, run_id, position, _ in sorted(run_rows, key=lambda row: row[6]):
        runs[run_id].append(trip_fields)
        assert position == len(runs[run_id])
    assert all(can_follow(*pair) for run in runs.values() for pair in pairwise(run))
    max_links = max_matching_size(
        {
            row: [later for later in run_rows if can_follow(row, later)]
            for row in run_rows
        }
    )
    assert {row[-1] for row in run_rows} == {len(runs)} == {len(trips) - max_links}
    assert len(run_rows) == len(trips)


def test_empty_input_returns_no_runs(spark):
    assert collect_rows(build_cab_runs(create_dataframe(spark, "trips", []))) == []


def test_chain_positions_exclude_resolved_nodes_from_later_joins(spark, monkeypatch):
    ids = iter(random.Random(3).sample(range(5000), 5000))
    chains = [list(islice(ids, length)) for length in [70, *range(1, 19), *[2] * 1500]]
    links = [pair for chain in chains for pair in pairwise(chain)]
    links_df = materialize(spark.createDataFrame(links, "previous long, id long"))
    original_join = type(links_df).join
    join_input_counts = []

    def counting_join(left, right, *args):
        join_input_counts.append(left.count() + right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(type(links_df), "join", counting_join)
    expected = [
        (node, chain[0], n) for chain in chains for n, node in enumerate(chain) if n
    ]
    assert sorted(collect_rows(compute_chain_positions(links_df))) == sorted(expected)
    assert sum(join_input_counts) < 4 * len(links)


def test_match_fifo_scans_materialized_demands_twice_and_supplies_once(spark):
    events = [(1, START + n * HOUR, n) for n in range(1000)]
    events_df = spark.createDataFrame(events, "key int, time timestamp_ntz, id long")
    scanned_rows = count_scanned_rows(
        spark,
        lambda: collect_rows(match_fifo(events_df, events_df, patience_seconds=60)),
    )
    assert len(events) < scanned_rows < 3.5 * len(events)


def test_chain_positions_scan_each_iteration_at_most_twice(spark):
    links = [(node - 1, node) for node in range(1250) if node % 5]
    links_df = materialize(spark.createDataFrame(links, "previous long, id long"))
    scanned_rows = count_scanned_rows(
        spark, lambda: collect_rows(compute_chain_positions(links_df))
    )
    # The iterations hold 1000, 750 and 250 nodes. Checking for unresolved nodes scans one batch.
    assert (
        len(links) < scanned_rows <= 2 * (len(links) + 1000 + 750) + 250 + (750 + 250)
    )


def test_trips_with_null_vendor_are_linked_and_deduplicated(spark):
    first = trip(START, vendorid=None)
    second = trip(START + HOUR, vendorid=None, pulocationid=2, dolocationid=3)
    trips = [
        first,
        second,
        trip(START + 5 * HOUR),
        trip(dolocationid=None),
        trip(seconds=None),
    ]
    runs_df = build_cab_runs(create_dataframe(spark, "trips", trips * 2))
    expected = [(None, 1, 1, 2), (None, 2, 2, 2), (1, 1, 1, 2)]
    columns = ("vendorid", "pulocationid", "run_position", "run_count")
    assert_same_rows(collect_rows(runs_df, *columns), expected)
