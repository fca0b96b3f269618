"""Test SimHash fingerprints and connected components against brute-force implementations."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fareloom.llm.components import connected_components
from fareloom.llm.queries import near_duplicate_groups
from fareloom.llm.simhash import (
    TILE_ROWS,
    drop_near_duplicates,
    fingerprints,
    link_fingerprints,
    table_masks,
    tile_pairs,
)
from fareloom.operators.joins import BROADCAST_LIMIT_SETTING
from fareloom.session import temporary_settings
from tests.llm.corpora import (
    make_documents,
    generate_text,
    read_sample_table,
    make_table,
)
from tests.support import assert_same_rows, collect_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_on_edge_cases():
    texts = [
        "",
        " \n",
        "One",
        "one\tTWO",
        "É é É",
        "a b c d",
        "a a a a a b",
        "x\xa0y z 😀 w",
    ]
    actual = fingerprints(pa.array(texts), 3).to_numpy().view(np.uint64)
    assert actual.tolist() == list(map(plain_fingerprint, texts))


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, small_source):
    documents = collect_rows(
        read_sample_table(small_source, "documents"), "doc_id", "text"
    )
    simhashes = {doc_id: plain_fingerprint(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if distance(simhashes[a], simhashes[b]) <= 3
    ]
    component_ids = smallest_reachable(simhashes, edges)
    assert edges
    assert_same_rows(
        collect_rows(near_duplicate_groups(spark, small_source)),
        [
            (doc_id, f"{value:016x}", component_ids[doc_id])
            for doc_id, value in simhashes.items()
        ],
    )


@pytest.mark.parametrize("cell_rows", [2048, 16])
def test_links_chains_and_dense_clusters_without_emitting_all_pairs(spark, cell_rows):
    rng = random.Random(2)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    values = [rng.randrange(-(2**63), 2**63) for _ in range(100)]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], rng.choice([1, 3, 3, 4])))
    values = {*values, *range(512)}
    similar_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 3]

    fingerprints_df = make_table(spark, zip(values), fingerprint="int64")
    edges = collect_rows(
        link_fingerprints(fingerprints_df, max_distance=3, cell_rows=cell_rows)
    )
    assert smallest_reachable(values, edges) == smallest_reachable(
        values, similar_pairs
    )
    assert len(edges) < len(similar_pairs) / 2


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_similar_fingerprints_match_on_at_least_one_mask_at_any_scale(count):
    masks = table_masks(count, max_distance=3, cell_rows=2048)
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)


def test_tile_pairs_are_pruned_by_popcount_difference():
    popcounts = np.repeat([10, 13, 17], TILE_ROWS)
    compared_tiles = [
        (a.start // TILE_ROWS, b.start // TILE_ROWS)
        for a, b in tile_pairs(popcounts, 3)
    ]
    assert compared_tiles == [(0, 0), (0, 1), (1, 1), (2, 2)]


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    components_df = connected_components(
        make_table(spark, edges, one="int64", other="int64")
    )
    expected = {node: 0 for node in range(1, 40)} | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
    assert_same_rows(collect_rows(components_df), expected.items())


def test_dedup_breaks_ties_on_remaining_columns(spark):
    rows = [(1, "a b", {"from": "b"}), (1, "a b", {"from": "a"}), (None, "A B", {})]
    input_df = spark.createDataFrame(
        rows, "doc_id long, text string, tags map<string, string>"
    )
    assert drop_near_duplicates(input_df.coalesce(1)).collect() == [rows[1]]


def test_dedup_avoids_shuffling_text_when_duplicates_are_few(spark):
    deduped_df = drop_near_duplicates(
        make_documents(spark, [(n, generate_text(n % 5, 40)) for n in range(20)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(5))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_dedup_keeps_same_rows_with_broadcast_disabled(spark):
    documents = [(n, generate_text(n % 5, 40)) for n in [*range(20), 0, 0, 7]] + [
        (None, generate_text(9, 40))
    ] * 2
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_broadcast_conf):
        actual = collect_rows(
            drop_near_duplicates(make_documents(spark, documents)), "doc_id", "text"
        )
    assert_same_rows(actual, [*documents[:5], documents[-1]])
