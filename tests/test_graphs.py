"""Test ownership paths and other graph operators against handwritten cases and brute-force references."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from firmtrace.operators import groups, hierarchy, ownership, stakes, walks
from tests.support import make_df, sort_rows, collect_sorted


def make_edges_df(spark, pairs, basis="100%"):
    return make_df(
        spark, "group_edges", [(parent, child, basis) for parent, child in pairs]
    )


def make_cyclic_edges(seed):
    """Generate overlapping cycles, diamonds and self-loops, only partly reachable from the three roots."""
    rng = random.Random(seed)
    nodes = [f"n{i:02d}" for i in rng.sample(range(100), 30)]
    local_edges = {
        (nodes[i], nodes[min(max(i + rng.randint(-3, 3), 0), 29)])
        for i in rng.choices(range(30), k=52)
    }
    return sorted(local_edges | {(f"root{i}", rng.choice(nodes)) for i in (0, 0, 1, 2)})


def shortest_distances_from(start, pairs):
    distances, frontier = {start: 0}, {start}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            child
            for parent, child in pairs
            if parent in frontier and child not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def all_pairs_distances(pairs):
    return {
        node: shortest_distances_from(node, pairs)
        for node in {endpoint for pair in pairs for endpoint in pair}
    }


@pytest.fixture(params=["no hubs", "some hubs", "late hubs", "only hubs"])
def any_stride(request, monkeypatch):
    """Vary where the size check stops hop doubling, which must not affect traversal results."""
    growth = {"some hubs": 1.3, "late hubs": 1, "only hubs": 0}.get(request.param)
    find_hubs = walks._hubs
    if growth is not None:
        monkeypatch.setattr(walks, "ALWAYS_AFFORDABLE_HOPS", 0)
        monkeypatch.setattr(walks, "MAX_HOP_GROWTH", growth)
    if request.param == "late hubs":
        monkeypatch.setattr(
            walks,
            "_hubs",
            lambda hops, budget=None: find_hubs(hops, budget) if budget else None,
        )


def make_hub_edges(num_spokes):
    return [
        pair for i in range(num_spokes) for pair in [("hub", f"s{i}"), (f"s{i}", "hub")]
    ]


def make_chain_edges(length):
    return [(str(i), str(i + 1)) for i in range(length)]


def make_diamond_chain_edges(num_diamonds):
    sides = [(i, f"{side}{i}") for i in range(num_diamonds) for side in "lr"]
    return [pair for i, side in sides for pair in [(str(i), side), (side, str(i + 1))]]


def test_ownership_paths_handle_diamonds_cycles_and_unknown_stakes(spark):
    edges = [
        ("A", "B", "80%"),
        ("A", "C", "50%"),
        ("B", "D", "50%"),
        ("C", "D", "24.69%"),
        ("D", "E", None),
        ("E", "D", "10%"),
        ("S", "T", "n/a"),
        ("T", "U", "100%"),
        ("X", "Y", "100%"),
        ("Y", "X", "100%"),
        ("Y", "Z", "100%"),
        ("L", "L", "100%"),
        ("L", "M", "100%"),
    ]
    edges_df = make_df(spark, "group_edges", edges)
    assert collect_sorted(
        hierarchy.ownership_paths(edges_df), "path", "depth", "share_pct"
    ) == [
        ("A", 0, 100),
        ("A > B", 1, 80),
        ("A > B > D", 2, 40),
        ("A > B > D > E", 3, 40),
        ("A > C", 1, 50),
        ("A > C > D", 2, Decimal("12.35")),
        ("A > C > D > E", 3, Decimal("12.35")),
        ("S", 0, 100),
        ("S > T", 1, None),
        ("S > T > U", 2, None),
    ]
    assert collect_sorted(
        ownership.find_unreachable_entities(edges_df), "entity_id"
    ) == [("L",), ("M",), ("X",), ("Y",), ("Z",)]


def test_paths_match_recursive_search(spark, any_stride):
    pairs = make_cyclic_edges(1)

    def enumerate_paths(path):
        yield (" > ".join(path),)
        for child in [
            child for parent, child in pairs if parent == path[-1] and child not in path
        ]:
            yield from enumerate_paths([*path, child])

    roots = {parent for parent, _ in pairs} - {child for _, child in pairs}
    expected = sort_rows(path for root in roots for path in enumerate_paths([root]))
    assert (
        collect_sorted(hierarchy.ownership_paths(make_edges_df(spark, pairs)), "path")
        == expected
    )


def test_closure_matches_breadth_first_search(spark, any_stride):
    pairs = make_cyclic_edges(2)
    expected = [
        (a, b, hops)
        for a, distances in all_pairs_distances(pairs).items()
        for b, hops in distances.items()
        if hops
    ]
    assert collect_sorted(
        ownership.ancestor_closure(make_edges_df(spark, pairs))
    ) == sort_rows(expected)


@pytest.mark.parametrize("spokes", [0, 2_100])
def test_long_chain_takes_logarithmic_passes_with_or_without_hub(
    spark, monkeypatch, spokes
):
    passes = []
    add_layer = walks._add_layer
    monkeypatch.setattr(
        walks, "_add_layer", lambda *args: passes.append(1) or add_layer(*args)
    )
    paths = hierarchy.ownership_paths(
        make_edges_df(spark, make_chain_edges(500) + make_hub_edges(spokes))
    )
    assert collect_sorted(paths, "depth", "share_pct") == [
        (depth, 100) for depth in range(501)
    ]
    assert len(passes) == 9


def test_cross_holding_hub_is_not_self_joined(spark, monkeypatch):
    hop_counts = []
    original_counted = walks.counted
    monkeypatch.setattr(walks, "ALWAYS_AFFORDABLE_HOPS", 0)
    monkeypatch.setattr(
        walks,
        "counted",
        lambda hops: hop_counts.append(hops.count()) or original_counted(hops),
    )
    spokes = [f"s{i}" for i in range(300)]
    pairs = [
        ("top", "hub"),
        *[("hub", spoke) for spoke in spokes],
        *[(spoke, "hub") for spoke in spokes],
    ]
    assert hierarchy.ownership_paths(make_edges_df(spark, pairs)).count() == 302
    assert max(hop_counts) == len(pairs)


@pytest.mark.parametrize("seed", [3, 4])
def test_cycles_match_mutual_reachability(spark, seed):
    ring = [(f"r{i * 7 % 40:02d}", f"r{(i + 1) * 7 % 40:02d}") for i in range(40)]
    chain = [(f"c{i * 7 % 40:02d}", f"c{(i + 1) * 7 % 40:02d}") for i in range(39)]
    pairs = make_cyclic_edges(seed) + ring + chain
    distances = all_pairs_distances(pairs)
    expected = []
    for node in distances:
        component = {other for other in distances[node] if node in distances[other]}
        if len(component) > 1 or (node, node) in pairs:
            has_external_owner = any(
                child in component and parent not in component
                for parent, child in pairs
            )
            expected.append((node, min(component), len(component), has_external_owner))
    assert collect_sorted(
        ownership.find_ownership_cycles(make_edges_df(spark, pairs))
    ) == sort_rows(expected)


def test_networks_match_undirected_reachability(spark):
    zigzag = [(f"z{i + i % 2:03d}", f"z{i + 1 - i % 2:03d}") for i in range(90)]
    pairs = [*make_cyclic_edges(5), ("alone", "alone"), *zigzag]
    distances = all_pairs_distances(
        pairs + [(child, parent) for parent, child in pairs]
    )
    children = {child for _, child in pairs}
    expected = [
        (node, min(network), len(network), len(network.keys() - children))
        for node, network in distances.items()
    ]
    assert collect_sorted(
        ownership.find_ownership_networks(make_edges_df(spark, pairs))
    ) == sort_rows(expected)


def test_distress_exposure_matches_search_from_each_distressed_owner(spark):
    bow_tie = [
        pair
        for i in range(12)
        for pair in [(f"owner{i}", "knot"), ("knot", f"leaf{i}")]
    ]
    pairs = make_cyclic_edges(8) + bow_tie
    distances = all_pairs_distances(pairs)
    distressed = set(sorted(distances)[1::4])
    staging = [
        {"entity_id": node, "bankrupt": node in distressed or None, "is_deleted": False}
        for node in distances
    ]
    expected = []
    for node in distances.keys() - distressed:
        if owners := sorted(
            (distances[owner][node], owner)
            for owner in distressed
            if node in distances[owner]
        ):
            expected.append((node, len(owners), owners[0][1], owners[0][0]))
    exposure = groups.distress_exposure(
        make_edges_df(spark, pairs), make_df(spark, "entity_staging", staging)
    )
    assert collect_sorted(exposure) == sort_rows(expected)


def test_distress_exposure_on_long_chain_avoids_transitive_closure(spark, monkeypatch):
    length, pair_counts = 2_000, []

    def reach_spy(*args):
        pairs = walks.reach(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(groups, "reach", reach_spy)
    leaves = [(str(i), f"leaf{i}") for i in range(length)]
    diamond = [
        (str(length), "left"),
        (str(length), "right"),
        ("left", "joint"),
        ("right", "joint"),
    ]
    pairs = make_chain_edges(length) + leaves + diamond
    staging = [
        {
            "entity_id": node,
            "bankrupt": node.isdigit() and int(node) % 2 == 0,
            "is_deleted": False,
        }
        for node in {endpoint for pair in pairs for endpoint in pair}
    ]
    expected = [(str(i), i // 2 + 1, str(i - 1), 1) for i in range(1, length, 2)]
    expected += [
        (f"leaf{i}", i // 2 + 1, str(i // 2 * 2), i % 2 + 1) for i in range(length)
    ]
    expected += [
        (node, length // 2 + 1, str(length), 1 + (node == "joint"))
        for node in ("left", "right", "joint")
    ]
    exposure = groups.distress_exposure(
        make_edges_df(spark, pairs), make_df(spark, "entity_staging", staging)
    )
    assert collect_sorted(exposure) == sort_rows(expected)
    assert sum(pair_counts) < len(pairs)


def test_pointers_resolve_to_terminal_nodes_and_cycles_raise(spark):
    schema = "node_id string, next_id string, weight long"
    rows = [
        ("a", None, 1),
        ("b", "a", 2),
        ("c", "b", 4),
        ("d", "c", 8),
        ("e", None, 16),
    ]
    expected = [
        ("a", "a", 0),
        ("b", "a", 2),
        ("c", "a", 6),
        ("d", "a", 14),
        ("e", "e", 0),
    ]
    assert (
        collect_sorted(walks.follow_to_ends(make_df(spark, schema, rows))) == expected
    )
    with pytest.raises(ValueError, match="2 nodes lead into a cycle"):
        walks.follow_to_ends(
            make_df(spark, schema, [*rows, ("x", "y", 1), ("y", "x", 1)])
        )


def solve_expected_stakes(percents):
    """Compute the root owners' integrated stakes by solving the linear ownership equations."""
    weights = {
        pair: percent / 100
        for pair, percent in percents.items()
        if pair[0] != pair[1] and percent
    }
    incoming_weight = Counter()
    for (_, child), weight in weights.items():
        incoming_weight[child] += weight
    nodes = sorted({endpoint for pair in weights for endpoint in pair})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (parent, child), weight in weights.items():
        matrix[nodes.index(parent), nodes.index(child)] = weight / max(
            incoming_weight[child], 1
        )
    totals = np.linalg.inv(np.eye(len(nodes)) - matrix)
    return {
        (root, node): totals[nodes.index(root), nodes.index(node)]
        for root in set(nodes) - set(incoming_weight)
        for node in shortest_distances_from(root, weights).keys() - {root}
    }


def compute_integrated_stakes(spark, percents):
    edges = make_df(
        spark,
        "group_edges",
        [(*pair, f"{percent}%") for pair, percent in percents.items()],
    )
    return {
        (root, node): stake
        for root, node, stake in collect_sorted(ownership.integrated_ownership(edges))
    }


def test_integrated_stakes_solve_ownership_equations(spark):
    rng = random.Random(6)
    percents = {
        pair: rng.choice([0, 10, 35, 60, 100, 505]) for pair in make_cyclic_edges(6)
    }
    percents |= {("minor", "a"): 0.01, ("a", "b"): 100, ("b", "a"): 99.99}
    assert compute_integrated_stakes(spark, percents) == pytest.approx(
        solve_expected_stakes(percents), rel=1e-9
    )


def test_cycle_above_solver_limit_converges_with_any_stride(
    spark, any_stride, monkeypatch
):
    monkeypatch.setattr(stakes, "MAX_SOLVED_JUNCTIONS", 0)
    percents = {("top", "a"): 60, ("a", "b"): 10, ("b", "a"): 1, ("b", "c"): 100}
    assert compute_integrated_stakes(spark, percents) == pytest.approx(
        solve_expected_stakes(percents), rel=1e-9
    )


def test_nearly_closed_cycles_are_solved_even_on_a_hub(spark):
    percents = dict.fromkeys(make_hub_edges(2_100), 100) | {
        ("top", "hub"): 1,
        ("hub", "a"): 1,
        ("a", "hub"): 1,
    }
    percents |= {
        ("a", "b"): 100,
        ("b", "a"): 99,
        ("t", "x"): "0.000000000000001",
        ("x", "y"): 100,
        ("y", "x"): 100,
    }
    actual = compute_integrated_stakes(spark, percents)
    assert list(actual.values()) == pytest.approx([1.0] * 2_105, rel=1e-9)


def test_effective_ownership_matches_aggregated_paths(spark):
    rng = random.Random(9)
    edges = make_df(
        spark,
        "group_edges",
        [
            (*pair, rng.choice(["200%", "100%", "0", "?"]))
            for pair in make_cyclic_edges(1)
        ],
    )
    paths_by_pair = defaultdict(list)
    for *pair, depth, share in collect_sorted(
        hierarchy.ownership_paths(edges).filter("depth > 0").drop("path")
    ):
        paths_by_pair[*pair].append((depth, share))
    expected = []
    for pair, paths in paths_by_pair.items():
        depths = [depth for depth, _ in paths]
        shares = [share for _, share in paths if share is not None]
        null_count = len(paths) - len(shares)
        expected.append(
            (
                *pair,
                len(paths),
                null_count,
                min(depths),
                max(depths),
                sum(shares) if shares else None,
            )
        )
    assert collect_sorted(ownership.effective_ownership(edges)) == sort_rows(expected)


def test_diamonds_and_long_cycle_are_aggregated_without_enumerating_paths_or_pairs(
    spark,
):
    ring = [(f"c{i}", f"c{(i + 1) % 16_000}") for i in range(16_000)]
    edges = make_edges_df(spark, [*make_diamond_chain_edges(40), ("0", "c0"), *ring])
    totals = ownership.effective_ownership(edges).filter("node_id IN ('40', 'c15999')")
    assert collect_sorted(totals) == [
        ("0", "40", 2**40, 0, 80, 80, 100 * 2**40),
        ("0", "c15999", 1, 0, 16_000, 16_000, 100),
    ]

    flags = {f"c{i}": i % 2 == 0 for i in range(16_000)} | {
        "0": True,
        "l20": True,
        "40": False,
    }
    staging = [
        {"entity_id": key, "bankrupt": flag, "is_deleted": False}
        for key, flag in flags.items()
    ]
    expected = [
        ("40", 2, "l20", 39),
        *[(f"c{n}", 8_001, f"c{n - 1}", 1) for n in range(1, 16_000, 2)],
    ]
    assert collect_sorted(
        groups.distress_exposure(edges, make_df(spark, "entity_staging", staging))
    ) == sort_rows(expected)


def test_descendant_estimates_are_within_tolerance(spark, any_stride):
    wide_tree = [(f"w{i // 40}", f"w{i}") for i in range(1, 6000)]
    pairs = [*make_cyclic_edges(7), *wide_tree, ("self", "self"), ("", "self")]
    estimates = collect_sorted(ownership.descendant_counts(make_edges_df(spark, pairs)))
    assert [owner for owner, _, _ in estimates] == sorted(
        {parent for parent, _ in pairs}
    )
    for owner, child_count, descendant_count in estimates:
        distances = shortest_distances_from(owner, pairs)
        assert child_count == list(distances.values()).count(1)
        assert descendant_count == pytest.approx(len(distances) - 1, rel=0.04)
