"""Test connected components, ownership traversal and risk scoring."""

import random
import re

import pytest

from tests.support import loaded, rows, statements, stored_plans
from watchlist_spark.operators import graph
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.operators.graph import connected_components
from watchlist_spark.operators.networks import (
    find_blocked_by_ownership,
    cluster_entities,
    find_owned_by_topic,
)
from watchlist_spark.operators.risk import compute_risk_profiles


def link(link_id: str, owners, assets) -> list[tuple]:
    return [
        (link_id, "Ownership", prop, value)
        for prop, values in (("owner", owners), ("asset", assets))
        for value in values
    ]


def make_sanction_statements(*ids: str) -> list[tuple]:
    return [(entity_id, "Person", "topics", " sanction") for entity_id in ids]


@pytest.mark.parametrize("edges_per_task", [150, 1_000_000])
def test_connected_components_of_chains_hubs_and_random_edges(spark, edges_per_task):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1001, 1500)]
    edges += [tuple(rng.sample(range(2000, 2500), 2)) for _ in range(300)]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        expected.update(dict.fromkeys(merged := expected[a] | expected[b], merged))

    actual = {}
    for node, component in connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), edges_per_task
    ).collect():
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_clusters_entities_by_shared_identifiers_of_same_type(spark):
    records = [
        ("c", "email", "A@x"),
        ("b", "email", " a@X"),
        ("b", "phone", "1"),
        ("a", "phone", "1"),
        ("d", "email", "1"),
    ]
    records += [("d", "phone", "n/a"), ("e", "phone", "n/a"), ("", "phone", "1")]
    clusters_df = cluster_entities(
        statements(
            spark, *((entity, None, prop, value) for entity, prop, value in records)
        )
    )
    assert rows(clusters_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def assert_reachability_matches_reference(
    spark, links: list[tuple[list, list]], origins: list[str]
) -> None:
    expected, hops = {origin: (0, origin) for origin in origins}, 0
    while frontier := {
        node: origin
        for node, (distance, origin) in expected.items()
        if distance == hops
    }:
        hops += 1
        for origin, asset in sorted(
            (frontier[o], a)
            for owners, assets in links
            for o in owners
            if o in frontier
            for a in assets
        ):
            expected.setdefault(asset, (hops, origin))

    records = [
        record
        for i, endpoints in enumerate(links)
        for record in link(f"link{i}", *endpoints)
    ] + make_sanction_statements(*origins)
    assert rows(find_owned_by_topic(statements(spark, *records * 2))) == sorted(
        (node, *hops_and_origin) for node, hops_and_origin in expected.items()
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record one list entry per graph traversal pass."""
    calls, original_measured = [], graph.measured
    monkeypatch.setattr(
        graph,
        "measured",
        lambda frontier: calls.append(1) or original_measured(frontier),
    )
    return calls


@pytest.mark.parametrize("plain_passes", [0, graph.PLAIN_PASSES])
def test_ownership_matches_reference_bfs(spark, monkeypatch, plain_passes):
    monkeypatch.setattr(graph, "PLAIN_PASSES", plain_passes)
    rng = random.Random(2)
    nodes = [f"n{i}" for i in range(90)]
    links = [
        (rng.sample(nodes, rng.randint(1, 3)), rng.sample(nodes, rng.randint(1, 3)))
        for _ in range(40)
    ]
    links += [([f"chain{i}"], [f"chain{(i + 1) % 20}"]) for i in range(20)] + [
        (["n1"], ["n1", "chain0"])
    ]
    assert_reachability_matches_reference(spark, links, ["n1", "n20", "n3"])


def test_long_joint_ownership_chain_converges_in_few_passes(spark, passes):
    links = [
        ([f"{owner}{i}" for owner in "abc"], [f"{asset}{i + 1}"])
        for i in range(200)
        for asset in "abc"
    ]
    assert_reachability_matches_reference(
        spark, [*links, (["b200"], ["a0", "c0"])], ["b0", "c0"]
    )
    assert len(passes) < 25


def test_long_chain_converges_in_few_passes(spark, passes):
    chain = [
        record
        for i in range(1000)
        for record in link(f"link{i}", [f"n{i}"], [f"n{i + 1}"])
    ]
    unreachable_cycle = [
        record
        for i in range(3)
        for record in link(f"ring{i}", [f"r{i}"], [f"r{(i + 1) % 3}"])
    ]
    records = (
        chain
        + unreachable_cycle
        + link("shortcut", ["n300"], ["n600", "leaf"])
        + make_sanction_statements("n0")
    )
    assert dict(
        rows(find_owned_by_topic(statements(spark, *records)), "entity_id", "hops")
    ) == {
        "leaf": 301,
        **{f"n{i}": i if i < 600 else i - 299 for i in range(1001)},
    }
    assert len(passes) < 25


def test_traversal_does_not_broadcast_visited_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "PLAIN_PASSES", 1)
    with stored_plans() as plans:
        assert_reachability_matches_reference(
            spark, [([f"n{i}"], [f"n{i + 1}"]) for i in range(3)], ["n0"]
        )
    assert set(re.findall(r"(\w+Join) .*LeftAnti", "\n".join(plans))) == {
        "SortMergeJoin"
    }


def test_sums_shares_of_blocked_owners_exactly(spark):
    holdings = [
        (["s1"], ["joint"], ["33.3", "5"]),
        (["s2", "s1"], ["joint"], ["16.7", "101", "60%"]),
        (["joint"], ["child", "s2"], ["50"]),
        (["child"], ["deep"], ["49.9"]),
        (["s1"], ["deep"], [" 0.1 "]),
        (["deep"], ["deep"], ["20"]),
        (["s1", "s2"], ["counted once"], ["25"]),
        (["s1"], ["no share"], []),
        (["ring1"], ["ring2"], ["100"]),
        (["ring2"], ["ring1"], ["100"]),
    ]
    records = make_sanction_statements("s1", "s2") + [
        ("joint", None, "name", name) for name in (" ", " Joint ", "Later")
    ]
    for i, (owners, assets, shares) in enumerate(holdings):
        records += link(f"link{i}", owners, assets * 2) + [
            (f"link{i}", None, "percentage", share) for share in shares
        ]
    assert rows(find_blocked_by_ownership(statements(spark, *records))) == [
        ("child", None, 50.0, 0.0),
        ("deep", None, 50.0, 0.1),
        ("joint", "Joint", 50.0, 50.0),
    ]


def test_computes_risk_scores_from_factors(spark):
    entities_df = loaded(
        spark,
        {
            "entity_id": "boss",
            "table_name": "watch_sanctions",
            "topics": "sanction",
            "country": "xa",
            "sanction_program": "P; Q",
        },
        {
            "entity_id": "boss",
            "name": "Boss",
            "topics": "role.pep",
            "country": "XA",
            "sanction_program": "P",
        },
        {"entity_id": "shell", "table_name": "watch_other"},
        {"entity_id": "mayor", "topics": "crime.fraud", "country": "xa; xb"},
        {"table_name": "watch_other"},
        {"table_name": "watch_other"},
    )
    records = (
        make_sanction_statements("boss")
        + link("1", ["boss"], ["middle"])
        + link("2", ["middle"], ["shell"])
    )
    actual = rows(compute_risk_profiles(entities_df, statements(spark, *records)))
    assert actual == [
        (1, "boss", "Boss", 93.8, "severe", 0.7, 0.7, 0.15, 0.19, 0.0, None, None),
        (3, "shell", None, 39.2, "medium", 0.05, 0.0, 0.0, 0.0, 0.36, 2, "boss"),
        (4, "mayor", None, 68.1, "high", 0.25, 0.5, 0.15, 0.0, 0.0, None, None),
        *(
            (key, None, None, 5.0, "low", 0.05, 0.0, 0.0, 0.0, 0.0, None, None)
            for key in (5, 6)
        ),
    ]
