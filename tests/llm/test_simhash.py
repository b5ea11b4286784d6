"""Test multi-index Hamming search against all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.brute_force import connected_components
from tests.llm.corpora import documents, generate_text
from tests.support import rows
from watchlist_spark.llm.simhash import (
    choose_segments,
    drop_near_duplicates,
    find_hamming_edges,
    cluster_near_duplicates,
    segments,
)
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.storage import materialize


def flip_bits(bits: int, positions) -> int:
    """Flip the bits at the given positions and return a signed 64-bit integer."""
    return (
        (bits ^ sum(1 << position for position in positions)) + 2**63
    ) % 2**64 - 2**63


def collect_hamming_edges(spark, fingerprints, *args) -> list[tuple]:
    return rows(
        find_hamming_edges(
            create_local_df(spark, zip(fingerprints), "fingerprint bigint"), *args
        )
    )


def components_from_edges(fingerprints, edges) -> dict[int, int]:
    components = {bits: {bits} for bits in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {bits: min(component) for bits, component in components.items()}


@pytest.mark.parametrize(
    ("max_distance", "segment_count"), [(4, 2), (4, 3), (4, 5), (1, 2), (7, 4)]
)
def test_connected_components_match_brute_force(spark, max_distance, segment_count):
    rng = random.Random(max_distance)
    fingerprints = set()
    for bits in (0, -1, -(2**63), *(rng.getrandbits(64) for _ in range(40))):
        for _ in range(10):
            bits = flip_bits(
                bits, rng.sample(range(64), max_distance + rng.choice([-1, 0, 0, 1]))
            )
            fingerprints.add(bits)
    edges = collect_hamming_edges(
        spark, fingerprints, max_distance, segments(segment_count, max_distance), 2
    )
    assert components_from_edges(fingerprints, edges) == connected_components(
        {bits: bits for bits in fingerprints}, max_distance
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = [
        flip_bits(0x0123456789ABCDEF, positions)
        for positions in combinations(range(64), 2)
    ]
    edges = collect_hamming_edges(spark, fingerprints, 4, segments(3, 4))
    assert len(set(components_from_edges(fingerprints, edges).values())) == 1
    assert len(edges) < 10 * len(fingerprints)


def test_probes_are_not_broadcast_when_estimated_input_size_is_small(spark, capsys):
    fingerprints_df = materialize(
        spark.range(2000).selectExpr("xxhash64(id div 2) ^ id % 2 AS fingerprint")
    )
    edges_df = find_hamming_edges(fingerprints_df, 4, segments(3, 4))
    assert len(edges_df.collect()) == 1000
    edges_df.explain()
    assert not re.search(r"BroadcastHashJoin \[.*probe_share", capsys.readouterr().out)


def test_clusters_documents_without_broadcast(spark, capsys):
    clusters_df = cluster_near_duplicates(
        documents(
            spark,
            [
                (1, generate_text(1, 2000)),
                (2, generate_text(1, 2001)),
                (3, generate_text(2, 50)),
            ],
        )
    )
    assert rows(clusters_df, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]
    clusters_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_larger_corpus_uses_wider_segments():
    assert [
        (segment.width, segment.radius) for segment in choose_segments(10**6, 4)
    ] == [(21, 0), (21, 1), (22, 1)]
    assert [
        (segment.width, segment.radius) for segment in choose_segments(10**10, 4)
    ] == [(32, 1), (32, 2)]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 2000)
    longer_text = generate_text(1, 2001)
    docs_df = documents(
        spark,
        [
            (7, text),
            (3, longer_text),
            (3, longer_text),
            (5, generate_text(2, 50)),
            (9, ""),
            (8, None),
        ],
    )
    assert rows(drop_near_duplicates(docs_df), "doc_id", "text") == [
        (3, longer_text),
        (5, generate_text(2, 50)),
        (8, None),
    ]
