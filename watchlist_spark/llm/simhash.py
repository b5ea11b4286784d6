"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the
distance threshold must nearly match in at least one segment, so probing a small Hamming ball in
every table finds all matching pairs. Candidates are then verified on all 64 bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list

from watchlist_spark.llm.arrays import sizes_to_offsets, enumerate_items
from watchlist_spark.llm.corpus import (
    make_arrow_udf,
    limit_arrow_batch_size,
    select_texts,
)
from watchlist_spark.llm.tiles import TILE_KEY, assign_tiles
from watchlist_spark.llm.words import LOWERCASE_TABLE, WordBatch
from watchlist_spark.operators.frames import (
    checkpoint_with_total,
    repartition_for_fanout,
)
from watchlist_spark.operators.graph import connected_components, label_local_components
from watchlist_spark.operators.joins import join_lookup
from watchlist_spark.storage import checkpoint, materialize

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 256

# Approximate cost of shuffling one probe, relative to verifying one fingerprint.
PROBE_COST = 50


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and the Hamming radius to probe in its hash table."""

    shift: int
    width: int
    radius: int

    def bucket(self) -> str:
        """Return SQL for the bucket key: the segment's bits plus a marker bit that identifies its table."""
        mask = (1 << self.width) - 1 << self.shift
        marker = 1 << (self.shift + self.width) % FINGERPRINT_BITS
        return f"(fingerprint & {_long_literal(mask)} | {_long_literal(marker)})"

    def probes(self) -> str:
        """Return SQL for the bucket keys within the radius. In each pair of buckets, only the higher probes the lower."""
        bits = [
            1 << position for position in range(self.shift, self.shift + self.width)
        ]
        flip_masks = (
            sum(subset)
            for size in range(self.radius + 1)
            for subset in combinations(bits, size)
        )
        ball_expr = f"transform(array({', '.join(map(_long_literal, flip_masks))}), flip -> {self.bucket()} ^ flip)"
        return f"filter({ball_expr}, near -> near <= {self.bucket()})"

    def cost(self, fingerprint_count: int) -> float:
        ball_size = sum(comb(self.width, size) for size in range(self.radius + 1))
        return ball_size * (PROBE_COST + fingerprint_count / 2**self.width)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash ``fingerprint`` as a bigint.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, computed after lowercasing A-Z.
    Texts shorter than ``shingle_words`` form a single shingle. Null or blank texts have fingerprint 0.
    """
    simhash_udf = make_arrow_udf(
        docs.sparkSession, partial(_simhash, shingle_words), "bigint"
    )
    return select_texts(docs).select("doc_id", simhash_udf("text").alias("fingerprint"))


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest doc_id in its connected component.

    Fingerprints are connected if at most ``max_distance`` bits differ, so all blank texts share a cluster.
    Fingerprints are deduplicated before the search, and clusters are never expanded into all their pairs.
    Duplicate rows are preserved in the output.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    distinct_df, distinct_count = checkpoint_with_total(
        repartition_for_fanout(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id")
            ),
            "fingerprint",
        )
    )
    edges_df = find_hamming_edges(
        distinct_df, max_distance, choose_segments(distinct_count, max_distance)
    )
    # Use sort-merge joins: these tables grow with the corpus and need far more memory than their compressed size suggests.
    labels_df = (
        connected_components(edges_df).toDF("fingerprint", "component").hint("merge")
    )
    members_df = checkpoint(
        distinct_df.join(labels_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    min_ids_df = (
        members_df.groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
        .hint("merge")
    )
    clusters_df = (
        join_lookup(members_df, min_ids_df, ["component"])
        .select("fingerprint", "component_id")
        .hint("merge")
    )
    return join_lookup(fingerprints_df, clusters_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster, unchanged. Ties are broken by text, ascending."""
    canonical_ids_df = (
        cluster_near_duplicates(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS document"
    ).join(canonical_ids_df, "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    return (
        canonical_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )


def segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the fingerprint into ``num_segments`` segments with the smallest radii that guarantee full recall.

    A pair is missed only if it differs in at least radius + 1 bits in every segment, which adds up to
    more than ``max_distance``. Segments that need no probing are omitted.
    """
    widths = [(FINGERPRINT_BITS + i) // num_segments for i in range(num_segments)]
    radii = [(max_distance + 1 + i) // num_segments - 1 for i in range(num_segments)]
    return [
        Segment(sum(widths[:i]), widths[i], radius)
        for i, radius in enumerate(radii)
        if radius >= 0
    ]


def choose_segments(fingerprint_count: int, max_distance: int) -> list[Segment]:
    """Choose the cheapest segmentation. Wider segments need more probes but have smaller buckets; recall is the same."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    candidates = (
        segments(num_segments, max_distance)
        for num_segments in range(2, max(max_distance // 2 + 1, 2) + 1)
    )
    return min(
        candidates,
        key=lambda segmentation: sum(
            segment.cost(fingerprint_count) for segment in segmentation
        ),
    )


def find_hamming_edges(
    distinct_df: DataFrame,
    max_distance: int,
    segmentation: list[Segment],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within ``max_distance``."""
    limit_arrow_batch_size(distinct_df.sparkSession)
    entries_df = distinct_df.selectExpr(
        "fingerprint",
        f"explode(array({', '.join(map(Segment.bucket, segmentation))})) AS bucket",
    )
    probes_df = distinct_df.selectExpr(
        "fingerprint",
        f"explode(concat({', '.join(map(Segment.probes, segmentation))})) AS bucket",
    )
    entries_df, probes_df = assign_tiles(
        entries_df, "fingerprint", probes_df, "fingerprint", tile_size
    )
    index_df = entries_df.groupBy(*TILE_KEY).agg(
        collect_list("fingerprint").alias("matches")
    )
    has_match = f"exists(matches, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance:d})"
    # Spark's size estimates ignore rows added by explode, so without the hint it would broadcast millions of probes.
    candidates_df = (
        join_lookup(probes_df, index_df.hint("merge"), TILE_KEY)
        .filter(has_match)
        .select("fingerprint", "matches")
    )
    return candidates_df.mapInArrow(
        partial(_spanning_forest_edges, max_distance), "a bigint, b bigint"
    ).distinct()


def _long_literal(bits: int) -> str:
    return f"({bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)}L)"


def _simhash(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, LOWERCASE_TABLE)
    # Normalize to one space after each word so that every shingle is a contiguous slice.
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    normalized = np.full(offsets[-1], ord(" "), np.uint8)
    normalized[is_word_byte] = words.data[words.in_word]

    row_indices, positions = enumerate_items(
        np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    )
    first_words = words.bounds[row_indices] + positions
    ends = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[row_indices + 1])]
        - 1
    )
    buffer = normalized.tobytes()
    xxh64 = xxhash.xxh64_intdigest
    shingles = zip(memoryview(offsets[first_words]), memoryview(ends))
    hashes = np.fromiter(
        (xxh64(buffer[start:end], SEED) for start, end in shingles),
        "<u8",
        len(row_indices),
    )

    # Compute the majority vote eight bits at a time from a per-text histogram of byte values.
    votes_by_byte = (
        np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    )
    result = np.empty((len(texts), 8), np.uint8)
    bin_offsets = row_indices * 256
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(histogram @ votes_by_byte > 0)
    return pa.array(result.view("<i8").ravel())


def _spanning_forest_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and reduce each batch's edges to a spanning forest."""
    for batch in batches:
        candidates = batch["matches"].flatten().to_numpy()
        probes = batch["fingerprint"].to_numpy()[
            pc.list_parent_indices(batch["matches"]).to_numpy()
        ]
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        nodes, endpoints = np.unique(
            np.concatenate([probes[is_match], candidates[is_match]]),
            return_inverse=True,
        )
        roots = nodes[label_local_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
