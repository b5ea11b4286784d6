"""Approximate nearest neighbour search by cosine similarity: multiprobe cross-polytope LSH with exact reranking.

Rows and queries need ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are null or
all zero, have a null or non-finite component, or lack an id are skipped. Shorter vectors are zero-padded.
Rows that share an id count as one candidate with their best score; queries that share an id merge likewise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dense_rank, desc, expr, xxhash64

from watchlist_spark.functions.sql import to_columns
from watchlist_spark.llm.arrays import sizes_to_offsets, enumerate_items, lists
from watchlist_spark.llm.corpus import make_arrow_udf
from watchlist_spark.llm.cross_polytope import CrossPolytopeHash
from watchlist_spark.llm.tiles import TILE_KEY, assign_tiles
from watchlist_spark.operators.frames import checkpoint_with_total, union_all
from watchlist_spark.operators.joins import measured, with_join_hint
from watchlist_spark.operators.ranking import top_n_per_group
from watchlist_spark.storage import materialize

# Adjacent buckets are grouped into blocks of about this many vector components, with a minimum block count per table.
BLOCK_COMPONENTS = 4 * 1024 * 1024
MIN_BLOCKS = 4

VECTOR_BATCH_SIZE = 1024
PAIR_BATCH_SIZE = 16_384
PROBE_BATCH_SIZE = 16_384

# The matrix product is only used to shortlist candidates, as its rounding depends on a vector's position in the matrix.
SHORTLIST_MARGIN = 1e-9

_SCORED_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index that stores every valid row with its bucket in each hash table.

    A query's probes mostly share their leading vertices, so their buckets are close together. Each query is
    therefore sent once to each block of ``block_buckets`` buckets that it probes, and gets ``k`` rows per block.
    """

    rows: DataFrame
    hashing: CrossPolytopeHash
    block_buckets: int

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_side: int | None = None
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours from its ``probes`` most likely buckets in every table.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``. Ties go to the smaller
        vec_id, and self-matches are excluded. Queries with fewer than ``k`` candidates are retried with more
        probes, up to all buckets. A block with more than ``tile_side`` rows or queries (by default twice the
        row count of a full block) is split across tasks.
        """
        tile_side = tile_side or 2 * BLOCK_COMPONENTS // self.hashing.dimensions + 1
        candidates = self.contenders(k)
        pending = filter_valid_vectors(queries)
        results = []
        while True:
            neighbours = materialize(
                _rank_neighbours(
                    self._scored(candidates, pending, k, probes, tile_side), k
                )
            )
            completed_ids = neighbours.filter(f"rank = {k:d}").selectExpr(
                "query_id AS vec_id"
            )
            pending, pending_count = checkpoint_with_total(
                pending.join(completed_ids, "vec_id", "left_anti")
            )
            if not pending_count or probes >= self.hashing.bucket_count:
                return union_all([*results, neighbours])
            results.append(
                neighbours.join(completed_ids.toDF("query_id"), "query_id", "left_semi")
            )
            probes *= 8

    def contenders(self, k: int) -> DataFrame:
        """Return the candidate rows, pruning duplicate vectors that cannot be in any query's top ``k``.

        Duplicate vectors have the same buckets and score, and ties go to the smaller id. So only their
        ``k + 1`` smallest ids can ever be returned, one of which may be the query's own. Duplicates are
        counted by hash, and only vectors that exceed that count are shuffled and compared.
        """
        hashed = self.rows.withColumn("content", xxhash64("embedding"))
        frequent, size = measured(
            hashed.groupBy("content")
            .count()
            .filter(f"count > {k + 1:d}")
            .select("content")
        )
        if not size:
            return self.rows
        duplicates, others = (
            hashed.join(with_join_hint(frequent, size), "content", how)
            for how in ("semi", "anti")
        )
        id_rank = dense_rank().over(
            Window.partitionBy("content", "embedding").orderBy("vec_id")
        )
        retained = materialize(
            duplicates.withColumn("place", id_rank)
            .filter(f"place <= {k + 1:d}")
            .drop("place")
            .distinct()
        )
        return others.unionByName(retained).drop("content")

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 256
    ) -> Iterator[tuple[int, float]]:
        """Yield increasing probe counts, each with the estimated recall of ``search``.

        Ground truth comes from a brute-force scan of all rows for the ``sample_size`` queries with the lowest id hashes.
        """
        sample = (
            filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()
            .sort_by("vec_id")
        )
        query_ids, vectors = _unpack_vectors(sample, self.hashing.dimensions)
        queries_bc = self.rows.sparkSession.sparkContext.broadcast((query_ids, vectors))

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _exact_top_k(
                    k,
                    *queries_bc.value,
                    *_unpack_vectors(batch, queries_bc.value[1].shape[1]),
                )

        ground_truth = _rank_neighbours(
            self.rows.select("vec_id", "embedding").mapInArrow(
                brute_force_search, _SCORED_PAIR_SCHEMA
            ),
            k,
        )
        with_buckets = (
            self.rows.join(broadcast(ground_truth), "vec_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("buckets"))
        )
        pair_query_ids, _, home_buckets = with_buckets.toArrow().columns
        probes = 1
        while len(pair_query_ids) and probes < self.hashing.bucket_count:
            probed = _compute_buckets(self.hashing, vectors, probes)[
                np.searchsorted(query_ids, pair_query_ids.to_numpy())
            ]
            yield probes, float(
                (probed == np.stack(home_buckets.to_numpy())[:, :, None])
                .any(axis=(1, 2))
                .mean()
            )
            probes += probes // 4 + 1
        yield probes, 1.0

    def _scored(
        self, rows: DataFrame, queries: DataFrame, k: int, probes: int, tile_side: int
    ) -> DataFrame:
        blocks = _probe_blocks_column(
            queries.sparkSession, self.hashing, probes, self.block_buckets
        )
        rows_with_blocks = rows.withColumn(
            "blocks", expr("transform(buckets, home -> array(home))")
        )
        index_rows, query_rows = (
            df.selectExpr(
                "vec_id",
                "embedding",
                f"{is_query} AS is_query",
                "explode(blocks) AS buckets",
            ).withColumn("bucket", expr(f"buckets[0] div {self.block_buckets:d}"))
            for df, is_query in (
                (rows_with_blocks, False),
                (materialize(queries.withColumn("blocks", blocks)), True),
            )
        )
        dimensions = self.hashing.dimensions
        tiles = union_all(
            assign_tiles(index_rows, "vec_id", query_rows, "vec_id", tile_side)
        )
        return tiles.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _search_tile(k, dimensions, tile), _SCORED_PAIR_SCHEMA
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index all vectors and ``search`` them, with the fewest probes that reach ``recall`` on a sample of queries.

    The result is empty if there are no vectors or no queries.
    """
    max_query_dimensions = (
        filter_valid_vectors(queries).selectExpr("max(size(embedding))").first()[0]
    )
    index = build_index(vectors, min_dimensions=max_query_dimensions or 1)
    probes = next(
        probes
        for probes, sample_recall in index.recall_by_probes(queries, k)
        if sample_recall >= recall
    )
    return index.search(queries, k, probes)


def build_index(
    vectors: DataFrame,
    tables: int = 8,
    rows_per_bucket: int = 256,
    min_dimensions: int = 1,
    seed: int = 0,
) -> VectorIndex:
    """Hash all vectors into ``tables`` hash tables, sized so that buckets average at most ``rows_per_bucket`` rows."""
    rows = filter_valid_vectors(vectors)
    count, dimensions = rows.agg(
        *to_columns("count(*)", f"greatest(max(size(embedding)), {min_dimensions:d})")
    ).first()
    hashing = CrossPolytopeHash(
        dimensions, (count // rows_per_bucket).bit_length(), tables, seed
    )
    block_buckets = max(
        min(
            BLOCK_COMPONENTS // (dimensions * rows_per_bucket),
            hashing.bucket_count // MIN_BLOCKS,
        ),
        1,
    )
    index_rows = materialize(
        rows.withColumn("buckets", _home_buckets_column(rows.sparkSession, hashing))
    )
    return VectorIndex(index_rows, hashing, block_buckets)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # In Spark, NaN is greater than infinity.
    is_finite = (
        "forall(embedding, part -> part IS NOT NULL AND abs(part) < double('inf'))"
    )
    projected = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return projected.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )


def _rank_neighbours(scored_pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = scored_pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_n_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _home_buckets_column(spark: SparkSession, hashing: CrossPolytopeHash) -> Column:
    """Return a column with the bucket that each vector hashes to in each table."""

    def compute_home_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = _compute_buckets(
            hashing, _to_scaled_matrix(embeddings, hashing.dimensions), 1
        )
        return lists(buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size)

    return make_arrow_udf(spark, compute_home_buckets, "array<bigint>")("embedding")


def _probe_blocks_column(
    spark: SparkSession, hashing: CrossPolytopeHash, probes: int, block_buckets: int
) -> Column:
    """Return a column with the buckets that each vector probes, grouped into one list per block."""

    def group_probes_by_block(embeddings: pa.Array) -> pa.Array:
        probed = _compute_buckets(
            hashing, _to_scaled_matrix(embeddings, hashing.dimensions), probes
        )
        buckets = np.sort(probed.reshape(len(embeddings), -1))
        is_block_start = np.diff(buckets // block_buckets, prepend=-1) > 0
        blocks = lists(
            buckets.ravel(), np.append(np.flatnonzero(is_block_start), buckets.size)
        )
        return lists(blocks, sizes_to_offsets(is_block_start.sum(axis=1)))

    return make_arrow_udf(spark, group_probes_by_block, "array<array<bigint>>")(
        "embedding"
    )


def _search_tile(k: int, dimensions: int, tile: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within a tile, searching only the buckets that it probes."""
    query_rows = tile.filter(tile["is_query"])
    index_rows = tile.filter(pc.invert(tile["is_query"]))
    (ids, vectors), indices_by_bucket = _unpack_vectors(index_rows, dimensions), dict(
        _group_by_bucket(index_rows)
    )
    empty_batch = pa.record_batch(
        {"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)}
    )
    results = [empty_batch]
    for start in range(0, len(query_rows), VECTOR_BATCH_SIZE):
        query_batch = query_rows.slice(start, VECTOR_BATCH_SIZE)
        query_ids, queries = _unpack_vectors(query_batch, dimensions)
        candidates = [
            _exact_top_k(
                k,
                query_ids[query_indices],
                queries[query_indices],
                ids[vec_indices],
                vectors[vec_indices],
            )
            for bucket, query_indices in _group_by_bucket(query_batch)
            if bucket in indices_by_bucket
            for vec_indices in np.array_split(
                indices_by_bucket[bucket],
                len(indices_by_bucket[bucket]) // VECTOR_BATCH_SIZE + 1,
            )
        ]
        results.append(
            _select_top_k_pairs(
                k,
                *(
                    column.to_numpy()
                    for column in pa.concat_batches([empty_batch, *candidates]).columns
                ),
            )
        )
    return pa.Table.from_batches(results)


def _group_by_bucket(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (bucket, row indices) pair for each distinct bucket in the ``buckets`` column."""
    bucket_lists = rows["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    row_indices = enumerate_items(bucket_lists.value_lengths().to_numpy())[0]
    order = np.argsort(buckets)
    unique_buckets, starts = np.unique(buckets[order], return_index=True)
    return zip(unique_buckets.tolist(), np.split(row_indices[order], starts[1:]))


def _compute_buckets(
    hashing: CrossPolytopeHash, vectors: np.ndarray, probes: int
) -> np.ndarray:
    unit_vectors = vectors / _norms(vectors)[:, None]
    step = PROBE_BATCH_SIZE // (probes + 8) + 1
    return np.concatenate(
        [
            hashing.buckets(batch, probes)
            for batch in np.split(unit_vectors, range(step, len(unit_vectors), step))
        ]
    )


def _unpack_vectors(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, embeddings = (
        pa.table(rows)[name].combine_chunks() for name in ("vec_id", "embedding")
    )
    return ids.to_numpy(), _to_scaled_matrix(embeddings, dimensions)


def _to_scaled_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two to prevent overflow without changing cosines."""
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[enumerate_items(embeddings.value_lengths().to_numpy())] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _exact_top_k(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest ids among ``vectors``, with their exact cosine similarities."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    query_norms = _norms(queries)
    norms = _norms(vectors)
    is_candidate = query_ids[:, None] != ids
    approx_scores = np.where(
        is_candidate,
        (queries / query_norms[:, None]) @ (vectors / norms[:, None]).T,
        -np.inf,
    )
    _, id_starts = np.unique(ids, return_index=True)
    if len(id_starts) > k:
        kth_best = np.partition(
            np.maximum.reduceat(approx_scores, id_starts, axis=1), -k
        )[:, [-k]]
        is_candidate &= approx_scores >= kth_best - SHORTLIST_MARGIN

    query_indices, vec_indices = np.nonzero(is_candidate)
    scores = np.empty(len(query_indices))
    for start in range(0, len(query_indices), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        scores[batch] = (
            queries[query_indices[batch]] * vectors[vec_indices[batch]]
        ).sum(axis=1)
    scores /= query_norms[query_indices] * norms[vec_indices]
    return _select_top_k_pairs(k, query_ids[query_indices], ids[vec_indices], scores)


def _select_top_k_pairs(
    k: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Return each query's ``k`` highest-scoring distinct ids. Ties go to the smaller id."""
    query_codes, vec_codes = (
        np.unique(values, return_inverse=True)[1] for values in (query_ids, ids)
    )
    order = np.lexsort((vec_codes, -scores, query_codes))
    order = order[
        np.sort(
            np.unique((query_codes * len(ids) + vec_codes)[order], return_index=True)[1]
        )
    ]
    top_k = order[enumerate_items(np.bincount(query_codes[order]))[1] < k]
    return pa.record_batch(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )
