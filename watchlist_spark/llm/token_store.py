"""Compressed storage for a corpus's token ids, using bit-plane shuffling.

The token ids of all documents, ordered by doc_id, form a single stream. The stream is sharded at document
boundaries, and each shard is split into fixed-size chunks. Each chunk is transposed into byte or bit planes,
and each plane is a separate zstandard frame. High-order planes are nearly constant and compress very well.

A store is a directory with three components. They are written through Spark, so any file system is
supported and task retries leave no duplicate output.

    chunks/         one row per chunk: planes, checksum and the documents it contains
    index/          one row per chunk: stream offset, doc_id range, plane sizes and file name
    manifest.json   the total token count and each shard's start offset in the stream
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.pandas.types import from_arrow_schema

from watchlist_spark.llm.arrays import to_binary_array
from watchlist_spark.llm.corpus import limit_arrow_batch_size, select_texts
from watchlist_spark.llm.tokens import ID, TextEncoder, broadcast_hf_encoder
from watchlist_spark.storage import FileSystem, exact_path, replacing

TOKENS_PER_CHUNK = 128 * 1024

# ``position`` and ``doc_positions`` are token offsets from the start of the shard.
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "position": pa.int64(),
        "n_ids": pa.int32(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_positions": pa.list_(pa.int64()),
        "plane_sizes": pa.list_(pa.int32()),
        "planes": pa.list_(pa.binary()),
    }
)
_PART_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "position": pa.int64(),
    }
)

# The planes are already compressed. Small row groups keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    chunk_size: int = TOKENS_PER_CHUNK,
    bit_planes: bool = False,
) -> None:
    """Tokenize documents and atomically write a store at ``path``, appending ``end_id`` to each document.

    A null or empty text is stored as just ``end_id``. Rows with duplicate doc_ids are all stored, ordered
    by text. Empty input produces a store with no chunks.
    """
    spark = docs.sparkSession
    write_shard = partial(
        _write_shard,
        broadcast_hf_encoder(spark, tokenizer_file),
        end_id,
        chunk_size,
        bit_planes,
    )
    shards = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with replacing(spark, path) as staging_path:
        chunks = shards.mapInArrow(write_shard, from_arrow_schema(_CHUNK_SCHEMA))
        chunks.write.options(**_PARQUET_OPTIONS).parquet(f"{staging_path}/chunks")
        staged_chunks = _read_chunks(spark, f"{staging_path}/chunks")
        shard_sizes = dict(staged_chunks.groupBy("shard").sum("n_ids").collect())
        shard_starts = list(
            accumulate(
                (
                    shard_sizes.get(shard, 0)
                    for shard in range(max(shard_sizes, default=0))
                ),
                initial=0,
            )
        )
        staged_chunks.selectExpr(
            f"from_json('{shard_starts}', 'array<bigint>')[shard] + position AS start",
            "n_ids",
            "doc_ids[0] AS first_doc_id",
            "element_at(doc_ids, -1) AS last_doc_id",
            "plane_sizes",
            "_metadata.file_name AS file_name",
            "position",
        ).write.parquet(f"{staging_path}/index")
        manifest = {
            "n_ids": sum(shard_sizes.values()),
            "end_id": end_id,
            "shard_starts": shard_starts,
        }
        FileSystem(spark, staging_path).write_text(
            f"{staging_path}/manifest.json", json.dumps(manifest)
        )


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(exact_path(f"{path}/index"))


def read_token_store(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. If ``doc_range`` (an inclusive doc_id range)
    is given, the index is used to prune files. A chunk checksum mismatch raises an error.
    """
    limit_arrow_batch_size(spark)
    shard_starts = json.loads(
        FileSystem(spark, path).read_text(f"{path}/manifest.json")
    )["shard_starts"]
    chunks = (
        _read_chunks_in_range(spark, path, *doc_range)
        if doc_range
        else _read_chunks(spark, f"{path}/chunks")
    )
    complete_docs, fragments = (
        chunks.mapInArrow(
            partial(_read_parts, shard_starts, select_complete),
            from_arrow_schema(_PART_SCHEMA),
        )
        for select_complete in (True, False)
    )
    # Only documents that span a chunk boundary are shuffled.
    sorted_parts_expr = "array_sort(collect_list(struct(position, ids))).ids"
    concat_expr = f"aggregate({sorted_parts_expr}, X'', (so_far, part) -> concat(so_far, part)) AS ids"
    documents = complete_docs.drop("position").union(
        fragments.groupBy("doc_id", "start", "n_tokens").agg(expr(concat_expr))
    )
    return (
        documents.where(col("doc_id").between(*doc_range)) if doc_range else documents
    )


def encode_planes(ids: np.ndarray, bit_planes: bool) -> list[bytes]:
    """Encode token ids as 4 byte planes or 32 bit planes, least significant first, compressing each separately."""
    planes = ids.view(np.uint8).reshape(-1, ID.itemsize).T
    if bit_planes:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor()
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decode_planes(frames: list[bytes], n_ids: int) -> np.ndarray:
    planes = np.stack(
        [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    )
    if len(planes) > ID.itemsize:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).ravel().view(ID)


def _read_chunks(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
        *map(exact_path, paths)
    )


def _read_chunks_in_range(
    spark: SparkSession, path: str, min_doc_id: int, max_doc_id: int
) -> DataFrame:
    index_entries = read_chunk_index(spark, path).where(
        f"last_doc_id >= {min_doc_id:d} AND first_doc_id <= {max_doc_id:d}"
    )
    file_names = index_entries.agg(collect_set("file_name")).first()[0]
    chunks = _read_chunks(spark, *(f"{path}/chunks/{name}" for name in file_names))
    return chunks.where(
        f"element_at(doc_ids, -1) >= {min_doc_id:d} AND doc_ids[0] <= {max_doc_id:d}"
    )


def _write_shard(
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
    chunk_size: int,
    bit_planes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        (batch["doc_id"].to_numpy(), *get_encoder().encode(batch["text"], end_id))
        for batch in batches
    )
    for position, (ids, doc_ids, doc_offsets) in zip(
        count(0, chunk_size), _iter_token_blocks(encoded_batches, chunk_size)
    ):
        planes = encode_planes(ids, bit_planes)
        chunk = {
            "shard": TaskContext.get().partitionId(),
            "position": position,
            "n_ids": len(ids),
            "crc32": zlib.crc32(ids),
            "doc_ids": doc_ids,
            "doc_positions": doc_offsets + position,
            "plane_sizes": list(map(len, planes)),
            "planes": planes,
        }
        yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _iter_token_blocks(
    encoded_batches: Iterable[tuple[np.ndarray, ...]], block_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Rechunk encoded batches into blocks of ``block_size`` tokens, with their doc_ids and unclipped document offsets."""
    ids = np.empty(0, ID)
    doc_ids = np.empty(0, np.int64)
    offsets = np.zeros(1, np.int64)
    for batch_doc_ids, batch_token_ids, batch_offsets in encoded_batches:
        doc_ids = np.append(doc_ids, batch_doc_ids)
        offsets = np.append(offsets, batch_offsets[1:] + len(ids))
        ids = np.append(ids, batch_token_ids)
        while len(ids) >= block_size:
            n_started = np.searchsorted(offsets, block_size)
            n_completed = np.searchsorted(offsets, block_size, side="right") - 1
            yield ids[:block_size], doc_ids[:n_started], offsets[: n_started + 1]
            ids = ids[block_size:]
            doc_ids = doc_ids[n_completed:]
            offsets = offsets[n_completed:] - block_size
    if len(ids):
        yield ids, doc_ids, offsets


def _read_parts(
    shard_starts: list[int], select_complete: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete documents if ``select_complete`` is set, otherwise its document fragments."""
    for batch in batches:
        for chunk in batch.to_pylist():
            ids = decode_planes(chunk["planes"], chunk["n_ids"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"the chunk at {chunk['position']} of shard {chunk['shard']} is damaged"
                )
            positions = np.array(chunk["doc_positions"])
            local_offsets = (positions - chunk["position"]).clip(0, len(ids))
            parts = {
                "doc_id": chunk["doc_ids"],
                "start": positions[:-1] + shard_starts[chunk["shard"]],
                "n_tokens": np.diff(positions),
                "ids": to_binary_array(ids, local_offsets),
                "position": local_offsets[:-1] + chunk["position"],
            }
            yield pa.record_batch(parts).filter(
                (np.diff(local_offsets) == np.diff(positions)) == select_complete
            ).cast(_PART_SCHEMA)
