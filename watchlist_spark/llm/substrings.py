"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

Follows Phoophakdee and Zaki (2007). Prefixes are extended until their suffix counts are small enough,
then packed into groups that fit in task memory. Each task builds a tree for its partition and splits it
at those prefixes. Each group's subtrees are then merged, and their deep internal nodes identify the repeats.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from watchlist_spark.llm import suffix_tree
from watchlist_spark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    count_per_row,
    range_mask,
    to_struct_array,
)
from watchlist_spark.llm.corpus import make_arrow_udf, refresh_char_counts, select_texts
from watchlist_spark.llm.suffix_tree import LETTER_BITS, LETTERS
from watchlist_spark.llm.words import WordBatch
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.session import session_settings
from watchlist_spark.storage import materialize

# A task needs about 150 bytes of memory per suffix in its group.
SUFFIXES_PER_GROUP = 1_000_000

# Maximum number of subtrees a task splits its tree into. More groups than this require multiple shuffles.
FAN_OUT = 1024

# A prefix is hot if its suffixes would fill more than 1 / HOT_PREFIX_FACTOR of a group.
HOT_PREFIX_FACTOR = 4

# Counter budget per corpus scan. Each scan extends hot prefixes by as many letters as fit, and at least one.
COUNTERS_PER_PASS = LETTERS**4

# A shuffle message holds either a serialized subtree and its target task, or a repeat already found.
_REPEAT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "length": pa.int32()}
)
_MESSAGE_SCHEMA = pa.schema(
    [("task", pa.int32()), ("subtree", pa.binary()), *_REPEAT_SCHEMA]
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_maximal_repeats(
    docs: DataFrame,
    min_words: int = 13,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find spans (``doc_id``, zero-based ``start``, ``length``; in words) duplicated from earlier documents.

    A word is repeated if it is part of a sequence of ``min_words`` words that also occurs in a document with
    a lower ID. Each span is maximal: the words immediately before and after it are not repeated. Repeats
    within a document are ignored, and rows with the same ID are treated as one document.

    Each merge prunes the leaves already known to be repeats. This limits skew: even a span that occurs in
    a third of the corpus is sent to its group at most about ``fan_out`` times.
    """
    if min_words < 1 or fan_out < 2:
        raise ValueError("min_words must be 1 or more, and fan_out 2 or more")
    spark = docs.sparkSession
    texts = select_texts(docs)
    group_starts = compute_group_boundaries(texts, min_words, group_suffixes)
    num_tasks = len(group_starts)
    broadcast_starts = spark.sparkContext.broadcast(group_starts)
    stride = 1
    while stride * fan_out < num_tasks:
        stride *= fan_out

    # Sort the input so that task retries produce identical output.
    messages_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_build_subtrees, min_words, group_suffixes, broadcast_starts, stride),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    while stride:
        stride //= fan_out
        shuffled_df = messages_df.repartitionById(
            num_tasks, expr(f"coalesce(task, int(pmod(xxhash64(doc_id), {num_tasks})))")
        )
        merge = partial(
            _merge_subtrees, min_words, group_suffixes, broadcast_starts, stride
        )
        messages_df = shuffled_df.mapInArrow(merge, messages_df.schema)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        repeats_df = materialize(messages_df.select(_REPEAT_SCHEMA.names))
    return repeats_df.repartition(num_tasks, "doc_id").mapInArrow(
        _merge_repeat_batches, repeats_df.schema
    )


def remove_repeats_with_counts(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Return each ``text`` without its ``find_maximal_repeats`` spans, plus ``n_removed`` and the original ``n_words``.

    Words are removed along with their trailing whitespace; the rest of the text is unchanged. Null
    texts become empty strings. Rows with the same ID have the same word positions removed.
    """
    return _with_repeats_removed(
        select_texts(docs), find_maximal_repeats(docs, min_words)
    ).select("doc_id", "cut.*")


def deduplicate_substrings(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove repeats as in ``remove_repeats_with_counts``, dropping fully duplicated documents. Null texts stay null."""
    deduped_df = _with_repeats_removed(
        select_texts(docs, "struct(*) AS document"),
        find_maximal_repeats(docs, min_words),
    )
    document = col("document").withField(
        "text", expr("IF(cut.n_removed = 0, document.text, cut.text)")
    )
    # Avoid a filter: it would be pushed below the projection and evaluate the UDF twice per text.
    remaining = when(
        expr("cut.n_removed = 0 OR cut.n_removed < cut.n_words"), F.array(document)
    )
    return refresh_char_counts(deduped_df.select(inline(remaining)))


def compute_group_boundaries(
    texts: DataFrame, depth: int, group_suffixes: int
) -> np.ndarray:
    """Return the first path of each suffix group in sorted order, targeting at least one group per shuffle partition.

    Each pass counts the extensions of hot prefixes across all texts, and a prefix is extended until it is
    no longer hot. There are at most ``HOT_PREFIX_FACTOR`` hot prefixes of a given length per group, so the
    data collected and broadcast is proportional to the number of tasks, as in range partitioning.
    """
    height = suffix_tree.tree_height(depth)
    hot_prefixes, length = np.zeros(1, np.int64), 0
    first_paths, sizes = [], []
    while len(hot_prefixes):
        step = 1
        while (
            length + step < height
            and len(hot_prefixes) * LETTERS ** (step + 1) <= COUNTERS_PER_PASS
        ):
            step += 1
        counts = _count_prefix_extensions(texts, depth, hot_prefixes, length, step)
        if not length:
            num_partitions = int(
                texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            group_suffixes = min(
                group_suffixes,
                max(counts.sum() // num_partitions, LETTERS * HOT_PREFIX_FACTOR),
            )
        for length in range(length + 1, length + step + 1):
            prefixes = (hot_prefixes[:, None] * LETTERS + np.arange(LETTERS)).ravel()
            counts = counts.reshape(len(prefixes), counts.shape[1] // LETTERS)
            totals = counts.sum(axis=1)
            should_extend = (totals * HOT_PREFIX_FACTOR > group_suffixes) & (
                length < height
            )
            first_paths.append(
                prefixes[~should_extend] << LETTER_BITS * (height - length)
            )
            sizes.append(totals[~should_extend])
            hot_prefixes = prefixes[should_extend]
            counts = counts[should_extend]

    first_paths = np.concatenate(first_paths)
    sizes = np.concatenate(sizes)
    order = np.argsort(first_paths)
    group_ids = sizes_to_offsets(sizes[order])[:-1] // group_suffixes
    return first_paths[order][np.diff(group_ids, prepend=-1) > 0]


def _count_prefix_extensions(
    texts: DataFrame, depth: int, prefixes: np.ndarray, length: int, step: int
) -> np.ndarray:
    """Count suffixes per ``step``-letter extension, with one row for each sorted prefix of ``length`` letters."""
    broadcast_prefixes = texts.sparkSession.sparkContext.broadcast(prefixes)
    num_extensions = LETTERS**step
    trailing_bits = LETTER_BITS * (suffix_tree.tree_height(depth) - length - step)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = broadcast_prefixes.value
        counters = np.zeros(len(parents) * num_extensions, np.int64)
        for batch in batches:
            # Repeats within a batch are pruned before the shuffle, so count each distinct path once.
            paths = np.sort(suffix_tree.suffix_paths(batch["text"], depth))
            parent, extension = np.divmod(
                paths[np.diff(paths, prepend=-1) > 0] >> trailing_bits, num_extensions
            )
            row = np.searchsorted(parents, parent).clip(max=len(parents) - 1)
            np.add.at(
                counters, (row * num_extensions + extension)[parents[row] == parent], 1
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "suffixes": counters[counters > 0]}
        )

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, "counter bigint, suffixes bigint"
    )
    counter_ids, suffix_counts = (
        partial_counts_df.groupBy("counter").sum("suffixes").toArrow().columns
    )
    counts = np.zeros(len(prefixes) * num_extensions, np.int64)
    counts[counter_ids.to_numpy()] = suffix_counts.to_numpy()
    return counts.reshape(-1, num_extensions)


def _build_subtrees(
    depth: int,
    capacity: int,
    group_starts: Broadcast,
    stride: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build a partition's suffix trees in chunks that fit in memory, and emit their repeats and subtrees."""
    leaves = (
        suffix_tree.suffix_leaves(batch["doc_id"], batch["text"], depth)
        for batch in batches
    )
    for chunk in _batch_by_capacity(leaves, capacity):
        tree, repeats = suffix_tree.prune_repeats(suffix_tree.build(chunk), depth)
        yield _repeat_messages(repeats, depth)
        yield from _subtree_messages(tree, group_starts.value, stride)


def _merge_subtrees(
    depth: int,
    capacity: int,
    group_starts: Broadcast,
    stride: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's subtrees and emit repeats. Unless ``stride`` is 0, split the result for the next shuffle."""
    tree = np.empty(0, suffix_tree.LEAF_DTYPE)
    pending = []
    for batch in batches:
        yield batch.filter(batch["subtree"].is_null())
        pending += map(suffix_tree.unpack, batch["subtree"].drop_null().to_pylist())
        if sum(map(len, pending)) > 2 * capacity:
            tree, repeats = suffix_tree.prune_repeats(
                suffix_tree.build([tree, *pending]), depth
            )
            pending.clear()
            yield _repeat_messages(repeats, depth)
    tree, repeats = suffix_tree.prune_repeats(
        suffix_tree.build([tree, *pending]), depth
    )
    yield _repeat_messages(repeats, depth)
    if stride:
        yield from _subtree_messages(tree, group_starts.value, stride)


def _batch_by_capacity(
    arrays: Iterable[np.ndarray], capacity: int
) -> Iterator[list[np.ndarray]]:
    chunk = []
    for array in arrays:
        chunk.append(array)
        if sum(map(len, chunk)) >= capacity:
            yield chunk
            chunk.clear()
    if chunk:
        yield chunk


def _subtree_messages(
    tree: np.ndarray, group_starts: np.ndarray, stride: int
) -> Iterator[pa.RecordBatch]:
    """Split a tree every ``stride`` groups and route each subtree, by salt, to a task in its group range."""
    split_offsets = np.append(
        np.searchsorted(tree["path"], group_starts[::stride]), len(tree)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    task_ids, subtrees = [], []
    for i in np.flatnonzero(np.diff(split_offsets)).tolist():
        subtree = tree[split_offsets[i] : split_offsets[i + 1]]
        first_group = i * stride
        salt = int(subtree["fingerprint"].sum()) + int(subtree["doc_id"].min())
        task_ids.append(
            first_group + salt % min(stride, len(group_starts) - first_group)
        )
        subtrees.append(suffix_tree.serialize_tree(subtree, compressor))
    yield _build_message_batch(task=task_ids, subtree=subtrees)


def _repeat_messages(leaves: np.ndarray, depth: int) -> pa.RecordBatch:
    return _build_message_batch(
        **_merge_spans(leaves["doc_id"], leaves["start"], np.full(len(leaves), depth))
    )


def _build_message_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _MESSAGE_SCHEMA.names}
    ).cast(_MESSAGE_SCHEMA)


def _merge_repeat_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's spans in memory. They fit because there is one task per group and fewer repeats than suffixes."""
    if batches := list(batches):
        columns = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(_merge_spans(*columns)).cast(_REPEAT_SCHEMA)


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge overlapping or adjacent spans within each document, such as those along a chain of suffix links."""
    distinct_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    positions = (doc_indices << 32) + starts
    order = np.argsort(positions)
    positions = positions[order]
    max_ends = np.maximum.accumulate(positions + lengths[order])
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = positions[1:] > max_ends[:-1]
    span_starts = positions[is_boundary[:-1]]
    span_ends = max_ends[is_boundary[1:]]
    return {
        "doc_id": distinct_ids[span_starts >> 32],
        "start": span_starts & 0xFFFFFFFF,
        "length": span_ends - span_starts,
    }


def _with_repeats_removed(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    doc_repeats_df = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("repeats")
    )
    remove_spans_udf = make_arrow_udf(
        texts.sparkSession,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
    )
    return texts.join(broadcast_if_small(doc_repeats_df), "doc_id", "left").withColumn(
        "cut", remove_spans_udf("text", "repeats")
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    row_indices = pc.list_parent_indices(repeats).to_numpy()
    starts, lengths = (field.to_numpy() for field in repeats.flatten().flatten())
    span_starts = words.bounds[row_indices] + starts
    row_ends = words.bounds[row_indices + 1]
    is_removed = range_mask(
        len(words),
        np.minimum(span_starts, row_ends),
        np.minimum(span_starts + lengths, row_ends),
    )

    # A segment is either a word with its trailing whitespace or a text's leading whitespace.
    segment_bounds = words.bounds + np.arange(len(words.bounds))
    sizes = np.diff(np.insert(words.starts, words.bounds, words.byte_bounds))
    keep_mask = np.insert(~is_removed, words.bounds[:-1], True)
    return to_struct_array(
        text=to_binary_array(
            words.data[np.repeat(keep_mask, sizes)],
            sizes_to_offsets(sizes * keep_mask)[segment_bounds],
        ),
        n_words=words.counts,
        n_removed=count_per_row(is_removed, words.bounds),
    )
