"""Array-backed subtrees of a word-level suffix tree, sized to fit in task memory.

The tree is truncated at the minimum repeat length, since the leaves of any deeper node are already
covered by its ancestor at that depth. A subtree is stored as its leaves in left-to-right order.
Internal nodes are implicit: each is an interval in which the lowest common ancestor (LCA) of adjacent
leaves is at least as deep as the node (Abouelhoda et al., 2004).

Edges cannot reference text stored on other machines, so each leaf stores its own path. Paths use a
16-letter alphabet, with one letter per word derived from the word's hash. Collisions are resolved on
the last edge by a 48-bit fingerprint of all the words in the path.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from watchlist_spark.llm.words import WordBatch, rolling_hash

LETTER_BITS = 4
LETTERS = 1 << LETTER_BITS
FINGERPRINT_BITS = 48

# Maximum number of letters that fit in a path. In deeper trees, the last edge represents all remaining words.
MAX_HEIGHT = 15

LEAF_DTYPE = np.dtype(
    [("path", "<i8"), ("fingerprint", "<u8"), ("doc_id", "<i8"), ("start", "<i4")]
)


def tree_height(depth: int) -> int:
    """Return the path length, in letters, for a tree that is ``depth`` words deep."""
    return min(depth, MAX_HEIGHT)


def suffix_paths(texts: pa.Array, depth: int) -> np.ndarray:
    """Return the path of each suffix with at least ``depth`` words."""
    words = WordBatch(texts)
    return _compute_paths(words.hashes(), depth)[words.windows(depth)[1]]


def suffix_leaves(doc_ids: pa.Array, texts: pa.Array, depth: int) -> np.ndarray:
    """Return a leaf for each suffix with at least ``depth`` words."""
    words = WordBatch(texts)
    hashes = words.hashes()
    row_indices, window_starts = words.windows(depth)
    leaves = np.empty(len(window_starts), LEAF_DTYPE)
    leaves["path"] = _compute_paths(hashes, depth)[window_starts]
    leaves["fingerprint"] = (
        rolling_hash(hashes, depth)[window_starts] >> 64 - FINGERPRINT_BITS
    )
    leaves["doc_id"] = doc_ids.to_numpy()[row_indices]
    leaves["start"] = window_starts - words.bounds[row_indices]
    return leaves


def build(leaf_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Build a subtree from unsorted leaves or existing subtrees, ordered by path and fingerprint."""
    leaves = np.concatenate([array.view(np.uint8) for array in leaf_arrays]).view(
        LEAF_DTYPE
    )
    tree = leaves.take(np.argsort(np.ascontiguousarray(leaves["path"])))
    same_path = np.zeros(len(tree) + 1, bool)
    same_path[1:-1] = tree["path"][1:] == tree["path"][:-1]
    tie_indices = np.flatnonzero(same_path[:-1] | same_path[1:])
    tied_leaves = tree.take(tie_indices)
    tree.put(
        tie_indices,
        tied_leaves.take(np.lexsort((tied_leaves["fingerprint"], tied_leaves["path"]))),
    )
    return tree


def adjacent_lca_depths(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the depth of the lowest common ancestor of each pair of adjacent leaves."""
    height = tree_height(depth)
    differing_bits = tree["path"][1:] ^ tree["path"][:-1]
    common_prefix_lengths = height - np.searchsorted(
        LETTERS ** np.arange(height), differing_bits, side="right"
    )
    same_words = (differing_bits == 0) & (
        tree["fingerprint"][1:] == tree["fingerprint"][:-1]
    )
    return np.where(same_words, depth, np.minimum(common_prefix_lengths, depth - 1))


def prune_repeats(tree: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the leaves with the lowest doc_id under each internal node that is ``depth`` words deep.

    Return the remaining subtree and the pruned leaves, which mark the repeated occurrences.
    """
    if not len(tree):
        return tree, tree
    node_starts = np.flatnonzero(
        np.concatenate([[True], adjacent_lca_depths(tree, depth) < depth])
    )
    min_doc_ids = np.minimum.reduceat(tree["doc_id"], node_starts)
    is_repeat = tree["doc_id"] > np.repeat(
        min_doc_ids, np.diff(node_starts, append=len(tree))
    )
    return tree.compress(~is_repeat), tree.compress(is_repeat)


def serialize_tree(tree: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize a subtree to about 13 bytes per leaf by delta-encoding paths and compressing each byte plane."""
    planes = tree.view(np.uint8).reshape(len(tree), -1).T.copy()
    planes[:8] = np.diff(tree["path"], prepend=0).view(np.uint8).reshape(-1, 8).T
    stream = compressor.compressobj(tree.nbytes)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        LEAF_DTYPE.itemsize, -1
    )
    tree = planes.T.flatten().view(LEAF_DTYPE)
    tree["path"] = np.cumsum(tree["path"])
    return tree


def _compute_paths(hashes: np.ndarray, depth: int) -> np.ndarray:
    return rolling_hash(
        (hashes & LETTERS - 1).view(np.int64), tree_height(depth), np.int64(LETTERS)
    )
