"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

import numpy as np

# Rounds of random sign flips and Hadamard transforms needed to approximate a random rotation.
ROTATION_ROUNDS = 3


class CrossPolytopeHash:
    """A family of ``tables`` hash functions, each with about ``2**bits`` buckets (at least one full polytope).

    A polytope's vertices are the signed axes, and a rotated vector hashes to the nearest vertex. A bucket
    id combines one vertex from each of several rotations; the last rotation may use a subset of the axes.
    """

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int):
        self.dimensions = dimensions
        self._width = 1 << (dimensions - 1).bit_length()
        num_full_polytopes, remaining_bits = divmod(
            max(bits, self._width.bit_length()), self._width.bit_length()
        )
        self._axes = [self._width] * num_full_polytopes + [1 << remaining_bits >> 1] * (
            remaining_bits > 0
        )
        self.bucket_count = int(np.prod([2 * num_axes for num_axes in self._axes]))
        shape = (tables, len(self._axes), ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def buckets(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` bucket ids per vector and table, starting with the vector's own bucket.

        Bucket ids are unique across tables. A bucket's score is the sum of the vector's projections
        onto its vertices; higher-scoring buckets are more likely to contain a neighbour.
        """
        padded = np.zeros((self._width, len(unit_vectors)), np.float32)
        padded[: self.dimensions] = unit_vectors.T
        buckets_by_table = []
        for table_id, rotations in enumerate(self._signs):
            scores = np.zeros((len(unit_vectors), 1), np.float32)
            buckets = np.full((len(unit_vectors), 1), table_id)
            for num_axes, signs in zip(self._axes, rotations, strict=True):
                rotated = _rotate(padded, signs)[:num_axes].T
                projections, vertices = _top_k(
                    np.hstack([rotated, -rotated]), num_probes
                )
                scores, top_indices = _top_k(
                    (scores[:, :, None] + projections[:, None, :]).reshape(
                        len(unit_vectors), -1
                    ),
                    num_probes,
                )
                bucket_indices, vertex_indices = np.divmod(
                    top_indices, vertices.shape[1]
                )
                buckets = np.take_along_axis(
                    buckets, bucket_indices, 1
                ) * 2 * num_axes + np.take_along_axis(vertices, vertex_indices, 1)
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column, scaled to preserve the L2 norm."""
    width, num_columns = columns.shape
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, num_columns << level).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, num_columns) * width**-0.5


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return columns


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest values in each row, in descending order, and their indices."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, kind="stable")[:, :k]
    )
    return np.take_along_axis(values, indices, 1), indices
