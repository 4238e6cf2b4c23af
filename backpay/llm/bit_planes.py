"""Exact arithmetic on integer vectors stored as bit planes.

Plane ``p`` of a vector holds bit ``p`` of each component in two's complement, packed 64 to a word.
Its weight is ``2 ** p``, except for the last (sign) plane, whose weight is ``-2 ** p``. The dot product
of two vectors is then a weighted sum, over all pairs of planes, of the popcount of their bitwise AND.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from backpay.llm.batches import Ragged, sizes_to_offsets, concat_ranges

_WORD_BITS = 64
_SAFE_BITS = 62


def words_per_plane(width: int) -> int:
    """Return the number of 64-bit words needed for a plane of ``width`` components."""
    return -(-width // _WORD_BITS)


def _exact_int_dtype(n_bits: int) -> type:
    """Return ``int64`` if ``n_bits`` safely fit in it, otherwise ``object`` for arbitrary-precision ints."""
    return np.int64 if n_bits <= _SAFE_BITS else object


@dataclass(frozen=True)
class BitPlanes:
    """Vectors of ``width`` components, stored as an array of shape (vectors, planes, words per plane)."""

    words: np.ndarray
    width: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack the rows of an integer matrix, using as many planes as its largest component needs."""
        n_vectors, width = vectors.shape
        depth = (
            max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length()
            + 1
        )
        bits = np.zeros(
            (n_vectors, depth, words_per_plane(width) * _WORD_BITS), np.uint8
        )
        for plane in range(depth):
            bits[:, plane, :width] = vectors >> plane & 1
        return cls(np.packbits(bits, axis=2, bitorder="little").view("<u8"), width)

    @property
    def depth(self) -> int:
        """The number of planes."""
        return self.words.shape[1]

    def _weights(self, kind: type) -> np.ndarray:
        return np.array(
            [1 << plane for plane in range(self.depth - 1)] + [-1 << self.depth - 1],
            kind,
        )

    def _bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), axis=2, count=self.width, bitorder="little"
        )

    def take(self, indices: np.ndarray) -> "BitPlanes":
        """Select the vectors at the given indices."""
        return BitPlanes(self.words[indices], self.width)

    def total(self) -> np.ndarray:
        """Return the element-wise sum of the vectors as Python integers."""
        return self._weights(object) @ self._bits().sum(axis=0, dtype=np.int64).astype(
            object
        )

    def dot(self, other: "BitPlanes") -> np.ndarray:
        """Compute row-wise dot products with ``other``, broadcasting it if it holds a single vector."""
        dtype = _exact_int_dtype(self.depth + other.depth + self.width.bit_length())
        weights, products = self._weights(dtype), 0
        for plane, weight in enumerate(other._weights(dtype)):
            popcounts = np.bitwise_count(self.words & other.words[:, plane, None]).sum(
                axis=2, dtype=np.int64
            )
            products = products + popcounts.astype(dtype, copy=False) @ weights * weight
        return products

    def nearest(self, centroids: list["BitPlanes"]) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
        squared_norms = self.dot(self)
        labels = np.zeros(len(squared_norms), np.int32)
        for index, centroid in enumerate(centroids):
            dtype = _exact_int_dtype(
                2 * max(self.depth, centroid.depth) + self.width.bit_length()
            )
            distances = (
                squared_norms.astype(dtype)
                - 2 * self.dot(centroid).astype(dtype)
                + int(centroid.dot(centroid)[0])
            )
            if index == 0:
                min_distances = distances
            elif (is_nearer := distances < min_distances).any():
                labels[is_nearer], min_distances = index, np.where(
                    is_nearer, distances, min_distances
                )
        return labels, min_distances


def pack_rows(values: np.ndarray) -> Ragged:
    """Pack each row of a matrix of integer-valued floats into concatenated bit planes.

    The plane count is chosen per row, in multiples of four, so a huge component only enlarges its own row.
    """
    _, bit_lengths = np.frexp(np.abs(values).max(axis=1, initial=0))
    depths = bit_lengths // 4 * 4 + 4
    n_words = words_per_plane(values.shape[1])
    offsets = sizes_to_offsets(depths * n_words)
    words = np.empty(offsets[-1], np.uint64)
    for depth in np.unique(depths):
        rows = np.flatnonzero(depths == depth)
        int_values = (
            values[rows].astype(np.int64)
            if depth <= _SAFE_BITS
            else np.frompyfunc(int, 1, 1)(values[rows])
        )
        planes = BitPlanes.of(int_values).words
        # Sign-extend by repeating the sign plane, which leaves the values unchanged.
        extended = np.pad(
            planes, [(0, 0), (0, depth - planes.shape[1]), (0, 0)], "edge"
        )
        words[concat_ranges(offsets[rows], np.full(len(rows), depth * n_words))] = (
            extended.ravel()
        )
    return Ragged(words.view(np.int64), offsets)


def group_by_plane_count(
    packed: Ragged, width: int
) -> Iterator[tuple[np.ndarray, BitPlanes]]:
    """Group the output of ``pack_rows`` by plane count, yielding each group's row indices and vectors."""
    for size in np.unique(packed.sizes):
        rows = np.flatnonzero(packed.sizes == size)
        words = packed.values[packed.offsets[rows, None] + np.arange(size)].view(
            np.uint64
        )
        yield rows, BitPlanes(
            words.reshape(len(rows), -1, words_per_plane(width)), width
        )
