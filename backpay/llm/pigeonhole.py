"""Partition-based set similarity join.

Every token is hashed to one of ``m`` segments, where ``m`` depends on the size band. Assign each
segment a probe depth of 0, 1 or 2 so that the depths sum to ``H + 1``. By the pigeonhole principle,
two sets that differ in at most ``H`` tokens then differ in fewer tokens than the depth in at least one
segment. Equal subsets match on the subset signature, and subsets that differ by one token match on a
one-token deletion signature. See Deng, Li, Wen and Feng, "An efficient partition based method for
exact set similarity joins" (VLDB 2015).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from backpay.llm.batches import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

_MIN_BAND = 3
_SKETCH_WORDS = 32


def max_distance(size: np.ndarray, other_size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum Hamming distance between two sets with a Jaccard similarity of at least ``percent``."""
    return (size + other_size) * (100 - percent) // (100 + percent)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band ``b`` covers sizes up to ``2 ** b``."""
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)


def _n_segments(band: np.ndarray, percent: int) -> np.ndarray:
    """Return a band's segment count, padded beyond the pigeonhole bound so sets can skip their most common subsets."""
    return max_distance(1 << band, 1 << band, percent) * 5 // 4 + 8


class SegmentedSets:
    """Sets of 64-bit token hashes, partitioned into segments.

    A pair is compared in the size band of its larger set. Each set therefore has one placement (a
    replica) in its own, or home, band and one in every higher band that could contain a match.

    Attributes:
        set_no, is_home: per placement, the set index and whether it is in that set's home band.
        slack, slack_to_smaller: per placement, the maximum Hamming distance to any match in that
            band, and to a match of equal or smaller size.
        placement, subsets: per segment, the placement index and the signature of its tokens.
        tokens, of_token: the tokens of all placements, and the segment index of each token.
    """

    def __init__(self, sets: Ragged, percent: int):
        home_band = _size_band(sets.sizes)
        max_match_size = sets.sizes * 100 // percent
        n_placements = np.where(
            sets.sizes > 0, _size_band(max_match_size) - home_band + 1, 0
        )
        self.set_no = np.repeat(np.arange(len(home_band)), n_placements)
        band = concat_ranges(home_band, n_placements)
        size = sets.sizes[self.set_no]
        self.is_home = band == home_band[self.set_no]
        self.slack = max_distance(
            size, np.minimum(max_match_size[self.set_no], 1 << band), percent
        )
        self.slack_to_smaller = max_distance(size, size, percent)

        counts = _n_segments(band, percent)
        self.placement = np.repeat(np.arange(len(band)), counts)
        self.tokens = sets.values[concat_ranges(sets.offsets[self.set_no], size)]
        high_bits = (self.tokens >> np.uint64(33)).view(np.int64)
        self.of_token = np.repeat(sizes_to_offsets(counts)[:-1], size) + (
            high_bits * np.repeat(counts, size) >> 31
        )
        self.subsets = splitmix64(concat_ranges(band << 40, counts))
        np.add.at(self.subsets, self.of_token, self.tokens)


class SignatureIndex:
    """An inverted index of segment subsets and their one-token deletions.

    Posting list ``2 * i`` holds the sets with ``signatures[i]`` as a subset signature, and list
    ``2 * i + 1`` those with it as a deletion signature. ``lengths`` holds the length of each list.
    """

    def __init__(self, segments: SegmentedSets):
        self._segments = segments
        deletions = segments.subsets[segments.of_token] - segments.tokens
        codes, signatures = pd.factorize(np.concatenate([segments.subsets, deletions]))
        self.signatures = signatures.view(np.int64)
        self._of_subset, self._of_deletion = np.split(
            2 * codes, [len(segments.subsets)]
        )
        self._entries = np.concatenate([self._of_subset, self._of_deletion + 1])
        self.lengths = np.bincount(self._entries, minlength=2 * len(signatures))

    def postings(self) -> Ragged:
        """Return the set indices in each posting list."""
        segment_set_ids = self._segments.set_no[self._segments.placement]
        set_ids = np.concatenate(
            [segment_set_ids, segment_set_ids[self._segments.of_token]]
        )
        return Ragged(
            set_ids[np.argsort(self._entries, kind="stable")],
            sizes_to_offsets(self.lengths),
        )

    def probes(
        self, lengths: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (set, posting list) pairs to probe so each set finds all matches of equal or smaller size.

        Probe depth is allocated greedily to the segments where it adds the fewest candidates.
        Candidates are counted in this index, or in another one if its ``lengths`` for the same
        posting lists are given. Lists without candidates are skipped.
        """
        segments = self._segments
        self_count = int(lengths is None)
        lengths = self.lengths if lengths is None else lengths
        n_equal = lengths[self._of_subset] - self_count
        n_larger = lengths[self._of_subset + 1]
        n_smaller = lengths[self._of_deletion]
        n_distance_one = n_larger + np.bincount(
            segments.of_token, n_smaller, len(n_equal)
        ).astype(np.int64)

        # Each home segment has two depth increments, and the second is never selected before the first.
        home_segments = np.flatnonzero(segments.is_home[segments.placement])
        increments = np.tile(home_segments, 2)
        costs = np.concatenate(
            [n_equal[home_segments], np.maximum(n_equal, n_distance_one)[home_segments]]
        )
        sorted_by_cost = increments[np.lexsort((costs, segments.placement[increments]))]
        placement_starts = run_offsets(segments.placement[sorted_by_cost])[:-1]
        selected = sorted_by_cost[
            concat_ranges(
                placement_starts, segments.slack_to_smaller[segments.is_home] + 1
            )
        ]
        depth = np.bincount(selected, minlength=len(n_equal))

        equal_probes = np.flatnonzero((depth > 0) & (n_equal > 0))
        larger_probes = np.flatnonzero((depth > 1) & (n_larger > 0))
        smaller_probes = np.flatnonzero(
            (depth[segments.of_token] > 1) & (n_smaller > 0)
        )
        probe_segments = np.concatenate(
            [equal_probes, larger_probes, segments.of_token[smaller_probes]]
        )
        list_ids = [
            self._of_subset[equal_probes],
            self._of_subset[larger_probes] + 1,
            self._of_deletion[smaller_probes],
        ]
        return segments.set_no[segments.placement[probe_segments]], np.concatenate(
            list_ids
        )


class Sketches(NamedTuple):
    """Set ``sizes`` and XOR bitmaps, with one row of ``bits`` per set in which each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the distance between their sets.
    """

    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, sets: Ragged) -> "Sketches":
        """Build sketches from sets of 64-bit token hashes."""
        bits = np.zeros(len(sets.sizes) * _SKETCH_WORDS, np.uint64)
        word, bit = np.divmod(
            sets.values % np.uint64(64 * _SKETCH_WORDS), np.uint64(64)
        )
        np.bitwise_xor.at(
            bits, sets.owners * _SKETCH_WORDS + word.view(np.int64), np.uint64(1) << bit
        )
        return cls(sets.sizes, bits.reshape(-1, _SKETCH_WORDS))

    def near(self, probe_id: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the candidates that are no larger than the probe set and pass the size and bitmap filters."""
        size = self.sizes[probe_id]
        candidates = candidates[
            (self.sizes[candidates] <= size)
            & (100 * self.sizes[candidates] >= percent * size)
        ]
        distance = np.bitwise_count(self.bits[candidates] ^ self.bits[probe_id]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            distance <= max_distance(size, self.sizes[candidates], percent)
        ]


class SetMatcher:
    """Matches the ``probing`` sets of token ids against ``indexed`` sets of equal or smaller size."""

    def __init__(
        self, sets: Ragged, probing: np.ndarray, indexed: np.ndarray, percent: int
    ):
        self.sets = sets
        self.probing = probing
        self.indexed = indexed
        self.percent = percent
        self._sizes = sets.sizes
        self._is_held = np.zeros(sets.values.max(initial=0) + 1, np.int32)

    def pairs(self) -> np.ndarray:
        """Return one column per similar pair: both set indices, the intersection size and the union size."""
        results = [np.empty((4, 0), np.int64)]
        for probe_id, candidates in self._candidates():
            matches, intersection, union = self._verify(probe_id, candidates)
            results.append(
                np.stack(
                    [np.full(len(matches), probe_id), matches, intersection, union]
                )
            )
        return np.hstack(results)

    def merge(self, groups: np.ndarray) -> np.ndarray:
        """Return a copy of the ``groups`` labels with the groups of similar sets merged.

        Pairs already in the same group skip verification, so near-duplicates need few comparisons.
        """
        groups = groups.copy()
        for probe_id, candidates in self._candidates():
            batch_size = 2
            while len(candidates := candidates[groups[candidates] != groups[probe_id]]):
                matches, _, _ = self._verify(probe_id, candidates[:batch_size])
                for group in set(groups[matches]):
                    groups[groups == group] = groups[probe_id]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
        return groups

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe set with its candidates from the index that pass the size and bitmap filters."""
        hashed_sets = Ragged(splitmix64(self.sets.values), self.sets.offsets)
        index = SignatureIndex(SegmentedSets(hashed_sets, self.percent))
        postings, (probe_ids, list_ids) = index.postings(), index.probes()
        order = np.flatnonzero(self.probing[probe_ids])
        order = order[np.argsort(probe_ids[order])]
        sketches = Sketches.of(hashed_sets)
        for start, end in pairwise(run_offsets(probe_ids[order])):
            probe_id = probe_ids[order[start]]
            probed_lists = list_ids[order[start:end]]
            is_hit = np.zeros(len(self._sizes), bool)
            is_hit[
                postings.values[
                    concat_ranges(
                        postings.offsets[probed_lists], index.lengths[probed_lists]
                    )
                ]
            ] = True
            is_hit[probe_id] = False
            yield probe_id, sketches.near(
                probe_id, np.flatnonzero(is_hit & self.indexed), self.percent
            )

    def _verify(
        self, probe_id: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold, with their intersection and union sizes."""
        sizes = self._sizes[candidates]
        probe_tokens = self.sets.row(probe_id)
        self._is_held[probe_tokens] = 1
        is_shared = self._is_held[
            self.sets.values[concat_ranges(self.sets.offsets[candidates], sizes)]
        ]
        self._is_held[probe_tokens] = 0
        intersection = (
            Ragged(is_shared, sizes_to_offsets(sizes)).sums().astype(np.int64)
        )
        union = len(probe_tokens) + sizes - intersection
        is_similar = 100 * intersection >= self.percent * union
        return candidates[is_similar], intersection[is_similar], union[is_similar]
