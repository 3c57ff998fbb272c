"""Build, sketch and compare sets of word shingles within a task."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from plyworks.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    segment_sums,
)
from plyworks.llm.texts import Texts


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set i is `hashes[offsets[i]:offsets[i + 1]]`, one 64-bit hash per distinct shingle."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "ShingleSets":
        """Build shingles of `shingle_size` words, lowercasing A-Z. A shorter non-blank text yields one shingle."""
        words = texts.lower().words()
        padded_offsets = lengths_to_offsets(words.counts + shingle_size - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()

        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        hashes = rolling_hashes(padded, shingle_size)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = run_offsets(hashes, owners(offsets))[:-1]
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 16-byte digest of each set, used to detect identical sets."""
        halves = [
            segment_sums(hashes, self.offsets, np.uint64)
            for hashes in (self.hashes, splitmix64(self.hashes))
        ]
        return np.stack(halves, axis=1).view(np.uint8)

    def minwise_tokens(self, num_permutations: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature: its minimum under each of `num_permutations` random permutations."""
        is_nonempty = self.sizes > 0
        elements = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1][is_nonempty]
        permuted = np.empty_like(elements)
        multipliers = (
            splitmix64(
                splitmix64(np.array([seed]))
                + np.arange(num_permutations, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(is_nonempty), num_permutations), np.uint32)
        signatures[is_nonempty] = np.stack(min_hashes, axis=1)
        return signatures

    def parities(self, bitmap_words: int) -> np.ndarray:
        """Return a parity bitmap of `bitmap_words` 64-bit words per set, in which each element toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference (Sandes et al., 2020).
        """
        bitmaps = np.zeros(len(self.sizes) * bitmap_words, np.uint64)
        word_indices = owners(self.offsets) * bitmap_words + (
            (self.hashes >> 6) % bitmap_words
        ).view(np.int64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (self.hashes & 63))
        return bitmaps.reshape(-1, bitmap_words)

    def roots(self, start: int, end: int, threshold: Fraction) -> np.ndarray:
        """Find connected components among the sets in [start, end) and label each set with its component's lowest index.

        Two sets are connected if their Jaccard similarity is at least `threshold`. Each visited set is compared
        with all unvisited ones, so a group of mutually similar sets takes one pass instead of one per pair.
        """
        offsets = self.offsets[start : end + 1] - self.offsets[start]
        distinct, elements = np.unique(
            self.hashes[self.offsets[start] : self.offsets[end]], return_inverse=True
        )
        sizes = np.diff(offsets)
        roots = np.full(end - start, -1)
        last_seen_in = np.full(len(distinct), -1)
        pending_elements = elements
        pending_set_ids = owners(offsets)
        stack = []
        while len(pending_elements):
            if not stack:
                stack.append(pending_set_ids[0])
                roots[pending_set_ids[0]] = start + pending_set_ids[0]
            current = stack.pop()
            last_seen_in[elements[offsets[current] : offsets[current + 1]]] = current
            overlaps = np.bincount(
                pending_set_ids[last_seen_in[pending_elements] == current],
                minlength=len(sizes),
            )
            is_similar = (
                overlaps * threshold.denominator
                >= (sizes + sizes[current] - overlaps) * threshold.numerator
            )
            neighbors = np.flatnonzero(is_similar & (roots < 0))
            roots[neighbors] = roots[current]
            stack.extend(neighbors)
            is_unvisited = roots[pending_set_ids] < 0
            pending_elements = pending_elements[is_unvisited]
            pending_set_ids = pending_set_ids[is_unvisited]
        return roots
