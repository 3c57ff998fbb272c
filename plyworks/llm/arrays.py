"""NumPy building blocks for the work on one batch inside a task.

A list of lists is kept as one flat array and its *offsets*: list i is `flat[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes, by SplitMix64."""
    hashes = values.astype(np.uint64, copy=False) + np.uint64(_GOLDEN_GAMMA)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, by where they start."""
    hashes = values.astype(np.uint64, copy=False)
    span = 1
    while span < width:
        step = min(span, width - span)
        doubled = hashes[:-step] * np.uint64(pow(_GOLDEN_GAMMA, step, 1 << 64))
        doubled += hashes[step:]
        hashes, span = doubled, span + step
    return splitmix64(hashes)


def sliding_window_reduce(
    extreme: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """The `np.minimum` or `np.maximum` of every `width` consecutive values, by where they start."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = extreme(values[:-step], values[step:])
        span = span + step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all columns keep their values."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each place in some bytes, and their end, the next eight as a big-endian number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given each node's least connected node, the same after joining the pairs in `left` and `right`."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (higher := roots[roots])).any():
            roots = higher
    return roots


class DistinctAccumulator:
    """The different values in a stream of arrays. Its memory grows with their number, not with the stream."""

    def __init__(self, dtype: type):
        self._parts = [np.zeros(0, dtype)]
        self._unmerged = 0

    def add(self, values: np.ndarray) -> None:
        self._parts.append(values.copy())
        self._unmerged += len(values)
        if self._unmerged >= len(self._parts[0]):
            self._merge()

    def values(self) -> np.ndarray:
        """In ascending order."""
        self._merge()
        return self._parts[0]

    def _merge(self) -> None:
        ordered = np.sort(np.concatenate(self._parts))
        self._parts, self._unmerged = [ordered[run_offsets(ordered)[:-1]]], 0
