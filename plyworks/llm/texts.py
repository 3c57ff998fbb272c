"""Batches of texts stored in a contiguous byte buffer, with vectorized word splitting and hashing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from plyworks.llm.arrays import (
    uint64_windows,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def concatenate(cls, chunks: Sequence["Texts"]) -> "Texts":
        return cls.of(
            pa.chunked_array(
                [chunk.to_arrow() for chunk in chunks], pa.large_binary()
            ).combine_chunks()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def part(self, start: int, end: int) -> "Texts":
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(self, chunk_bytes: int) -> Iterator["Texts"]:
        """Split the batch into chunks of approximately `chunk_bytes` bytes."""
        return (
            self.part(start, end)
            for start, end in pairwise(run_offsets(self.offsets[:-1] // chunk_bytes))
        )

    def repaired(self) -> "Texts":
        """Replace invalid UTF-8 sequences with U+FFFD."""
        return Texts.of(
            pa.array(
                [text.decode(errors="replace") for text in self.to_arrow().to_pylist()],
                pa.string(),
            )
        )

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20),
            self.offsets,
        )

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> "Texts":
        """Concatenate the texts at `indices` into one text per group, with groups delimited by `offsets`."""
        selected = Texts.of(self.to_arrow().take(indices))
        return Texts(selected.data, selected.offsets[offsets])

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def words(self) -> "Words":
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def split(self) -> tuple["Texts", np.ndarray]:
        """Split on whitespace, returning a flat batch of words and the offsets of each text's words."""
        words, counts = [], [np.zeros(0, np.int64)]
        for chunk in self.parts(1 << 18):
            chunk_words = chunk.words()
            words.append(
                Texts(
                    chunk.data.compress(~is_space(chunk.data)),
                    lengths_to_offsets(chunk_words.ends - chunk_words.starts),
                )
            )
            counts.append(chunk_words.counts)
        return Texts.concatenate(words), lengths_to_offsets(np.concatenate(counts))

    def hash_slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each slice of `data`. Slices must be non-empty."""
        limbs = uint64_windows(self.data)
        lengths = ends - starts

        def read_limbs(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return limbs[positions] >> (8 * np.maximum(8 - remaining, 0)).view(
                np.uint64
            )

        hashes = splitmix64(read_limbs(starts, lengths)) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        counts = (lengths[long_indices] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, counts)
        tail_limbs = read_limbs(
            np.repeat(starts[long_indices], counts) + byte_offsets,
            np.repeat(lengths[long_indices], counts) - byte_offsets,
        )
        hashes[long_indices] += segment_sums(
            splitmix64(tail_limbs ^ splitmix64(byte_offsets)),
            lengths_to_offsets(counts),
            np.uint64,
        )
        return splitmix64(hashes)


@dataclass(frozen=True)
class Words:
    """Byte ranges of words delimited by ASCII whitespace. Text i has words `offsets[i]` up to `offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hash_slices(self.starts, self.ends)
