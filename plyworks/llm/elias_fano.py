"""Elias-Fano encoding: near-optimal compression of sorted integers, with random access.

For n values up to u, the low log2(u / n) bits are stored verbatim. The high bits are stored in unary:
value i sets bit `high + i` in a bit vector of at most 3n bits. Reading value i is then a *select* query for
the i-th set bit, accelerated by a rank index with one entry per 512 bits (Elias, 1974; Vigna, 2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

from plyworks.llm.arrays import lengths_to_offsets

_HEADER_FORMAT = (
    "<QQQ"  # value count, low bits per value, block count of the unary bit vector
)
_WORD_DTYPE = np.dtype("<u8")
_BLOCK_BYTES = 64


def _pack_bits(bits: np.ndarray, alignment: int) -> np.ndarray:
    """Pack bits into bytes, least significant bit first, zero-padded to a multiple of `alignment` bytes."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % alignment))


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray  # low bits packed into 64-bit words, plus two padding words
    highs: np.ndarray  # unary-coded high bits as bytes, one row per block
    ranks: np.ndarray  # number of set bits before each block

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values).astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not fall")
        max_value = int(values.max(initial=0))
        count = len(values)
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)

        all_bits = np.unpackbits(
            values.astype(_WORD_DTYPE).view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        lows = np.pad(
            _pack_bits(all_bits[:, :low_bits].ravel(), 8).view(_WORD_DTYPE), (0, 2)
        )
        unary = np.zeros((max_value >> low_bits) + count, bool)
        unary[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        highs = _pack_bits(unary, _BLOCK_BYTES).reshape(-1, _BLOCK_BYTES)
        return cls(
            count,
            low_bits,
            lows,
            highs,
            lengths_to_offsets(np.bitwise_count(highs).sum(axis=1))[:-1],
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.ranks))
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.ranks.astype("<i8").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the sequence stored at `offset` and return it with its end offset."""
        count, low_bits, num_blocks = struct.unpack_from(_HEADER_FORMAT, data, offset)
        lows = np.frombuffer(
            data,
            _WORD_DTYPE,
            -(-count * low_bits // 64) + 2,
            offset := offset + struct.calcsize(_HEADER_FORMAT),
        )
        highs = np.frombuffer(
            data, np.uint8, num_blocks * _BLOCK_BYTES, offset := offset + lows.nbytes
        )
        ranks = np.frombuffer(data, "<i8", num_blocks, offset := offset + highs.nbytes)
        return (
            cls(count, low_bits, lows, highs.reshape(-1, _BLOCK_BYTES), ranks),
            offset + ranks.nbytes,
        )

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit for each index i, locating the block, then the byte, then the bit."""
        blocks = np.searchsorted(self.ranks, indices, "right") - 1
        rows = np.arange(len(indices))
        to_skip = indices - self.ranks[blocks]
        popcounts = np.bitwise_count(self.highs[blocks])
        cumulative_counts = popcounts.cumsum(axis=1, dtype=np.int16)
        byte_index = (cumulative_counts <= to_skip[:, None]).sum(axis=1)
        to_skip -= cumulative_counts[rows, byte_index] - popcounts[rows, byte_index]
        bits = np.unpackbits(
            self.highs[blocks, byte_index][:, None], axis=1, bitorder="little"
        )
        bit_index = (bits.cumsum(axis=1, dtype=np.int16) <= to_skip[:, None]).sum(
            axis=1
        )
        return 8 * (blocks * _BLOCK_BYTES + byte_index) + bit_index

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        word_indices, shifts = np.divmod(
            (indices * self.low_bits).astype(np.uint64), 64
        )
        lows = (
            self.lows[word_indices] >> shifts
            | self.lows[word_indices + 1] << 1 << 63 - shifts
        ) & (1 << self.low_bits) - 1
        return (self._select(indices) - indices).astype(
            np.uint64
        ) << self.low_bits | lows
