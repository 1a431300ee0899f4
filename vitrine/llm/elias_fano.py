"""Elias-Fano coding of non-decreasing integers, with selection of any of them.

Each value is split: the low bits are packed side by side, the high bits are written in unary
as one bit string.  With ``n`` values up to ``u`` that takes about ``2 + log2(u / n)`` bits a
value.  ``select`` finds values by counting bits from the nearest sample; the samples, 32 bits for
every 512 bits of the string, are stored with the values, so no table of 64-bit offsets is kept.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QBQ")  # count, low bits a value, blocks of the high bits
_BLOCK = 64  # bytes of high bits between samples


def encode(values: np.ndarray) -> bytes:
    """The coded form of non-negative, non-decreasing integers."""
    values = np.asarray(values, np.int64)
    n = len(values)
    width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    shifts = np.arange(width, dtype=np.int64)
    low = np.packbits(((values[:, None] >> shifts) & 1).astype(np.uint8), bitorder="little")
    blocks = -(-(int(values[-1] >> width) + n) // (8 * _BLOCK)) if n else 0
    high = np.zeros((blocks, 8 * _BLOCK), np.uint8)
    high.reshape(-1)[(values >> width) + np.arange(n)] = 1
    before = np.cumsum(high.sum(axis=1, dtype=np.int64)) - high.sum(axis=1, dtype=np.int64)
    return b"".join([_HEAD.pack(n, width, blocks), before.astype("<u4").tobytes(),
                     np.packbits(high, axis=1, bitorder="little").tobytes(), low.tobytes()])


class EliasFano:
    """Reads coded integers by their positions."""

    def __init__(self, data: bytes):
        self.n, self.width, blocks = _HEAD.unpack_from(data)
        self.samples = np.frombuffer(data, "<u4", blocks, _HEAD.size)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size + 4 * blocks)
        self.high, self.low = body[:blocks * _BLOCK].reshape(blocks, _BLOCK), body[blocks * _BLOCK:]

    def __len__(self) -> int:
        return self.n

    def select(self, positions: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < self.n:
            raise IndexError("position outside the coded integers")
        block = np.searchsorted(self.samples, positions, side="right") - 1
        read, row = np.unique(block, return_inverse=True)
        # The set bits of the blocks read, in order, and how many lie in the blocks before each.
        ones = np.flatnonzero(np.unpackbits(self.high[read], axis=1, bitorder="little"))
        first = np.searchsorted(ones, np.arange(len(read)) * 8 * _BLOCK)
        at = ones[first[row] + positions - self.samples[block]] + (block - row) * 8 * _BLOCK
        places = positions[:, None] * self.width + np.arange(self.width)
        bits = (self.low[places >> 3] >> (places & 7).astype(np.uint8)) & 1
        return ((at - positions) << self.width) | (bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64)))
