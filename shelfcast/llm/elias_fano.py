"""Elias-Fano encoding of a non-decreasing sequence, with random access via select.

Encoding n values up to U takes about n * (2 + log2(U / n)) bits. The low bits of each value are
stored verbatim. The high bits are unary-coded: value i sets bit `i + (value >> low_width)` of a bit
vector, so they can be recovered from select(i), the position of the i-th set bit.
"""

import struct
from dataclasses import dataclass

import numpy as np

HEADER = struct.Struct("<IIB")
SELECT_STRIDE = 256
MAX_VALUES = 1 << 30


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. `samples` indexes every `SELECT_STRIDE`-th set bit of `high`."""

    count: int
    low_width: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned integers."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        if not 0 < count <= MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(f"Expected 1 to {MAX_VALUES} values in ascending order.")
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0)
        low_bits = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1
        set_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(set_positions[-1] + 1, bool)
        high_bits[set_positions] = True
        samples = set_positions[::SELECT_STRIDE].astype("<u4")
        return cls(
            count,
            low_width,
            samples,
            _pack_bits(low_bits.ravel() > 0),
            _pack_bits(high_bits),
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices [start, stop)."""
        width = self.low_width
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bits(self.low, start * width, stop * width).reshape(
            stop - start, width
        )
        weights = np.uint64(1) << np.arange(width, dtype=np.uint64)
        return (high << width) | (low_bits @ weights)

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return select(i) for i in [start, stop), scanning only between the enclosing samples."""
        start_block, offset = divmod(start, SELECT_STRIDE)
        end_block = -(-stop // SELECT_STRIDE)
        begin = int(self.samples[start_block])
        end = (
            int(self.samples[end_block])
            if end_block < len(self.samples)
            else 8 * len(self.high)
        )
        return (
            begin
            + np.flatnonzero(_unpack_bits(self.high, begin, end))[offset:][
                : stop - start
            ]
        )

    def to_bytes(self) -> bytes:
        header = HEADER.pack(self.count, len(self.high), self.low_width)
        return b"".join(
            [header, self.samples.tobytes(), self.low.tobytes(), self.high.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, high_bytes, low_width = HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-count // SELECT_STRIDE), HEADER.size)
        bits = np.frombuffer(data, np.uint8, offset=HEADER.size + samples.nbytes)
        return cls(count, low_width, samples, bits[:-high_bytes], bits[-high_bytes:])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")
    return bits[begin % 8 :][: end - begin]
