"""Elias-Fano encoding of a non-decreasing sequence, using about 2 + log2(mean gap) bits per value.

The low bits of each value are stored verbatim. The high bits are stored in unary: value i sets bit
``high + i``, so they are recovered by finding the i-th set bit (*select*). The position of every
256th set bit is sampled, so select only needs a short scan.
"""

import struct

import numpy as np

_HEADER = "<4sIB3x"
_MAGIC = b"EF01"
_SAMPLE_EVERY = 256


def encode_sequence(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-negative sequence as a header, select samples, low and high bits."""
    values = np.asarray(values, np.int64)
    if not 0 < len(values) < 1 << 30 or values[0] < 0 or (np.diff(values) < 0).any():
        raise ValueError(
            "Expected a non-decreasing sequence of 1 to 2**30 non-negative values."
        )
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    set_bits = (values >> width) + np.arange(len(values))
    high = np.zeros(set_bits[-1] + 1, bool)
    high[set_bits] = True
    low = np.empty((len(values), width), bool)
    for bit in range(width):
        low[:, bit] = values >> bit & 1
    samples = set_bits[::_SAMPLE_EVERY].astype("<u4")
    packed = [np.packbits(bits, bitorder="little") for bits in (low, high)]
    return b"".join(
        [struct.pack(_HEADER, _MAGIC, len(values), width), samples, *packed]
    )


class EliasFano:
    """Random-access reader for an encoded sequence that decodes only the requested range."""

    def __init__(self, encoded: bytes):
        magic, self._count, self._width = struct.unpack_from(_HEADER, encoded)
        if magic != _MAGIC:
            raise ValueError("This is not an Elias-Fano sequence.")
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        samples, bits = np.split(body, [4 * -(-self._count // _SAMPLE_EVERY)])
        self._samples = samples.view("<u4")
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"{start}:{stop} is not within {self._count} values.")
        low = _unpack_bit_range(self._low, start * self._width, stop * self._width)
        low = low.reshape(stop - start, self._width) @ (1 << np.arange(self._width))
        return (self._select(start, stop) - np.arange(start, stop)) << self._width | low

    def _select(self, start: int, stop: int) -> np.ndarray:
        start_sample, offset = divmod(start, _SAMPLE_EVERY)
        stop_sample = -(-stop // _SAMPLE_EVERY)
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._high)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self._high, start_bit, stop_bit))[
                offset:
            ][: stop - start]
        )


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    aligned_bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return aligned_bits[start % 8 :][: stop - start]
