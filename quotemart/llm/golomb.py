"""Golomb-Rice coding of sorted 64-bit hashes.

Gaps between sorted uniform hashes are geometric, for which this code is
within a few hundredths of a bit of the entropy.  Each gap is a quotient in
unary and a remainder of fixed width.
"""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("count", "<i8"), ("shift", "<i8"), ("first", "<u8"), ("unary", "<i8")])


def encode(values: np.ndarray) -> bytes:
    """Compress sorted ``uint64`` values; repeats are allowed."""
    values = np.asarray(values, dtype=np.uint64)
    header = np.zeros(1, dtype=_HEADER)
    if not len(values):
        return header.tobytes()
    gaps = np.diff(values)
    mean = int(values[-1] - values[0]) // max(1, len(gaps))
    shift = min(63, max(0, mean.bit_length() - 1))
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    stops = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, dtype=np.uint8)
    unary[stops] = 1
    bits = np.zeros((len(gaps), shift), dtype=np.uint8)
    for i in range(shift):
        bits[:, i] = (gaps >> np.uint64(i)) & np.uint64(1)
    header[0] = (len(values), shift, values[0], len(unary))
    return header.tobytes() + np.packbits(unary).tobytes() + np.packbits(bits).tobytes()


def decode(data: bytes) -> np.ndarray:
    """The values that :func:`encode` was given."""
    count, shift, first, unary_size = (int(x) for x in np.frombuffer(data, dtype=_HEADER, count=1)[0])
    if not count:
        return np.zeros(0, dtype=np.uint64)
    body = np.frombuffer(data, dtype=np.uint8, offset=_HEADER.itemsize)
    split = (unary_size + 7) // 8
    stops = np.flatnonzero(np.unpackbits(body[:split], count=unary_size))
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    bits = np.unpackbits(body[split:], count=(count - 1) * shift).reshape(count - 1, shift)
    for i in range(shift):
        gaps |= bits[:, i].astype(np.uint64) << np.uint64(i)
    out = np.empty(count, dtype=np.uint64)
    out[0] = first
    np.cumsum(gaps, out=out[1:])
    out[1:] += np.uint64(first)
    return out
